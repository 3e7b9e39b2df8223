"""Jobs over the fact panel: features, scores, ranks and the views built on them.

Each job takes a session and the folder holding the warehouse tables and returns a lazy DataFrame.
All of them start from `scored_panel`, which deduplicates the facts and computes features and
scores under one hash exchange by place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.functions import band_label
from panelindex.operators import features as feat
from panelindex.operators import ranking, scoring
from panelindex.operators.ordering import global_position
from panelindex.sources.store import TableStore, new_run_dir
from panelindex.spec import COMPONENT_DISPLAY, DATE, DEFAULT_SPEC, ENTITY, KEY, IndexSpec
from panelindex.tables import distinct_facts, place_names, read_facts, read_places, read_table

SCORE_TABLE_COLUMNS = (ENTITY, DATE) + scoring.SCORE_COLUMNS
EXPLAINED_COLUMNS = (
    ENTITY,
    DATE,
    "name",
    "total_stress_score",
    "stress_label",
    "biggest_driver",
    "drivers",
    "traffic_contribution",
    "air_quality_contribution",
    "weather_contribution",
    "safety_contribution",
    "cost_contribution",
    "congestion_index",
    "aqi_estimate",
    "temp_c",
    "weather_stress",
    "crime_score",
    "cost_index",
    "traffic_trend",
    "air_quality_trend",
)


def scored_panel(spark: SparkSession, base_dir: str, spec=DEFAULT_SPEC) -> DataFrame:
    """Facts with every feature and score column, one row per (place_id, obs_date)."""
    return scoring.with_scores(read_facts(spark, base_dir), spec)


def scores_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_panel(spark, base_dir).select(*SCORE_TABLE_COLUMNS)


def stored_scores(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The given columns of the score rows, written once and read back, for jobs that go over them several times."""
    return TableStore(spark, new_run_dir(spark, "scores")).replace("scores", scored_panel(spark, base_dir).select(ENTITY, DATE, *columns))


def features_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.build_features(read_facts(spark, base_dir))


def rankings_of(scores: DataFrame) -> DataFrame:
    return ranking.build_rankings(scores)


# ---------------------------------------------------------------- derived tables


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table, upserted by (place_id, obs_date) into a versioned table and read back."""
    store = TableStore(spark, new_run_dir(spark, "features"))
    return store.upsert("features", features_of(spark, base_dir), KEY)


def build_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline score table, upserted by (place_id, obs_date) and read back."""
    store = TableStore(spark, new_run_dir(spark, "scores"))
    return store.upsert("scores", scores_of(spark, base_dir), KEY)


def build_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranking table, upserted by (obs_date, place_id) and read back."""
    store = TableStore(spark, new_run_dir(spark, "rankings"))
    return store.upsert("rankings", rankings_of(stored_scores(spark, base_dir, "total_stress_score", "stress_label")), (DATE, ENTITY))


# ---------------------------------------------------------------- single operators


def impute_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    out = feat.impute_by_entity(read_facts(spark, base_dir))
    return out.select(ENTITY, DATE, *[f"{c}_filled" for c in DEFAULT_SPEC.components])


def minmax_by_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    out = feat.minmax_by_entity(feat.impute_by_entity(read_facts(spark, base_dir)))
    return out.select(ENTITY, DATE, *[f"{c}_norm" for c in DEFAULT_SPEC.components])


def _normed(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.minmax_by_entity(feat.impute_by_entity(read_facts(spark, base_dir)))


def scale_fixed_range(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.scale_fixed_range(read_facts(spark, base_dir))
    return out.select(ENTITY, DATE, *[f"{c}_fixed" for c in DEFAULT_SPEC.components])


def component_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.component_scores(scoring.scale_fixed_range(_normed(spark, base_dir)))
    return out.select(ENTITY, DATE, *[f"{c}_score" for c in DEFAULT_SPEC.components])


def composite_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.composite_strict(_normed(spark, base_dir)).select(ENTITY, DATE, "composite_stress_score", "all_present")


def composite_reweighted(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_panel(spark, base_dir).select(ENTITY, DATE, "total_stress_score", "n_components")


def band_label_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both label rules over the headline total: closed edges and strict edges."""
    return scores_of(spark, base_dir).select(
        ENTITY,
        DATE,
        "total_stress_score",
        band_label("total_stress_score", closed=True).alias("label_closed"),
        band_label("total_stress_score", closed=False).alias("label_strict"),
    )


def contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scoring.contributions(scored_panel(spark, base_dir))
    return out.select(ENTITY, DATE, *[f"{c}_contribution" for c, _ in DEFAULT_SPEC.headline_weights])


def rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [f"{c}_{s}" for c in DEFAULT_SPEC.rolling for s in ("7d_avg", "30d_avg")]
    return feat.rolling_mean(_normed(spark, base_dir)).select(ENTITY, DATE, *cols)


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [f"{c}_volatility" for c in DEFAULT_SPEC.rolling]
    return feat.rolling_volatility(_normed(spark, base_dir)).select(ENTITY, DATE, *cols)


def trend_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = [f"{c}_trend" for c in DEFAULT_SPEC.rolling]
    return feat.trend_flag(_normed(spark, base_dir)).select(ENTITY, DATE, *cols)


def daily_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.daily_rank(stored_scores(spark, base_dir, "total_stress_score")).select(ENTITY, DATE, "total_stress_score", "rank")


def rank_change(spark: SparkSession, base_dir: str) -> DataFrame:
    out = ranking.rank_change(ranking.daily_rank(stored_scores(spark, base_dir, "total_stress_score")))
    return out.select(ENTITY, DATE, "rank", "rank_change")


def custom_index(spark: SparkSession, base_dir: str, weights: dict | None = None, ranges: dict | None = None) -> DataFrame:
    """Every place and day under a user's own weights and ranges, beside the standard rank.

    The defaults stress air quality: a weight of 4, of 2 for traffic and weather, and of 1 for safety and cost.
    """
    weights = weights or {"traffic": 2, "air_quality": 4, "weather": 2, "safety": 1, "cost": 1}
    ranges = ranges or {"traffic": (0, 80), "air_quality": (0, 200), "weather": (0, 60), "safety": (0, 100), "cost": (40, 100)}
    spec = IndexSpec(ranges=ranges, headline_weights=tuple(weights.items()))
    return ranking.custom_index(stored_scores(spark, base_dir, "total_stress_score", *spec.sources.values()), spec)


# ---------------------------------------------------------------- views


def _on_latest_day(df: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Rows of `df` on the table-wide latest date, taken from `dates` (default: `df` itself).

    Pass a cheaper frame with the same dates, such as a stored table `df` derives from, to avoid
    evaluating `df` twice. The one-row maximum joins by broadcast.
    """
    latest = (df if dates is None else dates).agg(F.max(DATE).alias(DATE))
    return df.join(F.broadcast(latest), DATE, "left_semi")


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score rows on the table-wide latest day; places without a row that day are absent."""
    return _on_latest_day(scores_of(spark, base_dir))


def explain_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explanations of every score row of a known place."""
    scored = scored_panel(spark, base_dir)
    explained = scoring.explain_scores(scored)
    names = place_names(spark, base_dir)
    return explained.join(names, ENTITY, "inner").select(*EXPLAINED_COLUMNS)


def latest_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest day: places by score with position, dense rank, rank move and biggest driver.

    The explained score rows (five narrow columns) are written once to the run folder, so the
    ranking, the latest-date lookup and the rows themselves read that file instead of each
    re-deriving the scored panel. The latest day's rows (one per place) are written as well
    before the two passes of the global position.
    """
    store = TableStore(spark, new_run_dir(spark, "drivers"))
    explained = scoring.explain_scores(scored_panel(spark, base_dir))
    explained = store.replace(
        "explained", explained.select(ENTITY, DATE, "total_stress_score", "stress_label", "biggest_driver")
    )
    ranked = ranking.rank_change(ranking.daily_rank(explained))
    latest = _on_latest_day(ranked, explained)
    out = store.replace("latest", latest.join(place_names(spark, base_dir), ENTITY, "left"))
    out = global_position(out, [F.col("total_stress_score").desc_nulls_last(), F.col(ENTITY).asc()])
    return out.select(
        ENTITY,
        "name",
        DATE,
        "position",
        "rank",
        "rank_change",
        "total_stress_score",
        "stress_label",
        "biggest_driver",
    )


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest day's ranking rows by score, with a position that differs even on ties.

    Score rows are written once to the run folder and the latest day's rows again before the
    position, as in `latest_drivers`.
    """
    store = TableStore(spark, new_run_dir(spark, "leaderboard"))
    scores = store.replace("scores", scores_of(spark, base_dir))
    ranked = _on_latest_day(rankings_of(scores), scores)
    out = store.replace("latest", ranked.join(place_names(spark, base_dir), ENTITY, "left"))
    out = global_position(out, [F.col("total_stress_score").desc_nulls_last(), F.col(ENTITY).asc()])
    return out.select(
        ENTITY, "name", DATE, "position", "rank", "rank_change", "total_stress_score", "stress_label"
    )


def trailing_days(spark: SparkSession, base_dir: str, days: int | None = 90) -> DataFrame:
    """Each place's last `days` + 1 calendar days of scores, counted from its own latest day."""
    scores = scores_of(spark, base_dir)
    if days is None:
        return scores
    last = F.max(DATE).over(feat.place_only())
    kept = scores.withColumn("_last", last).where(F.col(DATE) >= F.date_sub(F.col("_last"), days))
    return kept.drop("_last")


def unpivot_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per place, day and component with its display name; NULL scores kept."""
    scores = scores_of(spark, base_dir)
    order = ("traffic", "air_quality", "weather", "safety", "cost")
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(COMPONENT_DISPLAY[c]).alias("component"), F.col(f"{c}_score").alias("component_score"))
                for c in order
            ]
        )
    ).alias("_c")
    return scores.select(ENTITY, DATE, stacked).select(ENTITY, DATE, "_c.component", "_c.component_score")


def compare_entities(spark: SparkSession, base_dir: str, country: str = "Norvania", days: int = 30) -> DataFrame:
    """Chosen places side by side: their last `days` days of scores and the latest-day flag.

    A score rests on the rows of its own place, so only the facts of the chosen places are scored.
    """
    places = read_places(spark, base_dir).where(F.col("country") == F.lit(country))
    chosen = places.select(ENTITY, "name")
    facts = read_table(spark, base_dir, "place_metrics")
    latest = facts.select(F.max(DATE)).scalar()
    scores = scoring.build_scores(distinct_facts(facts.join(chosen, ENTITY, "left_semi")))
    picked = scores.join(chosen, ENTITY, "inner")
    picked = picked.withColumn("_last", F.max(DATE).over(feat.place_only()))
    picked = picked.where(F.col(DATE) >= F.date_sub(F.col("_last"), days))
    out = picked.withColumn("is_latest", F.col(DATE) == latest)
    return out.select(
        ENTITY,
        "name",
        DATE,
        "is_latest",
        "traffic_score",
        "air_quality_score",
        "weather_score",
        "cost_score",
        "safety_score",
        "total_stress_score",
    )


def assemble_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with the feature composite and the headline score on the same row."""
    scored = scored_panel(spark, base_dir)
    return scored.select(
        ENTITY,
        DATE,
        "congestion_index",
        "aqi_estimate",
        "weather_stress",
        "cost_index",
        "crime_score",
        "avg_pm25",
        "temp_c",
        "composite_stress_score",
        "total_stress_score",
        "stress_label",
    )
