"""Jobs on scores through time, and views of one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.operators import scoring, trends
from panelindex.operators.ordering import global_position
from panelindex.plans.models import build_clusters
from panelindex.plans.scoring import EXPLAINED_COLUMNS, SCORE_TABLE_COLUMNS, scored_panel, scores_of
from panelindex.sources.store import TableStore, new_run_dir
from panelindex.spec import DATE, ENTITY, KEY
from panelindex.tables import distinct_facts, place_names, read_table

MEASURES = ("congestion_index", "avg_pm25", "aqi_estimate", "temp_c", "feels_like_c", "humidity_pct", "weather_stress", "crime_score", "cost_index")


def stress_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each place's spells of high stress."""
    store = TableStore(spark, new_run_dir(spark, "episodes"))
    scores = scores_of(spark, base_dir).select(ENTITY, DATE, "total_stress_score", "stress_label")
    return trends.stress_episodes(store.replace("scores", scores))


def weekly_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week change of each place's score, and the component behind it."""
    return trends.weekly_movers(scoring.contributions(scored_panel(spark, base_dir)))


def publish_scores(store: TableStore, facts: DataFrame) -> DataFrame:
    """Score the facts and upsert them into the store's score table; an updated row keeps its creation time."""
    scores = scoring.with_scores(facts).select(*SCORE_TABLE_COLUMNS).withColumn("created_at", F.current_timestamp())
    return store.upsert("scores", scores, KEY, keep_first=("created_at",))


def score_revisions(spark: SparkSession, base_dir: str, day: str = "2026-08-01") -> DataFrame:
    """Which published scores a second run restates, when the facts from `day` on have come in.

    Both runs publish into one lasting table. Scaling rests on a place's whole history, so old days can change.
    """
    store = TableStore(spark, new_run_dir(spark, "revisions"))
    facts = read_table(spark, base_dir, "place_metrics")
    before = publish_scores(store, distinct_facts(facts.where(F.col(DATE) < F.to_date(F.lit(day)))))
    return trends.revisions(before, publish_scores(store, distinct_facts(facts)))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both forecasters on days they haven't seen, and the better one for each place."""
    store = TableStore(spark, new_run_dir(spark, "backtest"))
    return trends.forecast_backtest(store.replace("scores", scores_of(spark, base_dir).select(ENTITY, DATE, "total_stress_score")))


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far stored forecasts were from the scores observed since."""
    return trends.forecast_accuracy(read_table(spark, base_dir, "forecasts"), scores_of(spark, base_dir))


def _facts_of(spark: SparkSession, base_dir: str, place: str) -> DataFrame:
    """The facts of the place with exactly this name: other places are left out before any scoring."""
    chosen = place_names(spark, base_dir).where(F.col("name") == F.lit(place))
    return distinct_facts(read_table(spark, base_dir, "place_metrics").join(F.broadcast(chosen.select(ENTITY)), ENTITY, "left_semi"))  # names are unique


def place_timeline(spark: SparkSession, base_dir: str, place: str = "Oravik", model: str = "trend_seasonal") -> DataFrame:
    """One place's scores, raw measures and stored forecasts of one model, by day."""
    scored = scoring.with_scores(_facts_of(spark, base_dir, place))
    observed = scored.select(ENTITY, F.col(DATE).alias("day"), "total_stress_score", "stress_label", *MEASURES)
    chosen = place_names(spark, base_dir).where(F.col("name") == F.lit(place)).select(ENTITY)
    forecasts = read_table(spark, base_dir, "forecasts").where(F.col("model") == F.lit(model)).join(F.broadcast(chosen), ENTITY, "left_semi")
    forecasts = forecasts.select(ENTITY, F.col("forecast_date").alias("day"), "predicted_score", "lower_bound", "upper_bound")
    return observed.join(forecasts, [ENTITY, "day"], "full_outer")


def explain_place_day(spark: SparkSession, base_dir: str, place: str = "Oravik", day: str | None = None) -> DataFrame:
    """What drives one place's score on one day, by default the latest day of all facts.

    An unknown place, or a day on which it has no score, gives no rows.
    """
    if day is None:
        dates = read_table(spark, base_dir, "place_metrics").agg(F.max(DATE).alias(DATE))
    else:
        dates = spark.range(1).select(F.to_date(F.lit(day)).alias(DATE))
    explained = scoring.explain_scores(scoring.with_scores(_facts_of(spark, base_dir, place))).withColumn("name", F.lit(place))
    at = EXPLAINED_COLUMNS.index("congestion_index")
    columns = [*EXPLAINED_COLUMNS[:at], *[f"{c}_score" for c in ("traffic", "air_quality", "weather", "safety", "cost")], *EXPLAINED_COLUMNS[at:]]
    return explained.join(F.broadcast(dates), DATE, "left_semi").select(*columns)  # one date


def tier_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All places with their stress tier, from the lowest tier up and by mean score within it."""
    rows = build_clusters(spark, base_dir).join(place_names(spark, base_dir), ENTITY)
    rows = TableStore(spark, new_run_dir(spark, "tiers")).replace("listing", rows)
    rows = global_position(rows, [F.col("cluster_label").asc(), F.col("avg_stress_score").desc_nulls_last(), F.col(ENTITY).asc()])
    return rows.select("position", ENTITY, "name", "cluster_label", "cluster_name", "avg_stress_score", "avg_traffic", "avg_air_quality", "avg_weather")
