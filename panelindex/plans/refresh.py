"""Composed runs over a warehouse folder: the daily refresh and the incremental rescore.

A warehouse folder holds the fact table in partitions of a day, which are replaced one by one, and
every derived table as a versioned table. Each analytics step reads the published score table, so
its lineage starts at that file, and runs in its own guard: a failed step leaves its previous
table in place and is reported in the run's status table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.operators import anomalies as anom
from panelindex.operators import forecasting, merge, quality, ranking, scoring
from panelindex.operators.features import FEATURE_COLUMNS, build_features
from panelindex.operators.partitioning import spread_by
from panelindex.plans.models import tiers_of
from panelindex.sources import landings as land
from panelindex.sources.daytable import DayTable
from panelindex.sources.dimensions import calendar_of_span
from panelindex.sources.store import TableStore, new_run_dir, upsert_rows
from panelindex.spec import DATE, ENTITY, FACT_MEASURES, FEED_COLUMNS, KEY
from panelindex.streaming.ingest import FACTS_SCHEMA
from panelindex.tables import read_facts, read_table

SCORE_COLUMNS = (ENTITY, DATE) + scoring.SCORE_COLUMNS


class Warehouse:
    """The tables of one deployment under a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.facts = DayTable(spark, f"{self.root}/facts", DATE, FACTS_SCHEMA)
        self.tables = TableStore(spark, f"{self.root}/tables")

    def seed_facts(self, facts: DataFrame) -> None:
        """Load an existing fact panel (one row per key) into the fact table, if there is none."""
        if not self.facts.exists():
            self.facts.replace(facts)

    def current_facts(self) -> DataFrame:
        return merge_ready(self.facts.read())


def merge_ready(facts: DataFrame) -> DataFrame:
    """Facts hash-partitioned by place, ready for the per-place windows."""
    return spread_by(facts, ENTITY)


def _guard(status: list, name: str, fn) -> None:
    try:
        fn()
        status.append((name, "ok", None))
    except Exception as err:  # a failed step is reported and must not stop the run
        status.append((name, "failed", f"{type(err).__name__}: {err}"))


def merge_day(wh: Warehouse, landings: DataFrame, places: DataFrame, day: dt.date, status: list) -> None:
    """Merge the latest copies of the files of `day` into the facts of that day only.

    Each feed's winners are computed and materialised on their own, so a feed that fails is
    skipped (and reported) while the other feeds are still merged.
    """
    of_day = landings.where(land.file_date_of(F.col("file_name")) == F.lit(day))
    records = land.scan_daily_json(of_day)
    good = []
    for feed in FEED_COLUMNS:
        try:
            winners = merge.feed_winners(records.where(F.col("feed") == feed), places).cache()
            winners.count()
            good.append(winners)
            status.append((f"merge:{feed}", "ok", None))
        except Exception as err:  # one failed feed must not stop the others
            status.append((f"merge:{feed}", "failed", f"{type(err).__name__}: {err}"))
    base = wh.facts.read([day])
    if good:
        winners = good[0]
        for w in good[1:]:
            winners = winners.unionByName(w)
        merged = merge.apply_updates(base, merge.updates_by_key(winners))
    else:
        merged = base
    wh.facts.replace(merged, [day])
    for w in good:
        w.unpersist()


def rebuild_scores(wh: Warehouse, status: list) -> DataFrame:
    """Features, scores and rankings from the current facts; returns the published score table.

    Later steps need the scores; a failure in the rankings is reported and doesn't stop them.
    """
    scored = wh.tables.replace("scored_panel", scoring.with_scores(wh.current_facts()))
    features = scored.withColumn("stress_label", F.col("feature_label")).select(ENTITY, DATE, *FEATURE_COLUMNS)
    wh.tables.upsert("features", features, KEY)
    scores = wh.tables.upsert("scores", scored.select(*SCORE_COLUMNS), KEY)
    _guard(status, "rankings", lambda: wh.tables.upsert("rankings", ranking.build_rankings(scores), (DATE, ENTITY)))
    return scores


def rebuild_analytics(wh: Warehouse, places: DataFrame, stored_forecasts: DataFrame | None, status: list, run_at=None) -> None:
    """Anomalies, tiers, forecasts and quality findings from the published score table."""
    scores = wh.tables.read("scores")
    facts = wh.current_facts()
    names = places.select(ENTITY, "name")

    def anomalies():
        panel = facts.select(ENTITY, DATE, *anom.FOREST_FEATURES[:-1]).join(
            scores.select(ENTITY, DATE, "total_stress_score"), list(KEY), "inner"
        )
        rows = anom.union_results(anom.zscore_anomalies(panel), anom.isolation_forest(panel))
        wh.tables.upsert("anomalies", rows.select(*anom.ANOMALY_COLUMNS), (ENTITY, DATE, "metric"))

    def tiers():
        wh.tables.replace("tiers", tiers_of(scores, names, wh.tables))

    def forecasts():
        runs = wh.tables.replace("forecast_runs", forecasting.forecast_runs(scores))
        new = forecasting.forecasts_only(runs)
        created = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
        old = wh.tables.read("forecasts")
        if old is None:
            old = stored_forecasts
        rows = upsert_rows(old, new.withColumn("created_at", created), (ENTITY, "forecast_date", "model"), ("created_at",))
        wh.tables.publish("forecasts", rows)

    def findings():
        named_facts = facts.select(ENTITY, DATE, *quality.MISSING_MEASURES).join(names, ENTITY, "left")
        named_scores = scores.join(names, ENTITY, "left")
        calendar = calendar_of_span(facts.select(DATE))
        counts = quality.check_row_counts(places, calendar, facts, scores, wh.tables.read("features"))
        report = quality.quality_report(
            quality.check_missing(named_facts, dates=facts.select(DATE)),
            quality.check_duplicates(facts),
            quality.check_ranges(named_scores),
            counts,
        )
        wh.tables.replace("quality_findings", report)

    for name, fn in (("anomalies", anomalies), ("tiers", tiers), ("forecasts", forecasts), ("quality", findings)):
        _guard(status, name, fn)


def latest_file_date(landings: DataFrame) -> dt.date:
    return landings.select(F.max(land.file_date_of(F.col("file_name")))).first()[0]


def run_daily_refresh(spark: SparkSession, warehouse: str, landings: DataFrame, places: DataFrame,
                      stored_forecasts: DataFrame | None = None, day: dt.date | None = None, run_at=None) -> DataFrame:
    """Merge one landed day, rebuild every derived table, check quality; returns the score table.

    Rerunning for the same day merges the same winners into the same day and rebuilds the same
    tables, so the warehouse ends up as after one run.
    """
    wh = Warehouse(spark, warehouse)
    day = latest_file_date(landings) if day is None else day
    status: list = []
    merge_day(wh, landings, places, day, status)
    scores = rebuild_scores(wh, status)
    rebuild_analytics(wh, places, stored_forecasts, status, run_at)
    wh.tables.replace(
        "run_status",
        spark.createDataFrame(
            [(day, s, st, msg) for s, st, msg in status], "run_date date, step string, state string, message string"
        ),
    )
    return scores.select(*SCORE_COLUMNS)


def daily_refresh(spark: SparkSession, base_dir: str, day: str | None = None) -> DataFrame:
    """The daily run over the tables in `base_dir`, in a fresh warehouse seeded with their facts."""
    warehouse = new_run_dir(spark, "warehouse")
    wh = Warehouse(spark, warehouse)
    wh.seed_facts(read_facts(spark, base_dir))
    landings, places, forecasts = (read_table(spark, base_dir, n) for n in ("landings", "places", "forecasts"))
    when = None if day is None else dt.date.fromisoformat(day)
    return run_daily_refresh(spark, warehouse, landings, places, forecasts, when)


# ---------------------------------------------------------------- incremental rescore


def changed_places(old: DataFrame, new: DataFrame) -> DataFrame:
    """Places with at least one fact row created or changed (NULL-safe comparison)."""
    o = old.select(*KEY, *[F.col(c).alias(f"_o_{c}") for c in FACT_MEASURES], F.lit(True).alias("_old"))
    joined = new.select(*KEY, *FACT_MEASURES).join(o, list(KEY), "left")
    same = F.lit(True)
    for c in FACT_MEASURES:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    changed = joined.where(F.col("_old").isNull() | ~same)
    return changed.select(ENTITY).distinct()


def incremental_rescore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all landings, then rescore only touched places and re-rank only touched days.

    Touched places get their whole history recomputed (scaling uses every row of a place); every
    other place keeps its earlier rows. Ranks are recomputed on every day a touched place has, and
    the rank moves are recomputed per place from the updated ranks.
    """
    store = TableStore(spark, new_run_dir(spark, "rescore"))
    places = read_table(spark, base_dir, "places")
    old_facts = merge_ready(store.replace("old_facts", read_facts(spark, base_dir)))
    old_scored = scoring.with_scores(old_facts)
    store.replace("features", build_features(old_facts))
    old_scores = store.replace("scores", old_scored.select(*SCORE_COLUMNS))
    old_ranks = store.replace("rankings", ranking.build_rankings(old_scores))

    new_facts = merge.merge_source_columns(
        old_facts, land.scan_daily_json(read_table(spark, base_dir, "landings")), places
    )
    new_facts = store.replace("merged_facts", new_facts)
    touched = store.replace("touched_places", changed_places(old_facts, new_facts))

    fresh_facts = merge_ready(new_facts.join(touched, ENTITY, "left_semi"))
    fresh = scoring.with_scores(fresh_facts)
    store.upsert("features", build_features(fresh_facts), KEY)
    kept = old_scores.join(touched, ENTITY, "left_anti")
    scores = store.replace("scores", kept.unionByName(fresh.select(*SCORE_COLUMNS)))

    touched_days = fresh_facts.select(DATE).distinct()
    on_days = scores.join(touched_days, DATE, "left_semi")
    reranked = ranking.daily_rank(on_days).select(ENTITY, DATE, "rank")
    old_rank = old_ranks.join(touched_days, DATE, "left_anti").select(ENTITY, DATE, "rank")
    ranks = reranked.unionByName(old_rank)
    ranked = scores.join(ranks, list(KEY), "left")
    rankings = store.upsert(
        "rankings",
        ranking.rank_change(ranked).select(ENTITY, DATE, "rank", "total_stress_score", "stress_label", "rank_change"),
        (DATE, ENTITY),
    )
    return rankings.select(ENTITY, DATE, "total_stress_score", "stress_label", "rank", "rank_change")
