"""Jobs for reports, anomaly findings, listings and quality checks over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelindex.functions import round_half_up
from panelindex.operators import anomalies as anom
from panelindex.operators import quality, reports, scoring
from panelindex.operators.ordering import global_position
from panelindex.plans.scoring import features_of, rankings_of, scored_panel, scores_of, stored_scores
from panelindex.sources.dimensions import calendar_of_span
from panelindex.sources.store import TableStore, new_run_dir
from panelindex.spec import DATE, DEFAULT_SPEC, ENTITY
from panelindex.tables import place_names, read_facts, read_table

# ---------------------------------------------------------------- aggregations


def entity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    out = reports.entity_summary(features_of(spark, base_dir)).join(place_names(spark, base_dir), ENTITY, "inner")
    out = global_position(out, [F.col("avg_stress").desc_nulls_last(), F.col(ENTITY).asc()])
    return out.select(ENTITY, "name", "avg_stress", "min_stress", "max_stress", "current_label", "position")


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.label_distribution(scores_of(spark, base_dir))


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seasonal_profile(scores_of(spark, base_dir))


def monthly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_average(scores_of(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.correlation_matrix(scores_of(spark, base_dir))


def entity_profile_of(spark: SparkSession, base_dir: str) -> DataFrame:
    prof = reports.entity_profile(scores_of(spark, base_dir))
    return prof.join(place_names(spark, base_dir), ENTITY, "inner")


def entity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_profile_of(spark, base_dir).select(
        ENTITY, "name", "avg_stress_score", "avg_traffic", "avg_air_quality", "avg_weather", "avg_safety", "avg_cost"
    )


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.score_distribution(stored_scores(spark, base_dir, "total_stress_score"))


def approx_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_score_distribution(scores_of(spark, base_dir))


def coverage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.coverage_counts(read_facts(spark, base_dir, columns=()))


# ---------------------------------------------------------------- anomalies


def zscores_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return anom.zscore_anomalies(scored_panel(spark, base_dir))


def forest_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return anom.isolation_forest(scored_panel(spark, base_dir))


def anomalies_of(spark: SparkSession, base_dir: str, place: str | None = None) -> DataFrame:
    """Findings of both detectors, for all places or one of them.

    Scores and detectors look at one place at a time, so its facts are picked before both. The scored
    panel is written once and read by each detector.
    """
    facts = read_facts(spark, base_dir)
    if place is not None:
        facts = facts.join(place_names(spark, base_dir).where(F.col("name") == F.lit(place)), ENTITY, "left_semi")
    panel = TableStore(spark, new_run_dir(spark, "panel")).replace("panel", scoring.with_scores(facts, DEFAULT_SPEC))
    return anom.union_results(anom.zscore_anomalies(panel), anom.isolation_forest(panel))


def zscore_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return zscores_of(spark, base_dir)


def isolation_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest_of(spark, base_dir)


def union_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies_of(spark, base_dir)


def build_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anomaly table, upserted by (place_id, obs_date, metric) and read back."""
    store = TableStore(spark, new_run_dir(spark, "anomalies"))
    rows = anomalies_of(spark, base_dir).select(*anom.ANOMALY_COLUMNS)
    return store.upsert("anomalies", rows, (ENTITY, DATE, "metric"))


def anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.anomaly_counts(build_anomalies(spark, base_dir))


def top_anomalies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k flagged z-score findings with the greatest signed z (a distributed top-k)."""
    order = [F.col("z_score").desc(), F.col(ENTITY).asc(), F.col(DATE).asc(), F.col("metric").asc()]
    top = zscores_of(spark, base_dir).where(F.col("is_anomaly") == 1).orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("position", ENTITY, DATE, "metric", "value", "z_score", "anomaly_type")


def anomaly_log(spark: SparkSession, base_dir: str, place: str = "Oravik", k: int = 100) -> DataFrame:
    """One place's flagged findings of both detectors, newest first, the first k."""
    names = place_names(spark, base_dir).where(F.col("name") == F.lit(place))
    found = anomalies_of(spark, base_dir, place).where(F.col("is_anomaly") == 1).join(names, ENTITY, "inner")
    order = [F.col(DATE).desc(), F.col("metric").asc()]
    top = found.orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("position", F.col("name").alias("city"), DATE, "metric", "value", "z_score", "anomaly_type")


def scores_on_anomaly_days(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = stored_scores(spark, base_dir, *scoring.SCORE_COLUMNS)
    flags = anom.zscore_anomalies(panel, metrics=("total_stress_score",)).where(F.col("is_anomaly") == 1).select(ENTITY, DATE, "anomaly_type", "z_score")
    scores = panel.select(
        ENTITY, DATE, "traffic_score", "air_quality_score", "weather_score", "cost_score", "safety_score",
        "total_stress_score", "stress_label",
    )
    return scores.join(flags, [ENTITY, DATE], "inner")


# ---------------------------------------------------------------- listings


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scores_of(spark, base_dir).join(place_names(spark, base_dir), ENTITY, "inner")
    return out.select(
        ENTITY, "name", DATE, F.col("total_stress_score").alias("score"), "stress_label",
        "traffic_score", "air_quality_score", "weather_score", "safety_score", "cost_score",
    ).orderBy(DATE, "name")


def metric_history(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = (
        "congestion_index", "avg_pm25", "aqi_estimate", "temp_c", "feels_like_c", "humidity_pct",
        "weather_stress", "crime_score", "cost_index",
    )
    facts = read_facts(spark, base_dir, columns=cols)
    out = facts.join(place_names(spark, base_dir), ENTITY, "inner")
    return out.select(ENTITY, F.col("name").alias("city"), DATE, *cols).orderBy(DATE, ENTITY)


def rank_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out = rankings_of(stored_scores(spark, base_dir, "total_stress_score", "stress_label")).join(place_names(spark, base_dir), ENTITY, "inner")
    out = out.select(ENTITY, F.col("name").alias("city"), DATE, "rank", "total_stress_score", "stress_label", "rank_change")
    return out.orderBy(F.col(DATE), F.col("rank").asc_nulls_last(), F.col("city"))


def forecast_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    fc = read_table(spark, base_dir, "forecasts")
    out = fc.join(place_names(spark, base_dir), ENTITY, "inner")
    out = out.select(
        ENTITY, F.col("name").alias("city"), "forecast_date", "model",
        round_half_up("predicted_score", 1).alias("predicted_score"),
        round_half_up("lower_bound", 1).alias("lower_bound"),
        round_half_up("upper_bound", 1).alias("upper_bound"),
    )
    return out.orderBy("forecast_date", "city", "model")


def entity_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    places = read_table(spark, base_dir, "places").select(ENTITY, "name", "country", "latitude", "longitude")
    out = global_position(places, [F.col("name").asc()])
    return out.select("position", ENTITY, "name", "country", "latitude", "longitude")


def forecast_summary(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    """Per place and model: mean of the first `horizon` stored predictions after the last observation."""
    last = read_facts(spark, base_dir, columns=()).groupBy(ENTITY).agg(F.max(DATE).alias("_last"))
    fc = read_table(spark, base_dir, "forecasts").dropDuplicates([ENTITY, "forecast_date", "model"])
    ahead = fc.join(last, ENTITY, "inner").where(F.col("forecast_date") > F.col("_last"))
    w = Window.partitionBy(ENTITY, "model").orderBy("forecast_date")
    ahead = ahead.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= horizon)
    out = ahead.groupBy(ENTITY, "model").agg(
        round_half_up(F.avg("predicted_score"), 1).alias("avg_next7"), F.count(F.lit(1)).cast("int").alias("n_used")
    )
    out = reports.position_within(out, "model", [F.col("avg_next7").desc_nulls_last(), F.col(ENTITY).asc()])
    return out.select(ENTITY, "model", "avg_next7", "n_used", "position")


# ---------------------------------------------------------------- quality


def _facts_named(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = read_facts(spark, base_dir, columns=quality.MISSING_MEASURES)
    return facts.join(place_names(spark, base_dir), ENTITY, "left")


def _scores_named(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores_of(spark, base_dir).join(place_names(spark, base_dir), ENTITY, "left")


def _fact_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored fact dates, repeats included: the cheapest source of the latest date."""
    return read_table(spark, base_dir, "place_metrics").select(DATE)


def check_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_missing(_facts_named(spark, base_dir), dates=_fact_dates(spark, base_dir)).select(
        "column_name", "check_date", "n_rows", "n_missing", "cities", "passed"
    )


def check_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_duplicates(read_table(spark, base_dir, "place_metrics"))


def check_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_ranges(_scores_named(spark, base_dir), _fact_dates(spark, base_dir))


def check_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = read_table(spark, base_dir, "place_metrics")
    calendar = calendar_of_span(facts.select(DATE))
    scores = scores_of(spark, base_dir)
    return quality.check_row_counts(
        read_table(spark, base_dir, "places"), calendar, facts, scores, features_of(spark, base_dir)
    )


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_constraints(
        read_table(spark, base_dir, "places"),
        read_table(spark, base_dir, "place_metrics"),
        read_table(spark, base_dir, "forecasts"),
    )


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The findings of all checks, written to a findings table and read back; findings never fail the run."""
    findings = quality.quality_report(
        check_missing(spark, base_dir),
        check_duplicates(spark, base_dir),
        check_ranges(spark, base_dir),
        check_row_counts(spark, base_dir),
    )
    return TableStore(spark, new_run_dir(spark, "quality")).replace("quality_findings", findings)
