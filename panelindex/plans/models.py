"""Jobs for the learned tables: stress tiers and score forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelindex.operators import clustering, forecasting
from panelindex.operators.reports import entity_profile
from panelindex.plans.scoring import scores_of
from panelindex.sources.store import TableStore, new_run_dir, upsert_rows
from panelindex.spec import DATE, ENTITY
from panelindex.tables import place_names, read_table


def profiles_of(scores: DataFrame, names: DataFrame) -> DataFrame:
    """Per-place profile means of places that are in the registry."""
    return entity_profile(scores).join(names.select(ENTITY), ENTITY, "inner")


def tiers_of(scores: DataFrame, names: DataFrame, store: TableStore) -> DataFrame:
    """The tier table: cluster label and name per place, with its profile means.

    The profile table (one row per place) is published to `store` first, so the k-means
    iterations and the final join read it from a file instead of re-running the scoring.
    """
    prof = store.replace("profiles", profiles_of(scores, names))
    z = clustering.standardize_profiles(prof)
    tiers = clustering.kmeans_tiers(z, prof)
    return tiers.join(prof, ENTITY).select(
        ENTITY, "cluster_label", "cluster_name", "avg_stress_score", "avg_traffic", "avg_air_quality", "avg_weather"
    )


def _scored_store(spark: SparkSession, base_dir: str, label: str):
    store = TableStore(spark, new_run_dir(spark, label))
    return store, store.replace("scores", scores_of(spark, base_dir))


def standardize_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    prof = profiles_of(scores_of(spark, base_dir), place_names(spark, base_dir))
    return clustering.standardize_profiles(prof)


def kmeans_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tiers from the profile table, which is the only input published for the iterations."""
    store = TableStore(spark, new_run_dir(spark, "tiers"))
    prof = store.replace("profiles", profiles_of(scores_of(spark, base_dir), place_names(spark, base_dir)))
    return clustering.kmeans_tiers(clustering.standardize_profiles(prof), prof)


def build_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tier table, replaced as a whole (one row per place) and read back."""
    store = TableStore(spark, new_run_dir(spark, "tiers"))
    return store.replace("tiers", tiers_of(scores_of(spark, base_dir), place_names(spark, base_dir), store))


def cluster_daily_mean(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Mean total per day and tier over the last `days` days of the score table."""
    store, scores = _scored_store(spark, base_dir, "tiers")
    tiers = store.replace("tiers", tiers_of(scores, place_names(spark, base_dir), store)).select(ENTITY, "cluster_name")
    latest = scores.select(F.max(DATE)).scalar()
    recent = scores.where(F.col(DATE) >= F.date_sub(latest, days))
    joined = recent.join(tiers, ENTITY, "left").where(F.col("cluster_name").isNotNull())
    return joined.groupBy(DATE, "cluster_name").agg(
        F.avg("total_stress_score").alias("avg_score"), F.count(F.lit(1)).alias("n_places")
    )


def cluster_members(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """Size, mean score and the `top` highest-scoring member names of each tier."""
    names = place_names(spark, base_dir)
    store = TableStore(spark, new_run_dir(spark, "tiers"))
    tiers = store.replace("tiers", tiers_of(scores_of(spark, base_dir), names, store)).join(names, ENTITY, "left")
    w = Window.partitionBy("cluster_label").orderBy(F.col("avg_stress_score").desc_nulls_last(), F.col("name"))
    ranked = tiers.withColumn("_i", F.row_number().over(w))
    sizes = tiers.groupBy("cluster_label", "cluster_name").agg(
        F.count(F.lit(1)).alias("n_members"), F.avg("avg_stress_score").alias("mean_score")
    )
    heads = ranked.where(F.col("_i") <= top).groupBy("cluster_label").agg(
        F.array_sort(F.collect_list(F.struct("_i", "name"))).alias("_m")
    )
    heads = heads.select("cluster_label", F.transform("_m", lambda e: e["name"]).alias("top_members"))
    out = sizes.join(heads, "cluster_label", "left")
    return out.select(
        "cluster_label", "cluster_name", "n_members", "mean_score", "top_members",
        F.array_join("top_members", ", ").alias("members"),
    )


def arima_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.forecasts_only(forecasting.forecast_runs(scores_of(spark, base_dir), models=(forecasting.ARIMA,)))


def seasonal_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasting.forecasts_only(forecasting.forecast_runs(scores_of(spark, base_dir), models=(forecasting.SEASONAL,)))


def forecast_all(spark: SparkSession, base_dir: str, run_at=None) -> DataFrame:
    """Both forecasters for every eligible place; failures are stored as status rows.

    The run is materialised once in the run folder, so the forecasts, the status rows and the
    upserted forecast table all come from the same fit.
    """
    store = TableStore(spark, new_run_dir(spark, "forecasts"))
    runs = store.replace("forecast_runs", forecasting.forecast_runs(scores_of(spark, base_dir)))
    store.replace("forecast_failures", forecasting.failures_only(runs))
    new = forecasting.forecasts_only(runs)
    created = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    stored = read_table(spark, base_dir, "forecasts")
    store.publish(
        "forecasts",
        upsert_rows(stored, new.withColumn("created_at", created), (ENTITY, "forecast_date", "model"), keep_first=("created_at",)),
    )
    return new
