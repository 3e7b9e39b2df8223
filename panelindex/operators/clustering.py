"""Stress tiers: standardised per-place profiles clustered with k-means.

The profile table has one row per place. Standardising needs six means and deviations across
places, computed in one aggregation whose single row is applied as literals. Of several seeded runs
of k-means, that with the lowest within-cluster sum of squares is kept, and clusters are renumbered by their mean score so
that labels read Low to High.
"""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelindex.spec import ENTITY

PROFILE_COLUMNS = ("avg_stress_score", "avg_traffic", "avg_air_quality", "avg_weather", "avg_safety", "avg_cost")
Z_COLUMNS = ("z_stress", "z_traffic", "z_air_quality", "z_weather", "z_safety", "z_cost")
TIER_NAMES = ("Low Stress", "Moderate Stress", "High Stress")


def standardize_profiles(profiles: DataFrame) -> DataFrame:
    """z = (x - mean) / population sd over all places, NULL read as 0; a constant column gives 0."""
    filled = profiles.select(ENTITY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PROFILE_COLUMNS])
    stats = filled.agg(
        *[F.avg(c).alias(f"m_{c}") for c in PROFILE_COLUMNS],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in PROFILE_COLUMNS],
        *[(F.min(c) == F.max(c)).alias(f"k_{c}") for c in PROFILE_COLUMNS],
    )
    row = stats.first()
    cols = [ENTITY]
    for c, z in zip(PROFILE_COLUMNS, Z_COLUMNS):
        mean, sd, constant = row[f"m_{c}"], row[f"s_{c}"], row[f"k_{c}"]
        if constant is None:
            cols.append(F.lit(None).cast("double").alias(z))
        elif constant:
            cols.append(F.lit(0.0).alias(z))
        else:
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(z))
    return filled.select(*cols)


def best_clusters(z: DataFrame, k: int, starts: int, seed: int, max_iter: int) -> tuple[DataFrame, float]:
    """(place_id, cluster) from the best of `starts` seeded runs of k-means, and its within-cluster sum of squares.

    A run that hasn't converged after `max_iter` iterations gives a warning.
    """
    points = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="_point").transform(z.select(ENTITY, *Z_COLUMNS))
    points = points.select(ENTITY, "_point").persist()
    try:
        runs = [KMeans(k=k, seed=seed + n, maxIter=max_iter, tol=0.0, featuresCol="_point", predictionCol="cluster").fit(points) for n in range(starts)]
        best = min(runs, key=lambda run: run.summary.trainingCost)
        cost = best.summary.trainingCost
        if best.summary.numIter >= max_iter:
            warnings.warn(f"k-means has not converged after {max_iter} iterations", stacklevel=2)
    finally:
        points.unpersist()
    return best.transform(points).select(ENTITY, "cluster"), float(cost)


def kmeans_tiers(z: DataFrame, profiles: DataFrame, k: int = 3, starts: int = 10, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Cluster standardised profiles (best of `starts` runs) and renumber tiers by mean score.

    An empty table gives an empty result.

    Returns place_id, cluster_label, cluster_name and the partition's wcss.
    """
    z = z.where(F.col(Z_COLUMNS[0]).isNotNull())
    if z.isEmpty():
        return z.select(ENTITY, F.lit(0).alias("cluster_label"), F.lit("").alias("cluster_name"), F.lit(0.0).alias("wcss"))
    assigned, wcss = best_clusters(z, k, starts, seed, max_iter)
    scored = assigned.join(profiles.select(ENTITY, "avg_stress_score"), ENTITY, "left")
    order = scored.groupBy("cluster").agg(F.avg("avg_stress_score").alias("_mean"))
    names = F.array(*[F.lit(n) for n in TIER_NAMES])
    # `order` has one row per cluster (at most k), so a global window over it is cheap.
    order = order.withColumn(
        "cluster_label", (F.row_number().over(Window.orderBy(F.col("_mean").asc_nulls_last(), "cluster")) - 1).cast("int")
    )
    order = order.withColumn("cluster_name", F.get(names, F.col("cluster_label")))
    out = scored.join(F.broadcast(order.select("cluster", "cluster_label", "cluster_name")), "cluster")
    return out.select(ENTITY, "cluster_label", "cluster_name", F.lit(float(wcss)).alias("wcss"))
