"""Anomaly detection: per-metric z-scores and a per-place isolation forest.

The z-score detector is pure window arithmetic over the same partitioning by place as the
features, so it adds no shuffle. The isolation forest is the one model that needs Python: each
place's complete rows go to a grouped pandas function that grows and scores the trees with NumPy.
A place's rows are bounded by its series length (days), never by the number of places.
"""

from __future__ import annotations

import math

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelindex.functions import round_half_up
from panelindex.operators.partitioning import spread_by
from panelindex.spec import ANOMALY_METRICS, DATE, ENTITY

ANOMALY_COLUMNS = (ENTITY, DATE, "metric", "value", "z_score", "is_anomaly", "anomaly_type")


def zscore_anomalies(panel: DataFrame, threshold: float = 2.5, min_count: int = 30, metrics=ANOMALY_METRICS) -> DataFrame:
    """Flag values beyond `threshold` sample deviations from the place's whole-history mean.

    Only series with at least `min_count` values that are not all equal are screened; every value
    of such a series gives one row, flagged or not.
    """
    w = Window.partitionBy(ENTITY)
    of_place = {"_n": F.count, "_mean": F.avg, "_sd": F.stddev_samp, "_lo": F.min, "_hi": F.max}
    each = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"), *[f(m).over(w).alias(c) for c, f in of_place.items()]) for m in metrics]
    values = panel.select(ENTITY, DATE, F.array(*each).alias("_each")).select(ENTITY, DATE, F.inline("_each")).where(F.col("v").isNotNull())
    values = values.where((F.col("_n") >= F.lit(min_count)) & (F.col("_lo") != F.col("_hi")))
    z = (F.col("v") - F.col("_mean")) / F.col("_sd")
    flagged = F.abs(z) > F.lit(threshold)
    return values.select(
        ENTITY,
        DATE,
        "metric",
        round_half_up("v", 2).alias("value"),
        round_half_up(z, 3).alias("z_score"),
        F.when(flagged, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_anomaly"),
        F.when(flagged & (z > 0), F.lit("spike")).when(flagged & (z < 0), F.lit("drop")).alias("anomaly_type"),
    )


# The grouped pandas functions below run in Python workers, which may not have this package on
# their path; pickling this module's functions by value ships the kernels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- isolation forest

FOREST_FEATURES = ("congestion_index", "aqi_estimate", "weather_stress", "crime_score", "total_stress_score")
FOREST_SCHEMA = T.StructType(
    [
        T.StructField(ENTITY, T.LongType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)


def _avg_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def _avg_path_vec(n: np.ndarray) -> np.ndarray:
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + 0.5772156649015329) - 2.0 * (nb - 1.0) / nb
    return out


def isolation_scores(x: np.ndarray, n_trees: int = 100, sample_size: int = 256, seed: int = 42) -> np.ndarray:
    """Anomaly scores 2^(-E[h(x)] / c(psi)) of the rows of `x` (Liu, Ting and Zhou, 2008).

    All trees grow together, one depth level at a time: every node of every tree at that level is
    split in one vectorised step. All rows descend in every tree; those of its sample set the splits.
    A row stops at a leaf (one point left, no spread left, or the depth limit) and adds the
    expected remaining depth c(size) of that leaf.
    """
    rng = np.random.default_rng(seed)
    n, d = x.shape
    psi = min(sample_size, n)
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    draws = rng.random((n_trees, n))
    sampled = np.ones((n_trees, n), bool)
    if psi < n:
        np.put_along_axis(sampled, np.argpartition(draws, psi, axis=1)[:, psi:], False, axis=1)
    sampled = sampled.reshape(-1)
    place = np.arange(n_trees * n)
    row = np.tile(np.arange(n), n_trees)
    node = np.repeat(np.arange(n_trees), n)
    columns = np.ascontiguousarray(x.T)
    flat = columns.reshape(-1)
    path = np.zeros(n_trees * n)
    m = n_trees
    for depth in range(limit + 1):
        own = np.flatnonzero(sampled)
        node_s = node.take(own)
        size = np.bincount(node_s, minlength=m)
        order = np.argsort(node_s.astype(np.uint16) if m <= 1 << 16 else node_s, kind="stable")
        lo, hi = np.full((d, m), np.inf), np.full((d, m), -np.inf)
        filled = np.flatnonzero(size > 0)
        if filled.size:
            points = columns.take(row.take(own.take(order)), axis=1)
            starts = (np.cumsum(size) - size)[filled]
            lo[:, filled] = np.minimum.reduceat(points, starts, axis=1)
            hi[:, filled] = np.maximum.reduceat(points, starts, axis=1)
        usable = (hi > lo).T
        split = (size > 1) & usable.any(axis=1) & (depth < limit)
        goes_on = split.take(node)
        done = np.flatnonzero(~goes_on)
        path[place[done]] = (depth + _avg_path_vec(size))[node[done]]
        if not split.any():
            break
        pick = rng.random((m, d))
        pick[~usable] = -1.0
        feat = pick.argmax(axis=1)
        lo_f = lo[feat, np.arange(m)]
        hi_f = hi[feat, np.arange(m)]
        thr = lo_f + rng.random(m) * np.where(split, hi_f - lo_f, 0.0)
        child = np.cumsum(split) - 1
        live = np.flatnonzero(goes_on)
        place, row, node, sampled = (part.take(live) for part in (place, row, node, sampled))
        node = (2 * child).take(node) + (flat.take((feat * n).take(node) + row) >= thr.take(node))
        m = 2 * int(split.sum())
    total = path.reshape(n_trees, n).sum(axis=0)
    return np.power(2.0, -(total / n_trees) / _avg_path(psi))


def _forest_group(pdf: pd.DataFrame, n_trees: int, contamination: float, seed: int) -> pd.DataFrame:
    pdf = pdf.sort_values(DATE, kind="mergesort").reset_index(drop=True)
    key = int(pdf[ENTITY].iloc[0])
    x = pdf[list(FOREST_FEATURES)].to_numpy(dtype=float)
    scores = isolation_scores(x, n_trees=n_trees, seed=(seed + key) % (2**32))
    cut = np.quantile(scores, 1.0 - contamination)
    flagged = scores > cut
    total = pdf["total_stress_score"].to_numpy(dtype=float)
    return pd.DataFrame(
        {
            ENTITY: pdf[ENTITY].astype("int64"),
            DATE: pdf[DATE],
            "metric": "multi_metric",
            "value": np.floor(total * 100.0 + 0.5 + 1e-7) / 100.0,
            "z_score": np.nan,
            "is_anomaly": flagged.astype("int32"),
            "anomaly_type": np.where(flagged, "isolation_forest_outlier", None),
        }
    )


def isolation_forest(
    panel: DataFrame, min_rows: int = 50, n_trees: int = 100, contamination: float = 0.05, seed: int = 42
) -> DataFrame:
    """One row per complete row of places with at least `min_rows` complete rows.

    A row is flagged when its score is above the place's (1 - contamination) quantile of scores.
    The gate is a window count, so places under it never reach Python.
    """
    complete = F.lit(True)
    for c in FOREST_FEATURES:
        complete = complete & F.col(c).isNotNull()
    rows = spread_by(panel.select(ENTITY, DATE, *FOREST_FEATURES).where(complete), ENTITY)
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(ENTITY))).where(F.col("_n") >= min_rows)
    rows = rows.drop("_n")
    out = rows.groupBy(ENTITY).applyInPandas(
        lambda pdf: _forest_group(pdf, n_trees, contamination, seed), schema=FOREST_SCHEMA
    )
    return out.withColumn("z_score", F.lit(None).cast("double"))


def union_results(zscores: DataFrame, forest: DataFrame) -> DataFrame:
    """Both detectors stacked, every row kept, tagged with its detector."""
    a = zscores.withColumn("detector", F.lit("zscore"))
    b = forest.withColumn("detector", F.lit("isolation_forest"))
    return a.unionByName(b, allowMissingColumns=True).select("detector", *ANOMALY_COLUMNS)
