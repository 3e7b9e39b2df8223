"""Partitioning for per-group Python models.

Adaptive execution merges small shuffle partitions, which suits cheap operators but leaves a
compute-heavy grouped pandas function (a forest or a forecaster per place) running in one task
when its input is small. A hash repartition with an explicit count is exempt from that merging,
so every core gets groups. Grouping and windows on the same key reuse this partitioning and add
no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition `df` by `cols` into the session's shuffle partition count (at least one per core)."""
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *cols)
