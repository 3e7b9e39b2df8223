"""Global positions (1, 2, 3, ...) over a total order, without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single task. Instead the rows
are range-partitioned by a distributed sort; each row's index inside its sorted partition comes
from `monotonically_increasing_id` (the partition number sits in the high bits), and each
partition's offset is the row count of the partitions before it. That count table has one row
per partition, so joining it back is a bounded broadcast.

The sorted rows are written once and both the rows and the counts are read from that table. A
second run of the sort could cut the partitions elsewhere, and rows would be lost in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelindex.sources.store import new_run_dir

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add `name`: the 1-based row number of each row in `order`, which must be a total order."""
    ranged = (
        df.orderBy(*order)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_in_part", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    path = new_run_dir(df.sparkSession, "sorted")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    sizes = ranged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = sizes.select(
        "_pos_part",
        F.coalesce(
            F.sum("_pos_n").over(Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_pos_offset"),
    )
    out = ranged.join(F.broadcast(offsets), "_pos_part")
    out = out.withColumn(name, (F.col("_pos_offset") + F.col("_pos_in_part") + F.lit(1)).cast("int"))
    return out.drop("_pos_part", "_pos_in_part", "_pos_offset")
