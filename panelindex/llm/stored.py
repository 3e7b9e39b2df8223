"""Tables of one run in the shared folder: they cut lineage and survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelindex.sources.store import new_run_dir
from panelindex.tables import read_table

__all__ = ["read_table", "stored"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under `spark.checkpoint.dir` and read it back."""
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
