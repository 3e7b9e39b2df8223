"""Reading the warehouse tables and shaping the fact panel.

Every job reads its inputs through these helpers, so column pruning and filters reach the
Parquet scan and the fact panel is deduplicated the same way everywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.operators.partitioning import spread_by
from panelindex.spec import ENTITY, FACT_MEASURES, KEY

TABLES = ("places", "place_profiles", "place_metrics", "landings", "payloads", "forecasts")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One warehouse table as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def distinct_facts(facts: DataFrame, columns=None) -> DataFrame:
    """Collapse repeated fact rows: rows equal on (place_id, obs_date) are copies of one load.

    The dedup runs first, with a map-side partial aggregation, so repeated copies collapse before
    any shuffle and a place with very many copies never lands whole in one task; its exchange is
    on the full key. The distinct rows are then hash-partitioned by place once, with a fixed
    partition count (see `spread_by`); every later per-place window and the per-place models reuse
    that partitioning. Only key and requested columns are kept, which prunes the scan.
    """
    cols = list(KEY) + [c for c in (columns if columns is not None else FACT_MEASURES) if c not in KEY]
    return spread_by(facts.select(*cols).dropDuplicates(list(KEY)), ENTITY)


def read_facts(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """The fact panel, one row per (place_id, obs_date)."""
    return distinct_facts(read_table(spark, base_dir, "place_metrics"), columns)


def read_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places")


def place_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """(place_id, name) of the place dimension; small relative to facts, sized by Spark."""
    return read_places(spark, base_dir).select(ENTITY, "name")


def latest_date(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """A one-row DataFrame holding the table-wide greatest date, for a broadcast semi join."""
    return df.agg(F.max(date_col).alias("_latest"))
