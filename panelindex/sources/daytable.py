"""A Parquet table partitioned by day, in which a write replaces whole days and leaves the others alone.

Spark's dynamic partition overwrite does the replacing: the new files are written beside the table, and only
when all tasks are done do they take the place of the old ones of the same days. A job that is run again
after a failure writes the same days again.

A day that is replaced by nothing has no partition in the new rows and would keep its old ones. So every
replaced day also gets a row that only marks it; readers don't see these rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelindex.sources.store import path_exists

_MARK = "_day_mark"


class DayTable:
    """The table at `path` with the given schema, whose column `day_col` is a date."""

    def __init__(self, spark: SparkSession, path: str, day_col: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.day_col = day_col
        self.schema = schema

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def replace(self, rows: DataFrame, days: Iterable | None = None) -> None:
        """Replace `days` (dates or their text; by default all that `rows` has) by the rows of these days.

        `rows` may come from this table. A day's rows go to one task, so it gets one file, unless
        adaptive execution splits a large day.
        """
        rows = rows.select(*self.schema.fieldNames())
        if days is None:
            marks = rows.select(self.day_col).distinct()
        else:
            marks = self.spark.createDataFrame([(str(d),) for d in days], "day string").select(F.to_date("day").alias(self.day_col))
            rows = rows.where(F.col(self.day_col).isin([F.to_date(F.lit(str(d))) for d in days]))
        marks = marks.withColumn(_MARK, F.lit(True))
        rows = rows.withColumn(_MARK, F.lit(None).cast("boolean")).unionByName(marks, allowMissingColumns=True)
        writer = rows.hint("rebalance", self.day_col).write.partitionBy(self.day_col)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _all(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).withColumn(_MARK, F.lit(None).cast("boolean"))
        return self.spark.read.schema(StructType([*self.schema.fields]).add(_MARK, "boolean")).parquet(self.path)

    def read(self, days: Iterable | None = None) -> DataFrame:
        """The rows of all days, or of the given ones."""
        rows = self._all().where(F.col(_MARK).isNull())
        if days is not None:
            rows = rows.where(F.col(self.day_col).isin([F.to_date(F.lit(str(d))) for d in days]))
        return rows.select(*self.schema.fieldNames())

    def days(self) -> DataFrame:
        """The days that have been written, also those without rows."""
        return self._all().where(F.col(_MARK)).select(self.day_col)
