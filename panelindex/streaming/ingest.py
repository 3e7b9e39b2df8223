"""Incremental ingest of landed files as a Structured Streaming job.

Landing records (file_name, landed_at, rec_pos, body) arrive as Parquet batches in a folder. The
stream reads them with a declared schema and, per micro-batch:

1. keeps, per touched file date, the latest landed copy of every file (table `landed`);
2. restates the facts of exactly those dates: the base facts of the day merged with the winning
   records of the day's current file copies (table `facts`);
3. sets aside the day's records that cannot be loaded, with the reason (table `quarantine`).

Each write replaces whole days, so a batch replayed after a failure writes the same rows again, a copy
landed again unchanged leaves the facts as they were, and a day restated to no rows has none. The checkpoint keeps the
source offsets, so a restarted stream resumes after the last committed batch. The result after
all batches equals one merge of every landed file over the base facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelindex.operators.merge import FACT_COLUMNS, merge_source_columns
from panelindex.sources.daytable import DayTable
from panelindex.sources.landings import LANDING_SCHEMA, file_date_of, latest_copies, parse_records, quarantine_landings
from panelindex.spec import DATE

LANDED_SCHEMA = T.StructType(list(LANDING_SCHEMA.fields) + [T.StructField("file_date", T.DateType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("rec_pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("file_date", T.DateType()),
    ]
)
FACTS_SCHEMA = T.StructType(
    [T.StructField("place_id", T.LongType()), T.StructField(DATE, T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in FACT_COLUMNS[2:]]
)


class IncrementalIngest:
    """State and batch logic of the ingest stream over a warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str, base_facts: DataFrame, places: DataFrame):
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")
        self.base_facts = base_facts
        self.places = places
        self.landed = DayTable(spark, f"{self.warehouse}/landed", "file_date", LANDED_SCHEMA)
        self.facts = DayTable(spark, f"{self.warehouse}/facts", DATE, FACTS_SCHEMA)
        self.quarantine = DayTable(spark, f"{self.warehouse}/quarantine", "file_date", QUARANTINE_SCHEMA)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of landing records into the landed copies and the facts."""
        rows = batch.select(*[f.name for f in LANDING_SCHEMA.fields]).withColumn(
            "file_date", file_date_of(F.col("file_name"))
        )
        rows = rows.where(F.col("file_date").isNotNull())
        days = sorted(r[0] for r in rows.select("file_date").distinct().collect())
        if not days:
            return
        self.landed.replace(latest_copies(self.landed.read(days).unionByName(rows)), days)
        copies = self.landed.read(days).drop("file_date")
        base = self.base_facts.where(F.col(DATE).isin(days))
        self.facts.replace(merge_source_columns(base, parse_records(copies), self.places), days)
        rejected = quarantine_landings(copies, self.places)
        self.quarantine.replace(rejected.withColumn("file_date", file_date_of(F.col("file_name"))), days)

    def start(self, source_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
              available_now: bool = True):
        """Start the stream over Parquet landing batches in `source_dir`."""
        reader = self.spark.readStream.schema(LANDING_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_dir)
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        """Base facts with every restated day replaced by its current restated rows."""
        kept = self.base_facts.join(self.facts.days(), DATE, "left_anti")
        return kept.select(*FACTS_SCHEMA.fieldNames()).unionByName(self.facts.read())


def run_incremental_ingest(spark: SparkSession, source_dir: str, warehouse: str, base_facts: DataFrame,
                           places: DataFrame, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process every landing batch available in `source_dir` and return the resulting facts."""
    job = IncrementalIngest(spark, warehouse, base_facts, places)
    query = job.start(source_dir, f"{warehouse.rstrip('/')}/_checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return job.result()
