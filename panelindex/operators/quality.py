"""Data-quality checks; each returns a DataFrame of findings instead of failing the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelindex.spec import DATE, ENTITY, KEY

MISSING_MEASURES = ("congestion_index", "avg_pm25", "temp_c", "cost_index", "crime_score")


def on_latest_date(df: DataFrame, dates: DataFrame | None = None, date_col: str = DATE) -> DataFrame:
    """Rows of `df` on the table-wide greatest date, taken from `dates` (default: `df` itself).

    `dates` can be a cheap frame with the same dates, such as the stored table `df` derives
    from, so `df` is evaluated once. The one-row maximum joins by broadcast.
    """
    source = df if dates is None else dates
    latest = source.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")


def check_missing(facts_named: DataFrame, measures=MISSING_MEASURES, dates: DataFrame | None = None) -> DataFrame:
    """On the latest fact day: per measure, rows, missing count and the affected place names."""
    day = on_latest_date(facts_named, dates)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).isNull().alias("_missing")) for m in measures])
    )
    rows = day.select(DATE, "name", stacked.alias("_c")).select(DATE, "name", "_c.column_name", "_c._missing")
    out = rows.groupBy("column_name").agg(
        F.max(DATE).alias("check_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_missing").alias("n_missing"),
        F.array_sort(F.collect_list(F.when(F.col("_missing"), F.col("name")))).alias("cities"),
    )
    return out.withColumn("passed", F.col("n_missing") == 0)


def check_duplicates(stored_facts: DataFrame) -> DataFrame:
    """Keys stored more than once, with their counts (the stored rows, repeats included)."""
    counts = stored_facts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def check_ranges(scores_named: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """On the latest score day: totals outside 0-100 and missing totals."""
    day = on_latest_date(scores_named, dates)
    x = F.col("total_stress_score")
    finding = F.when(x.isNull(), F.lit("null_score")).when((x < 0) | (x > 100), F.lit("out_of_range"))
    out = day.select(finding.alias("finding"), ENTITY, F.col("name").alias("city"), DATE, "total_stress_score")
    return out.where(F.col("finding").isNotNull())


def row_count(name: str, df: DataFrame, minimum: int | None = None) -> DataFrame:
    n = F.count(F.lit(1))
    passed = F.lit(True) if minimum is None else n >= F.lit(minimum)
    return df.agg(F.lit(name).alias("table_name"), n.alias("n_rows"), passed.alias("passed"))


def check_row_counts(places: DataFrame, calendar: DataFrame, facts: DataFrame, scores: DataFrame, features: DataFrame) -> DataFrame:
    """Counts of the core tables; too few places (under 5) or facts (under 100) fail."""
    parts = [
        row_count("places", places, 5),
        row_count("calendar", calendar),
        row_count("facts", facts, 100),
        row_count("scores", scores),
        row_count("features", features),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(places: DataFrame, facts: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Declared constraints: required columns, place references and coordinate ranges."""
    ids = places.select(ENTITY).where(F.col(ENTITY).isNotNull()).distinct()

    def finding(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("n_violations"))

    lat, lon = F.col("latitude"), F.col("longitude")
    name_counts = places.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    dup_names = places.join(name_counts.where(F.col("_n") > 1), "name", "left_semi")
    checks = [
        finding(
            "places_required",
            places.where(F.col("name").isNull() | F.col("country").isNull() | lat.isNull() | lon.isNull()),
        ),
        finding("places_coordinates", places.where((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))),
        finding("places_name_unique", dup_names),
        finding("facts_required", facts.where(F.col(ENTITY).isNull() | F.col(DATE).isNull())),
        finding("facts_place_ref", facts.where(F.col(ENTITY).isNotNull()).join(ids, ENTITY, "left_anti")),
        finding(
            "forecasts_required",
            forecasts.where(F.col(ENTITY).isNull() | F.col("forecast_date").isNull() | F.col("model").isNull()),
        ),
        finding("forecasts_place_ref", forecasts.where(F.col(ENTITY).isNotNull()).join(ids, ENTITY, "left_anti")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("n_violations") == 0)


def quality_report(missing: DataFrame, duplicates: DataFrame, ranges: DataFrame, row_counts: DataFrame) -> DataFrame:
    """One table of findings: (check, subject, count, passed) plus the number of failed kinds."""
    m = missing.select(
        F.lit("missing").alias("check"), F.col("column_name").alias("subject"), F.col("n_missing").alias("count"), "passed"
    )
    d = duplicates.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("duplicates").alias("check"), F.lit("facts").alias("subject"), "count", (F.col("count") == 0).alias("passed")
    )
    kinds = ranges.sparkSession.createDataFrame([("out_of_range",), ("null_score",)], "subject string")
    r_counts = ranges.groupBy(F.col("finding").alias("subject")).agg(F.count(F.lit(1)).alias("count"))
    r = kinds.join(r_counts, "subject", "left").select(
        F.lit("ranges").alias("check"), "subject", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    ).withColumn("passed", F.col("count") == 0)
    c = row_counts.select(
        F.lit("row_counts").alias("check"), F.col("table_name").alias("subject"), F.col("n_rows").alias("count"), "passed"
    )
    rows = m.unionByName(d).unionByName(r).unionByName(c)
    # The summary has one row per measure, check kind and counted table (a fixed handful), so a
    # window over all of it is cheap and keeps the checks from being evaluated twice.
    failed = F.when((F.col("check") != "row_counts") & ~F.col("passed"), F.lit(1)).otherwise(F.lit(0))
    issues = F.sum(failed).over(Window.partitionBy())
    return rows.withColumn("issue_total", F.coalesce(issues, F.lit(0)).cast("int"))
