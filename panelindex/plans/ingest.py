"""Jobs that read landed files and provider payloads and load them into the fact panel."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.functions import aqi_band
from panelindex.operators import merge
from panelindex.operators import payloads as pay
from panelindex.sources import landings as land
from panelindex.sources.daytable import DayTable
from panelindex.sources.dimensions import calendar_dimension, calendar_of_span, entity_dimension, resolve_entities, suggest_place_names
from panelindex.sources.store import TableStore, new_run_dir
from panelindex.spec import DATE, ENTITY, FACT_MEASURES, KEY
from panelindex.streaming.ingest import FACTS_SCHEMA
from panelindex.tables import distinct_facts, read_facts, read_table

HISTORY_START = "2024-01-01"
HISTORY_END = "2026-08-31"
WEATHER_COLUMNS = ("temp_c", "feels_like_c", "humidity_pct", "wind_speed_mps", "rain_1h_mm", "weather_stress")
AIR_COLUMNS = ("avg_pm25", "avg_no2", "aqi_estimate")


def _tables(spark: SparkSession, base_dir: str, *names: str):
    return [read_table(spark, base_dir, n) for n in names]


# ---------------------------------------------------------------- landed files


def scan_daily_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return land.scan_daily_json(read_table(spark, base_dir, "landings"))


def quarantine_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records of the latest copies, written to a quarantine table and read back."""
    landings, places = _tables(spark, base_dir, "landings", "places")
    store = TableStore(spark, new_run_dir(spark, "quarantine"))
    return store.replace("quarantine", land.quarantine_landings(landings, places))


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """What landed on each day of each feed, when it was complete, and what is missing."""
    return land.feed_health(*_tables(spark, base_dir, "landings", "places"))


def write_daily_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the scanned records as JSON day folders and read them back with the declared schema."""
    path = f"{new_run_dir(spark, 'landing')}/records"
    land.write_daily_json(scan_daily_json(spark, base_dir), path)
    return land.read_daily_json(spark, path)


def resolve_entities_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_entities(scan_daily_json(spark, base_dir), read_table(spark, base_dir, "places"))


def suggest_place_names_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposals for landed place names that match no known place."""
    return suggest_place_names(resolve_entities_query(spark, base_dir), read_table(spark, base_dir, "places"))


def entity_dimension_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place dimension with configured names added; written as a new table version."""
    places, profiles = _tables(spark, base_dir, "places", "place_profiles")
    store = TableStore(spark, new_run_dir(spark, "places"))
    return store.replace("places", entity_dimension(places, profiles))


def merged_facts(spark: SparkSession, base_dir: str, landings: DataFrame | None = None) -> DataFrame:
    """Facts with the latest copies of the given landings (all of them by default) merged in."""
    places = read_table(spark, base_dir, "places")
    landings = read_table(spark, base_dir, "landings") if landings is None else landings
    return merge.merge_source_columns(read_facts(spark, base_dir), land.scan_daily_json(landings), places)


def merge_source_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every landed file into the facts; the result is published as a new fact table version."""
    store = TableStore(spark, new_run_dir(spark, "facts"))
    return store.replace("facts", merged_facts(spark, base_dir))


def reload_day(spark: SparkSession, base_dir: str, day: str = "2026-07-15") -> DataFrame:
    """Restate one file date: re-merge the latest copies of that day's files; other days unchanged."""
    when = F.to_date(F.lit(day))
    landings = read_table(spark, base_dir, "landings").where(land.file_date_of(F.col("file_name")) == when)
    base = distinct_facts(read_table(spark, base_dir, "place_metrics").where(F.col(DATE) == when))
    merged = merge.merge_source_columns(base, land.scan_daily_json(landings), read_table(spark, base_dir, "places"))
    facts = DayTable(spark, f"{new_run_dir(spark, 'facts')}/facts", DATE, FACTS_SCHEMA)
    facts.replace(merged, [day])
    return facts.read([day])


# ---------------------------------------------------------------- backfills


def backfill_static(spark: SparkSession, base_dir: str) -> DataFrame:
    places, profiles = _tables(spark, base_dir, "places", "place_profiles")
    return merge.backfill_static(read_facts(spark, base_dir), places, profiles, HISTORY_START, HISTORY_END)


def backfill_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    places, profiles = _tables(spark, base_dir, "places", "place_profiles")
    facts = read_facts(spark, base_dir, columns=("congestion_index",))
    return merge.backfill_profile(facts, places, profiles, HISTORY_START, HISTORY_END)


def latest_payload_rows(rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per (city, day), the row of the payload with the latest fetched_at, then the larger id."""
    meta = payloads.select("payload_id", "fetched_at")
    rows = rows.join(meta, "payload_id")
    return pay.latest_per(rows, ("city", DATE))


def calendar_dimension_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar dimension over every day from the first to the last fact date."""
    return calendar_of_span(read_table(spark, base_dir, "place_metrics").select(DATE))


def backfill_history(spark: SparkSession, base_dir: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """Fact history from archive weather, hourly air, static profiles and the traffic profile.

    Dimensions are built first; the fact table is written once, at the end, as a new version.
    """
    places, profiles, payloads = _tables(spark, base_dir, "places", "place_profiles", "payloads")
    store = TableStore(spark, new_run_dir(spark, "backfill"))
    store.replace("places", entity_dimension(places, profiles))
    store.replace("calendar", calendar_dimension(spark, start, end))
    names = places.select(F.col("name").alias("city"), ENTITY)
    in_range = F.col(DATE).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))

    weather = latest_payload_rows(pay.unnest_daily_arrays(payloads), payloads).where(in_range)
    weather = weather.join(names, "city", "inner").select(*KEY, *WEATHER_COLUMNS)
    air = latest_payload_rows(pay.hourly_to_daily(payloads), payloads).where(in_range)
    air = air.join(names, "city", "inner").select(*KEY, *AIR_COLUMNS)

    facts = read_facts(spark, base_dir)
    facts = merge.overwrite_columns(facts, weather, WEATHER_COLUMNS)
    facts = merge.overwrite_columns(facts, air, AIR_COLUMNS)
    facts = merge.backfill_static(facts, places, profiles, start, end)
    traffic = merge.backfill_profile(facts, places, profiles, start, end).where(F.col("filled"))
    facts = merge.overwrite_columns(facts, traffic.select(*KEY, "congestion_index"), ("congestion_index",))
    return store.replace("facts", facts.select(*KEY, *FACT_MEASURES))


# ---------------------------------------------------------------- payload shaping


def incident_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.incident_index(read_table(spark, base_dir, "payloads"))


def crime_index(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads, profiles = _tables(spark, base_dir, "payloads", "place_profiles")
    return pay.crime_index(payloads, profiles)


def flatten_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.flatten_weather(read_table(spark, base_dir, "payloads"))


def weather_penalty(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = pay.with_weather_penalty(pay.flatten_weather(read_table(spark, base_dir, "payloads")))
    return flat.select("payload_id", "city", "fetched_at", "weather_stress_score")


def unnest_daily_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.unnest_daily_arrays(read_table(spark, base_dir, "payloads"))


def hourly_to_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.hourly_to_daily(read_table(spark, base_dir, "payloads"))


def aqi_band_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """AQI band recomputed from PM2.5 for every fact row, against the stored estimate."""
    facts = read_facts(spark, base_dir, columns=("avg_pm25", "aqi_estimate"))
    band = aqi_band("avg_pm25")
    stored = F.col("aqi_estimate")
    agrees = F.when(band.isNotNull() & stored.isNotNull(), band == stored)
    return facts.select(ENTITY, DATE, "avg_pm25", band.alias("aqi_band"), stored.alias("stored_aqi"), agrees.alias("agrees"))


def active_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    out = pay.active_stations(read_table(spark, base_dir, "payloads"))
    return out.select("payload_id", "city", "position", "active_rank", "station_id", "last_seen")


def sensor_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.sensor_means(read_table(spark, base_dir, "payloads"))


def fallback_with_source(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads, profiles = _tables(spark, base_dir, "payloads", "place_profiles")
    air = pay.air_fallback(pay.sensor_means(payloads), profiles)
    return air.unionByName(pay.cost_fallback(payloads, profiles))


def html_table_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.html_table_metrics(read_table(spark, base_dir, "payloads"))


def collect_live_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape each day's live payloads into feed records and land them as one JSON file per feed and day.

    Each feed is written on its own, so a failing feed leaves the others landed; a rerun replaces
    only the (feed, day) folders it writes. A status row per feed is written beside the records, and a
    warning names the feeds that the result lacks.
    """
    payloads, profiles = _tables(spark, base_dir, "payloads", "place_profiles")
    run = new_run_dir(spark, "live")
    path, status = f"{run}/records", []
    for feed, records in pay.live_records_by_feed(payloads, profiles).items():
        try:
            writer = records.repartition("feed", DATE).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy("feed", DATE).json(path)
            status.append((feed, "ok", None))
        except Exception as err:  # a failed feed must not stop the other feeds
            status.append((feed, "failed", str(err)))
    spark.createDataFrame(status, "feed string, state string, message string").write.parquet(f"{run}/status")
    failures = [(feed, message) for feed, state, message in status if state == "failed"]
    if len(failures) == len(pay.LIVE_FEEDS):
        raise RuntimeError(f"every feed failed: {failures}")
    if failures:
        warnings.warn(f"the result lacks feeds that failed: {failures}", stacklevel=2)
    back = spark.read.schema(pay.LIVE_RECORD_SCHEMA).json(path)
    return back.select(*pay.LIVE_RECORD_COLUMNS)
