"""Merging feeds into the fact panel and backfilling it.

A feed's record overwrites exactly that feed's columns of one (place, day) row, NULLs included,
and creates the row when it is absent. Within one (place, day, feed) the last record wins, so the
winners are picked by a map-side combined aggregation before anything is joined: a place with a
very large number of records per day collapses to one row per feed before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelindex.spec import DATE, ENTITY, FACT_MEASURES, FEED_COLUMNS, KEY

FACT_COLUMNS = KEY + FACT_MEASURES


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def feed_winners(records: DataFrame, places: DataFrame) -> DataFrame:
    """One row per (place_id, obs_date, feed): the record with the greatest (landed_at, file_name, rec_pos).

    Records whose city equals no place name exactly are skipped.
    """
    fields = sorted({src for cols in FEED_COLUMNS.values() for _, src in cols})
    order = F.struct("landed_at", "file_name", "rec_pos")
    usable = records.where(F.col("file_date").isNotNull() & F.col("feed").isin(*FEED_COLUMNS))
    best = usable.groupBy("city", "file_date", "feed").agg(
        F.max_by(F.struct(*fields), order).alias("_rec")
    )
    names = places.select(F.col("name").alias("city"), ENTITY).where(F.col("city").isNotNull())
    return best.join(names, "city", "inner").select(
        ENTITY, F.col("file_date").alias(DATE), "feed", "_rec"
    )


def updates_by_key(winners: DataFrame) -> DataFrame:
    """Pivot feed winners to one row per key: each feed's new columns and a presence flag."""
    aggs = []
    for feed, cols in FEED_COLUMNS.items():
        hit = F.col("feed") == F.lit(feed)
        aggs.append(F.max(hit).alias(f"_has_{feed}"))
        for target, src in cols:
            aggs.append(F.max(F.when(hit, F.col(f"_rec.{src}"))).alias(f"_new_{target}"))
    return winners.groupBy(ENTITY, DATE).agg(*aggs)


def apply_updates(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Full outer merge: a present feed overwrites its columns, even with NULL; others keep theirs."""
    merged = facts.select(*FACT_COLUMNS).join(updates, list(KEY), "full_outer")
    cols = [F.col(ENTITY), F.col(DATE)]
    owner = {target: feed for feed, fc in FEED_COLUMNS.items() for target, _ in fc}
    for c in FACT_MEASURES:
        feed = owner.get(c)
        if feed is None:
            cols.append(F.col(c))
        else:
            cols.append(F.when(F.coalesce(F.col(f"_has_{feed}"), F.lit(False)), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
    return merged.select(*cols)


def merge_source_columns(facts: DataFrame, records: DataFrame, places: DataFrame) -> DataFrame:
    """Upsert typed landing records into the fact panel (one row per key, facts already distinct)."""
    return apply_updates(facts, updates_by_key(feed_winners(records, places)))


def overwrite_columns(facts: DataFrame, rows: DataFrame, columns) -> DataFrame:
    """Overwrite `columns` of the keyed rows with `rows` (one row per key), creating absent rows."""
    new = rows.select(*KEY, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    merged = facts.select(*FACT_COLUMNS).join(new, list(KEY), "full_outer")
    out = []
    for c in FACT_COLUMNS:
        if c in columns:
            out.append(F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def place_days(places: DataFrame, start, end) -> DataFrame:
    """Every place and every day of the range; each place row expands to its own days, no cross join."""
    return places.select(ENTITY, F.explode(F.sequence(_date(start), _date(end), F.expr("INTERVAL 1 DAY"))).alias(DATE))


def profiles_by_place(places: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile values keyed by place id; places join profiles on the exact name."""
    return places.select(ENTITY, "name").join(profiles, "name", "inner").drop("name")


def backfill_static(facts: DataFrame, places: DataFrame, profiles: DataFrame, start, end) -> DataFrame:
    """Create every place-day row of the range, then write static cost, rent and crime where cost is NULL.

    Only `cost_index` guards the fill, so an existing crime or rent value may be replaced.
    """
    spine = place_days(places, start, end)
    missing = spine.join(facts.select(*KEY), list(KEY), "left_anti")
    blank = missing.select(*KEY, *[F.lit(None).cast("double").alias(c) for c in FACT_MEASURES])
    full = facts.select(*FACT_COLUMNS).unionByName(blank)
    static = profiles_by_place(places, profiles).select(
        ENTITY,
        F.col("cost_index").alias("_p_cost"),
        F.col("rent_index").alias("_p_rent"),
        F.col("crime_score").alias("_p_crime"),
    )
    full = full.join(static, ENTITY, "left")
    guard = F.col("cost_index").isNull()
    fills = {"cost_index": "_p_cost", "rent_index": "_p_rent", "crime_score": "_p_crime"}
    return full.select(
        *[F.when(guard, F.col(fills[c])).otherwise(F.col(c)).alias(c) if c in fills else F.col(c) for c in FACT_COLUMNS]
    )


def backfill_profile(facts: DataFrame, places: DataFrame, profiles: DataFrame, start, end,
                     base: float = 50.0, drop: float = 15.0) -> DataFrame:
    """Congestion per place and day of the range: observed, else the profile level minus a weekend drop."""
    spine = place_days(places, start, end)
    observed = facts.select(*KEY, "congestion_index").where(F.col("congestion_index").isNotNull())
    prof = profiles_by_place(places, profiles).select(ENTITY, "traffic_base", "weekend_drop")
    rows = spine.join(observed, list(KEY), "left").join(prof, ENTITY, "left")
    weekend = F.dayofweek(DATE).isin(1, 7)
    level = F.coalesce(F.col("traffic_base"), F.lit(base)) - F.when(
        weekend, F.coalesce(F.col("weekend_drop"), F.lit(drop))
    ).otherwise(F.lit(0.0))
    filled = F.least(F.greatest(level, F.lit(0.0)), F.lit(100.0))
    return rows.select(
        ENTITY,
        DATE,
        F.coalesce(F.col("congestion_index"), filled).alias("congestion_index"),
        F.col("congestion_index").isNull().alias("filled"),
    )
