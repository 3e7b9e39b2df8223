"""Landed records: typed scan, quarantine, merge rules, day folders and the place dimension.

Place names, bodies and file names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from panelindex.operators import merge
from panelindex.spec import FACT_MEASURES

T0 = dt.datetime(2026, 6, 2, 0, 0, 0)
T1 = dt.datetime(2026, 6, 3, 0, 0, 0)


def _landings(spark, rows):
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, rec_pos int, body string")


def _places(spark):
    return spark.createDataFrame(
        [(1, "Alda", "X", 1.0, 2.0), (2, "Bérn", "X", 3.0, 4.0)],
        "place_id bigint, name string, country string, latitude double, longitude double",
    )


TRAFFIC = "landing/c00/traffic/2026-06-01.json"
TRAFFIC_B = "landing/c01/traffic/2026-06-01.json"
WEATHER = "landing/c00/weather/2026-06-01.json"


def _facts(spark, rows):
    schema = "place_id bigint, obs_date date, " + ", ".join(f"{c} double" for c in FACT_MEASURES)
    return spark.createDataFrame([(p, d, *[v.get(c) for c in FACT_MEASURES]) for p, d, v in rows], schema)


def test_backfill_profile_and_static(spark):
    places = _places(spark)
    profiles = spark.createDataFrame(
        [("Alda", 60.0, None, 80.0, 10.0, 5.0, 30.0)],
        "name string, traffic_base double, weekend_drop double, cost_index double, rent_index double, crime_score double, crime_fallback double",
    )
    sat = dt.date(2024, 1, 6)
    facts = _facts(spark, [(1, sat, {"congestion_index": 33.0, "crime_score": 99.0}), (2, sat, {"cost_index": 1.0, "crime_score": 7.0})])
    prof = {(r["place_id"], r["obs_date"]): (r["congestion_index"], r["filled"]) for r in merge.backfill_profile(facts, places, profiles, "2024-01-05", "2024-01-06").collect()}
    assert prof == {(1, dt.date(2024, 1, 5)): (60.0, True), (1, sat): (33.0, False), (2, dt.date(2024, 1, 5)): (50.0, True), (2, sat): (35.0, True)}
    static = {(r["place_id"], r["obs_date"]): r for r in merge.backfill_static(facts, places, profiles, "2024-01-05", "2024-01-06").collect()}
    assert len(static) == 4
    assert static[(1, sat)]["crime_score"] == 5.0 and static[(1, sat)]["cost_index"] == 80.0
    assert static[(2, sat)]["crime_score"] == 7.0 and static[(2, sat)]["cost_index"] == 1.0
    assert static[(2, dt.date(2024, 1, 5))]["cost_index"] is None
