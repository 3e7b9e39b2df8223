"""Health of feeds, proposals for misspelt names, own indices and published findings.

Place names, bodies and file names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelindex.plans import reports, scoring

PLACES = "place_id long, name string"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 6, 2, hour)


def test_own_index_weighs_raw_measures(spark, odd_dir):
    rows = scoring.custom_index(spark, odd_dir).cache()
    weights = {"traffic": 20, "air_quality": 40, "weather": 20, "safety": 10, "cost": 10}
    assert scoring.custom_index(spark, odd_dir, weights).exceptAll(rows).count() == 0
    ranks = scoring.daily_rank(spark, odd_dir).select("place_id", "obs_date", "rank")
    assert rows.select("place_id", "obs_date", "standard_rank").exceptAll(ranks).count() == 0 and rows.count() == ranks.count()
    parts = {"traffic": 2, "air_quality": 4, "weather": 2, "safety": 1, "cost": 1}
    by_day = {}
    for r in rows.collect():
        present = [(r[f"{c}_score"], w) for c, w in parts.items() if r[f"{c}_score"] is not None]
        assert (r["total_score"] is None) == (not present) == (r["own_rank"] is None)
        if present:
            assert abs(r["total_score"] - sum(x * w for x, w in present) / sum(w for _, w in present)) < 0.0051
            by_day.setdefault(r["obs_date"], set()).add((r["own_rank"], -r["total_score"]))
    for levels in by_day.values():
        assert sorted(levels) == list(zip(range(1, len(levels) + 1), sorted(x for _, x in levels), strict=True))


def test_findings_are_published(spark, odd_dir):
    report = reports.quality_report(spark, odd_dir)
    assert "quality_findings" in report.inputFiles()[0]
    rows = {(r["check"], r["subject"]): r for r in report.collect()}
    assert rows["duplicates", "facts"]["count"] == reports.check_duplicates(spark, odd_dir).count() > 0
    failed = sum(not r["passed"] for (check, _), r in rows.items() if check != "row_counts")
    assert {r["issue_total"] for r in rows.values()} == {failed}


def test_flagged_findings_add_up(spark, odd_dir):
    counts = {r["metric"]: r for r in reports.anomaly_counts(spark, odd_dir).collect()}
    every = counts.pop("all")
    assert every["n_flagged"] == sum(r["n_flagged"] for r in counts.values()) > 0
    z = reports.zscore_anomalies(spark, odd_dir).where("is_anomaly = 1").groupBy("metric").agg(F.count("*").alias("n")).collect()
    assert {r["metric"]: r["n"] for r in z} == {m: r["n_spikes"] + r["n_drops"] for m, r in counts.items() if m != "multi_metric"}
