"""Trends on small worked examples, and against the jobs they build on."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from panelindex.operators import trends
from panelindex.plans import scoring
from panelindex.plans import trends as jobs


def day(n: int) -> dt.date:
    return dt.date(2026, 1, 5) + dt.timedelta(days=n)  # a Monday


def scores(spark, rows):
    return spark.createDataFrame([(p, day(n), score, label) for p, n, score, label in rows], "place_id long, obs_date date, total_stress_score double, stress_label string")


def test_episodes_end_at_gaps_and_other_labels(spark):
    rows = [(1, 0, 60.0, "High"), (1, 1, 80.0, "Critical"), (1, 2, 80.0, "Critical"), (1, 4, 55.0, "High"), (1, 5, 20.0, "Low"), (1, 6, 51.0, "High"), (2, 5, None, "Unknown")]
    got = sorted(tuple(r) for r in trends.stress_episodes(scores(spark, rows)).collect())
    assert got == [(1, day(0), day(2), 3, 80.0, day(1), 220 / 3, False), (1, day(4), day(4), 1, 55.0, day(4), 55.0, False), (1, day(6), day(6), 1, 51.0, day(6), 51.0, True)]


def test_weeks_are_compared_with_the_calendar_week_before(spark):
    rows = [(0, 10.0, 5.0, 5.0), (6, 30.0, 5.0, None), (7, 30.0, 8.0, 2.0), (21, 60.0, 9.0, 9.0), (28, None, 9.0, 9.0)]
    own = [(1, day(n), total, a, b, None, None, None) for n, total, a, b in rows]
    names = ", ".join(f"{c}_contribution double" for c in ("traffic", "air_quality", "weather", "safety", "cost"))
    got = trends.weekly_movers(spark.createDataFrame(own, f"place_id long, obs_date date, total_stress_score double, {names}")).orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in got] == [
        (day(0), 2, 20.0, None, None),
        (day(7), 1, 30.0, 50.0, "Traffic"),
        (day(21), 1, 60.0, None, None),
        (day(28), 1, None, None, None),
    ]


def test_forecasts_are_judged_on_unseen_days(spark):
    rows = [(p, n, 50 + 20 * math.sin(n * math.tau / 7), "High") for p in (1, 2) for n in range(150 if p == 1 else 80)]
    frame = scores(spark, rows)
    got = {r["model"]: r for r in trends.forecast_backtest(frame).collect()}
    assert {(r["place_id"], r["n_train"], r["n_test"]) for r in got.values()} == {(1, 120, 30)}
    assert got["trend_seasonal"]["mae"] < 3 < got["trend_seasonal"]["naive_mae"]
    assert sum(r["is_best"] for r in got.values()) == 1
    changed = frame.withColumn("total_stress_score", F.when(F.col("obs_date") > day(119), 0.0).otherwise(F.col("total_stress_score")))
    # the predictions don't change with the test days: all errors now measure the predictions themselves
    again = {r["model"]: r["mae"] for r in trends.forecast_backtest(changed).collect()}
    assert all(abs(again[m] - 50) < 10 for m in again)


def test_second_run_restates_old_scores(spark, odd_dir):
    rows = jobs.score_revisions(spark, odd_dir, "2026-08-01")
    status = {(r["status"], r["late"]) for r in rows.select("status", (F.col("obs_date") >= "2026-08-01").alias("late")).distinct().collect()}
    assert ("new", True) in status and ("restated", False) in status and not {("new", False), ("unchanged", True), ("restated", True)} & status
    now = scoring.scores_of(spark, odd_dir).select("place_id", "obs_date", "total_stress_score", "stress_label")
    assert rows.select("place_id", "obs_date", "new_score", "stress_label").exceptAll(now).count() == 0 and rows.count() == now.count()


def test_one_place_is_explained_as_among_all(spark, odd_dir):
    every = scoring.explain_all(spark, odd_dir).where("name = 'Oravik'")
    last = every.agg(F.max("obs_date")).first()[0]
    one = jobs.explain_place_day(spark, odd_dir, "Oravik", str(last))
    assert [tuple(r) for r in one.select(*every.columns).collect()] == [tuple(r) for r in every.where(F.col("obs_date") == last).collect()]
    assert jobs.explain_place_day(spark, odd_dir, "Nowhere").count() == 0


def test_tiers_are_listed_from_the_lowest(spark, odd_dir):
    rows = sorted(jobs.tier_listing(spark, odd_dir).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (r["cluster_label"], -r["avg_stress_score"] if r["avg_stress_score"] is not None else 1, r["place_id"]))
