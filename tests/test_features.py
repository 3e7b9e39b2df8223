"""Per-place features, headline scores and ranks on small hand-built panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelindex.operators import features as feat
from panelindex.operators import ranking, scoring
from panelindex.operators.anomalies import zscore_anomalies
from panelindex.spec import FACT_MEASURES


def _panel(spark, rows):
    """rows: (place_id, day number, {column: value}); every other measure is NULL."""
    out = []
    for pid, day, vals in rows:
        out.append((pid, dt.date(2024, 1, 1) + dt.timedelta(days=day), *[vals.get(c) for c in FACT_MEASURES]))
    schema = "place_id bigint, obs_date date, " + ", ".join(f"{c} double" for c in FACT_MEASURES)
    return spark.createDataFrame(out, schema)


def _by_date(df, col):
    return [r[col] for r in df.orderBy("place_id", "obs_date").collect()]


def test_median_fill_and_minmax(spark):
    df = _panel(spark, [(1, i, {"congestion_index": v}) for i, v in enumerate([10.0, None, 20.0, 50.0])])
    filled = feat.impute_by_entity(df)
    assert _by_date(filled, "traffic_filled") == [10.0, 20.0, 20.0, 50.0]
    assert _by_date(filled, "weather_filled") == [0.0, 0.0, 0.0, 0.0]
    normed = feat.minmax_by_entity(filled)
    assert _by_date(normed, "traffic_norm") == [0.0, 25.0, 25.0, 100.0]
    assert _by_date(normed, "weather_norm") == [50.0] * 4
    assert _by_date(normed, "cost_norm") == [None] * 4


def test_constant_series_scores_fifty(spark):
    df = _panel(spark, [(2, 0, {"congestion_index": 7.0}), (2, 1, {"congestion_index": 7.0})])
    assert _by_date(feat.minmax_by_entity(feat.impute_by_entity(df)), "traffic_norm") == [50.0, 50.0]


def test_rolling_mean_and_volatility(spark):
    df = _panel(spark, [(1, 0, {"congestion_index": 0.0}), (1, 1, {"congestion_index": 100.0})])
    normed = feat.minmax_by_entity(feat.impute_by_entity(df))
    assert _by_date(feat.rolling_mean(normed), "traffic_7d_avg") == [0.0, 50.0]
    assert _by_date(feat.rolling_volatility(normed), "traffic_volatility") == [None, 70.71]


def _trend_of(spark, values):
    # A second place pins the scale: its own values do not affect place 1.
    rows = [(1, i, {"congestion_index": v}) for i, v in enumerate(values)]
    normed = feat.minmax_by_entity(feat.impute_by_entity(_panel(spark, rows)))
    # Scale norms back to the raw values so the thresholds apply to the example directly.
    normed = normed.withColumn("traffic_norm", F.col("congestion_index"))
    return _by_date(feat.trend_flag(normed), "traffic_trend")


def test_trend_flag_examples(spark):
    assert _trend_of(spark, [10.0] * 7 + [13.0] * 7) == [0] * 13 + [1]
    assert _trend_of(spark, [10.0] * 7 + [12.0] * 7) == [0] * 14
    assert _trend_of(spark, [13.0] * 7 + [10.0] * 7) == [0] * 13 + [-1]


def test_reweighted_total_and_contributions(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 80.0, 40.0, None, None, None)],
        "place_id bigint, obs_date date, traffic_score double, air_quality_score double, weather_score double, "
        "cost_score double, safety_score double",
    )
    row = scoring.contributions(scoring.composite_reweighted(df)).first()
    assert row["total_stress_score"] == 63.33
    assert row["n_components"] == 2
    assert (row["traffic_contribution"], row["air_quality_contribution"], row["cost_contribution"]) == (28.0, 10.0, None)


def test_dense_rank_and_rank_change(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [(p, d0, s) for p, s in ((1, 90.0), (2, 90.0), (3, 70.0), (4, None))]
    rows += [(p, d0 + dt.timedelta(days=k), 50.0 + p) for p in (1, 2, 3) for k in range(1, 8)]
    df = spark.createDataFrame(rows, "place_id bigint, obs_date date, total_stress_score double")
    ranked = ranking.rank_change(ranking.daily_rank(df))
    first = {r["place_id"]: r["rank"] for r in ranked.where(F.col("obs_date") == d0).collect()}
    assert first == {1: 1, 2: 1, 3: 2, 4: None}
    later = {r["place_id"]: r["rank_change"] for r in ranked.where(F.col("obs_date") == d0 + dt.timedelta(days=7)).collect()}
    # Day 0 ranks 1, 1, 2; day 7 ranks 3, 2, 1 (higher score is rank 1).
    assert later == {1: -2, 2: -1, 3: 1}
    assert ranked.where(F.col("place_id") == 4).first()["rank_change"] == 0


def test_zscore_spike_and_minimum_count(spark):
    rows = [(1, i, {"congestion_index": 0.0}) for i in range(29)] + [(1, 29, {"congestion_index": 100.0})]
    panel = _panel(spark, rows).withColumn("total_stress_score", F.lit(None).cast("double"))
    found = zscore_anomalies(panel).where(F.col("metric") == "congestion_index")
    spike = found.where(F.col("is_anomaly") == 1).collect()
    assert len(spike) == 1 and spike[0]["z_score"] == 5.295 and spike[0]["anomaly_type"] == "spike"
    short = _panel(spark, rows[1:]).withColumn("total_stress_score", F.lit(None).cast("double"))
    assert zscore_anomalies(short).count() == 0


def test_features_share_one_exchange(spark):
    rows = [(p, i, {"congestion_index": float(i + p)}) for p in range(3) for i in range(20)]
    from panelindex.tables import distinct_facts

    panel = distinct_facts(_panel(spark, rows))
    base = panel._jdf.queryExecution().executedPlan().toString()
    plan = scoring.with_scores(panel)._jdf.queryExecution().executedPlan().toString()
    # The panel itself has two: the dedup on the full key, then the partitioning by place.
    assert base.count("Exchange") == 2
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_hot_place_copies_collapse_to_one_row_per_day(spark):
    # Place 7 holds most rows: every one of its days is loaded 40 times, some with NULL measures.
    rows = [(7, d, {"congestion_index": float(d), "crime_score": None}) for d in range(30) for _ in range(40)]
    rows += [(p, d, {"congestion_index": float(p * d)}) for p in (1, 2) for d in range(5)]
    rows += [(3, 0, {})]
    from panelindex.tables import distinct_facts

    df = _panel(spark, rows).repartition(6)
    got = sorted((r["place_id"], r["obs_date"], r["congestion_index"]) for r in distinct_facts(df).collect())
    want = sorted({(p, dt.date(2024, 1, 1) + dt.timedelta(days=d), v.get("congestion_index")) for p, d, v in rows})
    assert got == want
