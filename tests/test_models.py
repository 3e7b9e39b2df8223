"""Learned operators on planted data: isolation forest, k-means tiers and both forecasters."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
from pyspark.sql import functions as F

from panelindex.operators import anomalies, clustering, forecasting

D0 = dt.date(2024, 1, 1)


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(3)
    rows = []
    for pid in (1, 2):
        x = rng.normal(50, 5, size=(200, 5))
        x[[20, 120], :] = [[99, 300, 100, 100, 100], [1, 0, 0, 0, 1]]
        rows += [(pid, D0 + dt.timedelta(days=i), *map(float, x[i])) for i in range(200)]
    rows += [(3, D0 + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(49)]
    schema = "place_id bigint, obs_date date, " + ", ".join(f"{c} double" for c in anomalies.FOREST_FEATURES)
    out = anomalies.isolation_forest(spark.createDataFrame(rows, schema)).collect()
    assert {r["place_id"] for r in out} == {1, 2}
    for pid in (1, 2):
        mine = [r for r in out if r["place_id"] == pid]
        flagged = {r["obs_date"] for r in mine if r["is_anomaly"] == 1}
        assert len(mine) == 200 and 1 <= len(flagged) <= math.ceil(0.05 * 200)
        assert {D0 + dt.timedelta(days=20), D0 + dt.timedelta(days=120)} <= flagged
        assert all(r["metric"] == "multi_metric" and r["z_score"] is None for r in mine)
        assert all((r["anomaly_type"] == "isolation_forest_outlier") == (r["is_anomaly"] == 1) for r in mine)


def test_kmeans_tiers_are_a_fixpoint_ordered_by_score(spark):
    rng = np.random.default_rng(5)
    rows = []
    for pid in range(60):
        g = pid % 3
        base = np.array([20.0, 50.0, 80.0])[g]
        v = base + rng.normal(0, 2, size=6)
        rows.append((pid, *map(float, v)))
    prof = spark.createDataFrame(rows, "place_id bigint, " + ", ".join(f"{c} double" for c in clustering.PROFILE_COLUMNS))
    z = clustering.standardize_profiles(prof)
    zrows = {r["place_id"]: np.array([r[c] for c in clustering.Z_COLUMNS]) for r in z.collect()}
    zs = np.array(list(zrows.values()))
    assert np.allclose(zs.mean(axis=0), 0.0) and np.allclose(zs.std(axis=0), 1.0)
    tiers = {r["place_id"]: r for r in clustering.kmeans_tiers(z, prof).collect()}
    assert {tiers[p]["cluster_label"] for p in range(60)} == {0, 1, 2}
    for p in range(60):
        assert tiers[p]["cluster_label"] == p % 3
        assert tiers[p]["cluster_name"] == clustering.TIER_NAMES[p % 3]
    means = {k: np.mean([zrows[p] for p in zrows if tiers[p]["cluster_label"] == k], axis=0) for k in range(3)}
    for p, v in zrows.items():
        own = np.linalg.norm(v - means[tiers[p]["cluster_label"]])
        assert all(own <= np.linalg.norm(v - m) + 1e-9 for m in means.values())


def test_standardize_constant_column_is_zero(spark):
    rows = [(i, float(i), None, 5.0, 1.0, 2.0, 3.0) for i in range(4)]
    prof = spark.createDataFrame(rows, "place_id bigint, " + ", ".join(f"{c} double" for c in clustering.PROFILE_COLUMNS))
    z = clustering.standardize_profiles(prof).collect()
    assert all(r["z_traffic"] == 0.0 and r["z_air_quality"] == 0.0 for r in z)


def _simulate_arima(n, phi, theta, seed=11):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 1.0, n + 200)
    y = np.zeros(n + 200)
    for t in range(2, n + 200):
        y[t] = phi[0] * y[t - 1] + phi[1] * y[t - 2] + e[t] + theta[0] * e[t - 1] + theta[1] * e[t - 2]
    return 50.0 + np.cumsum(y[200:]) * 0.3


def test_arima_recovers_known_coefficients():
    phi, theta = (0.5, -0.3), (0.4, 0.2)
    x = _simulate_arima(3000, phi, theta)
    est_phi, est_theta, _ = forecasting.fit_arma(np.diff(x))
    assert np.allclose(est_phi, phi, atol=0.12) and np.allclose(est_theta, theta, atol=0.12)
    pred, lo, hi = forecasting.arima_forecast_values(x, 30)
    assert np.all(lo <= pred) and np.all(pred <= hi) and np.all(np.diff(hi - lo) >= -1e-9)


def test_seasonal_forecast_follows_trend_and_week():
    days = np.arange(0, 400, dtype=float)
    y = 20.0 + 0.05 * days + 5.0 * np.sin(2 * np.pi * days / 7.0)
    future = days[-1] + np.arange(1, 31, dtype=float)
    pred, lo, hi = forecasting.seasonal_forecast_values(days, y, future)
    truth = 20.0 + 0.05 * future + 5.0 * np.sin(2 * np.pi * future / 7.0)
    assert np.max(np.abs(pred - truth)) < 1.5
    assert np.all(lo <= pred) and np.all(pred <= hi)


def test_forecast_runs_grid_gate_and_failure_isolation(spark):
    rows = [(1, D0 + dt.timedelta(days=i), 40.0 + (i % 7)) for i in range(90)]
    rows += [(2, D0 + dt.timedelta(days=i), 30.0) for i in range(59)]
    rows += [(3, D0 + dt.timedelta(days=2 * i), 60.0 + 0.1 * i) for i in range(70)]
    scores = spark.createDataFrame(rows, "place_id bigint, obs_date date, total_stress_score double")
    runs = forecasting.forecast_runs(scores, models=(forecasting.ARIMA, "no_such_model")).cache()
    ok = forecasting.forecasts_only(runs).collect()
    assert {r["place_id"] for r in ok} == {1, 3}
    for pid, last in ((1, D0 + dt.timedelta(days=89)), (3, D0 + dt.timedelta(days=138))):
        dates = sorted(r["forecast_date"] for r in ok if r["place_id"] == pid)
        assert dates == [last + dt.timedelta(days=h) for h in range(1, 31)]
    assert all(0.0 <= r["lower_bound"] <= r["predicted_score"] <= r["upper_bound"] <= 100.0 for r in ok)
    failed = forecasting.failures_only(runs).collect()
    assert {(r["place_id"], r["model"]) for r in failed} == {(1, "no_such_model"), (3, "no_such_model")}
    assert runs.where(F.col("place_id") == 2).count() == 0


def test_seasonal_forecast_follows_trend_and_cycles_at_every_length():
    random = np.random.default_rng(3)
    for days, year in ((60, 0), (120, 0), (200, 0), (400, 0), (730, 8)):
        errors = []
        for _ in range(7):
            d = np.arange(days + 30.0)
            y = 50 + 0.01 * d + 5 * np.sin(2 * np.pi * d / 7) + year * np.sin(2 * np.pi * d / 365.25)
            seen = y[:days] + random.normal(0, 1, days)
            errors.append(np.abs(forecasting.seasonal_forecast_values(d[:days], seen, d[days:])[0] - y[days:]).max())
        assert np.median(errors) < 5, days


def test_residuals_of_two_error_terms_are_quick_and_those_of_the_general_form():
    y, phi, theta = np.sin(np.arange(20_000.0)), np.array([0.4, -0.2]), [0.5, 0.3]

    def least_time(terms):
        times = []
        for _ in range(5):
            start = time.perf_counter()
            forecasting._residuals(y, phi, np.array(terms))
            times.append(time.perf_counter() - start)
        return min(times)

    assert np.array_equal(forecasting._residuals(y, phi, np.array(theta)), forecasting._residuals(y, phi, np.array([*theta, 0.0])))
    assert least_time(theta) < 0.5 * least_time([*theta, 0.0])
