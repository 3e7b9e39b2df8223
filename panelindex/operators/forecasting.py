"""Per-place forecasts of the total score: ARIMA(2,1,2) and a trend-plus-seasonality model.

Each eligible place's series goes to one grouped pandas call; the series is bounded by its number
of days, so a group never grows with the number of places. The model kernels are small NumPy
implementations of published methods:

* ARIMA (Box and Jenkins, 1970): Hannan-Rissanen start, refined by conditional least squares with a
  Gauss-Newton step, roots kept inside the stationary and invertible region, intervals from the
  psi-weights of the integrated model. One step per observed row; gaps are not filled.
* Trend plus seasonality (Taylor and Letham, 2018): piecewise-linear trend with changepoints in the
  first 80% of the history under a Laplace prior (solved by reweighted ridge regression), weekly
  and yearly Fourier terms, Gaussian noise. Steps are calendar days.

A model that fails for a place yields a status row instead of forecasts, and the others go on.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelindex.operators.partitioning import spread_by
from panelindex.spec import DATE, ENTITY

Z95 = 1.959963984540054
FORECAST_COLUMNS = (ENTITY, "forecast_date", "model", "predicted_score", "lower_bound", "upper_bound")
RUN_SCHEMA = T.StructType(
    [
        T.StructField(ENTITY, T.LongType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("model", T.StringType()),
        T.StructField("predicted_score", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
ARIMA = "ARIMA"
SEASONAL = "trend_seasonal"


# The grouped pandas functions below run in Python workers, which may not have this package on
# their path; pickling this module's functions by value ships the kernels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- ARIMA(p, 1, q)


def _residuals(y: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Conditional residuals of an ARMA model, with pre-sample values and errors set to zero."""
    n = len(y)
    w = np.array(y, dtype=float)
    for i, c in enumerate(phi):
        w[i + 1 :] -= c * y[: n - i - 1]
    th = [float(v) for v in theta]
    if len(th) == 2:  # the usual model, several times as fast without the inner loop
        (a, b), last, before, found = th, 0.0, 0.0, []
        for v in w.tolist():
            last, before = v - a * last - b * before, last
            found.append(last)
        return np.array(found)
    recent = [0.0] * len(th)
    out = np.empty(n)
    for t, v in enumerate(w.tolist()):
        for j, c in enumerate(th):
            v -= c * recent[j]
        if th:
            recent = [v] + recent[:-1]
        out[t] = v
    return out


def _inside_unit_circle(coefs: np.ndarray, sign: float) -> np.ndarray:
    """Shrink a lag polynomial 1 -/+ sum c_i z^i until all its roots lie outside the unit circle."""
    c = coefs.copy()
    if np.abs(c).sum() < 0.999:  # then the sum can't reach 1 on or near the unit circle
        return c
    for _ in range(60):
        poly = np.concatenate([[1.0], sign * c])
        roots = np.roots(poly[::-1]) if np.any(c != 0) else np.array([])
        if roots.size == 0 or np.all(np.abs(roots) > 1.0 + 1e-6):
            return c
        c = c * 0.9
    return np.zeros_like(c)


def fit_arma(y: np.ndarray, p: int = 2, q: int = 2) -> tuple[np.ndarray, np.ndarray, float]:
    """ARMA(p, q) without a constant by Hannan-Rissanen, then conditional least squares."""
    n = len(y)
    m = min(max(p + q + 4, int(np.ceil(np.log(n) ** 2))), n // 3)
    rows = np.column_stack([y[m - k : n - k] for k in range(1, m + 1)])
    ar_long = np.linalg.lstsq(rows, y[m:], rcond=None)[0]
    e = np.zeros(n)
    e[m:] = y[m:] - rows @ ar_long
    start = m + max(p, q)
    design = np.column_stack([y[start - k : n - k] for k in range(1, p + 1)] + [e[start - k : n - k] for k in range(1, q + 1)])
    beta = np.linalg.lstsq(design, y[start:], rcond=None)[0]
    phi = _inside_unit_circle(beta[:p], -1.0)
    theta = _inside_unit_circle(beta[p:], 1.0)
    params = np.concatenate([phi, theta])
    r = _residuals(y, phi, theta)
    sse = float(np.sum(r**2))
    for _ in range(25):
        jac = np.empty((n, p + q))
        for i in range(p + q):
            step = np.zeros(p + q)
            step[i] = 1e-6
            jac[:, i] = (_residuals(y, (params + step)[:p], (params + step)[p:]) - r) / 1e-6
        delta = np.linalg.lstsq(jac, -r, rcond=None)[0]
        improved = False
        for scale in (1.0, 0.5, 0.25, 0.1):
            cand = params + scale * delta
            cand = np.concatenate([_inside_unit_circle(cand[:p], -1.0), _inside_unit_circle(cand[p:], 1.0)])
            cand_r = _residuals(y, cand[:p], cand[p:])
            cand_sse = float(np.sum(cand_r**2))
            if cand_sse < sse - 1e-12:
                params, r, sse, improved = cand, cand_r, cand_sse, True
                break
        if not improved:
            break
    sigma2 = sse / max(n - p - q, 1)
    return params[:p], params[p:], sigma2


def arima_forecast_values(x: np.ndarray, steps: int = 30, p: int = 2, q: int = 2):
    """Point forecasts and 95% bounds of ARIMA(p, 1, q) for `steps` rows after the series."""
    y = np.diff(x)
    phi, theta, sigma2 = fit_arma(y, p, q)
    e = _residuals(y, phi, theta)
    hist_y, hist_e = list(y), list(e)
    preds = []
    for _ in range(steps):
        ar = sum(phi[i] * hist_y[-1 - i] for i in range(p))
        ma = sum(theta[j] * hist_e[-1 - j] for j in range(q))
        hist_y.append(ar + ma)
        hist_e.append(0.0)
        preds.append(hist_y[-1])
    level = x[-1] + np.cumsum(preds)
    psi_arma = np.zeros(steps)
    psi_arma[0] = 1.0
    for j in range(1, steps):
        v = theta[j - 1] if j - 1 < q else 0.0
        v += sum(phi[i] * psi_arma[j - 1 - i] for i in range(p) if j - 1 - i >= 0)
        psi_arma[j] = v
    psi = np.cumsum(psi_arma)
    half = Z95 * np.sqrt(sigma2 * np.cumsum(psi**2))
    return level, level - half, level + half


# ---------------------------------------------------------------- trend + seasonality


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        ang = 2.0 * np.pi * k * days / period
        cols.extend([np.sin(ang), np.cos(ang)])
    return np.column_stack(cols)


def seasonal_forecast_values(days: np.ndarray, y: np.ndarray, future_days: np.ndarray,
                             n_changepoints: int = 25, prior_scale: float = 0.05,
                             weekly: int = 3, yearly: int = 10, weekly_scale: float = 10.0, yearly_scale: float = 0.01):
    """Piecewise-linear trend + weekly and yearly Fourier seasonality, fit as a MAP estimate.

    The yearly terms have a tight prior: a year of data outweighs it, while in a shorter series they
    would otherwise take over the trend and run away beyond its end.
    """
    t0, span = days[0], max(days[-1] - days[0], 1.0)
    scale_y = max(np.max(np.abs(y)), 1e-9)
    ys = y / scale_y

    def design(d):
        t = (d - t0) / span
        hist_n = int(np.floor(len(days) * 0.8))
        cps = np.linspace(0, hist_n - 1, n_changepoints + 1).round().astype(int)[1:] if hist_n > 1 else np.array([], int)
        s = (days[cps] - t0) / span
        trend = np.column_stack([np.ones_like(t), t] + [np.maximum(t - sj, 0.0) for sj in s])
        season = np.column_stack([_fourier(d, 7.0, weekly), _fourier(d, 365.25, yearly)])
        return trend, season

    trend, season = design(days)
    x = np.column_stack([trend, season])
    n_cp = trend.shape[1] - 2
    beta = np.linalg.lstsq(x, ys, rcond=None)[0]
    for _ in range(30):
        resid = ys - x @ beta
        sigma2 = max(float(np.mean(resid**2)), 1e-8)
        pen = np.zeros(x.shape[1])
        pen[2 : 2 + n_cp] = sigma2 / (prior_scale * (np.abs(beta[2 : 2 + n_cp]) + 1e-6))
        pen[2 + n_cp : 2 + n_cp + 2 * weekly] = sigma2 / weekly_scale**2
        pen[2 + n_cp + 2 * weekly :] = sigma2 / yearly_scale**2
        new = np.linalg.solve(x.T @ x + np.diag(pen), x.T @ ys)
        if np.max(np.abs(new - beta)) < 1e-9:
            beta = new
            break
        beta = new
    resid = ys - x @ beta
    sigma = float(np.sqrt(np.mean(resid**2))) * scale_y
    ft, fs = design(future_days)
    pred = np.column_stack([ft, fs]) @ beta * scale_y
    return pred, pred - Z95 * sigma, pred + Z95 * sigma


# ---------------------------------------------------------------- Spark side


def _finish(pid: int, dates, model: str, pred, lo, hi) -> pd.DataFrame:
    def clip(v):
        v = np.clip(np.asarray(v, dtype=float), 0.0, 100.0)
        return np.floor(v * 100.0 + 0.5 + 1e-7) / 100.0

    p, lo_c, hi_c = clip(pred), clip(lo), clip(hi)
    lo_c, hi_c = np.minimum(lo_c, p), np.maximum(hi_c, p)
    return pd.DataFrame(
        {
            ENTITY: np.int64(pid),
            "forecast_date": list(dates),
            "model": model,
            "predicted_score": p,
            "lower_bound": lo_c,
            "upper_bound": hi_c,
            "status": "ok",
        }
    )


def _failed(pid: int, model: str, err: Exception) -> pd.DataFrame:
    return pd.DataFrame(
        {
            ENTITY: [np.int64(pid)],
            "forecast_date": [None],
            "model": [model],
            "predicted_score": [np.nan],
            "lower_bound": [np.nan],
            "upper_bound": [np.nan],
            "status": [f"failed: {type(err).__name__}: {err}"],
        }
    )


def _forecast_group(pdf: pd.DataFrame, models: tuple, steps: int) -> pd.DataFrame:
    pdf = pdf.sort_values(DATE, kind="mergesort")
    pid = int(pdf[ENTITY].iloc[0])
    dates = pd.to_datetime(pdf[DATE])
    last = dates.iloc[-1]
    future = [(last + pd.Timedelta(days=h)).date() for h in range(1, steps + 1)]
    x = pdf["total_stress_score"].to_numpy(dtype=float)
    out = []
    for model in models:
        try:
            if model == ARIMA:
                pred, lo, hi = arima_forecast_values(x, steps)
            elif model != SEASONAL:
                raise ValueError(f"unknown model {model!r}")
            else:
                day_no = ((dates - dates.iloc[0]).dt.days).to_numpy(dtype=float)
                fut_no = day_no[-1] + np.arange(1, steps + 1, dtype=float)
                pred, lo, hi = seasonal_forecast_values(day_no, x, fut_no)
            if not np.all(np.isfinite(pred)):
                raise ValueError("non-finite forecast")
            out.append(_finish(pid, future, model, pred, lo, hi))
        except Exception as err:  # one model's failure must not stop the other or other places
            out.append(_failed(pid, model, err))
    return pd.concat(out, ignore_index=True)


def forecast_runs(scores: DataFrame, models=(ARIMA, SEASONAL), steps: int = 30, min_rows: int = 60) -> DataFrame:
    """Forecast rows and failure status rows for every place with at least `min_rows` totals.

    The eligibility gate is a window count in the JVM; only eligible series reach Python.
    """
    series = scores.select(ENTITY, DATE, "total_stress_score").where(F.col("total_stress_score").isNotNull())
    series = spread_by(series, ENTITY)
    series = series.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(ENTITY))).where(F.col("_n") >= min_rows)
    series = series.drop("_n")
    models = tuple(models)
    return series.groupBy(ENTITY).applyInPandas(lambda pdf: _forecast_group(pdf, models, steps), schema=RUN_SCHEMA)


def forecasts_only(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "ok").select(*FORECAST_COLUMNS)


def failures_only(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") != "ok").select(ENTITY, "model", "status")
