"""Per-place feature engineering: gap filling, per-place scaling, rolling statistics and trends.

All windows here share one specification, partitioned by place and ordered by date, so the whole
feature table costs a single hash exchange by place and a single sort. Frames count rows, not days:
gaps in a series are not filled first. A place's series is at most a few thousand days, so a
window partition never grows with the number of places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelindex.functions import band_label, round_half_up
from panelindex.spec import DATE, DEFAULT_SPEC, ENTITY, IndexSpec


def by_place():
    """Rows of one place in date order."""
    return Window.partitionBy(ENTITY).orderBy(DATE)


def whole_history():
    """All rows of one place; same partitioning and order as `by_place`, so no extra sort."""
    return by_place().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def place_only():
    """All rows of one place, unordered; for aggregates that accept no ORDER BY (median)."""
    return Window.partitionBy(ENTITY)


def trailing(rows: int, skip: int = 0):
    """The current row and up to `rows - 1` rows before it, shifted back by `skip` rows."""
    return by_place().rowsBetween(-(rows - 1) - skip, -skip)


def impute_by_entity(facts: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add `<component>_filled`: the raw value, else the place's exact median, else 0 for weather.

    A place with no value in a median-filled column keeps NULL there. The rows are sorted by
    (place, date) inside their partitions first, which serves this window and every later one.
    """
    facts = facts.sortWithinPartitions(ENTITY, DATE)
    cols = {}
    for comp, src in spec.sources.items():
        x = F.col(src)
        if comp in spec.zero_filled:
            cols[f"{comp}_filled"] = F.coalesce(x, F.lit(0.0))
        else:
            cols[f"{comp}_filled"] = F.coalesce(x, F.median(x).over(place_only()))
    return facts.withColumns(cols)


def minmax_by_entity(filled: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add `<component>_norm`: filled value scaled 0-100 by the place's own range, 2 dp.

    A constant series scores 50; a new extreme rescales the place's whole history.
    """
    cols = {}
    for comp in spec.components:
        x = F.col(f"{comp}_filled")
        lo = F.min(x).over(whole_history())
        hi = F.max(x).over(whole_history())
        scaled = round_half_up((x - lo) / (hi - lo) * F.lit(100.0))
        cols[f"{comp}_norm"] = F.when(x.isNull(), F.lit(None).cast("double")).when(lo == hi, F.lit(50.0)).otherwise(scaled)
    return filled.withColumns(cols)


def rolling_mean(normed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add trailing 7- and 30-row means of the smoothed components; one value suffices."""
    cols = {}
    for comp in spec.rolling:
        x = F.col(f"{comp}_norm")
        cols[f"{comp}_7d_avg"] = round_half_up(F.avg(x).over(trailing(7)))
        cols[f"{comp}_30d_avg"] = round_half_up(F.avg(x).over(trailing(30)))
    return normed.withColumns(cols)


def rolling_volatility(normed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the trailing 7-row sample standard deviation; NULL under two values."""
    cols = {}
    for comp in spec.rolling:
        x = F.col(f"{comp}_norm")
        cols[f"{comp}_volatility"] = round_half_up(F.stddev_samp(x).over(trailing(7)))
    return normed.withColumns(cols)


def trend_flag(normed: DataFrame, spec: IndexSpec = DEFAULT_SPEC, window: int = 7, threshold: float = 2.0) -> DataFrame:
    """Add `<component>_trend`: 1 rising, -1 falling, 0 stable or too early.

    Compares the mean of the last `window` rows with the mean of the `window` rows before them,
    from the row numbered 2 * window on. The difference is rounded to 9 places before the test.
    """
    rn = F.row_number().over(by_place())
    cols = {}
    for comp in spec.rolling:
        x = F.col(f"{comp}_norm")
        recent = F.avg(x).over(trailing(window))
        previous = F.avg(x).over(trailing(window, skip=window))
        diff = F.round(recent - previous, 9)
        cols[f"{comp}_trend"] = (
            F.when((rn < F.lit(2 * window)) | diff.isNull(), F.lit(0))
            .when(diff > F.lit(threshold), F.lit(1))
            .when(diff < F.lit(-threshold), F.lit(-1))
            .otherwise(F.lit(0))
        ).cast("int")
    return normed.withColumns(cols)


def composite_strict(normed: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the feature composite: fixed-weight sum of all five norms, NULL if any is missing."""
    total = F.lit(0.0)
    present = F.lit(True)
    for comp, weight in spec.feature_weights:
        x = F.col(f"{comp}_norm")
        total = total + x * F.lit(weight)
        present = present & x.isNotNull()
    return normed.withColumns(
        {
            "composite_stress_score": round_half_up(total),
            "all_present": present,
        }
    )


FEATURE_COLUMNS = (
    "traffic_norm",
    "air_quality_norm",
    "weather_norm",
    "cost_norm",
    "safety_norm",
    "traffic_7d_avg",
    "traffic_30d_avg",
    "traffic_volatility",
    "air_quality_7d_avg",
    "air_quality_30d_avg",
    "air_quality_volatility",
    "weather_7d_avg",
    "weather_30d_avg",
    "weather_volatility",
    "traffic_trend",
    "air_quality_trend",
    "weather_trend",
    "composite_stress_score",
    "stress_label",
)


def with_features(facts: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """All feature columns appended to the (deduplicated) fact rows, keeping the raw measures."""
    out = (
        facts.transform(lambda d: impute_by_entity(d, spec))
        .transform(lambda d: minmax_by_entity(d, spec))
        .transform(lambda d: rolling_mean(d, spec))
        .transform(lambda d: rolling_volatility(d, spec))
        .transform(lambda d: trend_flag(d, spec))
        .transform(lambda d: composite_strict(d, spec))
    )
    return out.withColumn("stress_label", band_label("composite_stress_score", closed=False))


def build_features(facts: DataFrame, spec: IndexSpec = DEFAULT_SPEC) -> DataFrame:
    """The feature table: one row per (place_id, obs_date)."""
    return with_features(facts, spec).select(ENTITY, DATE, *FEATURE_COLUMNS)
