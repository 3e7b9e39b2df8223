"""Column rules shared by every operator.

Every rule is a plain Column expression, so it runs JVM-side and NULL handling is explicit:
`least` and `greatest` skip NULLs, hence each clip is guarded to keep NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelindex.spec import LABEL_EDGES, LABEL_NAMES, UNKNOWN_LABEL

# Thresholds of the PM2.5 to AQI band: (upper bound inclusive, band value); above the last is 300.
AQI_BANDS = ((12.0, 50.0), (35.0, 100.0), (55.0, 150.0), (150.0, 200.0))
AQI_TOP = 300.0

# Weather stress point rules: (input, comparison, threshold, points). Within one group only the
# first matching rule counts; groups add up and the sum is capped at 100.
WEATHER_RULES = (
    (("feels_like", ">", 35.0, 40.0), ("feels_like", ">", 28.0, 20.0)),
    (("feels_like", "<", 0.0, 30.0), ("feels_like", "<", 5.0, 15.0)),
    (("rain", ">", 10.0, 20.0), ("rain", ">", 2.0, 10.0)),
    (("wind", ">", 20.0, 10.0),),
    (("humidity", ">", 85.0, 10.0),),
)
WEATHER_CAP = 100.0

# Seasons by calendar month.
SEASON_MONTHS = (
    ("Winter", (12, 1, 2)),
    ("Spring", (3, 4, 5)),
    ("Summer", (6, 7, 8)),
    ("Autumn", (9, 10, 11)),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int = 2) -> Column:
    """Round half up in doubles: floor(x * 10^d + 0.5 + 1e-7) / 10^d.

    The small offset makes products of 2-dp numbers that land on a tie round up the same way on
    every engine. NULL stays NULL.
    """
    scale = float(10**digits)
    return (F.floor(_col(c) * F.lit(scale) + F.lit(0.5 + 1e-7)) / F.lit(scale)).cast("double")


def scale_fixed(c, lo: float, hi: float, digits: int = 2) -> Column:
    """Scale to 0-100 by a fixed range, clip, round; NULL never becomes a bound."""
    x = _col(c)
    scaled = (x - F.lit(lo)) / F.lit(hi - lo) * F.lit(100.0)
    clipped = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(100.0))
    return F.when(x.isNotNull(), round_half_up(clipped, digits))


def band_label(c, closed: bool = True) -> Column:
    """Low / Moderate / High / Critical at 25, 50, 75; NULL is Unknown.

    closed=True uses `<=` edges (the headline score), closed=False uses `<` (the feature composite).
    """
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(UNKNOWN_LABEL))
    for edge, name in zip(LABEL_EDGES, LABEL_NAMES):
        cond = x <= F.lit(edge) if closed else x < F.lit(edge)
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LABEL_NAMES[-1]))


def aqi_band(c) -> Column:
    """AQI band of a PM2.5 value as given; NULL stays NULL."""
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(None).cast("double"))
    for upper, band in AQI_BANDS:
        expr = expr.when(x <= F.lit(upper), F.lit(band))
    return expr.otherwise(F.lit(AQI_TOP))


def weather_penalty(feels_like, rain, wind, humidity) -> Column:
    """Weather stress points from feels-like, rain, wind and humidity; NULL inputs add nothing."""
    inputs = {"feels_like": _col(feels_like), "rain": _col(rain), "wind": _col(wind), "humidity": _col(humidity)}
    total = F.lit(0.0)
    for group in WEATHER_RULES:
        expr = None
        for name, op, threshold, points in group:
            x = inputs[name]
            cond = x > F.lit(threshold) if op == ">" else x < F.lit(threshold)
            expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
        total = total + expr.otherwise(F.lit(0.0))
    return F.least(total, F.lit(WEATHER_CAP))


def season(date_col) -> Column:
    """Season name of a date by its month."""
    m = F.month(_col(date_col))
    expr = None
    for name, months in SEASON_MONTHS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def week_of_year_monday(date_col) -> Column:
    """Week number with Monday as the first day, 0-53; days before the year's first Monday are week 0."""
    d = _col(date_col)
    # weekday(): Monday = 0 ... Sunday = 6
    return F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
