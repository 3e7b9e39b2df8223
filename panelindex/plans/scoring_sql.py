"""Reference SQL (DuckDB dialect) for the scoring jobs, over views named like the warehouse tables.

These statements restate what the jobs in `scoring.py` compute, one CTE per step, so tests can
compare the Spark results with an independent engine. They are test oracles, not the jobs.
"""

from __future__ import annotations


def _r(expr: str, digits: int = 2) -> str:
    scale = 10**digits
    return f"(floor(({expr}) * {scale} + 0.5 + 1e-7) / {scale})"


def _fixed(col: str, lo: float, hi: float) -> str:
    scaled = f"(({col}) - {lo}) / ({hi} - {lo}) * 100.0"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE {_r(f'least(greatest({scaled}, 0.0), 100.0)')} END"


_SRC = {
    "traffic": "congestion_index",
    "air_quality": "aqi_estimate",
    "weather": "weather_stress",
    "cost": "cost_index",
    "safety": "crime_score",
}
_RANGES = {"traffic": (0, 100), "air_quality": (0, 300), "weather": (0, 100), "cost": (20, 120), "safety": (0, 100)}
_ROLL = ("traffic", "air_quality", "weather")
_W = "PARTITION BY place_id ORDER BY obs_date"


def _label(col: str, op: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN 'Unknown' WHEN {col} {op} 25 THEN 'Low' "
        f"WHEN {col} {op} 50 THEN 'Moderate' WHEN {col} {op} 75 THEN 'High' ELSE 'Critical' END"
    )


_filled = ",\n".join(
    f"coalesce({src}, 0.0) AS {c}_filled" if c == "weather" else
    f"coalesce({src}, median({src}) OVER (PARTITION BY place_id)) AS {c}_filled"
    for c, src in _SRC.items()
)
_norm = ",\n".join(
    f"CASE WHEN {c}_filled IS NULL THEN NULL "
    f"WHEN min({c}_filled) OVER (PARTITION BY place_id) = max({c}_filled) OVER (PARTITION BY place_id) THEN 50.0 "
    f"ELSE {_r(f'({c}_filled - min({c}_filled) OVER (PARTITION BY place_id)) / (max({c}_filled) OVER (PARTITION BY place_id) - min({c}_filled) OVER (PARTITION BY place_id)) * 100.0')} END AS {c}_norm"
    for c in _SRC
)
_roll = ",\n".join(
    f"{_r(f'avg({c}_norm) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS {c}_7d_avg,\n"
    f"{_r(f'avg({c}_norm) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)')} AS {c}_30d_avg,\n"
    f"{_r(f'stddev_samp({c}_norm) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS {c}_volatility,\n"
    f"round(avg({c}_norm) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) - "
    f"avg({c}_norm) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 9) AS {c}_d"
    for c in _ROLL
)
_trend = ",\n".join(
    f"CAST(CASE WHEN rn < 14 OR {c}_d IS NULL THEN 0 WHEN {c}_d > 2 THEN 1 WHEN {c}_d < -2 THEN -1 ELSE 0 END AS INTEGER) AS {c}_trend"
    for c in _ROLL
)
_composite = _r(
    "0.0::DOUBLE + traffic_norm * 0.25::DOUBLE + air_quality_norm * 0.25::DOUBLE + weather_norm * 0.2::DOUBLE"
    " + cost_norm * 0.15::DOUBLE + safety_norm * 0.15::DOUBLE"
)
_scores = ",\n".join(
    f"coalesce({c}_norm, {_fixed(src, *_RANGES[c])}) AS {c}_score" for c, src in _SRC.items()
)
_HEAD = (("traffic", 0.35), ("air_quality", 0.25), ("weather", 0.2), ("safety", 0.1), ("cost", 0.1))
_num = " + ".join(["0.0"] + [f"CASE WHEN {c}_score IS NULL THEN 0.0 ELSE {c}_score * {w}::DOUBLE END" for c, w in _HEAD])
_den = " + ".join(["0.0"] + [f"CASE WHEN {c}_score IS NULL THEN 0.0 ELSE {w}::DOUBLE END" for c, w in _HEAD])

# Facts, features and scores of every place and day, as CTEs `facts`, `features`, `scores`.
SCORES_CTES = f"""
facts AS (
  SELECT DISTINCT ON (place_id, obs_date) * EXCLUDE (loaded_at) FROM place_metrics
),
filled AS (
  SELECT *, {_filled} FROM facts
),
normed AS (
  SELECT *, {_norm} FROM filled
),
rolled AS (
  SELECT *, row_number() OVER ({_W}) AS rn, {_roll} FROM normed
),
features AS (
  SELECT *, {_trend}, {_composite} AS composite_stress_score,
    {_label(_composite, '<')} AS feature_label
  FROM rolled
),
scored AS (
  SELECT *, {_scores} FROM features
),
totals AS (
  SELECT *, CASE WHEN ({_den}) > 0 THEN {_r(f'({_num}) / ({_den})')} END AS total_stress_score FROM scored
),
scores AS (
  SELECT *, {_label('total_stress_score', '<=')} AS stress_label FROM totals
)
"""

BUILD_SCORES_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_score, air_quality_score, weather_score, cost_score, safety_score,
       total_stress_score, stress_label
FROM scores
"""

BUILD_FEATURES_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_norm, air_quality_norm, weather_norm, cost_norm, safety_norm,
       traffic_7d_avg, traffic_30d_avg, traffic_volatility,
       air_quality_7d_avg, air_quality_30d_avg, air_quality_volatility,
       weather_7d_avg, weather_30d_avg, weather_volatility,
       traffic_trend, air_quality_trend, weather_trend,
       composite_stress_score, feature_label AS stress_label
FROM features
"""

_RANKS_CTES = """
levels AS (
  SELECT obs_date, total_stress_score,
         CAST(dense_rank() OVER (PARTITION BY obs_date ORDER BY total_stress_score DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT obs_date, total_stress_score FROM scores WHERE total_stress_score IS NOT NULL)
),
ranked AS (
  SELECT s.*, l.rank FROM scores s LEFT JOIN levels l USING (obs_date, total_stress_score)
),
rankings AS (
  SELECT *, CAST(coalesce(lag(rank, 7) OVER (PARTITION BY place_id ORDER BY obs_date) - rank, 0) AS INTEGER)
            AS rank_change
  FROM ranked
)
"""

BUILD_RANKINGS_SQL = f"""
WITH {SCORES_CTES}, {_RANKS_CTES}
SELECT place_id, obs_date, rank, total_stress_score, stress_label, rank_change FROM rankings
"""

_contrib = ", ".join(f"coalesce({_r(f'{c}_score * {w}::DOUBLE')}, 0.0) AS {c}_contribution" for c, w in _HEAD)
_drivers = (
    "list_transform(list_sort([" + ", ".join(
        f"{{'neg': 0.0 - {c}_contribution, 'pos': {i}, 'name': '{n}'}}"
        for i, (c, n) in enumerate(
            (("traffic", "Traffic"), ("air_quality", "Air Quality"), ("weather", "Weather"), ("safety", "Safety"), ("cost", "Cost"))
        )
    ) + "]), lambda e: e.name)"
)

_EXPLAIN_CTES = f"""
contrib AS (SELECT *, {_contrib} FROM rankings),
explained AS (SELECT *, {_drivers} AS drivers FROM contrib)
"""

LATEST_DRIVERS_SQL = f"""
WITH {SCORES_CTES}, {_RANKS_CTES}, {_EXPLAIN_CTES}
SELECT e.place_id, p.name, e.obs_date,
       CAST(row_number() OVER (ORDER BY e.total_stress_score DESC NULLS LAST, e.place_id) AS INTEGER) AS position,
       e.rank, e.rank_change, e.total_stress_score, e.stress_label, e.drivers[1] AS biggest_driver
FROM explained e LEFT JOIN places p USING (place_id)
WHERE e.obs_date = (SELECT max(obs_date) FROM scores)
"""

EXPLAIN_SCORES_SQL = f"""
WITH {SCORES_CTES}, {_RANKS_CTES}, {_EXPLAIN_CTES}
SELECT e.place_id, e.obs_date, p.name, e.total_stress_score, e.stress_label, e.drivers[1] AS biggest_driver,
       e.drivers, e.traffic_contribution, e.air_quality_contribution, e.weather_contribution,
       e.safety_contribution, e.cost_contribution, e.congestion_index, e.aqi_estimate, e.temp_c,
       e.weather_stress, e.crime_score, e.cost_index, e.traffic_trend, e.air_quality_trend
FROM explained e JOIN places p USING (place_id)
"""

LEADERBOARD_SQL = f"""
WITH {SCORES_CTES}, {_RANKS_CTES}
SELECT r.place_id, p.name, r.obs_date,
       CAST(row_number() OVER (ORDER BY r.total_stress_score DESC NULLS LAST, r.place_id) AS INTEGER) AS position,
       r.rank, r.rank_change, r.total_stress_score, r.stress_label
FROM rankings r LEFT JOIN places p USING (place_id)
WHERE r.obs_date = (SELECT max(obs_date) FROM scores)
"""

_FIXED = ", ".join(f"{_fixed(src, *_RANGES[c])} AS {c}_fixed" for c, src in _SRC.items())

IMPUTE_BY_ENTITY_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_filled, air_quality_filled, weather_filled, cost_filled, safety_filled FROM filled
"""

MINMAX_BY_ENTITY_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_norm, air_quality_norm, weather_norm, cost_norm, safety_norm FROM normed
"""

SCALE_FIXED_RANGE_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, {_FIXED} FROM facts
"""

COMPONENT_SCORES_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_score, air_quality_score, weather_score, cost_score, safety_score FROM scores
"""

COMPOSITE_STRICT_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, composite_stress_score,
       (traffic_norm IS NOT NULL AND air_quality_norm IS NOT NULL AND weather_norm IS NOT NULL
        AND cost_norm IS NOT NULL AND safety_norm IS NOT NULL) AS all_present
FROM features
"""

COMPOSITE_REWEIGHTED_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, total_stress_score,
       CAST((traffic_score IS NOT NULL)::INT + (air_quality_score IS NOT NULL)::INT + (weather_score IS NOT NULL)::INT
            + (cost_score IS NOT NULL)::INT + (safety_score IS NOT NULL)::INT AS INTEGER) AS n_components
FROM scores
"""

BAND_LABEL_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, total_stress_score, {_label('total_stress_score', '<=')} AS label_closed,
       {_label('total_stress_score', '<')} AS label_strict
FROM scores
"""

CONTRIBUTIONS_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, {", ".join(f"{_r(f'{c}_score * {w}::DOUBLE')} AS {c}_contribution" for c, w in _HEAD)}
FROM scores
"""

ROLLING_MEAN_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_7d_avg, traffic_30d_avg, air_quality_7d_avg, air_quality_30d_avg,
       weather_7d_avg, weather_30d_avg
FROM features
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_volatility, air_quality_volatility, weather_volatility FROM features
"""

TREND_FLAG_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, traffic_trend, air_quality_trend, weather_trend FROM features
"""

DAILY_RANK_SQL = f"""
WITH {SCORES_CTES}, {_RANKS_CTES}
SELECT place_id, obs_date, total_stress_score, rank FROM rankings
"""

RANK_CHANGE_SQL = f"""
WITH {SCORES_CTES}, {_RANKS_CTES}
SELECT place_id, obs_date, rank, rank_change FROM rankings
"""

_SCORE_COLS = (
    "place_id, obs_date, traffic_score, air_quality_score, weather_score, cost_score, safety_score, "
    "total_stress_score, stress_label"
)

LATEST_SNAPSHOT_SQL = f"""
WITH {SCORES_CTES}
SELECT {_SCORE_COLS} FROM scores WHERE obs_date = (SELECT max(obs_date) FROM scores)
"""

TRAILING_DAYS_SQL = f"""
WITH {SCORES_CTES}
SELECT {_SCORE_COLS} FROM scores
QUALIFY obs_date >= (max(obs_date) OVER (PARTITION BY place_id)) - INTERVAL 90 DAY
"""

UNPIVOT_COMPONENTS_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, c.component, c.component_score
FROM scores, LATERAL (VALUES ('Traffic', traffic_score), ('Air Quality', air_quality_score),
  ('Weather', weather_score), ('Safety', safety_score), ('Cost', cost_score)) AS c(component, component_score)
"""

COMPARE_ENTITIES_SQL = f"""
WITH {SCORES_CTES},
chosen AS (SELECT s.*, p.name, max(s.obs_date) OVER (PARTITION BY s.place_id) AS last_day
           FROM scores s JOIN places p USING (place_id) WHERE p.country = 'Norvania')
SELECT place_id, name, obs_date, obs_date = (SELECT max(obs_date) FROM scores) AS is_latest,
       traffic_score, air_quality_score, weather_score, cost_score, safety_score, total_stress_score
FROM chosen WHERE obs_date >= last_day - INTERVAL 30 DAY
"""

ASSEMBLE_PANEL_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, obs_date, congestion_index, aqi_estimate, weather_stress, cost_index, crime_score, avg_pm25,
       temp_c, composite_stress_score, total_stress_score, stress_label
FROM scores
"""
