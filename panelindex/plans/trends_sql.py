"""Reference SQL for the jobs in `trends`, over the same tables."""

from __future__ import annotations

from panelindex.plans.scoring_sql import BUILD_SCORES_SQL, CONTRIBUTIONS_SQL

STRESS_EPISODES_SQL = f"""
WITH s AS ({BUILD_SCORES_SQL}),
starts AS (
    SELECT s.*, lag(obs_date) OVER (PARTITION BY place_id ORDER BY obs_date) IS DISTINCT FROM obs_date - 1 AS is_start
    FROM s WHERE stress_label IN ('High', 'Critical')
),
runs AS (SELECT *, sum(is_start::INT) OVER (PARTITION BY place_id ORDER BY obs_date) AS run FROM starts)
SELECT place_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days,
       max(total_stress_score) AS peak_score,
       first(obs_date ORDER BY total_stress_score DESC, obs_date) AS peak_date,
       avg(total_stress_score) AS mean_score, max(obs_date) = (SELECT max(obs_date) FROM s) AS is_ongoing
FROM runs GROUP BY place_id, run
"""

_NAMES = (("traffic", "Traffic"), ("air_quality", "Air Quality"), ("weather", "Weather"), ("safety", "Safety"), ("cost", "Cost"))
WEEKLY_MOVERS_SQL = f"""
WITH s AS ({BUILD_SCORES_SQL}), c AS ({CONTRIBUTIONS_SQL}),
w AS (
    SELECT place_id, date_trunc('week', obs_date)::DATE AS week_start, count(*) AS n_days, avg(total_stress_score) AS avg_score,
           {", ".join(f"avg({c}_contribution) AS {c}" for c, _ in _NAMES)}
    FROM s JOIN c USING (place_id, obs_date) GROUP BY ALL
),
moves AS (
    {" UNION ALL ".join(f"SELECT a.place_id, a.week_start, {k} AS place, '{name}' AS name, round(abs(a.{c} - b.{c}), 6) AS change FROM w a JOIN w b ON a.place_id = b.place_id AND a.week_start = b.week_start + 7" for k, (c, name) in enumerate(_NAMES))}
),
most AS (SELECT place_id, week_start, first(name ORDER BY change DESC, place) AS biggest_mover FROM moves WHERE change > 0 GROUP BY ALL)
SELECT a.place_id, a.week_start, a.n_days, a.avg_score,
       CASE WHEN b.avg_score <> 0 THEN 100 * (a.avg_score - b.avg_score) / b.avg_score END AS pct_change, biggest_mover
FROM w a LEFT JOIN w b ON a.place_id = b.place_id AND a.week_start = b.week_start + 7
LEFT JOIN most m ON a.place_id = m.place_id AND a.week_start = m.week_start
"""

FORECAST_ACCURACY_SQL = f"""
WITH s AS ({BUILD_SCORES_SQL}),
e AS (
    SELECT f.*, total_stress_score AS actual, predicted_score - total_stress_score AS error
    FROM forecasts f JOIN s ON f.place_id = s.place_id AND f.forecast_date = s.obs_date WHERE total_stress_score IS NOT NULL
)
SELECT place_id, model, count(*) AS n_scored, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
       avg(CASE WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL
                THEN (actual BETWEEN lower_bound AND upper_bound)::INT END) AS coverage
FROM e GROUP BY place_id, model
"""

_RAW = "congestion_index, avg_pm25, aqi_estimate, temp_c, feels_like_c, humidity_pct, weather_stress, crime_score, cost_index"
PLACE_TIMELINE_SQL = f"""
WITH s AS ({BUILD_SCORES_SQL}), p AS (SELECT place_id FROM places WHERE name = 'Oravik'),
m AS (SELECT DISTINCT ON (place_id, obs_date) place_id, obs_date, {_RAW} FROM place_metrics WHERE place_id IN (FROM p)),
o AS (SELECT place_id, obs_date AS day, total_stress_score, stress_label, {_RAW} FROM m JOIN s USING (place_id, obs_date)),
f AS (
    SELECT place_id, forecast_date AS day, predicted_score, lower_bound, upper_bound
    FROM forecasts WHERE model = 'trend_seasonal' AND place_id IN (FROM p)
)
SELECT place_id, day, total_stress_score, stress_label, {_RAW}, predicted_score, lower_bound, upper_bound
FROM o FULL JOIN f USING (place_id, day)
"""
