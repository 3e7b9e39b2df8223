"""Reference SQL (DuckDB dialect) for the report, anomaly, listing and quality jobs in `reports.py`.

They build on the CTEs of `scoring_sql` and restate each job's result for tests.
"""

from __future__ import annotations

from panelindex.plans.scoring_sql import _RANKS_CTES, SCORES_CTES, _r

_ZSCORE_CTES = f"""
metric_values AS (
  SELECT place_id, obs_date, m.metric, m.v
  FROM scores, LATERAL (VALUES ('congestion_index', congestion_index), ('aqi_estimate', aqi_estimate),
    ('weather_stress', weather_stress), ('crime_score', crime_score), ('total_stress_score', total_stress_score)) AS m(metric, v)
  WHERE m.v IS NOT NULL
),
metric_stats AS (
  SELECT *, count(v) OVER w AS n, avg(v) OVER w AS mu, stddev_samp(v) OVER w AS sd, min(v) OVER w AS lo, max(v) OVER w AS hi
  FROM metric_values WINDOW w AS (PARTITION BY place_id, metric)
),
zscores AS (
  SELECT place_id, obs_date, metric, {_r('v', 2)} AS value, {_r('(v - mu) / sd', 3)} AS z_score,
         CAST(CASE WHEN abs((v - mu) / sd) > 2.5 THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly,
         CASE WHEN abs((v - mu) / sd) > 2.5 AND v > mu THEN 'spike'
              WHEN abs((v - mu) / sd) > 2.5 AND v < mu THEN 'drop' END AS anomaly_type
  FROM metric_stats WHERE n >= 30 AND lo <> hi
)
"""

ZSCORE_ANOMALIES_SQL = f"""
WITH {SCORES_CTES}, {_ZSCORE_CTES}
SELECT * FROM zscores
"""

TOP_ANOMALIES_SQL = f"""
WITH {SCORES_CTES}, {_ZSCORE_CTES}
SELECT CAST(row_number() OVER (ORDER BY z_score DESC, place_id, obs_date, metric) AS INTEGER) AS position,
       place_id, obs_date, metric, value, z_score, anomaly_type
FROM zscores WHERE is_anomaly = 1
ORDER BY z_score DESC, place_id, obs_date, metric LIMIT 10
"""

SCORES_ON_ANOMALY_DAYS_SQL = f"""
WITH {SCORES_CTES}, {_ZSCORE_CTES}
SELECT s.place_id, s.obs_date, s.traffic_score, s.air_quality_score, s.weather_score, s.cost_score, s.safety_score,
       s.total_stress_score, s.stress_label, z.anomaly_type, z.z_score
FROM scores s JOIN zscores z ON s.place_id = z.place_id AND s.obs_date = z.obs_date
WHERE z.metric = 'total_stress_score' AND z.is_anomaly = 1
"""

ENTITY_SUMMARY_SQL = f"""
WITH {SCORES_CTES},
summary AS (
  SELECT place_id, {_r('avg(composite_stress_score)', 1)} AS avg_stress, {_r('min(composite_stress_score)', 1)} AS min_stress,
         {_r('max(composite_stress_score)', 1)} AS max_stress, arg_max(feature_label, obs_date) AS current_label
  FROM features GROUP BY place_id
)
SELECT s.place_id, p.name, avg_stress, min_stress, max_stress, current_label,
       CAST(row_number() OVER (ORDER BY avg_stress DESC NULLS LAST, s.place_id) AS INTEGER) AS position
FROM summary s JOIN places p USING (place_id)
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {SCORES_CTES}
SELECT stress_label, count(total_stress_score) AS n_scores, count(*) AS n_rows FROM scores GROUP BY stress_label
"""

SEASONAL_PROFILE_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'Winter' WHEN month(obs_date) IN (3, 4, 5) THEN 'Spring'
                      WHEN month(obs_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       {_r('avg(total_stress_score)')} AS mean_score, {_r('max(total_stress_score)')} AS max_score,
       {_r('min(total_stress_score)')} AS min_score, count(total_stress_score) AS n_scores
FROM scores GROUP BY ALL
"""

MONTHLY_AVERAGE_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, strftime(obs_date, '%Y-%m') AS month, avg(total_stress_score) AS avg_score, count(*) AS n_days
FROM scores GROUP BY ALL
"""

_CORR_COLS = ("traffic_score", "air_quality_score", "weather_score", "safety_score", "cost_score", "total_stress_score")
CORRELATION_MATRIX_SQL = f"""
WITH {SCORES_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS metric_a, '{b}' AS metric_b, "
    f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN "
    f"{_r(f'regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))', 3)} END AS r, "
    f"regr_count({b}, {a}) AS n_pairs FROM scores"
    for a in _CORR_COLS
    for b in _CORR_COLS
)

ENTITY_PROFILE_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, p.name, {_r('avg(total_stress_score)')} AS avg_stress_score, {_r('avg(traffic_score)')} AS avg_traffic,
       {_r('avg(air_quality_score)')} AS avg_air_quality, {_r('avg(weather_score)')} AS avg_weather,
       {_r('avg(safety_score)')} AS avg_safety, {_r('avg(cost_score)')} AS avg_cost
FROM scores JOIN places p USING (place_id) GROUP BY place_id, p.name
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH {SCORES_CTES},
q AS (
  SELECT place_id, count(*) AS n, quantile_cont(total_stress_score, 0.25) AS q1,
         quantile_cont(total_stress_score, 0.5) AS median, quantile_cont(total_stress_score, 0.75) AS q3
  FROM scores WHERE total_stress_score IS NOT NULL GROUP BY place_id
)
SELECT q.place_id, n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN (SELECT place_id, total_stress_score AS v FROM scores WHERE total_stress_score IS NOT NULL) USING (place_id)
GROUP BY q.place_id, n, q1, median, q3
"""

COVERAGE_COUNTS_SQL = """
WITH facts AS (SELECT DISTINCT place_id, obs_date FROM place_metrics)
SELECT place_id, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
       (SELECT count(*) FROM facts) AS total_rows, (SELECT count(DISTINCT place_id) FROM facts) AS n_places
FROM facts GROUP BY place_id
"""

SCORE_HISTORY_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, p.name, obs_date, total_stress_score AS score, stress_label, traffic_score, air_quality_score,
       weather_score, safety_score, cost_score
FROM scores JOIN places p USING (place_id)
"""

METRIC_HISTORY_SQL = f"""
WITH {SCORES_CTES}
SELECT place_id, p.name AS city, obs_date, congestion_index, avg_pm25, aqi_estimate, temp_c, feels_like_c, humidity_pct,
       weather_stress, crime_score, cost_index
FROM facts JOIN places p USING (place_id)
"""

RANK_HISTORY_SQL = f"""
WITH {SCORES_CTES}, {_RANKS_CTES}
SELECT place_id, p.name AS city, obs_date, rank, total_stress_score, stress_label, rank_change
FROM rankings JOIN places p USING (place_id)
"""

FORECAST_LISTING_SQL = f"""
SELECT place_id, p.name AS city, forecast_date, model, {_r('predicted_score', 1)} AS predicted_score,
       {_r('lower_bound', 1)} AS lower_bound, {_r('upper_bound', 1)} AS upper_bound
FROM forecasts JOIN places p USING (place_id)
"""

ENTITY_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position, place_id, name, country, latitude, longitude
FROM places
"""

FORECAST_SUMMARY_SQL = f"""
WITH last AS (SELECT place_id, max(obs_date) AS last_day FROM place_metrics GROUP BY place_id),
ahead AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.place_id, f.model ORDER BY f.forecast_date) AS i
  FROM (SELECT DISTINCT ON (place_id, forecast_date, model) * FROM forecasts) f
  JOIN last l ON f.place_id = l.place_id AND f.forecast_date > l.last_day
),
summary AS (
  SELECT place_id, model, {_r('avg(predicted_score)', 1)} AS avg_next7, CAST(count(*) AS INTEGER) AS n_used
  FROM ahead WHERE i <= 7 GROUP BY place_id, model
)
SELECT place_id, model, avg_next7, n_used,
       CAST(row_number() OVER (PARTITION BY model ORDER BY avg_next7 DESC NULLS LAST, place_id) AS INTEGER) AS position
FROM summary
"""

CHECK_MISSING_SQL = f"""
WITH {SCORES_CTES},
day AS (SELECT f.*, p.name FROM facts f LEFT JOIN places p USING (place_id) WHERE obs_date = (SELECT max(obs_date) FROM facts)),
cells AS (
  SELECT obs_date, name, c.column_name, c.missing
  FROM day, LATERAL (VALUES ('congestion_index', congestion_index IS NULL), ('avg_pm25', avg_pm25 IS NULL),
    ('temp_c', temp_c IS NULL), ('cost_index', cost_index IS NULL), ('crime_score', crime_score IS NULL)) AS c(column_name, missing)
)
SELECT column_name, max(obs_date) AS check_date, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
       coalesce(list_sort(list(name) FILTER (WHERE missing AND name IS NOT NULL)), []) AS cities,
       count(*) FILTER (WHERE missing) = 0 AS passed
FROM cells GROUP BY column_name
"""

CHECK_DUPLICATES_SQL = """
SELECT place_id, obs_date, count(*) AS n FROM place_metrics GROUP BY place_id, obs_date HAVING count(*) > 1
"""

CHECK_RANGES_SQL = f"""
WITH {SCORES_CTES}
SELECT CASE WHEN total_stress_score IS NULL THEN 'null_score' ELSE 'out_of_range' END AS finding, place_id,
       p.name AS city, obs_date, total_stress_score
FROM scores LEFT JOIN places p USING (place_id)
WHERE obs_date = (SELECT max(obs_date) FROM scores)
  AND (total_stress_score IS NULL OR total_stress_score < 0 OR total_stress_score > 100)
"""

CHECK_CONSTRAINTS_SQL = """
WITH c AS (
  SELECT 'places_required' AS check_name, count(*) AS n FROM places
    WHERE name IS NULL OR country IS NULL OR latitude IS NULL OR longitude IS NULL
  UNION ALL SELECT 'places_coordinates', count(*) FROM places
    WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
  UNION ALL SELECT 'places_name_unique', count(*) FROM places
    WHERE name IN (SELECT name FROM places GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'facts_required', count(*) FROM place_metrics WHERE place_id IS NULL OR obs_date IS NULL
  UNION ALL SELECT 'facts_place_ref', count(*) FROM place_metrics
    WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM places WHERE place_id IS NOT NULL)
  UNION ALL SELECT 'forecasts_required', count(*) FROM forecasts
    WHERE place_id IS NULL OR forecast_date IS NULL OR model IS NULL
  UNION ALL SELECT 'forecasts_place_ref', count(*) FROM forecasts
    WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM places WHERE place_id IS NOT NULL)
)
SELECT check_name, n AS n_violations, n = 0 AS passed FROM c
"""
