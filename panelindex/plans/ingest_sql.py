"""Reference SQL (DuckDB dialect) for the ingest jobs whose result SQL can state exactly."""

from __future__ import annotations

# The calendar over the fact span: one row per day, English names, Monday-start week number
# (%W: days before the first Monday are week 0), and meteorological seasons.
CALENDAR_DIMENSION_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM place_metrics
)
SELECT d AS date_id, d AS full_date, year(d) AS year, month(d) AS month, monthname(d) AS month_name,
       day(d) AS day, dayname(d) AS weekday, CAST(strftime(d, '%W') AS INTEGER) AS week_num,
       quarter(d) AS quarter,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
FROM days
"""
