"""DuckDB reference SQL that defines the expected results of the trend queries."""

from hazegrid.plans.common_sql import (
    CITIES,
    FEED,
    GRAINS,
    SIX_POLLUTANTS,
    STATUS_AND_ALERT,
)
from hazegrid.plans.ingestion_sql import INGEST_WIDE

_VALUE_AGGREGATES = "avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count"
_STATUS_COLUMNS = f"""
    trunc(1.4e0 * pm25)::BIGINT AS pm10_estimate, trunc(1.2e0 * pm25)::BIGINT AS index_proxy, {STATUS_AND_ALERT}"""
_DAILY_MEANS_CTE = """
days AS (SELECT location_id, parameter, datetime_utc::DATE AS day, avg(value) AS value FROM readings GROUP BY ALL)"""

RESAMPLE_HOURLY = f"""
WITH {FEED},
kept AS (
    SELECT *, date_trunc('hour', datetime_utc - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE AS hour_start
    FROM feed WHERE datetime_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, parameter, datetime_utc ORDER BY ingest_seq) = 1),
axis AS (
    SELECT parameter, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM kept GROUP BY parameter)
SELECT parameter, location_id, hour_start, avg(value) FILTER (isfinite(value)) AS mean_value,
       count(*) FILTER (isfinite(value)) AS reading_count
FROM axis JOIN (SELECT DISTINCT parameter, location_id FROM kept) USING (parameter)
LEFT JOIN kept USING (parameter, location_id, hour_start) GROUP BY ALL
"""

TIME_ROLLUP = f"""
WITH {FEED}
SELECT grain, date_trunc(grain, datetime_utc) AS period_start, location_id, parameter, {_VALUE_AGGREGATES}
FROM readings, {GRAINS} GROUP BY ALL
"""

REFRESH_DAILY_ROLLUP = f"""
WITH {FEED}
SELECT location_id, parameter, datetime_utc::DATE AS day, {_VALUE_AGGREGATES},
       count(DISTINCT first_load) AS load_count, max(first_load) AS last_load
FROM (SELECT location_id, sensor_id, parameter, datetime_utc, value, min(received_at)::DATE AS first_load
      FROM usable GROUP BY ALL)
GROUP BY ALL
"""

ROLLING_DAY_MEAN = f"""
WITH {FEED}
SELECT location_id, parameter, hour_start, value AS hourly_mean, avg(value) OVER last_day AS rolling_mean,
       (count(*) OVER last_day)::INT AS hours_used
FROM hours WINDOW last_day AS (PARTITION BY location_id, parameter ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
"""

STATION_TREND = f"""
WITH {FEED}, {_DAILY_MEANS_CTE}
SELECT location_id, parameter, count(*) AS day_count, avg(value) AS mean_value,
       CASE WHEN count(*) > 1 THEN regr_slope(value, day - DATE '2026-01-01') END AS slope_per_day
FROM days GROUP BY ALL
"""

STATION_COMPARISON = f"""
WITH {FEED}
SELECT *, avg(station_mean) OVER (PARTITION BY parameter) AS network_mean,
       station_mean / nullif(network_mean, 0) AS relative_level,
       dense_rank() OVER (PARTITION BY parameter ORDER BY round(station_mean, 6) DESC) AS station_rank
FROM (SELECT parameter, location_id, avg(value) AS station_mean, count(*) AS reading_count FROM readings GROUP BY ALL)
"""

CITY_MEAN = f"""
WITH {FEED}, {CITIES}, {_DAILY_MEANS_CTE}
SELECT city, parameter, day, avg(value) AS mean_value, count(*) AS station_count
FROM days JOIN cities USING (location_id) JOIN stations ON id = location_id
WHERE list_contains({SIX_POLLUTANTS}, parameter) AND list_has_all([s.parameter.name FOR s IN sensors], {SIX_POLLUTANTS})
GROUP BY ALL
"""

TREND_SLICE = f"""
WITH {FEED}, {CITIES},
periods AS (
    SELECT grain, date_trunc(grain, datetime_utc) AS period_start, location_id, {_VALUE_AGGREGATES}
    FROM readings JOIN cities USING (location_id) JOIN stations ON id = location_id, {GRAINS}
    WHERE parameter = 'pm25' AND city = 'tarvanpur' AND provider = 'Civic Air Board'
      AND datetime_utc::DATE BETWEEN '2025-12-28' AND '2026-01-04'
    GROUP BY ALL)
SELECT grain, period_start, avg(mean_value) AS mean_value, min(min_value) AS min_value, max(max_value) AS max_value,
       count(*) AS station_count, sum(reading_count)::BIGINT AS reading_count
FROM periods GROUP BY ALL
"""

WEEKLY_PROFILE = f"""
WITH {FEED}, {CITIES}
SELECT city, parameter, dayname(hour_start) AS day_of_week, hour(hour_start)::INT AS hour_utc,
       avg(value) AS mean_value, median(value) AS median_value, count(*) AS station_hours
FROM hours JOIN cities USING (location_id) GROUP BY ALL
"""

CITY_CURRENT_STATUS = f"""
WITH {FEED}, {CITIES},
newest AS (
    SELECT * FROM usable WHERE parameter = 'pm25' AND datetime_utc BETWEEN '2026-01-07 21:00:00' AND '2026-01-08'
    QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id ORDER BY datetime_utc DESC, ingest_seq DESC) = 1),
levels AS (
    SELECT city, count(*) AS station_count, avg(value) AS mean_value
    FROM (SELECT location_id, avg(value) AS value FROM newest GROUP BY ALL) JOIN cities USING (location_id)
    GROUP BY ALL)
SELECT *, trunc(mean_value + 1e-9)::BIGINT AS pm25, {_STATUS_COLUMNS} FROM levels
"""

INDEX_STATUS = f"""
WITH {FEED}
SELECT ingest_seq, location_id, datetime_utc, trunc(value)::BIGINT AS pm25, {_STATUS_COLUMNS}
FROM readings WHERE parameter = 'pm25'
"""

POLLUTION_EPISODES = f"""
WITH {FEED},
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_start)) AS run
    FROM pm25_hours WHERE value > 125 + 1e-9)
SELECT location_id, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*) AS duration_hours, max(value) AS peak_value, avg(value) AS mean_value,
       avg(value) / (SELECT avg(value) FROM pm25_hours) AS relative_intensity
FROM runs GROUP BY location_id, run
"""

WIDE_TO_EPISODES = f"""
WITH smoothed AS (
    SELECT location_id, location_name, date_trunc('hour', datetime_utc) AS hour_start,
           median(value) OVER (PARTITION BY location_id ORDER BY datetime_utc, file_id, line_no, column_no
                               ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS level
    FROM ({INGEST_WIDE}) WHERE datetime_utc IS NOT NULL AND value BETWEEN 0 AND 1e6),
observed AS (SELECT location_id, location_name, hour_start, avg(level) AS value FROM smoothed GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS length, lead(value) OVER series AS next
    FROM observed WINDOW series AS (PARTITION BY location_id ORDER BY hour_start)),
hours AS (
    SELECT *, false AS imputed FROM observed
    UNION ALL
    SELECT location_id, location_name, hour_start + to_hours(step), value + (next - value) * step / length, true
    FROM gaps, range(1, 7) AS steps(step) WHERE step < length AND length <= 7),
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_start)) AS run
    FROM hours WHERE value > 125 + 1e-9)
SELECT location_id, location_name, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*) AS duration_hours, count(*) FILTER (imputed) AS imputed_hours, max(value) AS peak_value,
       avg(value) AS mean_value, avg(value) / (SELECT avg(value) FROM hours) AS relative_intensity
FROM runs GROUP BY location_id, location_name, run
"""

CITY_EPISODES = f"""
WITH {FEED}, {CITIES},
placed AS (SELECT * FROM pm25_hours JOIN cities USING (location_id)),
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY city ORDER BY hour_start)) AS run
    FROM (SELECT city, hour_start, avg(value) AS level FROM placed GROUP BY ALL) WHERE level > 125 + 1e-9)
SELECT city, min(hour_start) AS episode_start, count(DISTINCT hour_start) AS duration_hours,
       max(level) AS peak_value, count(DISTINCT location_id) AS stations_reporting,
       count(DISTINCT location_id) FILTER (value > 125 + 1e-9) AS stations_affected
FROM runs JOIN placed USING (city, hour_start) GROUP BY city, run
"""

POLLUTION_SPIKES = f"""
WITH {FEED}, {CITIES}
SELECT city, parameter,
       (row_number() OVER (PARTITION BY city, parameter ORDER BY round(value, 6) DESC, hour_start, location_id))::INT
       AS position, location_id, hour_start, value AS hourly_mean,
       value / nullif(median(value) OVER (PARTITION BY location_id, parameter), 0) AS spike_ratio
FROM hours JOIN cities USING (location_id) WHERE list_contains({SIX_POLLUTANTS}, parameter) QUALIFY position <= 10
"""
