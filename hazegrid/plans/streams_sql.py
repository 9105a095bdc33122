"""DuckDB reference SQL for the streaming jobs' final tables, treating all input as a single batch."""

from hazegrid.plans.common_sql import (
    CITIES,
    FEED,
    HARMONIZED,
    IN_BOX,
    SENSOR_ENTRIES,
    SIX_POLLUTANTS,
    STATUS_AND_ALERT,
    interpolation_ctes,
    trim,
)
from hazegrid.plans.ingestion_sql import LATEST_ITEMS, POLLED

_ON_TIME_READINGS_CTE = """
on_time AS (
    SELECT DISTINCT location_id, sensor_id, parameter, datetime_utc, value
    FROM usable WHERE received_at <= datetime_utc + INTERVAL 3 HOUR)"""

STREAM_INGEST_POLLS = f"""
WITH {POLLED}
SELECT DISTINCT location_id, sensor_id, datetime_utc, value, location_name FROM polled JOIN domestic USING (location_id)
WHERE location_id != 0 AND datetime_utc IS NOT NULL AND value IS NOT NULL
"""

STREAM_HARMONIZE = f"""
WITH {HARMONIZED}
SELECT ingest_seq, location_id, sensor_id, datetime_utc, parameter_normalized, value_standardized, unit_standard,
       quality_flags
FROM harmonized
QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc, value ORDER BY ingest_seq) = 1
"""

STREAM_LATEST = f"""
WITH {LATEST_ITEMS}
SELECT parameter, sensor_id, location_id, datetime_utc, value, lat, lon,
       CASE WHEN parameter = 'pm25' THEN trunc(1.2e0 * trunc(value))::BIGINT END AS index_proxy, {STATUS_AND_ALERT}
FROM latest WHERE sensor_id IS NOT NULL AND datetime_utc IS NOT NULL AND value BETWEEN 0 AND 1e6 AND {IN_BOX}
QUALIFY row_number() OVER (
    PARTITION BY parameter, sensor_id ORDER BY datetime_utc DESC, poll_id DESC, page DESC, position DESC) = 1
"""

STREAM_HOURLY = f"""
WITH {FEED}, {_ON_TIME_READINGS_CTE}
SELECT location_id, parameter, date_trunc('hour', datetime_utc) AS hour_start, avg(value) AS mean_value,
       count(*) AS reading_count
FROM on_time GROUP BY ALL
"""

STREAM_GRID = (
    f"WITH {FEED}, {interpolation_ctes('pm25_hours', 'hour_start')} SELECT * FROM grid"
)

STREAM_EPISODES = f"""
WITH {FEED}, {_ON_TIME_READINGS_CTE},
breaks AS (
    SELECT *, datetime_utc > lag(datetime_utc) OVER (PARTITION BY location_id ORDER BY datetime_utc) + INTERVAL 3 HOUR
              AS after_break
    FROM on_time WHERE parameter = 'pm25' AND value > 125)
SELECT location_id, min(datetime_utc) AS first_time, max(datetime_utc) AS last_time, max(value) AS peak_value,
       count(*) AS reading_count
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY location_id ORDER BY datetime_utc) AS episode
      FROM breaks)
GROUP BY location_id, episode
"""

STREAM_ALERTS = f"""
WITH {FEED},
accepted AS (
    SELECT ingest_seq, location_id, sensor_id, datetime_utc, trunc(1.2e0 * trunc(value))::BIGINT AS index_proxy
    FROM usable WHERE parameter = 'pm25'
    QUALIFY (datetime_utc > max(datetime_utc) OVER (PARTITION BY location_id, sensor_id ORDER BY received_at, ingest_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE)
SELECT *, CASE WHEN index_proxy > 150 THEN 'raised' ELSE 'cleared' END AS change FROM accepted
QUALIFY (index_proxy > 150)
     != lag(index_proxy > 150, 1, false) OVER (PARTITION BY location_id, sensor_id ORDER BY datetime_utc)
"""

STREAM_SILENT_SENSORS = f"""
WITH {FEED}
SELECT location_id, sensor_id, parameter, max(datetime_utc) AS last_time, count(*) AS delivery_count,
       count(*) FILTER (received_at > datetime_utc + INTERVAL 3 HOUR) AS late_count,
       max(datetime_utc) + INTERVAL 3 HOUR < (SELECT max(datetime_utc) FROM feed) AS silent
FROM feed WHERE datetime_utc IS NOT NULL GROUP BY location_id, sensor_id, parameter
"""


def _on_time_ctes(parameters: str) -> str:
    """Build the CTEs for readings that arrived neither late nor early (``counted``) and their ``closed_hours``."""
    return f"""
{FEED},
counted AS (
    SELECT DISTINCT location_id, sensor_id, parameter, datetime_utc, value FROM usable
    WHERE list_contains({parameters}, parameter)
      AND received_at > datetime_utc - INTERVAL 1 HOUR AND received_at <= datetime_utc + INTERVAL 3 HOUR),
closing AS (SELECT max(datetime_utc) - INTERVAL 4 HOUR AS closed_until FROM counted),
closed_hours AS (
    SELECT location_id, parameter, date_trunc('hour', datetime_utc) AS hour_start, avg(value) AS value, count(*) AS n
    FROM counted, closing WHERE hour_start + INTERVAL 1 HOUR <= closed_until GROUP BY ALL)"""


STREAM_CITY_BULLETIN = f"""
WITH {_on_time_ctes(SIX_POLLUTANTS)}, {CITIES}
SELECT city, parameter, hour_start, avg(value) AS mean_value, max(value) AS peak_value, count(*) AS station_count,
       sum(n)::BIGINT AS reading_count
FROM closed_hours JOIN cities USING (location_id) JOIN stations ON id = location_id
WHERE list_has_all([s.parameter.name FOR s IN sensors], {SIX_POLLUTANTS}) GROUP BY ALL
"""

BULLETIN_ERRATA = f"""
WITH published AS ({STREAM_CITY_BULLETIN}), {FEED}, {CITIES},
delivered AS (
    SELECT DISTINCT location_id, sensor_id, parameter, datetime_utc, value FROM usable
    WHERE list_contains({SIX_POLLUTANTS}, parameter) AND received_at > datetime_utc - INTERVAL 1 HOUR
      AND datetime_utc < (SELECT max(hour_start) + INTERVAL 1 HOUR FROM published)),
full_hours AS (
    SELECT location_id, parameter, date_trunc('hour', datetime_utc) AS hour_start, avg(value) AS value, count(*) AS n
    FROM delivered GROUP BY ALL),
settled AS (
    SELECT city, parameter, hour_start, avg(value) AS mean_value, max(value) AS peak_value, count(*) AS station_count,
           sum(n)::BIGINT AS reading_count
    FROM full_hours JOIN cities USING (location_id) JOIN stations ON id = location_id
    WHERE list_has_all([s.parameter.name FOR s IN sensors], {SIX_POLLUTANTS}) GROUP BY ALL)
SELECT settled.*, was.mean_value AS published_mean,
       settled.reading_count - coalesce(was.reading_count, 0) AS added_readings,
       if(was.reading_count IS NULL, 'added', 'revised') AS change,
       parameter = 'pm25' AND (settled.mean_value > 125 + 1e-9) != (coalesce(was.mean_value, 0) > 125 + 1e-9) AS crossed
FROM settled LEFT JOIN published AS was USING (city, parameter, hour_start) WHERE added_readings > 0
"""

# Per pollutant: averaging window and minimum coverage in hours, µg/m³ per ppb, feed unit, and AQI breakpoints.
_INDEX_RULES = """
rules(parameter, span, needed, per_ppb, feed_unit, tops) AS (VALUES
    ('pm25', 24, 16, NULL, 'µg/m³', [0, 30, 60, 90, 120, 250]),
    ('pm10', 24, 16, NULL, 'µg/m³', [0, 50, 100, 250, 350, 430]),
    ('no2', 24, 16, 46.01e0 / 24.45, 'ppb', [0, 40, 80, 180, 280, 400]),
    ('so2', 24, 16, 64.07e0 / 24.45, 'ppb', [0, 40, 80, 380, 800, 1600]),
    ('co', 8, 6, 28.01e0 / 24.45, 'ppm', [0, 1000, 2000, 10000, 17000, 34000]),
    ('o3', 8, 6, 48e0 / 24.45, 'ppb', [0, 50, 100, 168, 208, 748]))"""


def _microgram_factor_sql(unit_col: str) -> str:
    return f"""
        CASE WHEN {unit_col} IN ('µg/m³', 'ug/m3', 'ug/m³', 'μg/m3', 'μg/m³') THEN 1
             WHEN {unit_col} IN ('mg/m³', 'mg/m3') THEN 1000
             WHEN {unit_col} IN ('ppb', 'ppb (air quality)') THEN per_ppb
             WHEN {unit_col} IN ('ppm', 'ppm (air quality)') THEN 1000 * per_ppb END"""


STREAM_ROLLING_INDEX = f"""
WITH {_on_time_ctes(SIX_POLLUTANTS)}, {SENSOR_ENTRIES}, {_INDEX_RULES},
listed AS (
    SELECT location_id, position, sensor.parameter.name AS parameter, {trim("sensor.parameter.units")} AS unit
    FROM entries),
factors AS (
    SELECT location_id, parameter, arg_min({_microgram_factor_sql("unit")}, position) AS factor
    FROM listed JOIN rules USING (parameter) GROUP BY ALL),
spread AS (
    SELECT location_id, parameter, value, hour_start + to_hours(unnest(generate_series(1, span))) AS hour_end
    FROM closed_hours JOIN rules USING (parameter)),
means AS (
    SELECT location_id, parameter, hour_end, avg(value) AS value, count(*) AS n
    FROM spread WHERE hour_end <= (FROM closing) GROUP BY ALL),
scores AS (
    SELECT location_id, parameter, hour_end, n >= needed AS covered, [0, 50, 100, 200, 300, 400] AS marks,
           value * coalesce(factor, {_microgram_factor_sql("feed_unit")}) AS level,
           1 + (level > tops[2])::INT + (level > tops[3])::INT + (level > tops[4])::INT + (level > tops[5])::INT AS k,
           marks[k] + (level - tops[k]) * (marks[k + 1] - marks[k]) / (tops[k + 1] - tops[k]) AS unrounded,
           round(least(unrounded, 500) + 1e-9)::INT AS score
    FROM means JOIN rules USING (parameter) LEFT JOIN factors USING (location_id, parameter)
    WHERE span = 24 OR n >= needed),
judged AS (
    SELECT location_id, hour_end, count(*) FILTER (covered) AS pollutant_count,
           pollutant_count < 3 OR NOT bool_or(covered AND parameter LIKE 'pm%') AS provisional,
           max(score) FILTER (parameter = 'pm25') AS pm25_index, max(score) FILTER (parameter = 'pm10') AS pm10_index,
           max(score) FILTER (parameter = 'no2') AS no2_index, max(score) FILTER (parameter = 'so2') AS so2_index,
           max(score) FILTER (parameter = 'co') AS co_index, max(score) FILTER (parameter = 'o3') AS o3_index
    FROM scores GROUP BY location_id, hour_end)
SELECT location_id, hour_end, score AS aqi,
       CASE WHEN score <= 50 THEN 'Good' WHEN score <= 100 THEN 'Satisfactory' WHEN score <= 200 THEN 'Moderate'
            WHEN score <= 300 THEN 'Poor' WHEN score <= 400 THEN 'Very Poor' ELSE 'Severe' END AS category,
       parameter AS leading_pollutant, provisional, judged.* EXCLUDE (location_id, hour_end, provisional)
FROM judged JOIN scores USING (location_id, hour_end) WHERE covered OR provisional
QUALIFY row_number() OVER (PARTITION BY location_id, hour_end ORDER BY score DESC, parameter DESC) = 1
"""

STREAM_EPISODE_REPORTS = f"""
WITH {_on_time_ctes("['pm25']")},
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_start)) AS run
    FROM closed_hours WHERE value > 125 + 1e-9)
SELECT location_id, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*) AS duration_hours, max(value) AS peak_value, avg(value) AS mean_value
FROM runs GROUP BY location_id, run HAVING episode_end + INTERVAL 1 HOUR <= (FROM closing)
"""

STREAM_CITY_EPISODES = f"""
WITH {_on_time_ctes("['pm25']")}, {CITIES},
city_hours AS (
    SELECT city, hour_start, avg(value) AS level, count(*) AS reporting,
           count(*) FILTER (value > 125 + 1e-9) AS affected
    FROM closed_hours JOIN cities USING (location_id) GROUP BY ALL),
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY city ORDER BY hour_start)) AS run
    FROM city_hours WHERE level > 125 + 1e-9)
SELECT city, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*) AS duration_hours, max(level) AS peak_value, avg(level) AS mean_value,
       max(reporting) AS most_reporting, max(affected) AS most_affected,
       sum(affected) / sum(reporting) AS affected_share
FROM runs GROUP BY city, run HAVING episode_end + INTERVAL 1 HOUR <= (FROM closing)
"""

STREAM_EXPIRING_VIEW = f"""
WITH {FEED},
boxed AS (SELECT id AS location_id, coordinates.latitude AS lat, coordinates.longitude AS lon FROM stations),
fresh AS (
    SELECT feed.*, datetime_utc + INTERVAL 3 HOUR AS expires FROM feed JOIN boxed USING (location_id)
    WHERE parameter IN ('pm10', 'pm25', 'o3') AND {IN_BOX} AND received_at <= expires),
breaks AS (
    SELECT *, received_at > max(expires) OVER (
        PARTITION BY location_id, sensor_id, parameter ORDER BY received_at, ingest_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_break
    FROM fresh),
stays AS (
    SELECT *, count(*) FILTER (after_break) OVER (
        PARTITION BY location_id, sensor_id, parameter ORDER BY received_at, ingest_seq) AS stay
    FROM breaks)
SELECT location_id, sensor_id, parameter, min(received_at) AS entered_at,
       CASE WHEN max(expires) < (SELECT max(received_at) FROM fresh) THEN max(expires) END AS left_at,
       count(*) AS delivery_count, max(datetime_utc) AS newest_time,
       last(CASE WHEN isfinite(value) THEN value END ORDER BY datetime_utc, ingest_seq) AS newest_value
FROM stays GROUP BY location_id, sensor_id, parameter, stay
"""

STREAM_PM_PAIRS = f"""
WITH {_on_time_ctes("['pm25', 'pm10']")},
minutes AS (
    SELECT location_id, parameter, date_trunc('minute', datetime_utc) AS start, avg(value) AS value
    FROM counted GROUP BY ALL)
SELECT coalesce(a.location_id, b.location_id) AS location_id, a.start AS pm25_time, b.start AS pm10_time,
       a.value AS pm25_value, b.value AS pm10_value,
       CASE WHEN b.start IS NULL THEN 'pm25_only' WHEN a.start IS NULL THEN 'pm10_only'
            WHEN a.value - b.value > 1e-9 THEN 'implausible' ELSE 'paired' END AS status
FROM (FROM minutes WHERE parameter = 'pm25') a FULL JOIN (FROM minutes WHERE parameter = 'pm10') b
  ON a.location_id = b.location_id AND b.start BETWEEN a.start - INTERVAL 15 MINUTE AND a.start + INTERVAL 15 MINUTE
"""
