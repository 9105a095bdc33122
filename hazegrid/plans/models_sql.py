"""DuckDB reference SQL for the imputation and calibration queries."""

from hazegrid.plans.common_sql import CITIES, ERROR_METRICS, FEED, STATION_POINTS


def _estimate_ctes(hourly_table: str) -> str:
    """Build the CTEs for ``estimates``: an hourly spine per series with observed, interpolated and modelled values."""
    return f"""
axis AS (
    SELECT location_id, parameter,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM {hourly_table} GROUP BY location_id, parameter),
others AS (
    SELECT axis.*, avg(other.value) AS x FROM axis JOIN {hourly_table} other USING (parameter, hour_start)
    WHERE other.location_id != axis.location_id GROUP BY ALL),
spine AS (
    SELECT *, epoch(hour_start) / 3600 AS h, CASE WHEN value IS NOT NULL THEN {{'h': h, 'v': value}} END AS anchor
    FROM axis LEFT JOIN {hourly_table} USING (location_id, parameter, hour_start)
    LEFT JOIN others USING (location_id, parameter, hour_start)),
fits AS (
    SELECT location_id, parameter, regr_intercept(value, x) AS intercept, regr_slope(value, x) AS slope
    FROM spine WHERE value IS NOT NULL AND x IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 24 AND max(x) - min(x) > 1e-6),
anchored AS (
    SELECT *, max(anchor) OVER (PARTITION BY location_id, parameter ORDER BY h) AS a,
              min(anchor) OVER (PARTITION BY location_id, parameter ORDER BY h DESC) AS b
    FROM spine),
estimates AS (
    SELECT *, intercept + slope * x AS model,
           CASE WHEN value IS NULL AND b.h - a.h <= 7 THEN a.v + (b.v - a.v) * (h - a.h) / (b.h - a.h) END AS linear
    FROM anchored LEFT JOIN fits USING (location_id, parameter))"""


IMPUTE_LINEAR = f"""
WITH {FEED}, {_estimate_ctes("hours")}
SELECT location_id, parameter, hour_start, coalesce(value, linear) AS value, linear IS NOT NULL AS imputed
FROM estimates
"""

IMPUTE_MODEL = f"""
WITH {FEED}, {_estimate_ctes("hours")}
SELECT location_id, parameter, hour_start, model AS value, intercept, slope FROM estimates WHERE estimates.value IS NULL
"""

COMPARE_IMPUTATION = f"""
WITH {FEED},
visible AS (SELECT * FROM hours WHERE (epoch(hour_start)::BIGINT // 3600 - location_id) % 10 != 0),
{_estimate_ctes("visible")},
scored AS (
    SELECT parameter, linear - hours.value AS linear, model - hours.value AS model
    FROM estimates JOIN hours USING (location_id, parameter, hour_start)
    WHERE estimates.linear IS NOT NULL AND estimates.model IS NOT NULL)
SELECT parameter, method, {ERROR_METRICS}
FROM (SELECT parameter, 'linear' AS method, linear AS miss FROM scored
      UNION ALL SELECT parameter, 'model', model FROM scored)
GROUP BY ALL
"""

IMPUTATION_IMPACT = f"""
WITH {FEED}, {_estimate_ctes("pm25_hours")},
filled AS (
    SELECT location_id, strategy,
           coalesce(value, CASE strategy WHEN 'linear' THEN linear WHEN 'model' THEN model END) AS level,
           level > 125 + 1e-9 AS high,
           lag(high) OVER (PARTITION BY location_id, strategy ORDER BY hour_start) AS was_high
    FROM estimates, (VALUES ('none'), ('linear'), ('model')) AS strategies(strategy))
SELECT location_id, strategy, count(level) AS hour_count, avg(level) AS mean_value,
       count(*) FILTER (high) AS high_hours, count(*) FILTER (high AND was_high IS NOT TRUE) AS episode_count
FROM filled GROUP BY ALL
"""

_CITY_RATIO_CTES = f"""
{FEED}, {CITIES},
sensor_hours AS (
    SELECT location_id, sensor_id, city, date_trunc('hour', datetime_utc) AS hour_start, avg(value) AS value
    FROM readings JOIN cities USING (location_id) WHERE parameter = 'pm25' GROUP BY ALL),
ratios AS (
    SELECT *, value / median(value) OVER moment AS ratio FROM sensor_hours
    WINDOW moment AS (PARTITION BY city, hour_start)
    QUALIFY count(*) OVER moment >= 3 AND median(value) OVER moment > 0)"""

DRIFT_ONSET = f"""
WITH RECURSIVE {_CITY_RATIO_CTES},
series AS (
    SELECT [location_id, sensor_id] AS sensor, city, list(least(ratio, 3) ORDER BY hour_start) AS levels,
           list(hour_start ORDER BY hour_start) AS starts
    FROM ratios GROUP BY ALL),
segments(sensor, low, high, score) AS (
    SELECT sensor, 0::BIGINT, len(levels), NULL::DOUBLE FROM series
    UNION ALL
    SELECT sensor, unnest([low, cut]), unnest([cut, high]), unnest([NULL, worth])
    FROM (FROM (SELECT sensor, low, high, cut, sqrt((cut - low) * (high - cut) / (high - low))
                       * abs(list_avg(levels[low + 1:cut]) - list_avg(levels[cut + 1:high])) AS worth
                FROM (SELECT sensor, low, high, unnest(range(low + 24, high - 23)) AS cut FROM segments)
                JOIN series USING (sensor)
                QUALIFY worth >= max(worth) OVER (PARTITION BY sensor, low) - 1e-9)
          QUALIFY cut = min(cut) OVER (PARTITION BY sensor, low))
    WHERE worth > 1 + 1e-9),
cuts AS (
    SELECT *, lag(low, 1, 0) OVER along AS since, coalesce(lead(low) OVER along, len(levels)) AS until
    FROM segments JOIN series USING (sensor) WHERE score IS NOT NULL WINDOW along AS (PARTITION BY sensor ORDER BY low))
SELECT sensor[1] AS location_id, sensor[2] AS sensor_id, starts[low + 1] AS onset_hour, city, score,
       list_avg(levels[since + 1:low]) AS ratio_before, list_avg(levels[low + 1:until]) AS ratio_after,
       low - since AS hours_before, until - low AS hours_after
FROM cuts
"""

CORRECT_DRIFT = f"""
WITH onsets AS ({DRIFT_ONSET}),
steps AS (
    SELECT *, first_value(ratio_before) OVER along / nullif(ratio_after, 0) AS factor
    FROM onsets WINDOW along AS (PARTITION BY location_id, sensor_id ORDER BY onset_hour)),
usable AS (
    SELECT * REPLACE (datetime_utc::TIMESTAMP AS datetime_utc) FROM measurements
    WHERE parameter = 'pm25' AND datetime_utc IS NOT NULL AND value BETWEEN 0 AND 1e6)
SELECT ingest_seq, usable.location_id, usable.sensor_id, datetime_utc, value,
       CASE WHEN factor BETWEEN 0.4 AND 2.5 THEN factor END AS gain, value * gain AS corrected_value,
       if(gain IS NULL, 'beyond_repair', 'corrected') AS verdict
FROM usable ASOF JOIN steps
  ON usable.location_id = steps.location_id AND usable.sensor_id = steps.sensor_id AND datetime_utc >= onset_hour
"""

CALIBRATION_DRIFT = f"""
WITH {_CITY_RATIO_CTES}
SELECT location_id, sensor_id, city, count(*) AS hour_count, avg(ratio) AS mean_ratio,
       regr_slope(ratio, epoch(hour_start - TIMESTAMP '2026-01-01') / 86400) AS drift_per_day
FROM ratios GROUP BY ALL HAVING count(*) >= 24
"""

CALIBRATE_SENSORS = f"""
WITH {FEED}, {STATION_POINTS},
active AS (SELECT * FROM points SEMI JOIN pm25_hours USING (location_id)),
pairs AS (
    SELECT a.location_id, b.location_id AS monitor_id,
           sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
    FROM active a, active b WHERE NOT a.is_monitor AND b.is_monitor
    QUALIFY row_number() OVER (PARTITION BY a.location_id ORDER BY distance, b.location_id) = 1),
shared AS (
    SELECT pairs.location_id, own.value AS x, monitor.value AS y
    FROM pairs JOIN pm25_hours own USING (location_id)
    JOIN pm25_hours monitor ON monitor.location_id = monitor_id AND monitor.hour_start = own.hour_start),
fits AS (
    SELECT location_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           sqrt(avg((y - x) ** 2)) AS rmse_before
    FROM shared GROUP BY ALL HAVING count(*) >= 24 AND max(x) - min(x) > 1e-6)
SELECT location_id, monitor_id, distance, count(x) AS hour_count, intercept, slope, rmse_before,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_after
FROM pairs LEFT JOIN shared USING (location_id) LEFT JOIN fits USING (location_id) GROUP BY ALL
"""

FIT_PM10_RATIO = f"""
WITH {FEED}, {CITIES},
pairs AS (
    SELECT city, fine.value AS x, coarse.value AS y
    FROM pm25_hours fine JOIN hours coarse USING (location_id, hour_start) JOIN cities USING (location_id)
    WHERE coarse.parameter = 'pm10')
SELECT city, count(*) AS pair_count, ratio, sqrt(avg((y - ratio * x) ** 2)) AS rmse_fitted,
       sqrt(avg((y - 1.4 * x) ** 2)) AS rmse_fixed
FROM pairs JOIN (SELECT city, sum(x * y) / nullif(sum(x * x), 0) AS ratio FROM pairs GROUP BY ALL) USING (city)
GROUP BY ALL
"""
