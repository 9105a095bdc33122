"""DuckDB reference SQL for the data quality queries."""

from hazegrid.plans.common_sql import (
    SENSOR_CATALOGUE,
    FEED,
    HARMONIZED,
    LABELS,
    SENSOR_ENTRIES,
    TYPED_RAW,
    COORDINATES_IN_RANGE,
    harmonized,
    clean_light_sql,
    trim,
    parse_naive_timestamp,
)

_FENCES = """
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"""
_IS_OUTLIER = "q3 > q1 AND (value < lower_bound - 1e-9 OR value > upper_bound + 1e-9)"
_FILLED_LABELS = ", ".join(
    f"coalesce({trim(label)}, 'unknown') AS {label}" for label in LABELS
)

CLEAN_STRICT = f"""
WITH {TYPED_RAW},
kept AS (
    SELECT * FROM typed
    WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL AND datetime_utc IS NOT NULL AND value >= 0
      AND {COORDINATES_IN_RANGE})
SELECT kept.* REPLACE ({_FILLED_LABELS}), datetime_utc::DATE AS date, hour(datetime_utc)::INT AS hour_utc,
       dayname(datetime_utc) AS day_of_week, strftime(datetime_utc, '%Y-%m') AS month,
       coordinates_latitude IS NOT NULL AND coordinates_longitude IS NOT NULL AS has_coordinates
FROM kept, (SELECT {_FENCES} FROM kept) WHERE NOT ({_IS_OUTLIER})
QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc, value ORDER BY ingest_seq) = 1
"""

CLEAN_LIGHT = f"WITH {TYPED_RAW} {clean_light_sql('ingest_seq')}"

CLEANING_IMPACT = f"""
WITH {HARMONIZED},
kept AS (
    SELECT 'none' AS cleaning, ingest_seq, true AS stays FROM raw_readings
    UNION ALL SELECT 'light', ingest_seq, true FROM ({CLEAN_LIGHT})
    UNION ALL SELECT 'strict', ingest_seq, true FROM ({CLEAN_STRICT}))
SELECT location_id, parameter_normalized AS parameter, unit_standard AS unit, cleaning, count(stays) AS reading_count,
       count(*) - count(stays) AS removed_count, avg(value_standardized) FILTER (stays) AS mean_value,
       max(value_standardized) FILTER (stays) AS peak_value
FROM (FROM harmonized, (VALUES ('none'), ('light'), ('strict')) AS cleanings(cleaning))
LEFT JOIN kept USING (cleaning, ingest_seq)
WHERE location_id IS NOT NULL AND isfinite(value_standardized) GROUP BY 1, 2, 3, 4
"""

BACKFILL_PARAMETERS = f"""
WITH {TYPED_RAW}, {SENSOR_CATALOGUE}
SELECT ingest_seq, sensor_id, coalesce(nullif(parameter, ''), entry.name) AS parameter,
       coalesce(nullif(units, ''), entry.units) AS units, entry IS NOT NULL AS matched
FROM typed LEFT JOIN catalogued USING (sensor_id)
WHERE coalesce(typed.parameter, '') = '' OR coalesce(typed.units, '') = ''
"""

NULL_PROFILE = """
WITH counts AS (
    UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(* EXCLUDE (ingest_seq)), '')) FROM raw_readings)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT *, round_even(100e0 * null_count / (SELECT nullif(count(*), 0) FROM raw_readings), 2) AS null_percent,
       (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS position
FROM counts
"""

MESSY_ROWS = f"""
WITH {TYPED_RAW}
SELECT raw.*, typed.datetime_utc AS datetime_utc_parsed, {parse_naive_timestamp("raw.datetime_local")} AS datetime_local_parsed
FROM raw_readings AS raw JOIN typed USING (ingest_seq)
WHERE typed.datetime_utc IS NULL OR {trim("raw.location_name")} IN ('', '<NA>')
   OR abs(typed.coordinates_latitude) > 90 OR abs(typed.coordinates_longitude) > 180
"""

IQR_OUTLIERS = f"""
WITH {TYPED_RAW}
SELECT ingest_seq, location_id, sensor_id, value AS value_num, 'IQR' AS outlier_rule, lower_bound, upper_bound
FROM typed, (SELECT {_FENCES} FROM typed) WHERE {_IS_OUTLIER}
"""

IQR_OUTLIERS_BY_PARAMETER = f"""
WITH {TYPED_RAW}, {harmonized("typed")},
standard AS (
    SELECT ingest_seq, location_id, parameter_normalized AS parameter, unit_standard AS unit, datetime_utc,
           value_standardized AS value
    FROM harmonized)
SELECT standard.*, lower_bound, upper_bound
FROM standard JOIN (SELECT parameter, unit, {_FENCES} FROM standard GROUP BY 1, 2) USING (parameter, unit)
WHERE {_IS_OUTLIER}
"""

IQR_OUTLIERS_BY_STATION = f"""
WITH finite AS (SELECT * FROM measurements WHERE isfinite(value))
SELECT ingest_seq, location_id, parameter, value, lower_bound, upper_bound
FROM finite JOIN (SELECT location_id, parameter, {_FENCES} FROM finite GROUP BY 1, 2) USING (location_id, parameter)
WHERE {_IS_OUTLIER}
"""

JUMP_NOISE = f"""
WITH {TYPED_RAW},
changes AS (
    SELECT ingest_seq, sensor_id, value AS value_num, datetime_utc AS datetime_utc_parsed,
           abs(value - lag(value) OVER (PARTITION BY sensor_id ORDER BY datetime_utc, ingest_seq)) AS value_diff
    FROM typed WHERE sensor_id IS NOT NULL AND datetime_utc IS NOT NULL AND value IS NOT NULL)
SELECT changes.*, 'sudden_jump' AS noise_rule,
       CASE WHEN q[3] = q[1] THEN q[2] ELSE q[3] + 1.5 * (q[3] - q[1]) END AS jump_threshold
FROM changes, (SELECT quantile_cont(value_diff, [0.25, 0.5, 0.75]) AS q FROM changes)
WHERE value_diff > jump_threshold + 1e-9
"""

QUALITY_AUDIT = f"""
SELECT 'input_rows' AS metric, count(*) AS value FROM raw_readings
UNION ALL SELECT 'columns_with_nulls', count(*) FROM ({NULL_PROFILE}) WHERE null_count > 0
UNION ALL SELECT 'messy_rows', count(*) FROM ({MESSY_ROWS})
UNION ALL SELECT 'outlier_rows', count(*) FROM ({IQR_OUTLIERS})
UNION ALL SELECT 'noise_rows', count(*) FROM ({JUMP_NOISE})
UNION ALL SELECT 'cleaned_rows', count(*) FROM ({CLEAN_STRICT})
"""


def _drift_detection_sql(keys: str) -> str:
    """Build the SQL that selects drifting rows from the ``series`` CTE, partitioned by ``keys``."""
    return f"""
SELECT *, avg(value) OVER around AS rolling_mean, stddev_samp(value) OVER around AS rolling_std,
       abs(value - rolling_mean) / (rolling_std + 0.1) AS drift_score
FROM series
WINDOW around AS (PARTITION BY {keys} ORDER BY datetime_utc, ingest_seq ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
QUALIFY drift_score > 3 AND NOT isnan(drift_score) AND count(*) OVER (PARTITION BY {keys}) >= 24"""


SENSOR_DRIFT = f"""
WITH {FEED},
series AS (
    SELECT ingest_seq, location_id, parameter, datetime_utc, CASE WHEN isfinite(value) THEN value END AS value
    FROM feed WHERE datetime_utc IS NOT NULL)
{_drift_detection_sql("location_id, parameter")}
"""

HARMONIZED_DRIFT = f"""
WITH {HARMONIZED},
series AS (
    SELECT ingest_seq, location_id, parameter_normalized AS parameter, unit_standard AS unit, datetime_utc,
           value_standardized AS value
    FROM harmonized WHERE location_id IS NOT NULL)
{_drift_detection_sql("location_id, parameter, unit")}
"""

STUCK_SENSORS = f"""
WITH {FEED},
firsts AS (
    SELECT location_id, sensor_id, parameter, datetime_utc, arg_min(value, ingest_seq) AS value
    FROM feed WHERE datetime_utc IS NOT NULL AND isfinite(feed.value) GROUP BY ALL),
marked AS (
    SELECT *, (value = lag(value) OVER series AND datetime_utc <= lag(datetime_utc) OVER series + INTERVAL 3 HOUR)
              IS NOT TRUE AS starts
    FROM firsts WINDOW series AS (PARTITION BY location_id, sensor_id, parameter ORDER BY datetime_utc)),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY location_id, sensor_id, parameter ORDER BY datetime_utc) AS run
    FROM marked)
SELECT location_id, sensor_id, parameter, min(datetime_utc) AS run_start, max(datetime_utc) AS run_end,
       (epoch_us(run_end) - epoch_us(run_start)) / 3.6e9 AS duration_hours, min(value) AS value,
       count(*) AS reading_count
FROM runs GROUP BY location_id, sensor_id, parameter, run HAVING duration_hours >= 6
"""

CONFLICTING_TIMESTAMPS = f"""
WITH {FEED}
SELECT location_id, sensor_id, parameter, datetime_utc, count(*) AS row_count, count(DISTINCT v) AS value_count,
       min(ingest_seq) AS kept_seq, first(v ORDER BY ingest_seq) AS kept_value, min(v) AS min_value,
       max(v) AS max_value, count(DISTINCT v) > 1 AS conflict
FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM feed WHERE datetime_utc IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
"""

SMOOTH_NOISE = f"""
WITH {FEED}
SELECT *, median(value) OVER (PARTITION BY location_id, sensor_id, parameter ORDER BY datetime_utc, ingest_seq
                              ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smoothed_value
FROM readings
"""

SENSOR_OUTAGES = f"""
WITH {FEED}
SELECT location_id, sensor_id, parameter,
       lag(datetime_utc) OVER (PARTITION BY location_id, sensor_id, parameter ORDER BY datetime_utc) AS last_seen,
       datetime_utc AS next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) / 3.6e9 AS gap_hours
FROM feed WHERE datetime_utc IS NOT NULL AND isfinite(value) QUALIFY gap_hours > 3
"""

DATA_COMPLETENESS = f"""
WITH {FEED}, {SENSOR_ENTRIES},
pairs AS (
    SELECT location_id, parameter, bool_or(listed) AS in_catalogue
    FROM (SELECT location_id, parameter, false AS listed FROM feed
          UNION ALL SELECT location_id, sensor.parameter.name, true FROM entries)
    WHERE parameter IS NOT NULL GROUP BY ALL)
SELECT location_id, parameter, in_catalogue, expected_hours, count(hour_start) AS covered_hours,
       count(hour_start) / nullif(expected_hours, 0) AS completeness
FROM pairs LEFT JOIN hours USING (location_id, parameter),
     (SELECT coalesce(date_diff('hour', min(hour_start), max(hour_start)) + 1, 0) AS expected_hours FROM hours)
GROUP BY 1, 2, 3, 4
"""
