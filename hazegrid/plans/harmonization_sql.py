"""DuckDB SQL that specifies the results of the harmonization queries."""

from hazegrid.plans.common_sql import GRAINS, HARMONIZED, TYPED_RAW
from hazegrid.plans.ingestion_sql import INGEST_WIDE

HARMONIZE_READINGS = f"""
WITH {HARMONIZED}
SELECT * EXCLUDE (target, factor, shift, quality_flags), year(datetime_utc)::INT AS year,
       month(datetime_utc)::INT AS month, day(datetime_utc)::INT AS day, hour(datetime_utc)::INT AS hour,
       minute(datetime_utc)::INT AS minute, dayname(datetime_utc) AS day_of_week,
       weekofyear(datetime_utc)::INT AS week_of_year, quality_flags
FROM harmonized
"""

_GAPS_CTE = """
gaps AS (
    SELECT *, CASE WHEN sensor_id IS NOT NULL THEN (epoch_us(datetime_utc) - lag(epoch_us(datetime_utc))
              OVER (PARTITION BY location_id, sensor_id ORDER BY datetime_utc, ingest_seq)) / 3.6e9 END AS gap_hours
    FROM typed WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL)"""
_GAP_AGGREGATES = """
    avg(gap_hours) AS avg_frequency_hours, min(gap_hours) AS min_frequency_hours,
    max(gap_hours) AS max_frequency_hours"""

WIDE_TO_FREQUENCY_REPORT = f"""
WITH typed AS (SELECT *, [file_id, line_no, column_no] AS ingest_seq FROM ({INGEST_WIDE})), {_GAPS_CTE}
SELECT location_id, location_name, count(*) AS measurement_count,
       count(*) FILTER (value IS NULL OR value < 0 OR value > 1e6) AS flagged_count, {_GAP_AGGREGATES}
FROM gaps GROUP BY ALL
"""

RAW_TO_ROLLUPS = f"""
WITH {HARMONIZED},
firsts AS (
    SELECT * FROM harmonized WHERE location_id IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc, value ORDER BY ingest_seq) = 1)
SELECT grain, date_trunc(grain, datetime_utc) AS period_start, location_id, parameter_normalized AS parameter,
       unit_standard AS unit, avg(value_standardized) AS mean_value, count(*) AS reading_count
FROM firsts, {GRAINS}
WHERE value_standardized BETWEEN 0 AND 1e6 AND 'unknown' NOT IN (parameter_normalized, unit_standard)
GROUP BY ALL
"""

UNIT_CONVERSION_AUDIT = f"""
WITH {HARMONIZED}
SELECT parameter_normalized AS parameter, unit_normalized AS unit, unit_standard, conversion_applied, factor, shift,
       count(*) AS row_count, avg(value_standardized) AS mean_standardized
FROM harmonized WHERE value IS NOT NULL GROUP BY ALL
"""

NAME_VARIATIONS = f"""
WITH {HARMONIZED}
SELECT *, count(*) AS row_count
FROM (SELECT 'parameter' AS field, parameter AS raw_name, parameter_normalized AS normalized_name FROM harmonized
      UNION ALL SELECT 'units', units, unit_normalized FROM harmonized)
WHERE raw_name IS NOT NULL GROUP BY ALL
"""

DISTINCT_VALUES = """
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY min(ingest_seq)))::INT AS position, raw_name,
       min(ingest_seq) AS first_seq
FROM (SELECT 'parameter' AS field, parameter AS raw_name, ingest_seq FROM raw_readings
      UNION ALL SELECT 'units', units, ingest_seq FROM raw_readings)
GROUP BY field, raw_name
"""

CONVERSION_EXAMPLES = f"""
WITH {HARMONIZED},
applied AS (
    SELECT *, min(ingest_seq) OVER (PARTITION BY parameter_normalized) AS first_seq
    FROM harmonized WHERE conversion_applied)
SELECT ingest_seq, parameter_normalized, parameter, units, value, value_standardized, unit_standard FROM applied
QUALIFY dense_rank() OVER (ORDER BY first_seq) <= 5
    AND row_number() OVER (PARTITION BY parameter_normalized ORDER BY ingest_seq) <= 2
"""

TOP_QUALITY_FLAGS = f"""
WITH {HARMONIZED}
SELECT (row_number() OVER (ORDER BY count(*) DESC, quality_flags))::INT AS position, quality_flags,
       count(*) AS row_count
FROM harmonized WHERE quality_flags != '' GROUP BY quality_flags ORDER BY position LIMIT 5
"""

DATASET_SUMMARY = f"""
WITH {HARMONIZED}
SELECT (SELECT count(*) FROM raw_readings) AS input_rows, count(*) AS harmonized_rows,
       min(datetime_utc) AS first_time, max(datetime_utc) AS last_time,
       count(DISTINCT location_id) AS station_count, count(DISTINCT sensor_id) AS sensor_count,
       count(DISTINCT parameter_normalized) AS parameter_count,
       count(*) FILTER (conversion_applied) AS converted_rows, count(*) FILTER (quality_flags != '') AS flagged_rows
FROM harmonized
"""

REPORTING_GAPS = f"""
WITH {TYPED_RAW}, {_GAPS_CTE}
SELECT ingest_seq, location_id, sensor_id, datetime_utc, gap_hours FROM gaps
"""

REPORTING_FREQUENCY = f"""
WITH {TYPED_RAW}, {_GAPS_CTE}
SELECT location_id, first(location_name ORDER BY ingest_seq) AS location_name, count(*) AS measurement_count,
       count(DISTINCT sensor_id) AS unique_sensors, {_GAP_AGGREGATES}
FROM gaps GROUP BY location_id
"""

FREQUENCY_SUMMARY = f"""
SELECT count(*) AS station_count, avg(avg_frequency_hours) AS mean_hours, min(avg_frequency_hours) AS min_hours,
       max(avg_frequency_hours) AS max_hours
FROM ({REPORTING_FREQUENCY})
"""

CONVERT_GAS_MASS = f"""
WITH {HARMONIZED},
gases(parameter_normalized, molar_mass) AS (
    VALUES ('no2', 46.0055e0), ('no', 30.006), ('o3', 47.998), ('so2', 64.066), ('co', 28.010)),
temperatures AS (
    SELECT location_id AS station, datetime_utc AS taken, ingest_seq AS temperature_seq, value_standardized AS celsius
    FROM harmonized WHERE parameter_normalized = 'temperature' AND unit_standard = '°C' AND celsius BETWEEN -60 AND 60)
SELECT ingest_seq, location_id, sensor_id, parameter_normalized AS parameter, datetime_utc,
       value_standardized * if(unit_standard = 'mg/m³', 1000, 1) AS mass_value, coalesce(celsius, 25) AS temperature_c,
       temperature_seq, celsius IS NULL AS default_used,
       mass_value * 0.082057 * (temperature_c + 273.15) / molar_mass
       / if(parameter_normalized = 'co', 1000, 1) AS value,
       if(parameter_normalized = 'co', 'ppm', 'ppb') AS unit
FROM harmonized JOIN gases USING (parameter_normalized)
LEFT JOIN temperatures ON station = location_id AND taken BETWEEN datetime_utc - INTERVAL 3 HOUR AND datetime_utc
WHERE unit_standard IN ('µg/m³', 'mg/m³') AND isfinite(value_standardized)
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY taken DESC, temperature_seq) = 1
"""
