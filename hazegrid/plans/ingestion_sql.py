"""DuckDB SQL that specifies the results of the ingestion queries."""

from hazegrid.plans.common_sql import (
    SENSOR_CATALOGUE,
    GRAINS,
    IN_BOX,
    LABELS,
    POLLUTANT_IDS,
    SENSOR_ENTRIES,
    SIX_POLLUTANTS,
    TYPED_COLUMNS,
    TYPED_RAW,
    parse_boolean,
    harmonized,
    parse_id,
    json_field,
    json_text,
    clean_light_sql,
    number,
    response_ctes,
    time,
    trim,
    wide_cells_cte,
)

POLLED = f"""
{response_ctes("station_polls")},
checked AS (
    SELECT *, coalesce({json_text("datetime.utc")}, {json_text("datetime")}) AS utc_text,
           CASE WHEN coalesce(json_type(item, '$.value'), '') NOT IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                THEN 'no_value' WHEN coalesce(utc_text, '') = '' THEN 'no_time'
                WHEN location_id = 0 THEN 'no_station' ELSE 'valid' END AS verdict
    FROM items),
polled AS (
    SELECT *, coalesce(nullif({parse_id(json_field("sensorId"))}, 0), {parse_id(json_field("sensorsId"))})
              AS sensor_id,
           {time("utc_text")} AS datetime_utc, {number(json_field("value"))} AS value
    FROM checked),
domestic AS (
    SELECT id AS location_id, coalesce(name, 'Unknown') AS location_name FROM stations WHERE country.code = 'IN')"""

_LOCATION_AND_PARAMETER_COLUMNS = f"""
    {number(json_field("coordinates.latitude"))} AS coordinates_latitude,
    {number(json_field("coordinates.longitude"))} AS coordinates_longitude,
    {json_text("country.code")} AS country_code, {json_text("country.name")} AS country_name,
    {parse_boolean(json_field("isMobile"))} AS is_mobile, {parse_boolean(json_field("isMonitor"))} AS is_monitor"""

INGEST_API = f"""
WITH {POLLED}
SELECT response_id, position, location_id, sensor_id, location_name, datetime_utc,
       {json_text("datetime.local")} AS datetime_local,
       coalesce({json_text("parameter.name")}, {json_text("parameter")}) AS parameter,
       {json_text("parameter.displayName")} AS parameter_display,
       CASE WHEN json_type(item, '$.parameter') = 'OBJECT' THEN {json_text("parameter.units")}
            ELSE {json_text("units")} END AS units,
       value, {_LOCATION_AND_PARAMETER_COLUMNS},
       {parse_id(json_field("id"))} AS measurement_id, {json_text("sensorName")} AS sensor_name
FROM polled JOIN domestic USING (location_id)
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc, value ORDER BY response_id, position) = 1
"""

INGEST_WIDE = f"""
WITH {wide_cells_cte("export_lines")},
filled AS (
    SELECT *, {time("time_cell")} AS datetime_utc, {number("cell")} AS value
    FROM cells WHERE cell != '' AND header NOT IN ('datetime', '', 'Unnamed: 0')),
ids AS (
    SELECT header, row_number() OVER (ORDER BY min([file_id, line_no, column_no])) - 1 AS id
    FROM filled GROUP BY header)
SELECT file_id, line_no, column_no, id AS location_id, id AS sensor_id, header AS location_name, datetime_utc,
       time_cell AS datetime_local, 'pm25' AS parameter, 'PM2.5' AS parameter_display, 'µg/m³' AS units, value,
       NULL::DOUBLE AS coordinates_latitude, NULL::DOUBLE AS coordinates_longitude, 'IN' AS country_code,
       'India' AS country_name, false AS is_mobile, true AS is_monitor
FROM filled JOIN ids USING (header)
QUALIFY row_number() OVER (PARTITION BY id, datetime_utc, value ORDER BY file_id, line_no, column_no) = 1
"""

_TABLE_AGGREGATES = """
    count(*) AS row_count, count(DISTINCT location_id) AS station_count, count(DISTINCT parameter) AS parameter_count,
    min(datetime_utc) AS first_time, max(datetime_utc) AS last_time"""

INGEST_ENTRY = f"""
SELECT * FROM (VALUES (false, true, 'file'), (false, false, 'api'), (true, true, 'api'), (true, false, 'api'))
    AS settings(force_api, file_present, source)
JOIN (SELECT 'file' AS source, {_TABLE_AGGREGATES} FROM ({INGEST_WIDE})
      UNION ALL SELECT 'api', {_TABLE_AGGREGATES} FROM ({INGEST_API})) USING (source)
"""

_UNVALIDATED_POLLS_CTES = f"""
{POLLED},
typed AS (
    SELECT response_id, position,
           coalesce(nullif({parse_id(json_field("locationId"))}, 0), {parse_id(json_field("locationsId"))})
           AS location_id,
           {parse_id(json_field("sensorsId"))} AS sensor_id, location_name,
           {time(json_text("datetime.utc"))} AS datetime_utc, {json_text("datetime.local")} AS datetime_local,
           {json_text("parameter.name")} AS parameter, {json_text("parameter.displayName")} AS parameter_display,
           {json_text("parameter.units")} AS units, value, {_LOCATION_AND_PARAMETER_COLUMNS}
    FROM polled JOIN domestic USING (location_id))"""

FLATTEN_LATEST = f"WITH {_UNVALIDATED_POLLS_CTES} SELECT * FROM typed"

INGEST_API_CLEAN = (
    f"WITH {_UNVALIDATED_POLLS_CTES} {clean_light_sql('response_id, position')}"
)

POLL_VALIDATION_COUNTS = f"""
WITH {POLLED},
answers AS (
    SELECT location_id, count(*) AS response_count, count(*) FILTER (NOT good) AS failed_responses
    FROM responses GROUP BY ALL)
SELECT location_id, response_count, failed_responses,
       count(*) FILTER (verdict = 'no_value') AS no_value, count(*) FILTER (verdict = 'no_time') AS no_time,
       count(*) FILTER (verdict = 'no_station') AS no_station, count(*) FILTER (verdict = 'valid') AS valid_items
FROM answers LEFT JOIN checked USING (location_id) GROUP BY ALL
"""

LATEST_ITEMS = f"""
{response_ctes("parameter_pages")},
latest AS (
    SELECT poll_id, page, position, parameter, {time(json_field("datetime.utc"))} AS datetime_utc,
           {json_text("datetime.local")} AS datetime_local, {number(json_field("value"))} AS value,
           {number(json_field("coordinates.latitude"))} AS lat, {number(json_field("coordinates.longitude"))} AS lon,
           {parse_id(json_field("sensorsId"))} AS sensor_id, {parse_id(json_field("locationsId"))} AS location_id,
           make_timestamp(epoch_us(polled_at)) AS polled
    FROM items JOIN {POLLUTANT_IDS} USING (parameter_id))"""

LATEST_SNAPSHOT = f"""
WITH {LATEST_ITEMS},
unbroken AS (
    SELECT poll_id, page FROM responses WHERE page >= 1 AND len(items) > 0
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY page) = page)
SELECT * EXCLUDE (polled) FROM latest SEMI JOIN unbroken USING (poll_id, page)
WHERE datetime_utc >= date_trunc('minute', polled - INTERVAL 3 HOUR) AND {IN_BOX}
"""

_HISTORY_CTES = f"""
readable AS (
    SELECT *, coalesce(len(results), 0) < page_size AS short FROM history_pages
    WHERE status = 200 AND attempt BETWEEN 1 AND 3 AND page >= 1
    QUALIFY row_number() OVER (PARTITION BY sensor_id, page ORDER BY attempt) = 1),
pages_read AS (
    SELECT * FROM readable
    WINDOW so_far AS (PARTITION BY sensor_id ORDER BY page)
    QUALIFY row_number() OVER so_far = page AND sum(short::INT) OVER so_far = short::INT),
listed AS (
    SELECT sensor_id, page, generate_subscripts(results, 1) AS place, unnest(results) AS result
    FROM pages_read WHERE sensor_id IN (SELECT sensor_id FROM pages_read WHERE short)),
history AS (
    SELECT sensor_id, page, place, result.value, result.period.datetime_from.local AS datetime,
           {time("result.period.datetime_from.local")} AS instant
    FROM listed WHERE instant IS NOT NULL)"""

FLATTEN_HISTORY = f"""
WITH {_HISTORY_CTES}
SELECT sensor_id, page, (place - 1)::INT AS position, datetime, value, instant AS datetime_utc FROM history
"""

FETCH_SENSOR_HISTORY = f"""
WITH {_HISTORY_CTES},
progress AS (
    SELECT sensor_id, coalesce(bool_or(short), false) AS complete, count(page) AS pages_read,
           coalesce(sum(attempt - 1), 0)::BIGINT AS retries
    FROM (SELECT DISTINCT sensor_id FROM history_pages) LEFT JOIN pages_read USING (sensor_id) GROUP BY ALL)
SELECT sensor_id, CASE WHEN complete THEN 'complete' ELSE 'failed' END AS outcome,
       CASE WHEN NOT complete THEN (pages_read + 1)::INT END AS failed_page, pages_read, retries,
       count(instant) AS reading_count, min(instant) AS first_time, max(instant) AS last_time
FROM progress LEFT JOIN history USING (sensor_id) GROUP BY ALL
"""

BUILD_MEASUREMENTS = f"""
WITH {TYPED_RAW}, {_HISTORY_CTES}, {SENSOR_CATALOGUE},
sources AS (
    SELECT 'raw' AS source, [0, ingest_seq] AS place, location_id, sensor_id, datetime_utc, value,
           coalesce(nullif(parameter, ''), entry.name) AS parameter, coalesce(nullif(units, ''), entry.units) AS units
    FROM typed LEFT JOIN catalogued USING (sensor_id)
    UNION ALL
    SELECT 'history', [1, sensor_id, page, place], listed_at, sensor_id, instant, value, entry.name, entry.units
    FROM history LEFT JOIN catalogued USING (sensor_id)),
{harmonized("sources")},
standard AS (
    SELECT row_number() OVER (ORDER BY place) AS ingest_seq, source, location_id, sensor_id,
           parameter_normalized AS parameter,
           CASE WHEN isfinite(value_standardized) THEN unit_standard ELSE 'unknown' END AS unit, datetime_utc,
           CASE WHEN isfinite(value_standardized) THEN value_standardized END AS value
    FROM harmonized),
judged AS (
    SELECT *, CASE WHEN location_id IS NULL OR sensor_id IS NULL THEN 'no_id' WHEN datetime_utc IS NULL THEN 'no_time'
                   WHEN value IS NULL THEN 'no_value' WHEN parameter IN ('unknown', '') THEN 'no_parameter'
                   WHEN unit IN ('unknown', '') THEN 'no_unit' END AS fault
    FROM standard),
commonest AS (
    SELECT parameter, unit AS usual FROM judged WHERE fault IS NULL GROUP BY parameter, unit
    QUALIFY row_number() OVER (PARTITION BY parameter ORDER BY count(*) DESC, unit) = 1)
SELECT judged.* EXCLUDE (fault),
       coalesce(fault, CASE WHEN unit = coalesce(target, usual) THEN 'loaded' ELSE 'other_unit' END) AS status
FROM judged LEFT JOIN commonest USING (parameter)
LEFT JOIN (SELECT DISTINCT parameter_normalized AS parameter, target FROM rules) USING (parameter)
"""

HISTORY_ENTRIES = f"""
{_HISTORY_CTES}, {SENSOR_ENTRIES},
wide AS (
    SELECT parameter, datetime, location_id, value, instant
    FROM entries JOIN {POLLUTANT_IDS} ON parameter_id = sensor.parameter.id JOIN history ON sensor_id = sensor.id
    WHERE {IN_BOX} AND instant >= '2026-01-01' AND instant < '2026-03-25'
    QUALIFY row_number() OVER (PARTITION BY parameter, datetime, location_id ORDER BY position, page, place) = 1)"""

HISTORY_WIDE = f"WITH {HISTORY_ENTRIES} SELECT * EXCLUDE (instant) FROM wide WHERE NOT isnan(value)"

SCAN_WIDE_CSV = f"""
WITH {HISTORY_ENTRIES}
SELECT parameter, instant AS datetime_utc, location_id, CASE WHEN isfinite(value) THEN value END AS value
FROM wide WHERE NOT isnan(wide.value)
"""

_INVALID_CELL_COUNT = " + ".join(
    f"(coalesce(raw.{name}, '') != '' AND typed.{name} IS NULL)::INT"
    for name in """location_id sensor_id datetime_utc value coordinates_latitude coordinates_longitude
                   is_mobile is_monitor""".split()
)
_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in (*LABELS, "datetime_local")
)

SCAN_RAW_CSV = f"""
SELECT typed.*, {_INVALID_CELL_COUNT} AS junk_cells
FROM (SELECT * REPLACE ({TYPED_COLUMNS}, {_EMPTY_AS_NULL}) FROM raw_readings) AS typed
JOIN raw_readings AS raw USING (ingest_seq)
"""

UNION_SOURCES = f"""
SELECT source, coalesce(strftime(datetime_utc, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
       count(DISTINCT location_id) AS station_count, count(measurement_id) AS with_measurement_id
FROM (SELECT 'stored' AS source, * FROM (WITH {TYPED_RAW} FROM typed)
      UNION ALL BY NAME SELECT 'api' AS source, * FROM ({INGEST_API})
      UNION ALL BY NAME SELECT 'file' AS source, * FROM ({INGEST_WIDE}))
GROUP BY ALL
"""

MERGE_NEW_POLLS = f"""
WITH {TYPED_RAW}, {POLLED},
sides AS (
    SELECT location_id, sensor_id, datetime_utc, value, true AS stored FROM typed
    UNION ALL SELECT location_id, sensor_id, datetime_utc, value, false FROM polled)
SELECT location_id, sensor_id, datetime_utc, value,
       CASE WHEN bool_and(stored) THEN 'stored' WHEN bool_or(stored) THEN 'both' ELSE 'inserted' END AS origin
FROM sides WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

LISTED = f"""
{response_ctes("listing_attempts")},
answered AS (
    SELECT area_id, page, attempt, len(items) < page_size AS short FROM responses
    WHERE good AND page >= 1 AND attempt BETWEEN 1 AND 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY area_id, page)),
pages_read AS (
    FROM answered a WHERE NOT EXISTS (FROM answered b WHERE b.area_id = a.area_id AND b.page < a.page AND b.short)),
listed AS (
    SELECT {parse_id(json_field("id"))} AS id, {json_text("name")} AS name, {json_text("locality")} AS locality,
           {parse_id(json_field("country.id"))} AS country_id, {number(json_field("coordinates.latitude"))} AS lat,
           {number(json_field("coordinates.longitude"))} AS lon, {parse_boolean(json_field("isMonitor"))} AS is_monitor,
           {time(json_text("datetimeFirst.utc"))} AS datetime_first,
           {time(json_text("datetimeLast.utc"))} AS datetime_last,
           CASE WHEN json_type(item, '$.sensors') = 'ARRAY' THEN json_extract(item, '$.sensors[*]') END AS sensors,
           (is_monitor AND list_has_all([{json_text("parameter.name", "s")} FOR s IN sensors], {SIX_POLLUTANTS})
            AND len([s FOR s IN sensors IF json_type(s, '$.parameter') IS DISTINCT FROM 'OBJECT']) = 0
            AND datetime_last >= '2026-01-07' AND datetime_first <= '2025-01-08') IS TRUE AS eligible
    FROM items SEMI JOIN pages_read USING (area_id, page, attempt) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY area_id, page, position) = 1)"""

_DOWNLOAD_CTES = f"""
listing AS (WITH {LISTED} FROM listed),
asked AS (
    SELECT id AS location_id, {parse_id(json_field("id", "sensor"))} AS sensor_id, parameter
    FROM (SELECT id, generate_subscripts(sensors, 1) AS place, unnest(sensors) AS sensor FROM listing)
    JOIN {POLLUTANT_IDS} ON parameter_id = {parse_id(json_field("parameter.id", "sensor"))}
    WHERE sensor_id IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY id, sensor_id)),
{response_ctes("history_attempts")},
readable AS (
    SELECT sensor_id, page, attempt, len(items) < page_size AS short FROM responses
    WHERE good AND attempt BETWEEN 1 AND 3 AND page >= 1
    QUALIFY attempt = min(attempt) OVER (PARTITION BY sensor_id, page)),
needed AS (
    FROM readable WINDOW so_far AS (PARTITION BY sensor_id ORDER BY page)
    QUALIFY row_number() OVER so_far = page AND sum(short::INT) OVER so_far = short::INT),
complete AS (SELECT sensor_id FROM needed WHERE short),
downloaded AS (
    SELECT asked.*, page, position, {number(json_field("value"))} AS value,
           {time(json_field("period.datetimeFrom.local"))} AS instant
    FROM items SEMI JOIN needed USING (sensor_id, page, attempt) SEMI JOIN complete USING (sensor_id)
    JOIN asked USING (sensor_id) WHERE instant >= '2026-01-01' AND instant < '2026-03-25')"""

LIVE_SERVICE_FETCH = f"""
WITH {_DOWNLOAD_CTES}, polls AS (WITH {response_ctes("station_polls")} FROM responses), snapshots AS ({LATEST_SNAPSHOT})
SELECT id AS location_id, name,
       (SELECT count(*) FROM polls WHERE polls.location_id = id AND NOT good) AS failed_polls,
       (SELECT coalesce(sum(len(items)), 0)::BIGINT FROM polls WHERE polls.location_id = id) AS latest_items,
       (SELECT count(*) FROM snapshots WHERE snapshots.location_id = id) AS snapshot_items,
       (SELECT count(*) FROM asked WHERE asked.location_id = id) AS sensor_count,
       (SELECT count(*) FROM asked ANTI JOIN complete USING (sensor_id) WHERE asked.location_id = id) AS failed_sensors,
       count(instant) AS history_count, min(instant) AS first_time, max(instant) AS last_time, avg(value) AS mean_value
FROM listing LEFT JOIN downloaded ON downloaded.location_id = id GROUP BY id, name
"""

BACKFILL_HISTORIES = f"""
WITH {_DOWNLOAD_CTES},
wanted AS (
    SELECT *, DATE '2026-01-01' + unnest(range(7))::INT AS day, sensor_id IN (FROM complete) AS stored FROM asked)
SELECT location_id, sensor_id, parameter, day, stored, count(instant) AS reading_count, avg(value) AS mean_value
FROM wanted LEFT JOIN (SELECT *, instant::DATE AS day FROM downloaded) USING (location_id, sensor_id, parameter, day)
GROUP BY ALL
"""

SERVICE_TO_CITY_TRENDS = f"""
WITH {_DOWNLOAD_CTES},
firsts AS (
    FROM downloaded
    QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, instant ORDER BY page, position) = 1),
observed AS (
    SELECT location_id, lower({trim("locality")}) AS city, parameter, date_trunc('hour', instant) AS start,
           avg(value) AS value
    FROM firsts JOIN listing ON id = location_id
    WHERE eligible AND country_id = 9 AND city != '' AND value BETWEEN 0 AND 1e6 GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('hour', start, lead(start) OVER series) AS length, lead(value) OVER series - value AS rise
    FROM observed WINDOW series AS (PARTITION BY location_id, parameter ORDER BY start)),
filled AS (
    SELECT *, false AS imputed FROM observed
    UNION ALL SELECT location_id, city, parameter, start + to_hours(step), value + rise * step / length, true
    FROM (SELECT *, unnest(range(1, length)) AS step FROM gaps WHERE length <= 7)),
per_station AS (
    SELECT grain, date_trunc(grain, start) AS period_start, city, parameter, location_id, avg(value) AS value,
           count_if(NOT imputed) AS seen, count_if(imputed) AS made
    FROM filled, {GRAINS} GROUP BY ALL)
SELECT grain, period_start, city, parameter, avg(value) AS mean_value, count(*) AS station_count,
       sum(seen)::BIGINT AS observed_hours, sum(made)::BIGINT AS imputed_hours
FROM per_station GROUP BY ALL
"""
