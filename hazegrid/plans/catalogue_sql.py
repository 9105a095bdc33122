"""DuckDB reference SQL for the catalogue queries."""

from hazegrid.plans.common_sql import (
    IN_BOX,
    HAS_VALID_COORDINATES,
    POLLUTANT_IDS,
    SENSOR_ENTRIES,
    SIX_POLLUTANTS,
    parse_boolean,
    parse_id,
    json_field,
    json_text,
    number,
    response_ctes,
    time,
    trim,
)
from hazegrid.plans.ingestion_sql import INGEST_WIDE, LISTED

_CRAWLED_STATIONS_CTES = f"""
{response_ctes("location_pages")},
sightings AS (
    SELECT fetched_at, crawl_id, page, position, {parse_id(json_field("id"))} AS id, {json_text("name")} AS name,
           {json_text("locality")} AS locality, {json_text("country.code")} AS country_code,
           {number(json_field("coordinates.latitude"))} AS latitude,
           {number(json_field("coordinates.longitude"))} AS longitude, {parse_boolean(json_field("isMonitor"))} AS is_monitor,
           CASE WHEN json_type(item, '$.sensors') = 'ARRAY' THEN json_array_length(item, '$.sensors')::INT END
           AS sensor_count
    FROM items)"""

CRAWL_LOCATIONS = f"""
WITH {_CRAWLED_STATIONS_CTES}
SELECT * EXCLUDE (fetched_at) FROM sightings s
WHERE NOT EXISTS (
    FROM responses r WHERE r.crawl_id = s.crawl_id AND r.page < s.page AND good AND len(r.items) < page_size)
"""

ELIGIBLE_STATIONS = f"""
SELECT id, name, coordinates.latitude, coordinates.longitude, len(sensors)::INT AS sensor_count
FROM stations
WHERE country.code = 'IN' AND is_monitor
  AND list_has_all([s.parameter.name FOR s IN sensors], {SIX_POLLUTANTS})
  AND len([s FOR s IN sensors IF s.parameter IS NULL]) = 0
  AND {time("datetime_last.utc")} >= '2026-01-07' AND {time("datetime_first.utc")} <= '2025-01-08'
"""

STATIONS_IN_CITY = """
SELECT id, name, locality, row_number() OVER (ORDER BY id) AS position
FROM stations WHERE country.code = 'IN' AND (name ILIKE '%tarvanpur%' OR locality ILIKE '%tarvanpur%')
"""

STATION_SENSORS = f"""
WITH {SENSOR_ENTRIES}
SELECT location_id, position, sensor.id AS sensor_id, parameter, name AS location_name,
       lat AS latitude, lon AS longitude
FROM entries JOIN {POLLUTANT_IDS} ON parameter_id = sensor.parameter.id WHERE {IN_BOX} AND sensor.id IS NOT NULL
"""

UPSERT_STATION_CATALOGUE = f"""
WITH {_CRAWLED_STATIONS_CTES},
stored AS (SELECT id, name, locality, coordinates.latitude, coordinates.longitude, is_monitor FROM stations),
crawled AS (
    SELECT id, name, locality, latitude, longitude, is_monitor FROM sightings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, crawl_id DESC, page DESC, position DESC) = 1)
SELECT *, 'unseen' AS action FROM stored ANTI JOIN crawled USING (id)
UNION ALL SELECT *, 'inserted' FROM crawled ANTI JOIN stored USING (id)
UNION ALL SELECT *, 'unchanged' FROM (FROM crawled INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM crawled EXCEPT FROM stored) SEMI JOIN stored USING (id)
"""

LIST_STATIONS_SCOPED = f"""
WITH {LISTED}
SELECT scope, id, name, country_id, lat AS latitude, lon AS longitude, is_monitor, datetime_first, datetime_last,
       len(sensors)::INT AS sensor_count, eligible
FROM listed, (VALUES ('box'), ('country')) AS scopes(scope)
WHERE CASE scope WHEN 'box' THEN {IN_BOX} ELSE country_id = 9 END
"""

LINK_EXPORT_STATIONS = f"""
WITH names AS (SELECT location_id, location_name, count(*) AS reading_count FROM ({INGEST_WIDE}) GROUP BY ALL),
counted AS (
    SELECT names.*, count(id) AS candidate_count, CASE WHEN count(id) = 1 THEN min(id) END AS station_id
    FROM names LEFT JOIN stations ON lower({trim("location_name")}) = nullif(lower({trim("name")}), '') GROUP BY ALL)
SELECT location_id, location_name, reading_count, candidate_count,
       CASE candidate_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS link,
       station_id, locality, coordinates.latitude, coordinates.longitude
FROM counted LEFT JOIN stations ON id = station_id
"""

SCAN_STATIONS_CSV = f"""
SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_index, nullif(location_name, '') AS location_name,
       CASE WHEN isfinite(lat) THEN lat END AS lat, CASE WHEN isfinite(lon) THEN lon END AS lon,
       ({HAS_VALID_COORDINATES}) IS TRUE AS usable
FROM grid_stations
"""
