"""DuckDB SQL that specifies the results of the map queries."""

from hazegrid.plans.common_sql import (
    ERROR_METRICS,
    FEED,
    LOCATED_STATIONS,
    HAS_VALID_COORDINATES,
    STATION_POINTS,
    WEIGHTED_MEAN,
    parse_id,
    interpolation_ctes,
    json_text,
    number,
    time,
    wide_cells_cte,
)
from hazegrid.plans.ingestion_sql import HISTORY_ENTRIES

_LOCAL_HOUR = "date_trunc('hour', instant - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE"

# Build a gap-free grid per parameter from a ``wide`` table with columns (parameter, instant, location_id, value).
_GAP_FREE_GRID_CTES = f"""
means AS (
    SELECT parameter, {_LOCAL_HOUR} AS time, location_id, avg(value) AS value
    FROM wide WHERE isfinite(value) GROUP BY ALL),
axis AS (
    SELECT parameter, unnest(generate_series(min({_LOCAL_HOUR}), max({_LOCAL_HOUR}), INTERVAL 1 HOUR)) AS time
    FROM wide GROUP BY parameter),
{interpolation_ctes("means", "parameter, time")},
grids AS (SELECT * FROM (FROM axis, grid_cells) LEFT JOIN grid USING (parameter, time, lat_idx, lon_idx))"""

POLLUTION_GRID = f"""
WITH {wide_cells_cte("pollutant_lines")},
wide AS (
    SELECT parameter, {time("time_cell")} AS instant, {parse_id("header")} AS location_id, {number("cell")} AS value
    FROM cells WHERE instant IS NOT NULL AND parameter IN ('pm25', 'pm10', 'o3')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, instant)),
{_GAP_FREE_GRID_CTES}
SELECT time, lat_idx, lon_idx, lat, lon, max(value) FILTER (parameter = 'pm25') AS pm25,
       max(value) FILTER (parameter = 'pm10') AS pm10, max(value) FILTER (parameter = 'o3') AS o3
FROM grids GROUP BY ALL
"""

HISTORY_TO_GRID = f"""
WITH {HISTORY_ENTRIES}, {_GAP_FREE_GRID_CTES}
SELECT parameter, time, lat_idx, lon_idx, value FROM grids
"""

GRID_MAP_LAYER = f"""
WITH {HISTORY_ENTRIES}, {_GAP_FREE_GRID_CTES}
SELECT parameter, time::DATE AS day, lat_idx, lon_idx, lat, lon, count(value) AS hour_count,
       avg(value) AS mean_value, max(value) AS peak_value
FROM grids GROUP BY ALL
"""

ALIGN_STATIONS = f"""
SELECT coalesce(location_id, id) AS location_id, coalesce(n, 0) AS row_count, lat, lon,
       CASE WHEN id IS NULL THEN 'unlisted' WHEN ({HAS_VALID_COORDINATES}) IS NOT TRUE THEN 'no_coordinates'
            WHEN n IS NULL THEN 'no_data' ELSE 'matched' END AS alignment
FROM (SELECT location_id, count(*) AS n FROM measurements WHERE parameter IN ('pm25', 'pm10', 'o3') GROUP BY ALL)
FULL JOIN grid_stations ON id = location_id
"""

NEAREST_STATIONS = f"""
WITH {FEED},
present AS (
    SELECT DISTINCT date_trunc('hour', datetime_utc) AS hour_start, location_id, 0 AS value
    FROM feed WHERE parameter = 'pm25' AND datetime_utc IS NOT NULL AND isfinite(feed.value)),
{interpolation_ctes("present", "hour_start")}
SELECT hour_start, lat_idx, lon_idx, list(location_id ORDER BY d2, location_id) AS station_ids,
       sqrt(min(d2)) AS nearest_distance, sqrt(max(d2)) AS farthest_distance
FROM neighbours GROUP BY ALL
"""

GRID_CROSS_VALIDATION = f"""
WITH {FEED}, {LOCATED_STATIONS},
placed AS (SELECT * FROM pm25_hours JOIN located USING (location_id)),
neighbours AS (
    SELECT a.location_id, hour_start, a.value AS truth, b.value,
           (a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon) AS d2
    FROM placed a JOIN placed b USING (hour_start) WHERE a.location_id != b.location_id
    QUALIFY row_number() OVER (PARTITION BY a.location_id, hour_start ORDER BY d2, b.location_id) <= 4)
SELECT location_id, {ERROR_METRICS}
FROM (SELECT location_id, {WEIGHTED_MEAN} - truth AS miss FROM neighbours GROUP BY location_id, hour_start, truth)
GROUP BY ALL
"""

_REGION_CTES = f"""
features AS (
    SELECT feature_id, CASE WHEN json_valid(feature) THEN feature END AS item, {json_text("properties.ST_NM")} AS name,
           {json_text("geometry.type")} AS geometry_type, json_extract(item, '$.geometry.coordinates') AS lists,
           CASE geometry_type WHEN 'Polygon' THEN [try_cast(lists AS DOUBLE[][][])]
                WHEN 'MultiPolygon' THEN try_cast(lists AS DOUBLE[][][][]) ELSE [] END AS polygons
    FROM boundaries)"""

LOAD_BOUNDARIES = f"""
WITH {_REGION_CTES}
SELECT feature_id, name, geometry_type, len(polygons)::INT AS polygon_count,
       (len(flatten(polygons)) - len(polygons))::INT AS hole_count, len(points)::INT AS point_count,
       list_min([p[1] FOR p IN points]) AS min_lon, list_min([p[2] FOR p IN points]) AS min_lat,
       list_max([p[1] FOR p IN points]) AS max_lon, list_max([p[2] FOR p IN points]) AS max_lat,
       count(*) OVER () AS feature_count
FROM (SELECT *, flatten(flatten(polygons)) AS points FROM features)
"""


def _point_in_region_ctes(points_table: str) -> str:
    """Build point-in-polygon CTEs; ``placed`` maps each distinct (lat, lon) inside a region to that region."""
    return f"""
{_REGION_CTES},
names AS MATERIALIZED (SELECT feature_id, name FROM features),
shapes AS (SELECT feature_id, generate_subscripts(polygons, 1) AS shape, unnest(polygons) AS rings FROM features),
rings AS (SELECT feature_id, shape, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM shapes),
sides AS (SELECT feature_id, shape, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings),
edges AS MATERIALIZED (SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM sides),
around AS (
    SELECT lat, lon, feature_id, shape, ring_no
    FROM (SELECT DISTINCT lat, lon FROM {points_table}) JOIN edges ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
    WHERE lon > x1 + (lat - y1) / (y2 - y1) * (x2 - x1) GROUP BY ALL HAVING count(*) % 2 = 1),
placed AS (
    SELECT lat, lon, min(feature_id) AS feature_id, count(DISTINCT feature_id)::INT AS match_count
    FROM (SELECT lat, lon, feature_id, shape FROM around GROUP BY ALL HAVING list(ring_no) = [1]) GROUP BY ALL)"""


ASSIGN_REGION = f"""
WITH {STATION_POINTS}, {_point_in_region_ctes("points")}
SELECT id AS location_id, feature_id, features.name AS region_name, coalesce(match_count, 0) AS match_count
FROM stations LEFT JOIN (points JOIN placed USING (lat, lon) JOIN features USING (feature_id)) ON id = location_id
"""

REGION_STATS = f"""
WITH {FEED}, {STATION_POINTS}, {_point_in_region_ctes("points")}
SELECT feature_id, parameter, name AS region_name, avg(value) AS mean_value, median(value) AS median_value,
       stddev_samp(value) AS stddev_value, count(*) AS reading_count, count(DISTINCT location_id) AS station_count
FROM readings JOIN points USING (location_id) JOIN placed USING (lat, lon) JOIN features USING (feature_id)
GROUP BY ALL
"""

REGION_GRID_MEANS = f"""
WITH {FEED}, {interpolation_ctes("pm25_hours", "hour_start")}, {_point_in_region_ctes("grid_cells")}
SELECT feature_id, hour_start::DATE AS day, avg(value) AS mean_value, max(value) AS max_value, count(*) AS cell_hours
FROM grid JOIN grid_cells USING (lat_idx, lon_idx) JOIN placed USING (lat, lon) GROUP BY ALL
"""

COLOCATED_STATIONS = f"""
WITH RECURSIVE {STATION_POINTS},
links AS (
    SELECT a.location_id AS here, b.location_id AS there FROM points a, points b
    WHERE sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.0005e0),
reached AS (
    SELECT location_id, location_id AS here FROM points
    UNION SELECT location_id, there FROM reached JOIN links USING (here))
SELECT location_id, min(here) AS site_id, count(*) AS site_size FROM reached GROUP BY ALL
"""

REGION_EXPOSURE = f"""
WITH {FEED}, {interpolation_ctes("pm25_hours", "hour_start")}, {_REGION_CTES},
names AS MATERIALIZED (SELECT feature_id, name FROM features),
shapes AS (SELECT feature_id, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings FROM features),
rings AS (SELECT feature_id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM shapes),
edges AS MATERIALIZED (
    SELECT feature_id, polygon, ring, point[1] AS ax, point[2] AS ay,
           coalesce(lead(ax) OVER along, first(ax) OVER along) AS bx,
           (coalesce(lead(ay) OVER along, first(ay) OVER along) - ay) / (bx - ax) AS slope
    FROM (SELECT feature_id, polygon, ring, generate_subscripts(points, 1) AS n, unnest(points) AS point FROM rings)
    WINDOW along AS (PARTITION BY feature_id, polygon, ring ORDER BY n) QUALIFY ax != bx),
cuts AS (
    SELECT *, least(greatest(ax, lon - 0.025), lon + 0.025) AS x0, least(greatest(bx, lon - 0.025), lon + 0.025) AS x1,
           ay + slope * (x0 - ax) - (lat - 0.025) AS y0, ay + slope * (x1 - ax) - (lat - 0.025) AS y1
    FROM edges JOIN grid_cells ON least(ax, bx) < lon + 0.025 AND greatest(ax, bx) > lon - 0.025),
pieces AS (
    SELECT *, least(y0, y1) AS low, greatest(y0, y1) AS high,
           least(greatest(low, 0), 0.05) AS bottom, least(greatest(high, 0), 0.05) AS top
    FROM cuts),
clipped AS (
    SELECT feature_id, polygon, ring, lat_idx, lon_idx, abs(sum((x1 - x0) * if(low = high, bottom,
           ((top - bottom) * (top + bottom) / 2 + 0.05 * (greatest(high, 0.05) - greatest(low, 0.05))) / (high - low))))
           AS area
    FROM pieces GROUP BY ALL),
weights AS MATERIALIZED (
    SELECT feature_id, lat_idx, lon_idx, sum(if(ring = 1, area, -area)) AS weight FROM clipped
    GROUP BY ALL HAVING weight > 1e-12)
SELECT feature_id, hour_start, name AS region_name, count(*)::INT AS cell_count, sum(weight) AS covered_area,
       sum(weight * value) / sum(weight) AS mean_value,
       sum(if(value > 125 + 1e-9, weight, 0)) / sum(weight) AS high_share
FROM grid JOIN weights USING (lat_idx, lon_idx) JOIN names USING (feature_id) GROUP BY ALL
"""
