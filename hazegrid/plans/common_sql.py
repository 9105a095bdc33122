"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour simplicity, using full-partition windows and all-pairs distances, and share no
code or constants with the Spark queries they validate. Timestamps are timezone-naive and in UTC.
"""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DATETIME_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _extract_pattern(expr: str, pattern: str) -> str:
    return f"regexp_extract({expr}, '^{_WHITESPACE_PATTERN}*{pattern}{_WHITESPACE_PATTERN}*$', 1)"


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite DOUBLE."""
    digits = _extract_pattern(expr, r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)")
    return f"list_filter([try_cast({digits} AS DOUBLE)], lambda x: isfinite(x))[1]"


def parse_id(expr: str) -> str:
    """Return SQL that parses ``expr`` as a BIGINT id."""
    digits = _extract_pattern(expr, r"([+-]?\d+)(?:\.0)?")
    return f"try_cast({digits} AS BIGINT)"


def parse_boolean(expr: str) -> str:
    """Return SQL that parses ``expr`` as a boolean."""
    return f"CASE lower({trim(expr)}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_naive_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, ignoring any UTC offset."""
    datetime_text = _extract_pattern(
        expr, rf"({_DATETIME_PATTERN})(?:Z|[+-]\d\d:\d\d)?"
    )
    return f"try_cast({datetime_text} AS TIMESTAMP)"


def time(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp and converts it to UTC."""
    offset = _extract_pattern(expr, rf"{_DATETIME_PATTERN}([+-]\d\d:\d\d)")
    return f"({parse_naive_timestamp(expr)} - coalesce(try_cast(ltrim({offset}, '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR))"


def json_text(path: str, document: str = "item") -> str:
    """Return SQL that extracts a JSON field if it is a string, and yields null otherwise."""
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {json_field(path, document)} END"


def json_field(path: str, document: str = "item") -> str:
    """Return SQL that extracts a JSON field of any type as text."""
    return f"json_extract_string({document}, '$.{path}')"


def response_ctes(table: str) -> str:
    """Build the CTEs ``responses`` (with ``good`` and ``items``) and ``items`` (with ``position`` and ``item``)."""
    return f"""
documents AS (SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document FROM {table}),
responses AS (
    SELECT * EXCLUDE (body, document), coalesce(json_type(document) = 'OBJECT', false) AS good,
           CASE WHEN json_type(document, '$.results') = 'ARRAY' THEN json_extract(document, '$.results[*]')
                ELSE [] END AS items
    FROM documents),
items AS (
    SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item
    FROM responses)"""


def wide_cells_cte(table: str) -> str:
    """Build the ``cells`` CTE: one row per CSV data cell, with its ``header`` and its line's ``time_cell``."""
    return f"""
split AS (SELECT * EXCLUDE (line), regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts FROM {table}),
parts AS (
    SELECT * EXCLUDE (parts), (generate_subscripts(parts, 1) - 1)::INT AS column_no, unnest(parts) AS part FROM split),
unquoted AS (
    SELECT * EXCLUDE (part), CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END AS cell
    FROM parts),
headers AS (SELECT file_id, column_no, cell AS header FROM unquoted WHERE line_no = 0),
cells AS (
    SELECT *, max(CASE WHEN header = 'datetime' THEN nullif(cell, '') END)
              OVER (PARTITION BY file_id, line_no) AS time_cell
    FROM unquoted JOIN headers USING (file_id, column_no)
    WHERE line_no > 0 AND file_id IN (SELECT file_id FROM headers WHERE header = 'datetime'))"""


def interpolation_ctes(table: str, group_cols: str) -> str:
    """Build the ``neighbours`` and ``grid`` CTEs for IDW interpolation of a (group_cols, location_id, value) table."""
    return f"""
{LOCATED_STATIONS}, {GRID_CELLS},
neighbours AS (
    SELECT {group_cols}, lat_idx, lon_idx, location_id, value,
           (c.lat - p.lat) * (c.lat - p.lat) + (c.lon - p.lon) * (c.lon - p.lon) AS d2
    FROM {table} JOIN located p USING (location_id), grid_cells c
    QUALIFY row_number() OVER (PARTITION BY {group_cols}, lat_idx, lon_idx ORDER BY d2, location_id) <= 4),
grid AS (SELECT {group_cols}, lat_idx, lon_idx, {WEIGHTED_MEAN} AS value FROM neighbours GROUP BY ALL)"""


WEIGHTED_MEAN = "sum(value / (d2 + 1e-12)) / sum(1 / (d2 + 1e-12))"
ERROR_METRICS = "count(*) AS hour_count, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"
STATUS_AND_ALERT = """
    CASE WHEN index_proxy < 100 THEN 'Good' WHEN index_proxy < 200 THEN 'Moderate'
         WHEN index_proxy >= 200 THEN 'Poor' END AS status, index_proxy > 150 AS alert"""
GRAINS = "(VALUES ('hour'), ('day'), ('month')) AS grains(grain)"
SIX_POLLUTANTS = "['pm25', 'pm10', 'no2', 'so2', 'co', 'o3']"
POLLUTANT_IDS = "(VALUES (1, 'pm10'), (2, 'pm25'), (3, 'o3')) AS pollutants(parameter_id, parameter)"
IN_BOX = "lon BETWEEN 76.5 AND 78.29 AND lat BETWEEN 28.05 AND 29.18"
HAS_VALID_COORDINATES = (
    "isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
)

LOCATED_STATIONS = f"located AS (SELECT id AS location_id, lat, lon FROM grid_stations WHERE {HAS_VALID_COORDINATES})"
GRID_CELLS = """
grid_cells AS (
    SELECT i::INT AS lat_idx, j::INT AS lon_idx, 28.05e0 + 0.05e0 * i AS lat, 76.5e0 + 0.05e0 * j AS lon
    FROM range(23) AS lats(i), range(30) AS lons(j))"""
STATION_POINTS = f"""
points AS (
    SELECT id AS location_id, is_monitor, coordinates.latitude AS lat, coordinates.longitude AS lon
    FROM stations WHERE {HAS_VALID_COORDINATES})"""
CITIES = f"cities AS (SELECT id AS location_id, lower({trim('locality')}) AS city FROM stations WHERE city != '')"
SENSOR_ENTRIES = """
entries AS (
    SELECT id AS location_id, name, coordinates.latitude AS lat, coordinates.longitude AS lon,
           (generate_subscripts(sensors, 1) - 1)::INT AS position, unnest(sensors) AS sensor
    FROM stations)"""

FEED = """
feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(datetime_utc)) AS datetime_utc,
                      make_timestamp(epoch_us(received_at)) AS received_at)
    FROM measurements),
usable AS (SELECT * FROM feed WHERE datetime_utc IS NOT NULL AND value BETWEEN 0 AND 1e6 AND isfinite(value)),
readings AS (
    SELECT min(ingest_seq) AS ingest_seq, location_id, sensor_id, parameter, datetime_utc, value
    FROM usable GROUP BY ALL),
hours AS (
    SELECT location_id, parameter, date_trunc('hour', datetime_utc) AS hour_start, avg(value) AS value
    FROM readings GROUP BY ALL),
pm25_hours AS (SELECT * FROM hours WHERE parameter = 'pm25')"""

TYPED_COLUMNS = f"""
    {parse_id("location_id")} AS location_id, {parse_id("sensor_id")} AS sensor_id,
    {time("datetime_utc")} AS datetime_utc, {number("value")} AS value,
    {number("coordinates_latitude")} AS coordinates_latitude,
    {number("coordinates_longitude")} AS coordinates_longitude,
    {parse_boolean("is_mobile")} AS is_mobile, {parse_boolean("is_monitor")} AS is_monitor"""
TYPED_RAW = f"typed AS (SELECT * REPLACE ({TYPED_COLUMNS}) FROM raw_readings)"

LABELS = (
    "location_name",
    "parameter",
    "parameter_display",
    "units",
    "country_code",
    "country_name",
)
TRIMMED_LABELS = ", ".join(f"{trim(label)} AS {label}" for label in LABELS)
COORDINATES_IN_RANGE = "coalesce(abs(coordinates_latitude), 0) <= 90 AND coalesce(abs(coordinates_longitude), 0) <= 180"


def clean_light_sql(order_by: str) -> str:
    """Build a query that applies light cleaning and deduplication to the ``typed`` table."""
    return f"""
SELECT *, datetime_utc::DATE AS date, hour(datetime_utc)::INT AS hour_utc, strftime(datetime_utc, '%Y-%m') AS month,
       dayname(datetime_utc) AS day_of_week,
       coordinates_latitude IS NOT NULL AND coordinates_longitude IS NOT NULL AS has_coordinates
FROM (SELECT * REPLACE ({TRIMMED_LABELS}) FROM typed)
WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL AND value IS NOT NULL AND {COORDINATES_IN_RANGE}
  AND NOT (value < 0 AND coalesce(lower(parameter), '') IN
      ('pm1', 'pm10', 'pm25', 'o3', 'co', 'no', 'no2', 'nox', 'so2', 'bc', 'co2', 'relativehumidity', 'wind_speed'))
QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, datetime_utc, value ORDER BY {order_by}) = 1"""


def harmonized(source: str) -> str:
    """Build the ``rules`` and ``harmonized`` CTEs from ``source``, a table name or FROM clause with typed rows."""
    return f"""
spelled AS (SELECT *, lower({trim("parameter")}) AS p, {trim("units")} AS u FROM {source}),
named AS (
    SELECT * EXCLUDE (p, u),
           CASE WHEN coalesce(parameter, '') = '' THEN 'unknown' WHEN p IN ('pm2.5', 'pm2_5') THEN 'pm25'
                WHEN p = 'pm1.0' THEN 'pm1' WHEN p = 'pm10.0' THEN 'pm10' WHEN p = 'nitrogen dioxide' THEN 'no2'
                WHEN p = 'nitrogen monoxide' THEN 'no' WHEN p = 'ozone' THEN 'o3' WHEN p = 'sulfur dioxide' THEN 'so2'
                WHEN p = 'carbon monoxide' THEN 'co' WHEN p = 'black carbon' THEN 'bc'
                WHEN p IN ('relative humidity', 'rh') THEN 'relativehumidity' ELSE p END AS parameter_normalized,
           CASE WHEN coalesce(units, '') = '' THEN 'unknown'
                WHEN replace(u, chr(956), 'u') IN ('ug/m3', 'ug/m³') THEN 'µg/m³'
                WHEN u = 'mg/m3' THEN 'mg/m³' WHEN u = '%rh' THEN '%' WHEN u = 'ppb (air quality)' THEN 'ppb'
                WHEN u = 'ppm (air quality)' THEN 'ppm' ELSE u END AS unit_normalized
    FROM spelled),
rules AS (
    SELECT unnest(parameters) AS parameter_normalized, * EXCLUDE (parameters) FROM (VALUES
        (['pm25', 'pm10', 'pm1', 'bc'], 'µg/m³', 'µg/m³', 1e0, 0e0),
        (['pm25', 'pm10', 'pm1', 'bc'], 'mg/m³', 'µg/m³', 1000, 0),
        (['no2', 'no', 'o3', 'so2'], 'ppb', 'ppb', 1, 0), (['no2', 'no', 'o3', 'so2'], 'ppm', 'ppb', 1000, 0),
        (['co'], 'ppm', 'ppm', 1, 0), (['co'], 'ppb', 'ppm', 0.001, 0),
        (['temperature'], '°C', '°C', 1, 0), (['temperature'], 'C', '°C', 1, 0),
        (['temperature'], 'K', '°C', 1, -273.15), (['relativehumidity'], '%', '%', 1, 0)
    ) AS listed(parameters, unit_normalized, target, factor, shift)),
converted AS (
    SELECT *, coalesce(value * factor + shift, value) AS value_standardized,
           CASE WHEN value IS NULL THEN 'unknown' ELSE coalesce(target, unit_normalized) END AS unit_standard,
           value IS NOT NULL AND target IS NOT NULL AS conversion_applied
    FROM named LEFT JOIN rules USING (parameter_normalized, unit_normalized)),
harmonized AS (
    SELECT *, concat_ws('|', CASE WHEN value_standardized < 0 THEN 'negative_value' END,
                             CASE WHEN value_standardized > 1e6 THEN 'extreme_value' END,
                             CASE WHEN parameter_normalized = 'unknown' THEN 'unknown_param' END,
                             CASE WHEN unit_standard = 'unknown' THEN 'unknown_unit' END) AS quality_flags
    FROM converted)"""


HARMONIZED = f"{TYPED_RAW}, {harmonized('typed WHERE datetime_utc IS NOT NULL')}"

SENSOR_CATALOGUE = f"""
{SENSOR_ENTRIES},
catalogued AS (
    SELECT sensor.id AS sensor_id, location_id AS listed_at, sensor.parameter AS entry
    FROM entries WHERE sensor.parameter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor.id ORDER BY location_id, position) = 1)"""
