"""Transform ingested readings into the ``measurements`` table used by downstream analyses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import empty_to_null, finite_or_null, trimmed
from hazegrid.functions.vocabulary import (
    GRID_POLLUTANTS,
    UNIT_RULES,
    UNKNOWN,
    UnitRule,
    constant,
    standard_units,
)
from hazegrid.operators.feed import READING_KEYS
from hazegrid.operators.harmonize import standardize
from hazegrid.operators.stations import build_sensor_lookup
from hazegrid.primitives.dedup import keep_first
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.ordered import with_row_number
from hazegrid.sources.raw import READING_KEY, typed

LOADED = "loaded"

_REJECTION_REASON_EXPR = f"""
    CASE WHEN location_id IS NULL OR sensor_id IS NULL THEN 'no_id' WHEN datetime_utc IS NULL THEN 'no_time'
         WHEN value IS NULL THEN 'no_value' WHEN parameter IN ('{UNKNOWN}', '') THEN 'no_parameter'
         WHEN unit IN ('{UNKNOWN}', '') THEN 'no_unit' END"""


def validate_readings(
    raw_df: DataFrame | None,
    history_df: DataFrame | None,
    stations: DataFrame,
    rules: tuple[UnitRule, ...] = UNIT_RULES,
    converted: DataFrame | None = None,
) -> DataFrame:
    """Standardize all raw and history rows, adding their ``source`` and a validation ``status``.

    ``history_df`` holds the readings of a ``HistoryFetch``. Either source may be None, but not both. Missing
    parameters and units, and the station of each history row, are looked up in the catalogue.

    ``status`` is ``loaded``, a rejection reason naming the missing field, or ``other_unit``. Downstream analyses
    average values per parameter, so only one unit is accepted: the standard unit, or the most frequent one if the
    parameter has no rules. Duplicates and negative values are retained.

    ``ingest_seq`` is renumbered from 1, with raw rows first in their original order, followed by history rows. Raw
    rows whose original ``ingest_seq`` appears in ``converted`` take their ``value`` and ``unit`` from that table.
    """
    if raw_df is None and history_df is None:
        raise ValueError("Give raw readings, histories or both.")
    sensor_lookup = prepare_lookup_table(
        build_sensor_lookup(stations).withColumnRenamed("location_id", "listed_at")
    )
    sources = []
    if raw_df is not None:
        typed_df = typed(raw_df, "ingest_seq", *READING_KEY, "parameter", "units")
        if converted is not None:
            overrides = prepare_lookup_table(
                converted.selectExpr(
                    "ingest_seq", "struct(value, unit AS units) AS new"
                )
            )
            updated_cols = {
                name: F.coalesce(f"new.{name}", name) for name in ("value", "units")
            }
            typed_df = (
                typed_df.join(overrides, "ingest_seq", "left")
                .withColumns(updated_cols)
                .drop("new")
            )
        sources.append(
            typed_df.selectExpr(
                "'raw' AS source",
                "array(0, ingest_seq) AS place",
                "* EXCEPT (ingest_seq)",
            )
        )
    if history_df is not None:
        sort_key = "array(1, sensor_id, page, position) AS place"
        null_cols = (
            "bigint(NULL) AS location_id",
            "string(NULL) AS parameter",
            "string(NULL) AS units",
        )
        sources.append(
            history_df.selectExpr(
                "'history' AS source", sort_key, *READING_KEY[1:], *null_cols
            )
        )

    enriched_df = (
        reduce(DataFrame.unionByName, sources)
        .join(sensor_lookup, "sensor_id", "left")
        .withColumns(
            {
                "location_id": F.expr("if(source = 'raw', location_id, listed_at)"),
                "parameter": F.coalesce(empty_to_null("parameter"), "entry.name"),
                "units": F.coalesce(empty_to_null("units"), "entry.units"),
            }
        )
    )
    value = finite_or_null(F.col("value_standardized"))
    standardized_df = standardize(enriched_df, rules).select(
        "place",
        "source",
        "location_id",
        "sensor_id",
        F.col("parameter_normalized").alias("parameter"),
        F.when(value.isNull(), UNKNOWN).otherwise(F.col("unit_standard")).alias("unit"),
        "datetime_utc",
        value.alias("value"),
    )
    numbered_df = materialize(
        with_row_number(standardized_df, ["place"], name="ingest_seq").drop("place")
    )
    validated_df = numbered_df.withColumn("fault", F.expr(_REJECTION_REASON_EXPR))
    status_expr = (
        f"coalesce(fault, if(unit = one_unit, '{LOADED}', 'other_unit')) AS status"
    )
    with_units_df = validated_df.join(
        prepare_lookup_table(
            _select_canonical_units(validated_df.filter("fault IS NULL"), rules)
        ),
        "parameter",
        "left",
    )
    return with_units_df.selectExpr(
        "ingest_seq", *standardized_df.columns[1:], status_expr
    )


def as_measurements(readings: DataFrame) -> DataFrame:
    """Project valid readings to the ``measurements`` schema. Arrival time is unknown, so it is set to event time."""
    return readings.select(
        "ingest_seq", *READING_KEYS, F.col("datetime_utc").alias("received_at")
    )


def match_station_names(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Match the station names of exported ``readings`` to the catalogue, ignoring case and surrounding whitespace.

    Returns one row per exported station, with ``link`` set to ``matched``, ``ambiguous`` or ``unmatched``. Only matched
    rows have the catalogue's ``station_id``, locality, coordinates and first PM2.5 sensor (``listed_sensor``).
    """
    name_counts = readings.groupBy("location_id", "location_name").agg(
        F.count("*").alias("reading_count")
    )
    pm25_sensor = F.expr(
        f"get(filter(sensors, sensor -> sensor.parameter.id = {GRID_POLLUTANTS['pm25']}), 0).id"
    )
    fields = F.struct(
        F.col("id").alias("station_id"),
        "locality",
        "coordinates.*",
        pm25_sensor.alias("listed_sensor"),
    )
    candidates = stations.groupBy(F.lower(trimmed("name")).alias("spelling")).agg(
        F.count("*").alias("candidates"),
        F.when(F.count("*") == 1, F.min(fields)).alias("station"),
    )
    normalized_df = name_counts.withColumn(
        "spelling", F.lower(trimmed("location_name"))
    )
    return normalized_df.join(
        candidates.filter("spelling != ''"), "spelling", "left"
    ).selectExpr(
        *name_counts.columns,
        "coalesce(candidates, 0) AS candidate_count",
        "CASE WHEN candidates = 1 THEN 'matched' WHEN candidates > 1 THEN 'ambiguous' ELSE 'unmatched' END AS link",
        "station.*",
    )


def _select_canonical_units(
    valid_df: DataFrame, rules: tuple[UnitRule, ...]
) -> DataFrame:
    """Return (parameter, one_unit): the standard unit, or else the most frequent, breaking ties lexicographically."""
    unit_counts = valid_df.groupBy("parameter", "unit").agg(
        F.negate(F.count("*")).alias("rarity")
    )
    standard_unit = F.try_element_at(
        constant(standard_units(rules), "map<string, string>"), "parameter"
    )
    most_frequent_units = keep_first(unit_counts, ["parameter"], ["rarity", "unit"])
    return most_frequent_units.select(
        "parameter", F.coalesce(standard_unit, "unit").alias("one_unit")
    )
