"""Bringing raw readings to standard names and units, and describing what that did."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import calendar_features
from hazegrid.functions.vocabulary import (
    EXTREME_VALUE,
    UNIT_RULES,
    UNKNOWN,
    UnitRule,
    normalize_parameter,
    normalize_unit,
    unit_rule,
)
from hazegrid.primitives.dedup import keep_first_n
from hazegrid.primitives.execution import with_columns_once
from hazegrid.primitives.ordered import with_row_number, top_rows
from hazegrid.sources.raw import typed

# The quality flags in the order they are listed, and when each applies.
QUALITY_FLAGS = {
    "negative_value": "value_standardized < 0",
    "extreme_value": f"value_standardized > {EXTREME_VALUE}",
    "unknown_param": f"parameter_normalized = '{UNKNOWN}'",
    "unknown_unit": f"unit_standard = '{UNKNOWN}'",
}

_NAME_FIELDS = ["parameter", "units"]


def parse_timestamped_rows(raw: DataFrame, *columns: str) -> DataFrame:
    """The typed rows that have a time: all columns, or the given ones and ``datetime_utc``."""
    rows = typed(raw, *columns, "datetime_utc") if columns else typed(raw)
    return rows.dropna(subset=["datetime_utc"])


def standardize(rows: DataFrame, rules: tuple[UnitRule, ...] = UNIT_RULES) -> DataFrame:
    """Add standard names and the converted value to typed rows.

    Without a rule, value and unit stay as they are. Without a value, the unit is unknown.
    """
    names = {
        "parameter_normalized": normalize_parameter("parameter"),
        "unit_normalized": normalize_unit("units"),
    }
    ruled = with_columns_once(rows, names).withColumn("rule", unit_rule(*names, rules))
    return ruled.selectExpr(
        "* EXCEPT (rule)",
        "coalesce(value * rule.factor + rule.shift, value) AS value_standardized",
        f"if(value IS NULL, '{UNKNOWN}', coalesce(rule.unit_standard, unit_normalized)) AS unit_standard",
        "value IS NOT NULL AND rule IS NOT NULL AS conversion_applied",
    )


def flag_quality(standardized: DataFrame) -> DataFrame:
    """Add ``quality_flags``: the flags that apply, joined by ``|``; empty for a sound row."""
    flags = (
        F.expr(f"if({condition}, '{flag}', NULL)")
        for flag, condition in QUALITY_FLAGS.items()
    )
    return standardized.withColumn("quality_flags", F.concat_ws("|", *flags))


def harmonize(raw: DataFrame, rules: tuple[UnitRule, ...] = UNIT_RULES) -> DataFrame:
    """The harmonized table. Doubtful rows are flagged, and only rows without a time are dropped."""
    return flag_quality(
        standardize(parse_timestamped_rows(raw), rules).withColumns(
            calendar_features("datetime_utc")
        )
    )


def standard_values(raw: DataFrame) -> DataFrame:
    """All rows, timed or not, with ``parameter``, ``unit`` and ``value`` in standard form."""
    return standardize(
        typed(raw, "ingest_seq", "location_id", "datetime_utc", *_NAME_FIELDS, "value")
    ).selectExpr(
        "ingest_seq",
        "location_id",
        "parameter_normalized AS parameter",
        "unit_standard AS unit",
        "datetime_utc",
        "value_standardized AS value",
    )


def name_variations(raw: DataFrame) -> DataFrame:
    """Every spelling of a parameter or unit, with its standard name and its number of rows."""
    names = (
        parse_timestamped_rows(raw, *_NAME_FIELDS)
        .unpivot([], _NAME_FIELDS, "field", "raw_name")
        .dropna()
    )
    is_parameter = F.col("field") == "parameter"
    standard = F.when(is_parameter, normalize_parameter("raw_name")).otherwise(
        normalize_unit("raw_name")
    )
    return names.groupBy("field", "raw_name").agg(
        standard.alias("normalized_name"), F.count("*").alias("row_count")
    )


def names_in_order_of_appearance(raw: DataFrame) -> DataFrame:
    """The distinct parameter and unit cells, null included, numbered by their first row."""
    names = raw.unpivot("ingest_seq", _NAME_FIELDS, "field", "raw_name")
    firsts = names.groupBy("field", "raw_name").agg(
        F.min("ingest_seq").alias("first_seq")
    )
    numbered = with_row_number(firsts, ["first_seq"], by=["field"])
    return numbered.selectExpr(
        "field", "int(position) AS position", "raw_name", "first_seq"
    )


def conversion_audit(
    raw: DataFrame, rules: tuple[UnitRule, ...] = UNIT_RULES
) -> DataFrame:
    """Per parameter and unit: the rule that converts it, if any, its rows and their mean afterwards."""
    rows = standardize(
        parse_timestamped_rows(raw, *_NAME_FIELDS, "value").dropna(subset=["value"]),
        rules,
    )
    pairs = rows.groupBy(
        F.col("parameter_normalized").alias("parameter"),
        F.col("unit_normalized").alias("unit"),
        "unit_standard",
        "conversion_applied",
    ).agg(
        F.count("*").alias("row_count"),
        F.avg("value_standardized").alias("mean_standardized"),
    )
    return pairs.withColumn("rule", unit_rule("parameter", "unit", rules)).select(
        "parameter",
        "unit",
        "unit_standard",
        "conversion_applied",
        "rule.factor",
        "rule.shift",
        "row_count",
        "mean_standardized",
    )


def conversion_examples(
    raw: DataFrame, parameters: int = 5, rows_each: int = 2
) -> DataFrame:
    """The first converted rows of the parameters that were converted first, for a spot check."""
    converted = standardize(
        parse_timestamped_rows(raw, "ingest_seq", *_NAME_FIELDS, "value")
    ).filter("conversion_applied")
    shown = [
        "ingest_seq",
        "parameter_normalized",
        *_NAME_FIELDS,
        "value",
        "value_standardized",
        "unit_standard",
    ]
    return (
        keep_first_n(converted, ["parameter_normalized"], ["ingest_seq"], rows_each)
        .groupBy("parameter_normalized")
        .agg(
            F.min("ingest_seq").alias("first_seq"),
            F.collect_list(F.struct(*shown)).alias("examples"),
        )
        .orderBy("first_seq")
        .limit(parameters)
        .select(F.inline("examples"))
    )


def top_quality_flags(raw: DataFrame, count: int = 5) -> DataFrame:
    """The most frequent combinations of quality flags."""
    rows = flag_quality(
        standardize(parse_timestamped_rows(raw, *_NAME_FIELDS, "value"))
    )
    counts = (
        rows.filter("quality_flags != ''")
        .groupBy("quality_flags")
        .agg(F.count("*").alias("row_count"))
    )
    return top_rows(counts, count, F.negate("row_count"), "quality_flags").select(
        "position", *counts.columns
    )


def harmonization_summary(raw: DataFrame) -> DataFrame:
    """One row on a harmonization run: rows in and out, time range, distinct counts, conversions and flags."""
    rows = flag_quality(
        standardize(
            typed(
                raw, "location_id", "sensor_id", "datetime_utc", *_NAME_FIELDS, "value"
            )
        )
    )
    # Several distinct counts in one aggregation copy every row once each, so the rows are condensed first.
    series = rows.groupBy("location_id", "sensor_id", "parameter_normalized").agg(
        F.count("*").alias("input_rows"),
        F.count("datetime_utc").alias("timed"),
        F.min("datetime_utc").alias("first_time"),
        F.max("datetime_utc").alias("last_time"),
        F.expr("count(datetime_utc) FILTER (WHERE conversion_applied) AS converted"),
        F.expr("count(datetime_utc) FILTER (WHERE quality_flags != '') AS flagged"),
    )
    return series.selectExpr(
        "coalesce(sum(input_rows), 0) AS input_rows",
        "coalesce(sum(timed), 0) AS harmonized_rows",
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
        "count(DISTINCT if(timed > 0, location_id, NULL)) AS station_count",
        "count(DISTINCT if(timed > 0, sensor_id, NULL)) AS sensor_count",
        "count(DISTINCT if(timed > 0, parameter_normalized, NULL)) AS parameter_count",
        "coalesce(sum(converted), 0) AS converted_rows",
        "coalesce(sum(flagged), 0) AS flagged_rows",
    )
