"""Light and strict cleaning of the raw table, per-station impact metrics, and backfilling of missing parameters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import empty_to_null, is_empty, is_finite, trimmed
from hazegrid.functions.clock import date_features
from hazegrid.functions.geo import has_invalid_coordinates
from hazegrid.functions.vocabulary import NON_NEGATIVE_PARAMETERS, UNKNOWN
from hazegrid.operators.harmonize import standardize, parse_timestamped_rows
from hazegrid.operators.outliers import iqr_fences, within_fences
from hazegrid.operators.stations import build_sensor_lookup
from hazegrid.primitives.dedup import keep_first, keep_first_sorted, find_hot_keys
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    run_concurrently,
)
from hazegrid.sources.raw import READING_KEY, typed

LABEL_COLUMNS = [
    "location_name",
    "parameter",
    "parameter_display",
    "units",
    "country_code",
    "country_name",
]

_ID_COLUMNS = ("location_id", "sensor_id")
_COORDINATE_COLUMNS = ("coordinates_latitude", "coordinates_longitude")


def clean_light(raw: DataFrame, order_by: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Drop invalid readings, keeping outliers and legitimate negative values such as temperatures.

    Readings are deduplicated, keeping the first row according to ``order_by``.
    """
    valid_df = _filter_valid_rows(
        raw, required=["location_id", "datetime_utc", "value"]
    )
    may_be_negative = F.coalesce(
        ~F.lower("parameter").isin(*NON_NEGATIVE_PARAMETERS), F.lit(True)
    )
    return _with_features(
        keep_first(
            valid_df.filter((F.col("value") >= 0) | may_be_negative),
            READING_KEY,
            order_by,
        )
    )


def clean_strict(raw: DataFrame, fences_by: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete, negative, outlier and duplicate readings, and those with invalid coordinates.

    Missing labels are filled with ``unknown``. IQR fences are computed after validation but before deduplication,
    and are shared by all parameters unless ``fences_by`` specifies grouping columns. The result is sorted by
    station, sensor and time.
    """

    def filter_plausible(df: DataFrame) -> DataFrame:
        return _filter_valid_rows(df, required=READING_KEY).filter("value >= 0")

    # Rows with the same values in these columns get the same result from the outlier filter.
    key_columns = list(dict.fromkeys([*READING_KEY, *fences_by]))
    projected_df = raw.select(
        *dict.fromkeys(["ingest_seq", *key_columns, *_COORDINATE_COLUMNS])
    )
    inliers, hot_keys = run_concurrently(
        raw.sparkSession,
        lambda: within_fences(
            filter_plausible(raw),
            iqr_fences(filter_plausible(projected_df), by=fences_by),
            by=fences_by,
        ),
        lambda: find_hot_keys(
            projected_df, key_columns, "ingest_seq", filter_plausible
        ),
    )
    deduplicated = keep_first_sorted(inliers, READING_KEY, "ingest_seq", hot_keys)
    cleaned = _with_features(deduplicated.fillna(UNKNOWN, _get_label_columns(raw)))
    return cleaned.select(
        *raw.columns, "date", "hour_utc", "day_of_week", "month", "has_coordinates"
    )


def cleaning_impact(raw: DataFrame) -> DataFrame:
    """Compare the results of no, light and strict cleaning per station, standardized parameter and unit."""
    parsed = standardize(
        parse_timestamped_rows(
            raw,
            "ingest_seq",
            *_ID_COLUMNS,
            "value",
            *_COORDINATE_COLUMNS,
            "parameter",
            "units",
        )
    )
    base_df = materialize(parsed.drop("units", "unit_normalized", "conversion_applied"))
    results_by_mode = {
        "none": base_df,
        "light": clean_light(base_df),
        "strict": clean_strict(base_df),
    }
    select_exprs = [
        "location_id",
        "parameter_normalized AS parameter",
        "unit_standard AS unit",
        "value_standardized AS value",
    ]
    labelled = (
        df.selectExpr(*select_exprs, f"'{mode}' AS cleaning")
        for mode, df in results_by_mode.items()
    )
    combined = reduce(DataFrame.union, labelled)

    def build_metrics(mode: str) -> Column:
        value = F.when(F.col("cleaning") == mode, F.col("value"))
        return F.struct(
            F.lit(mode).alias("cleaning"),
            F.count(value).alias("reading_count"),
            (F.count_if(F.col("cleaning") == "none") - F.count(value)).alias(
                "removed_count"
            ),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("peak_value"),
        )

    groups = combined.filter(F.isnotnull("location_id") & is_finite("value")).groupBy(
        "location_id", "parameter", "unit"
    )
    return groups.agg(F.inline(F.array(*map(build_metrics, results_by_mode))))


def backfill_parameters(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the raw rows missing a parameter or units, with those values backfilled from the sensor catalogue."""
    incomplete = typed(
        raw.filter(is_empty("parameter") | is_empty("units")),
        "ingest_seq",
        "sensor_id",
        "parameter",
        "units",
    )
    return incomplete.join(
        prepare_lookup_table(build_sensor_lookup(stations)), "sensor_id", "left"
    ).select(
        "ingest_seq",
        "sensor_id",
        F.coalesce(empty_to_null("parameter"), "entry.name").alias("parameter"),
        F.coalesce(empty_to_null("units"), "entry.units").alias("units"),
        F.isnotnull("entry").alias("matched"),
    )


def _get_label_columns(df: DataFrame) -> list[str]:
    return [name for name in LABEL_COLUMNS if name in df.columns]


def _filter_valid_rows(raw: DataFrame, required: Sequence[str]) -> DataFrame:
    """Cast columns, trim labels, and drop rows with a null in a ``required`` column or invalid coordinates."""
    df = (
        typed(raw)
        .withColumns({name: trimmed(name) for name in _get_label_columns(raw)})
        .dropna(subset=list(required))
    )
    return df.filter(~has_invalid_coordinates(*_COORDINATE_COLUMNS))


def _with_features(df: DataFrame) -> DataFrame:
    has_coordinates = F.expr(
        "coordinates_latitude IS NOT NULL AND coordinates_longitude IS NOT NULL"
    )
    return df.withColumns(
        {**date_features("datetime_utc"), "has_coordinates": has_coordinates}
    )
