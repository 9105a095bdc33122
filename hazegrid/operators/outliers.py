"""Detect outliers and sudden jumps using interquartile range (IQR) fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import is_finite
from hazegrid.functions.index_proxy import TOLERANCE
from hazegrid.primitives.execution import join_group_stats, materialize
from hazegrid.primitives.ordered import with_bounded_window
from hazegrid.primitives.quantiles import QUARTILES, Distribution
from hazegrid.sources.raw import typed

# Distance from the quartiles to the fences, as a multiple of the IQR.
IQR_MULTIPLIER = 1.5


def with_bounds(quartiles: DataFrame) -> DataFrame:
    """Add the IQR fences ``lower_bound`` and ``upper_bound``, computed from ``q1`` and ``q3``."""
    margin = f"{IQR_MULTIPLIER}d * (q3 - q1)"
    return quartiles.selectExpr(
        "*", f"q1 - {margin} AS lower_bound", f"q3 + {margin} AS upper_bound"
    )


def is_outside_fences(column: str) -> Column:
    """Return whether a value is outside its row's fences. No value is an outlier when the IQR is zero."""
    out_of_bounds = (
        f"{column} < lower_bound - {TOLERANCE} OR {column} > upper_bound + {TOLERANCE}"
    )
    return F.expr(f"upper_bound > lower_bound AND ({out_of_bounds})")


def iqr_fences(
    df: DataFrame, column: str = "value", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``lower_bound`` and ``upper_bound`` from finite values, per group or for the whole table."""
    quartiles = Distribution(df.filter(is_finite(column)), column, by).describe(
        QUARTILES
    )
    return with_bounds(quartiles).select(*by, "lower_bound", "upper_bound")


def iqr_outliers(
    df: DataFrame, column: str = "value", by: Sequence[str] = ()
) -> DataFrame:
    """Return rows outside the exact per-group or global IQR fences, with the fence columns added."""
    return join_group_stats(
        df.filter(is_finite(column)), iqr_fences(df, column, by), by
    ).filter(is_outside_fences(column))


def within_fences(
    df: DataFrame, fences: DataFrame, column: str = "value", by: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a finite value within ``fences``, as computed by ``iqr_fences``."""
    return (
        join_group_stats(df.filter(is_finite(column)), fences, by)
        .filter(~is_outside_fences(column))
        .select(*df.columns)
    )


def sudden_jumps(raw_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return raw rows whose absolute difference from the sensor's previous value exceeds the jump threshold.

    The threshold is the upper IQR fence of all differences, or their median if the IQR is zero. ``by`` lists
    raw columns to group by, such as ``parameter``; each group gets its own threshold.
    """
    required_cols = ["sensor_id", "datetime_utc", "value"]
    readings = materialize(
        typed(raw_df, *dict.fromkeys(["ingest_seq", *required_cols, *by])).dropna(
            subset=required_cols
        )
    )
    diffs = with_bounded_window(
        readings,
        ["sensor_id"],
        ["datetime_utc", "ingest_seq"],
        lambda window: {
            "value_diff": F.abs(F.col("value") - F.lag("value").over(window))
        },
        before=1,
    )
    diffs = materialize(diffs.dropna(subset=["value_diff"]))
    quartiles = with_bounds(
        Distribution(diffs, "value_diff", by).describe(QUARTILES | {"median": 0.5})
    )
    thresholds = quartiles.selectExpr(
        *by, "if(q3 = q1, median, upper_bound) AS jump_threshold"
    )
    return (
        join_group_stats(diffs, thresholds, by)
        .filter(f"value_diff > jump_threshold + {TOLERANCE}")
        .selectExpr(
            "ingest_seq",
            "sensor_id",
            "value AS value_num",
            "datetime_utc AS datetime_utc_parsed",
            "value_diff",
            "'sudden_jump' AS noise_rule",
            "jump_threshold",
        )
    )
