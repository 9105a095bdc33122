"""Approximate statistics from mergeable sketches, for when exact computation is too expensive.

Sketches are built per task and then merged, so the readings themselves are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.cells import is_finite
from hazegrid.functions.clock import month_label
from hazegrid.operators.feed import filter_usable_rows
from hazegrid.operators.outliers import is_outside_fences, with_bounds
from hazegrid.operators.stations import station_cities
from hazegrid.primitives.execution import prepare_lookup_table

# 2^14 HyperLogLog buckets keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14

# The 64-bit key expression for each entity counted in the network summaries. Adding 0 normalizes -0 to 0.
_DISTINCT_COUNT_EXPRS = {
    "station": "location_id",
    "sensor": "sensor_id",
    "reading": "xxhash64(location_id, sensor_id, datetime_utc, value + 0)",
}


def approximate_fences(feed: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Return approximate quartiles (rank error <= 1/accuracy), IQR fences and exact outlier counts per parameter."""
    values = feed.filter(is_finite("value")).select("parameter", "value")
    quartiles = values.groupBy("parameter").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q")
    )
    # Approximate quartiles are non-deterministic, so materialize the fences before counting outliers against them.
    fences = prepare_lookup_table(
        with_bounds(quartiles.selectExpr("parameter", "q[0] AS q1", "q[1] AS q3"))
    )
    return (
        values.join(fences, "parameter")
        .groupBy("parameter")
        .agg(
            F.count("*").alias("value_count"),
            *(
                F.max(name).alias(name)
                for name in ("q1", "q3", "lower_bound", "upper_bound")
            ),
            F.count_if(is_outside_fences("value")).alias("outlier_count"),
        )
    )


def city_percentiles(
    feed: DataFrame, stations: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Estimate p50, p90 and p98 of usable feed rows per city, parameter and month, without deduplicating."""
    usable_df = filter_usable_rows(feed).join(
        prepare_lookup_table(station_cities(stations)), "location_id"
    )
    monthly_stats = usable_df.groupBy(
        "city", "parameter", F.trunc("datetime_utc", "month").alias("month")
    ).agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", [0.5, 0.9, 0.98], accuracy).alias("p"),
    )
    return monthly_stats.withColumn("month", month_label("month")).selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p98"
    )


def daily_summaries(feed: DataFrame) -> DataFrame:
    """Return row counts and HLL sketches of distinct stations, sensors and readings per day and parameter."""
    valid_df = feed.filter(F.isnotnull("datetime_utc") & is_finite("value"))
    sketches = (
        F.expr(f"hll_sketch_agg({key}, {_SKETCH_BITS}) AS {name}_sketch")
        for name, key in _DISTINCT_COUNT_EXPRS.items()
    )
    daily_groups = valid_df.groupBy(F.to_date("datetime_utc").alias("day"), "parameter")
    return daily_groups.agg(F.count("*").alias("row_count"), *sketches)


def network_counts(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into row counts and approximate distinct counts at day and month grain."""
    periods = summaries.selectExpr(
        "*",
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)",
    )
    estimates = (
        F.expr(f"hll_sketch_estimate(hll_union_agg({name}_sketch)) AS {name}_estimate")
        for name in _DISTINCT_COUNT_EXPRS
    )
    return periods.groupBy("grain", "period_start", "parameter").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )
