"""Impute missing hours within station time series and evaluate the imputation methods.

All functions take station-hours (location_id, parameter, hour, value). The *linear* method interpolates in
time across short gaps. The *model* method regresses a station on the mean of all other stations, which
tracks weather-driven changes across gaps of any length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_start
from hazegrid.functions.index_proxy import HIGH_PM25, exceeds_threshold
from hazegrid.functions.regression import error_metrics, linear_fit
from hazegrid.operators.feed import SERIES_KEYS
from hazegrid.primitives.execution import (
    prepare_lookup_table,
    materialize,
    explode_range,
)

MAX_GAP_HOURS = 6
HOLD_OUT_EVERY = 10


def is_held_out(interval: int = HOLD_OUT_EVERY) -> Column:
    """Return whether a station-hour is in the holdout set, staggered by station so no hour is held out entirely."""
    return F.expr(f"pmod(hour, {interval}) = pmod(location_id, {interval})")


def interpolate(hourly_df: DataFrame, max_gap: int = MAX_GAP_HOURS) -> DataFrame:
    """Return each series from its first to its last hour, linearly interpolating gaps of up to ``max_gap`` hours."""
    return _build_hourly_series(hourly_df, max_gap).select(
        *SERIES_KEYS,
        hour_start().alias("hour_start"),
        F.col("linear").alias("value"),
        F.expr("value IS NULL AND linear IS NOT NULL AS imputed"),
    )


def regress_on_network(hourly_df: DataFrame) -> DataFrame:
    """Return the missing hours within each series, with the predicted value and regression coefficients."""
    gaps = _compute_estimates(materialize(hourly_df)).filter("value IS NULL")
    return gaps.select(
        *SERIES_KEYS,
        hour_start().alias("hour_start"),
        F.col("model").alias("value"),
        "intercept",
        "slope",
    )


def compare_methods(hourly_df: DataFrame, max_gap: int = MAX_GAP_HOURS) -> DataFrame:
    """Compute error metrics per parameter and method on the held-out hours that both methods can predict."""
    hourly_df = materialize(hourly_df)
    holdout_df = hourly_df.filter(is_held_out()).withColumnRenamed("value", "truth")
    estimates = _compute_estimates(hourly_df.filter(~is_held_out()), max_gap)
    predictions = estimates.filter(
        "value IS NULL AND linear IS NOT NULL AND model IS NOT NULL"
    )
    return (
        predictions.join(holdout_df, [*SERIES_KEYS, "hour"])
        .unpivot(["parameter", "truth"], ["linear", "model"], "method", "prediction")
        .groupBy("parameter", "method")
        .agg(*error_metrics("prediction - truth"))
    )


def strategy_impact(
    hourly_df: DataFrame, threshold: float = HIGH_PM25, max_gap: int = MAX_GAP_HOURS
) -> DataFrame:
    """Return each series' mean, exceedance hours and episode count per imputation strategy (none, linear, model)."""
    imputed_df = _compute_estimates(materialize(hourly_df), max_gap).selectExpr(
        *SERIES_KEYS,
        "hour",
        "value AS none",
        "linear",
        "coalesce(value, model) AS model",
    )
    unpivoted_df = imputed_df.unpivot(
        [*SERIES_KEYS, "hour"], ["none", "linear", "model"], "strategy", "value"
    )
    is_high = F.coalesce(exceeds_threshold("value", threshold), F.lit(False))
    was_high = F.lag(is_high, default=False).over(
        Window.partitionBy(*SERIES_KEYS, "strategy").orderBy("hour")
    )
    return (
        unpivoted_df.withColumn("starts_episode", is_high & ~was_high)
        .groupBy(*SERIES_KEYS, "strategy")
        .agg(
            F.count("value").alias("hour_count"),
            F.avg("value").alias("mean_value"),
            F.count_if(is_high).alias("high_hours"),
            F.count_if("starts_episode").alias("episode_count"),
        )
    )


def _build_hourly_series(hourly_df: DataFrame, max_gap: int) -> DataFrame:
    """Expand each series to one row per hour. ``value`` holds observations; ``linear`` also interpolates short gaps.

    Other columns are forward-filled from the last observed hour.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    segments = hourly_df.withColumns(
        {
            "length": F.coalesce(
                F.lead("hour").over(series_window) - F.col("hour"), F.lit(1)
            ),
            "rise": F.lead("value").over(series_window) - F.col("value"),
        }
    )
    return explode_range(segments, "step", "0", "length - 1").selectExpr(
        "* EXCEPT (hour, value, length, rise, step)",
        "hour + step AS hour",
        "if(step = 0, value, NULL) AS value",
        f"CASE WHEN step = 0 THEN value WHEN length <= {max_gap + 1} THEN value + rise * step / length END AS linear",
    )


def _compute_estimates(hourly_df: DataFrame, max_gap: int = MAX_GAP_HOURS) -> DataFrame:
    """Extend ``_build_hourly_series`` with per-series ``intercept`` and ``slope``, and ``model`` for missing hours."""
    join_keys = ["parameter", "hour"]
    # Derive the leave-one-out mean from the network sum and count to avoid a pairwise self-join of stations.
    network_stats = prepare_lookup_table(
        hourly_df.groupBy(*join_keys).agg(
            F.sum("value").alias("total"), F.count("*").alias("stations")
        )
    )
    train_df = hourly_df.join(network_stats, join_keys).selectExpr(
        *hourly_df.columns, "try_divide(total - value, stations - 1) AS others"
    )
    fitted_df = train_df.withColumns(
        linear_fit("value", "others", Window.partitionBy(*SERIES_KEYS))
    ).drop("others")
    return (
        _build_hourly_series(fitted_df, max_gap)
        .join(network_stats, join_keys, "left")
        .selectExpr(
            "* EXCEPT (total, stations)",
            "if(value IS NULL, intercept + slope * (total / stations), NULL) AS model",
        )
    )
