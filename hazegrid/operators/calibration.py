"""Cross-sensor comparison and calibration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.index_proxy import PM10_PER_PM25
from hazegrid.functions.regression import MIN_PAIRS, linear_fit, root_mean_square
from hazegrid.operators.feed import aggregate_hourly, hourly_means, pm25_hours, readings
from hazegrid.operators.stations import station_cities, station_points
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.quantiles import Distribution
from hazegrid.spatial.neighbours import nearest_join


def ratios_to_city(
    feed: DataFrame, stations: DataFrame, min_sensors: int = 3
) -> DataFrame:
    """Compute each PM2.5 sensor's hourly ``ratio`` to its city median, where at least ``min_sensors`` reported.

    Weather affects all of a city's sensors and cancels out of the ratio, so changes can be attributed to the sensor.
    """
    sensor_keys = ["location_id", "sensor_id"]
    city_hour_keys = ["hour", "city"]
    hourly = materialize(
        hourly_means(readings(feed, ["pm25"]), sensor_keys).join(
            station_cities(stations), "location_id"
        )
    )
    medians = Distribution(hourly, "value", city_hour_keys, repetitive=False).describe(
        {"median": 0.5}
    )
    joined = hourly.join(
        prepare_lookup_table(
            medians.filter(f"value_count >= {min_sensors} AND median > 0")
        ),
        city_hour_keys,
    )
    return joined.selectExpr(*sensor_keys, *city_hour_keys, "value / median AS ratio")


def drift_from_city(
    feed: DataFrame, stations: DataFrame, min_sensors: int = 3
) -> DataFrame:
    """Compute each PM2.5 sensor's mean ratio to its city's hourly median, and that ratio's drift per day."""
    drift_stats = (
        ratios_to_city(feed, stations, min_sensors)
        .groupBy("location_id", "sensor_id", "city")
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("ratio").alias("mean_ratio"),
            F.expr("24 * regr_slope(ratio, hour) AS drift_per_day"),
        )
    )
    return drift_stats.filter(f"hour_count >= {MIN_PAIRS}")


def fit_to_nearest_monitor(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit a linear calibration from each low-cost station's hourly PM2.5 to that of the nearest reference monitor."""
    hourly = materialize(pm25_hours(feed))
    reporting_ids = hourly.select("location_id").distinct()
    points = materialize(
        station_points(stations, "is_monitor").join(
            reporting_ids, "location_id", "left_semi"
        )
    )
    low_cost, monitors = (
        points.filter(condition).drop("is_monitor")
        for condition in ("NOT is_monitor", "is_monitor")
    )
    pairs = nearest_join(low_cost, monitors, k=1).selectExpr(
        "location_id",
        "neighbours[0].location_id AS monitor_id",
        "sqrt(neighbours[0].squared_distance) AS distance",
    )
    monitor_hourly = hourly.selectExpr(
        "location_id AS monitor_id", "hour", "value AS monitor"
    )
    joined = hourly.join(prepare_lookup_table(pairs), "location_id").join(
        monitor_hourly, ["monitor_id", "hour"], "left"
    )
    fitted = joined.withColumns(
        linear_fit("monitor", "value", Window.partitionBy("location_id"))
    )
    return fitted.groupBy(*pairs.columns).agg(
        F.count("monitor").alias("hour_count"),
        F.max("intercept").alias("intercept"),
        F.max("slope").alias("slope"),
        root_mean_square("if(slope IS NULL, NULL, value - monitor)").alias(
            "rmse_before"
        ),
        root_mean_square("intercept + slope * value - monitor").alias("rmse_after"),
    )


def pm10_ratios(
    feed: DataFrame, stations: DataFrame, fixed_ratio: float = PM10_PER_PM25
) -> DataFrame:
    """Fit each city's least-squares ratio of PM10 to PM2.5, and report the RMSE of the fitted and fixed ratios."""
    mean_exprs = (
        F.expr(f"avg(value) FILTER (WHERE parameter = '{name}') AS {name}")
        for name in ("pm25", "pm10")
    )
    hourly = aggregate_hourly(feed, ["pm25", "pm10"], ["location_id"], *mean_exprs)
    pairs = materialize(
        hourly.join(station_cities(stations), "location_id")
        .select("city", "pm25", "pm10")
        .dropna()
    )
    ratios = pairs.groupBy("city").agg(
        F.expr("try_divide(sum(pm25 * pm10), sum(pm25 * pm25)) AS ratio")
    )
    return (
        pairs.join(prepare_lookup_table(ratios), "city")
        .groupBy("city")
        .agg(
            F.count("*").alias("pair_count"),
            F.max("ratio").alias("ratio"),
            root_mean_square("ratio * pm25 - pm10").alias("rmse_fitted"),
            root_mean_square(f"{fixed_ratio}d * pm25 - pm10").alias("rmse_fixed"),
        )
    )
