"""A single network-wide regression model that predicts PM2.5 for a station's missing hours.

Values are log-transformed so that pollution decomposes into additive components: the network level for the
hour, the city's deviation from it, the station's baseline offset, and a transient station anomaly. The anomaly
is autocorrelated, so the model learns how to weight the anomalies observed before and after the missing hour.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.vocabulary import EXTREME_VALUE
from hazegrid.operators.stations import station_cities
from hazegrid.primitives.execution import join_group_stats, materialize, explode_range

# Clip anomalies to this magnitude, in natural-log units, so that one faulty reading cannot dominate a prediction.
_MAX_ANOMALY = 1.0

# Linear interpolation between the station's nearest observed hours, relative to the city.
_INTERPOLATED_DEPARTURE_EXPR = """((earlier.departure * (later.hour - hour) + later.departure * (hour - earlier.hour))
               / (later.hour - earlier.hour) - city)"""

# Most training rows have observations in the adjacent hours. Features based on neighbouring observations must
# decay with distance, so that predictions in the middle of a long gap follow the other stations.
_FEATURES = (
    "network",
    "city - network",
    "surrounding",
    *(
        f"earlier.anomaly / pow(hour - earlier.hour, {decay_exponent})"
        for decay_exponent in (0.5, 2)
    ),
    *(
        f"later.anomaly / pow(later.hour - hour, {decay_exponent})"
        for decay_exponent in (0.5, 2)
    ),
    f"{_INTERPOLATED_DEPARTURE_EXPR} / pow(later.hour - earlier.hour - 1, 2)",
)


def find_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Return the (location_id, hour) pairs missing between each station's first and last observed hour."""
    next_hour_df = hourly_df.withColumn(
        "next_hour",
        F.lead("hour").over(Window.partitionBy("location_id").orderBy("hour")),
    )
    gaps = next_hour_df.filter("next_hour > hour + 1")
    return explode_range(gaps, "hour", "hour + 1", "next_hour - 1").select(
        "location_id", "hour"
    )


def build_gap_features(
    observed_df: DataFrame, target_df: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build features for ``observed_df`` (location_id, hour, value) and ``target_df`` (location_id, hour).

    Returns (location_id, hour, usual, features, label). ``usual`` is the station's baseline (mean log value), and
    ``label`` is the hour's deviation from it, null for target hours. Target hours carry no value, which prevents
    label leakage, and each observation is excluded from its own network and city means.
    """
    df = observed_df.unionByName(
        target_df.select("location_id", "hour"), allowMissingColumns=True
    )
    df = join_group_stats(
        df, observed_df.selectExpr("coalesce(avg(log1p(value)), 0) AS overall")
    )
    baseline = F.coalesce(
        F.avg(F.log1p("value")).over(Window.partitionBy("location_id")), "overall"
    )
    df = materialize(
        df.withColumn("usual", baseline)
        .join(station_cities(stations), "location_id", "left")
        .selectExpr(
            "location_id",
            "hour",
            "coalesce(city, '') AS place",
            "usual",
            "log1p(value) - usual AS label",
        )
    )
    features = F.array(*(F.expr(f"coalesce({feature}, 0d)") for feature in _FEATURES))
    return _with_temporal_features(_with_peer_features(df)).select(
        "location_id",
        "hour",
        "usual",
        array_to_vector(features).alias("features"),
        "label",
    )


def train(features_df: DataFrame) -> LinearRegressionModel | None:
    """Fit the model on the observed hours in a single pass. Return None if there are no observed hours."""
    train_df = features_df.dropna(subset=["label"])
    if train_df.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=1e-4).fit(train_df)


def predict(model: LinearRegressionModel | None, features_df: DataFrame) -> DataFrame:
    """Return (location_id, hour, predicted_value) for target hours, using the station baseline if there is no model."""
    target_df = features_df.filter("label IS NULL")
    scored_df = (
        model.transform(target_df)
        if model
        else target_df.withColumn("prediction", F.lit(0.0))
    )
    value_expr = f"least(greatest(expm1(usual + prediction), 0), {EXTREME_VALUE})"
    return scored_df.selectExpr(
        "location_id", "hour", f"{value_expr} AS predicted_value"
    )


def _with_peer_features(df: DataFrame) -> DataFrame:
    """Add ``network`` and ``city``, the leave-one-out means of station deviations from baseline.

    The city mean includes the network mean as one pseudo-observation, which stabilizes cities with few stations.
    """
    city_stats = materialize(
        df.groupBy("place", "hour").agg(
            F.sum("label").alias("total"), F.count("label").alias("n")
        )
    )
    network_stats = city_stats.groupBy("hour").agg(
        F.sum("total").alias("network_total"), F.sum("n").alias("network_n")
    )
    own_label = "coalesce(label, 0)"
    own_count = "int(label IS NOT NULL)"
    return (
        df.join(city_stats.join(network_stats, "hour"), ["place", "hour"])
        .selectExpr(
            "*",
            f"coalesce(try_divide(network_total - {own_label}, network_n - {own_count}), 0) AS network",
        )
        .selectExpr(
            *df.columns,
            "network",
            f"(coalesce(total, 0) - {own_label} + network) / (n - {own_count} + 1) AS city",
        )
    )


def _with_temporal_features(df: DataFrame) -> DataFrame:
    """Add the station's nearest ``earlier`` and ``later`` observations and its mean anomaly over surrounding hours."""
    df = df.selectExpr(
        "*",
        f"if(label IS NULL, NULL, least(greatest(label - city, -{_MAX_ANOMALY}), {_MAX_ANOMALY})) AS anomaly",
    )
    last_observed = F.last(
        F.expr(
            "if(label IS NULL, NULL, struct(hour, anomaly, city + anomaly AS departure))"
        ),
        True,
    )
    station_window = Window.partitionBy("location_id")
    asc_window = station_window.orderBy("hour")
    desc_window = station_window.orderBy(F.desc("hour"))
    mean_before, mean_after = (
        F.avg("anomaly").over(asc_window.rangeBetween(*frame))
        for frame in ((-6, -1), (1, 6))
    )
    return df.withColumns(
        {
            "earlier": last_observed.over(
                asc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "later": last_observed.over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "surrounding": F.coalesce(
                (mean_before + mean_after) / 2, mean_before, mean_after
            ),
        }
    )
