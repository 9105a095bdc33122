"""Train the gap-filling model and use it to impute missing hours."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_start
from hazegrid.functions.regression import error_metrics
from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.operators import gap_model
from hazegrid.operators.feed import pm25_hours
from hazegrid.operators.imputation import is_held_out
from hazegrid.primitives.execution import materialize
from hazegrid.storage.files import write_parquet
from hazegrid.storage.folders import Folder


def train_gap_model(feed: DataFrame, stations: DataFrame, output: str) -> JobResult:
    """Train the PM2.5 gap model, save it as ``model``, and evaluate it on a 10% holdout of the hours.

    The model is reloaded from storage before evaluation, so the metrics reflect what later runs will load.
    """
    hourly = materialize(pm25_hours(feed))
    holdout = hourly.filter(is_held_out())
    features = materialize(
        gap_model.build_gap_features(hourly.filter(~is_held_out()), holdout, stations)
    )
    if model := gap_model.train(features):
        model.write().overwrite().save(f"{output}/model")
        model = LinearRegressionModel.load(f"{output}/model")
    predictions = materialize(
        holdout.join(gap_model.predict(model, features), ["location_id", "hour"])
    )
    actual = F.col("value").alias("actual_value")
    evaluation = predictions.select(
        "location_id", hour_start().alias("hour_start"), actual, "predicted_value"
    )
    return JobResult(
        evaluation,
        collect_metrics(predictions.select(*error_metrics("predicted_value - value"))),
    )


def fill_gaps(feed: DataFrame, stations: DataFrame, output: str) -> JobResult:
    """Impute PM2.5 gaps between each station's first and last hour with the saved ``model``, and write ``filled``."""
    model = LinearRegressionModel.load(
        Folder(feed.sparkSession, f"{output}/model").require().path
    )
    hourly = materialize(pm25_hours(feed))
    predictions = gap_model.predict(
        model,
        gap_model.build_gap_features(
            hourly, gap_model.find_missing_hours(hourly), stations
        ),
    )
    series = hourly.selectExpr("*", "false AS imputed").union(
        predictions.selectExpr("*", "true")
    )
    filled = series.select(
        "location_id", hour_start().alias("hour_start"), "value", "imputed"
    )
    stored = write_parquet(filled, f"{output}/filled")
    return JobResult(
        stored,
        collect_metrics(
            stored.selectExpr("count(*) AS hours", "count_if(imputed) AS imputed_hours")
        ),
    )
