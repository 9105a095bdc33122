"""Impute full-day outages and evaluate the imputation on held-out data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import hour_start
from hazegrid.functions.vocabulary import MAIN_POLLUTANTS
from hazegrid.jobs.result import JobResult, collect_metrics_by
from hazegrid.operators.completion import (
    CompletionSettings,
    fit_completion,
    with_mean_baseline,
)
from hazegrid.operators.feed import SERIES_KEYS, station_hours
from hazegrid.operators.stations import station_cities
from hazegrid.primitives.execution import materialize, run_concurrently, explode_range
from hazegrid.storage.files import write_parquet


def reconstruct_outages(
    feed: DataFrame,
    stations: DataFrame,
    output: str,
    hide_every: int = 5,
    parameters: Sequence[str] = MAIN_POLLUTANTS,
    settings: CompletionSettings = CompletionSettings(),
) -> JobResult:
    """Impute gaps between each series' first and last hour, write ``completed`` and report the holdout error.

    One full day in every ``hide_every`` is held out per station, staggered by station ID so that each day simulates
    many concurrent outages; 0 disables the holdout. Held-out hours are excluded from training and ``filled`` like
    real outages. Returns those hours with their actual and predicted values. The baseline is the per-series mean.
    """
    is_held_out = F.expr(
        f"pmod(floor(hour / 24), {hide_every}) = pmod(location_id, {hide_every})"
    )
    hourly = materialize(
        station_hours(feed, parameters).withColumn(
            "hidden", is_held_out if hide_every else F.lit(False)
        )
    )
    train = hourly.filter("NOT hidden").drop("hidden")
    model = fit_completion(train, station_cities(stations), settings)

    series_bounds = hourly.groupBy(*SERIES_KEYS).agg(
        F.min("hour").alias("since"), F.max("hour").alias("until")
    )
    time_spine = explode_range(series_bounds, "hour", "since", "until").drop(
        "since", "until"
    )
    predictions = materialize(
        model.predict(
            time_spine.join(hourly, time_spine.columns, "left").filter(
                "hidden IS NOT FALSE"
            )
        )
    )
    holdout = predictions.filter("hidden").withColumnRenamed("value", "actual_value")
    error_metrics = (
        with_mean_baseline(holdout, train)
        .groupBy("parameter")
        .agg(
            F.count("*").alias("hidden_hours"),
            F.expr("avg(abs(predicted_value - actual_value)) AS model_mae"),
            F.expr("avg(abs(baseline_value - actual_value)) AS baseline_mae"),
        )
    )

    key_columns = [*SERIES_KEYS, hour_start().alias("hour_start")]
    observed = train.select(*key_columns, "value", F.lit(False).alias("filled"))
    completed = observed.union(
        predictions.select(*key_columns, "predicted_value", F.lit(True))
    )
    report, _ = run_concurrently(
        feed.sparkSession,
        lambda: collect_metrics_by(error_metrics, "parameter"),
        lambda: write_parquet(
            completed, f"{output}/completed", ["parameter"], cluster=False
        ),
    )
    return JobResult(
        holdout.select(*key_columns, "actual_value", "predicted_value"), report
    )
