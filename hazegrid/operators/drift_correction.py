"""Correction of the calibration shifts detected by :mod:`hazegrid.operators.change_points`.

Each sensor is rescaled to the ratio from its own first segment rather than to the city level, because some sensors,
such as roadside ones, legitimately read higher than their city.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.operators.feed import is_usable
from hazegrid.primitives.execution import prepare_lookup_table

_SENSOR_KEYS = ["location_id", "sensor_id"]


def drift_gains(onsets: DataFrame, max_gain: float = 2.5) -> DataFrame:
    """Add to each onset the ``gain`` that corrects the sensor's values until its next onset.

    The gain is null if it would scale values up or down by a factor of more than ``max_gain``, as for a dead sensor.
    """
    if max_gain < 1:
        raise ValueError("The limit on gains cannot be below 1.")
    baseline_ratio = F.first("ratio_before").over(
        Window.partitionBy(*_SENSOR_KEYS).orderBy("onset_hour")
    )
    gains = onsets.withColumn("gain", F.try_divide(baseline_ratio, "ratio_after"))
    return gains.withColumn(
        "gain", F.when(F.col("gain").between(1 / max_gain, max_gain), F.col("gain"))
    )


def with_corrections(feed: DataFrame, gains: DataFrame) -> DataFrame:
    """Add ``gain``, ``corrected_value`` and ``verdict`` to every feed row.

    The verdict is ``corrected``, or ``beyond_repair`` with a null gain and corrected value. Non-PM2.5 rows, unusable
    rows and rows before the sensor's first onset are ``unchanged``, with a gain of 1. The latest gain is carried
    forward, so stored gains also apply to later data. Each sensor's few onsets are joined as one array, avoiding a
    window function.
    """
    steps = F.sort_array(F.collect_list(F.struct("onset_hour", "gain")))
    schedules = prepare_lookup_table(
        gains.groupBy(*_SENSOR_KEYS).agg(steps.alias("_steps")),
        entries=F.size("_steps"),
    )
    started_steps = F.filter(
        "_steps", lambda step: step["onset_hour"] <= F.col("datetime_utc")
    )
    active_step = F.when(
        is_usable() & (F.col("parameter") == "pm25"),
        F.try_element_at(started_steps, F.lit(-1)),
    )
    gain = F.expr("if(_step IS NULL, 1d, _step.gain)")
    status = (
        F.when(F.isnull("_step"), "unchanged")
        .when(F.isnull(gain), "beyond_repair")
        .otherwise("corrected")
    )
    return (
        feed.join(schedules, _SENSOR_KEYS, "left")
        .withColumn("_step", active_step)
        .select(
            *feed.columns,
            gain.alias("gain"),
            (F.col("value") * gain).alias("corrected_value"),
            status.alias("verdict")
        )
    )
