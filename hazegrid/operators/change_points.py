"""Change point detection using CUSUM and binary segmentation (Vostrikova, 1981).

A series is split where the means on either side differ most, and both segments are searched recursively. The date
range bounds the size of an hourly series, so each is collected once and fully segmented within one task, avoiding
a shuffle per recursion level.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hazegrid.functions.clock import hour_start
from hazegrid.functions.index_proxy import TOLERANCE
from hazegrid.operators.calibration import ratios_to_city

_SEGMENT_STATS_TYPE = pa.struct({"mean": pa.float64(), "hours": pa.int64()})
_CHANGE_POINTS_TYPE = pa.list_(
    pa.struct(
        {
            "place": pa.int32(),
            "score": pa.float64(),
            "before": _SEGMENT_STATS_TYPE,
            "after": _SEGMENT_STATS_TYPE,
        }
    )
)


def detect_level_shifts(
    hours: DataFrame, by: Sequence[str], min_hours: int = 24, min_score: float = 1.0
) -> DataFrame:
    """Return one row per level shift in each group's ``value``, with the first ``hour`` after it and its ``score``.

    A split with a values before it and b after it, both at least ``min_hours``, is scored as the absolute difference
    in means times sqrt(a b / (a + b)). A segment's best split is accepted if it exceeds ``min_score``, with ties going
    to the earliest. ``before`` and ``after`` hold the ``mean`` and ``hours`` of the adjacent final segments.
    Missing hours and null values are skipped and do not count towards segment length.
    """
    if min_hours < 1:
        raise ValueError("A segment needs at least one hour.")

    def segment_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_change_points(row.values.to_numpy(), min_hours, min_score)
                for row in batch
            ],
            _CHANGE_POINTS_TYPE,
        )

    points = F.sort_array(
        F.collect_list(F.struct("hour", F.col("value").cast("double").alias("value")))
    )
    series = (
        hours.dropna(subset=["hour", "value"]).groupBy(*by).agg(points.alias("points"))
    )
    segmented = series.withColumn(
        "cuts",
        F.arrow_udf(segment_batch, from_arrow_type(_CHANGE_POINTS_TYPE))(
            "points.value"
        ),
    )
    shifts_sql = "transform(cuts, cut -> struct(points[cut.place].hour AS hour, cut.score, cut.before, cut.after))"
    return segmented.selectExpr(*by, f"inline({shifts_sql})")


def detect_drift_onsets(
    feed: DataFrame,
    stations: DataFrame,
    max_ratio: float = 3.0,
    min_hours: int = 24,
    min_score: float = 1.0,
) -> DataFrame:
    """Detect shifts in each PM2.5 sensor's calibration against its city median, with the ratio before and after.

    Ratios are capped at ``max_ratio`` so a single spike does not trigger a shift. Gradual drift is reported as a
    sequence of step changes.
    """
    sensor_keys = ["location_id", "sensor_id"]
    ratios = ratios_to_city(feed, stations).withColumn(
        "value", F.least("ratio", F.lit(max_ratio))
    )
    return detect_level_shifts(
        ratios, [*sensor_keys, "city"], min_hours, min_score
    ).select(
        *sensor_keys,
        hour_start().alias("onset_hour"),
        "city",
        "score",
        *(F.col(f"{side}.mean").alias(f"ratio_{side}") for side in ("before", "after")),
        *(
            F.col(f"{side}.hours").alias(f"hours_{side}")
            for side in ("before", "after")
        ),
    )


def _find_change_points(
    values: np.ndarray, min_size: int, min_score: float
) -> list[tuple]:
    """Return each change point's index and score, and the mean and size of the final segments on either side."""
    prefix_sums = np.append(0, np.cumsum(values - values.mean()))
    scores, pending_segments = {}, [(0, len(values))]
    while pending_segments:
        start, end = pending_segments.pop()
        if len(splits := np.arange(start + min_size, end - min_size + 1)):
            n_before, n_after = splits - start, end - splits
            mean_diff = (prefix_sums[splits] - prefix_sums[start]) / n_before - (
                prefix_sums[end] - prefix_sums[splits]
            ) / n_after
            statistic = np.abs(mean_diff) * np.sqrt(n_before * n_after / (end - start))
            best_idx = np.argmax(statistic >= statistic.max() - TOLERANCE)
            if statistic[best_idx] > min_score + TOLERANCE:
                scores[splits[best_idx]] = statistic[best_idx]
                pending_segments += [(start, splits[best_idx]), (splits[best_idx], end)]
    boundaries = [0, *sorted(scores), len(values)]
    segments = [
        (values[start:end].mean(), end - start) for start, end in pairwise(boundaries)
    ]
    return [
        (split, scores[split], *adjacent)
        for split, adjacent in zip(boundaries[1:], pairwise(segments))
    ]
