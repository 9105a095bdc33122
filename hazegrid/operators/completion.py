"""Imputation of long, multi-station outages using matrix completion on the series-by-hour matrix.

Interpolation cannot fill day-long gaps, and regression on the network mean is biased when the set of reporting
stations changes. This model is multiplicative, so additive in log space: it sums bias terms per series, per hour and
per city-hour, plus a few latent factors with station-specific loadings. The factors come from a low-rank
factorisation using Spark's distributed alternating least squares (ALS; Zhou et al., 2008).
"""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.functions.vocabulary import EXTREME_VALUE
from hazegrid.operators.feed import SERIES_KEYS
from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.ordered import (
    materialize_grouped,
    with_row_number,
    with_running_sum,
)
from hazegrid.session import shuffle_partitions

_TIME_KEYS = ["parameter", "hour"]

# (grouping keys, pseudo-count) for each bias term, in fitting order. The pseudo-count acts as extra zero-residual
# rows, shrinking the bias of small groups towards zero. The series bias is refitted at the end because its first
# estimate is confounded by the weather during the hours in which the series reported.
_BIAS_TERMS = [
    (["parameter"], 0),
    (SERIES_KEYS, 0),
    (_TIME_KEYS, 1),
    (["city", *_TIME_KEYS], 2),
    (SERIES_KEYS, 1),
]

# Fraction of the parameter's geometric mean added before the log transform, so that it is defined for zero values.
_OFFSET_SHARE = 0.1

# Maximum station-hours per ALS item block, to within one hour's rows. Affects performance only.
_ROWS_PER_BLOCK = 5_000_000


@dataclass(frozen=True)
class CompletionSettings:
    """Hyperparameters: ``rank`` latent factors, ``sweeps`` ALS iterations and ``shrinkage`` regularization strength.

    Residuals are clipped to ``max_deviation`` in natural log space so that spikes do not distort the fit. The defaults
    are conventional values and have not been tuned on any data.
    """

    rank: int = 4
    sweeps: int = 10
    shrinkage: float = 0.1
    max_deviation: float = 2.0


@dataclass(frozen=True)
class CompletionModel:
    """Model fitted by :func:`fit_completion`. Components are DataFrames, as they grow with station count or time."""

    cities: DataFrame
    offsets: DataFrame
    levels: list[DataFrame]
    factors: tuple[DataFrame, DataFrame] | None

    def predict(self, targets: DataFrame) -> DataFrame:
        """Add a finite, non-null, non-negative ``predicted_value`` to rows keyed by series and ``hour``.

        Terms for an unseen series, hour or city default to zero. An unknown parameter is predicted as 0.
        """
        df = targets.join(self.cities, "location_id", "left").withColumn(
            "total", F.lit(0.0)
        )
        for bias_df in self.levels:
            df = _apply_bias(df, bias_df, "total", 1)
        if self.factors:
            products_sql = (
                "zip_with(loadings, patterns, (loading, pattern) -> loading * pattern)"
            )
            with_factors = df.join(self.factors[0], SERIES_KEYS, "left").join(
                self.factors[1], _TIME_KEYS, "left"
            )
            log_prediction = F.expr(
                f"coalesce(aggregate({products_sql}, total, (a, b) -> a + b), total)"
            )
            df = with_factors.withColumn("total", log_prediction)
        prediction = F.expr(
            f"least(greatest(exp(total) - offset, 0), {EXTREME_VALUE}) AS predicted_value"
        )
        return df.join(self.offsets, "parameter", "left").select(
            *targets.columns, prediction
        )


def fit_completion(
    hourly: DataFrame,
    cities: DataFrame,
    settings: CompletionSettings = CompletionSettings(),
) -> CompletionModel:
    """Fit on all station-hours (location_id, parameter, hour, value). ``cities`` maps some stations to a ``city``."""
    offset = F.expr(f"{_OFFSET_SHARE}d * coalesce(exp(avg(ln(value))), 1) AS offset")
    cities = prepare_lookup_table(cities)
    offsets = prepare_lookup_table(hourly.groupBy("parameter").agg(offset))
    df = hourly.join(offsets, "parameter").join(cities, "location_id", "left")
    df = df.selectExpr(*SERIES_KEYS, "hour", "city", "ln(value + offset) AS rest")
    biases = []
    for group_keys, pseudo_count in _BIAS_TERMS:
        # The first bias terms centre the data. Clipping is only meaningful after that.
        residual = _clip_residual(settings) if pseudo_count else F.col("rest")
        biases.append(
            prepare_lookup_table(
                df.groupBy(*group_keys).agg(
                    (F.sum(residual) / (F.count("*") + pseudo_count)).alias("level")
                )
            )
        )
        df = materialize(_apply_bias(df, biases[-1], "rest", -1))
    return CompletionModel(
        cities,
        offsets,
        biases,
        _factorize_residuals(df.withColumn("rest", _clip_residual(settings)), settings),
    )


def with_mean_baseline(targets: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``baseline_value``: the series mean in ``hourly``, falling back to the parameter mean and then to 0."""
    series_means = prepare_lookup_table(
        hourly.groupBy(*SERIES_KEYS).agg(F.avg("value").alias("own_mean"))
    )
    parameter_means = prepare_lookup_table(
        hourly.groupBy("parameter").agg(F.avg("value").alias("general_mean"))
    )
    joined = targets.join(series_means, SERIES_KEYS, "left").join(
        parameter_means, "parameter", "left"
    )
    return joined.selectExpr(
        *targets.columns, "coalesce(own_mean, general_mean, 0) AS baseline_value"
    )


def _clip_residual(settings: CompletionSettings) -> Column:
    return F.least(
        F.greatest("rest", F.lit(-settings.max_deviation)),
        F.lit(settings.max_deviation),
    )


def _apply_bias(df: DataFrame, bias_df: DataFrame, column: str, sign: int) -> DataFrame:
    joined = df.join(bias_df, bias_df.columns[:-1], "left")
    return joined.withColumn(column, F.col(column) + sign * F.zeroifnull("level")).drop(
        "level"
    )


def _factorize_residuals(
    df: DataFrame, settings: CompletionSettings
) -> tuple[DataFrame, DataFrame] | None:
    """Factorize the residuals (``rest``) into per-series ``loadings`` and per-hour ``patterns`` using ALS.

    Return ``None`` if there are no non-zero residuals or the rank is 0.
    """
    residual_rms, row_count = df.selectExpr(
        "sqrt(avg(rest * rest))", "count(*)"
    ).first()
    if not residual_rms or not settings.rank:
        return None
    series_ids = prepare_lookup_table(
        with_row_number(df.select(*SERIES_KEYS).distinct(), SERIES_KEYS, name="user")
    )
    series_blocks = shuffle_partitions(df.sparkSession)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    hour_blocks = max(min(series_blocks, parallelism), row_count // _ROWS_PER_BLOCK + 1)
    hour_ids = prepare_lookup_table(_assign_item_ids(df, hour_blocks))
    indexed = df.join(series_ids, SERIES_KEYS).join(hour_ids, _TIME_KEYS)
    als = ALS(
        rank=settings.rank, maxIter=settings.sweeps, regParam=settings.shrinkage, seed=0
    )
    als.setNumUserBlocks(series_blocks).setNumItemBlocks(hour_blocks)
    model = als.fit(
        materialize(
            indexed.select(
                "user", "item", (F.col("rest") / residual_rms).alias("rating")
            )
        )
    )
    series_factors = (
        model.userFactors.toDF("user", "loadings").join(series_ids, "user").drop("user")
    )
    rescaled = F.transform("features", lambda factor: factor * residual_rms)
    hour_factors = (
        model.itemFactors.select("id", rescaled)
        .toDF("item", "patterns")
        .join(hour_ids, "item")
        .drop("item")
    )
    return prepare_lookup_table(series_factors), prepare_lookup_table(hour_factors)


def _assign_item_ids(df: DataFrame, num_blocks: int) -> DataFrame:
    """Assign an ``item`` ID to each parameter and hour, such that ``item % num_blocks`` is its ALS block.

    Each iteration shuffles a series' loadings to every block containing one of its hours. Blocks are therefore equally
    sized contiguous ranges of (parameter, hour). Round-robin assignment would send nearly one message per station-hour.
    """
    counts, global_group = materialize_grouped(df.groupBy(*_TIME_KEYS).count(), ())
    cumulative_counts = with_running_sum(
        counts, global_group, _TIME_KEYS, F.col("count")
    )
    with_block = cumulative_counts.withColumn(
        "block", F.expr(f"sum_before * {num_blocks} div group_sum")
    )
    row_number = F.row_number().over(Window.partitionBy("block").orderBy(*_TIME_KEYS))
    return with_block.select(
        *_TIME_KEYS, (row_number * num_blocks + F.col("block")).alias("item")
    )
