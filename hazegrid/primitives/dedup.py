"""Deterministic deduplication and top-N selection by key.

``dropDuplicates`` keeps an arbitrary row. These functions select rows by an explicit ordering and reduce large
groups map-side before the shuffle. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.primitives.execution import prepare_lookup_table
from hazegrid.session import max_group_rows, task_count_for_rows

# Expected number of rows in the hot-key detection sample for a key at the group size limit.
_SAMPLE_ROWS_PER_GROUP = 40


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``."""
    return _deduplicate(F.min_by, df, key_cols, order_cols)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``."""
    return _deduplicate(F.max_by, df, key_cols, order_cols)


def keep_first_sorted(
    df: DataFrame, key_cols: Sequence[str], order_col: str, hot_keys_df: DataFrame
) -> DataFrame:
    """Deduplicate like ``keep_first`` and sort by all but the last key column (a number) in a single shuffle.

    Range partitioning has no map-side combine, so the keys from ``find_hot_keys`` are pruned before the shuffle:
    rows that sort after the earliest sampled row cannot be first and are dropped.
    """
    joined_df = df.join(
        hot_keys_df,
        [name for name in hot_keys_df.columns if name != "_sampled"],
        "left",
    )
    pruned_df = joined_df.filter(f"({order_col} > _sampled) IS NOT TRUE").select(
        *df.columns
    )
    # A window over a floating-point key always adds a shuffle. The 64-bit hash of a single number is collision-free.
    partition_cols = [*key_cols[:-1], "_last"]
    partitioned_df = pruned_df.withColumn(
        "_last", F.xxhash64(key_cols[-1])
    ).repartitionByRange(*partition_cols)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return (
        partitioned_df.withColumn("_position", row_number)
        .filter("_position = 1")
        .select(*df.columns)
    )


def find_hot_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    preprocess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Detect keys with too many rows for one task by sampling. ``preprocess`` is applied only to the sample."""
    sample_df = preprocess(
        df.sample(
            min(1.0, _SAMPLE_ROWS_PER_GROUP / max_group_rows(df.sparkSession)), seed=0
        )
    )
    key_counts_df = sample_df.groupBy(*key_cols).agg(
        F.min(order_col).alias("_sampled"), F.count("*").alias("count")
    )
    return prepare_lookup_table(
        key_counts_df.filter(F.col("count") >= _SAMPLE_ROWS_PER_GROUP / 2).drop("count")
    )


def reduce_by_key(
    df: DataFrame, key_cols: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to narrow rows in one shuffle. Each of its aggregations must group by at least ``key_cols``.

    With mostly distinct rows, map-side aggregation saves nothing and holds a task's entire input in memory, so rows
    are repartitioned first, with a partition count that scales with the row count. Only hot keys, detected by
    sampling, fall back to the aggregations' own shuffles.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*key_cols)
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_GROUP / max_group_rows(spark))
    key_counts_df = (
        df.select(*key_cols)
        .sample(sample_fraction, seed=0)
        .groupBy(key_hash.alias("_fingerprint"))
        .count()
    )
    sample_size, max_key_count = key_counts_df.select(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    partition_count = task_count_for_rows(spark, sample_size / sample_fraction)
    if max_key_count < _SAMPLE_ROWS_PER_GROUP / 2:
        return reduce_fn(df.repartition(partition_count, *key_cols))
    hot_keys_df = prepare_lookup_table(
        key_counts_df.filter(F.col("count") >= _SAMPLE_ROWS_PER_GROUP / 2).drop("count")
    )
    non_skewed_df, skewed_df = (
        df.join(hot_keys_df, key_hash == F.col("_fingerprint"), how)
        for how in ("anti", "semi")
    )
    return reduce_fn(non_skewed_df.repartition(partition_count, *key_cols)).union(
        reduce_fn(skewed_df)
    )


def keep_first_n(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first n rows for each key, with a 1-based ``position``.

    Spark applies a small row-number limit on both sides of the shuffle, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("position", row_number).filter(f"position <= {n}")


def _deduplicate(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in key_cols))
    # This is a sort-based aggregation. A leading hash resolves nearly all key comparisons, even within one station.
    deduplicated_df = df.groupBy(F.xxhash64(*key_cols), *key_cols).agg(
        agg_fn(payload, F.struct(*order_cols)).alias("_kept")
    )
    return deduplicated_df.selectExpr(
        *(f"`{name}`" if name in key_cols else f"_kept.`{name}`" for name in df.columns)
    )
