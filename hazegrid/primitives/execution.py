"""Helpers that control when Spark evaluates, checkpoints and broadcasts a DataFrame."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazegrid.session import max_broadcast_bytes, max_broadcast_rows, shared_folder

_NUMBERS_PER_BLOCK = 8192

# Size of one 64-bit Bloom filter word when stored as a row of a broadcast table.
_BYTES_PER_FILTER_WORD = 32


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def prepare_lookup_table(df: DataFrame, entries: Column | None = None) -> DataFrame:
    """Materialize the lookup side of a join, measure it during the write, and hint a broadcast if it is small enough.

    Larger tables use a sort-merge join, where adaptive query execution splits hot keys. For rows that contain
    arrays, ``entries`` specifies how much each row counts toward the broadcast row limit.
    """
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_size_metrics(entries)))
    return (
        F.broadcast(materialized_df)
        if _within_broadcast_limits(df.sparkSession, **observation.get)
        else materialized_df.hint("merge")
    )


def selective_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Join a wide table to a narrow, highly selective lookup table without shuffling the unmatched wide rows.

    If ``lookup_df`` is too large to broadcast, a Bloom filter of its keys, capped at the broadcast byte limit, is
    broadcast instead. Only rows that pass the filter are shuffled; false positives rise with several keys per word.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key)
    word_count = max(
        1,
        min(
            lookup_df.count(),
            max_broadcast_bytes(df.sparkSession) // _BYTES_PER_FILTER_WORD,
        ),
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(xxhash64({join_key}, {seed}) & 63))" for seed in range(3)
    )
    bloom_cols = {
        "_word": F.expr(f"pmod(xxhash64({join_key}), {word_count})"),
        "_bits": F.expr(bitmask_sql),
    }
    bloom_filter_df = (
        lookup_df.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    candidates_df = (
        df.withColumns(bloom_cols)
        .join(F.broadcast(bloom_filter_df), "_word")
        .filter("_bits & _set = _bits")
    )
    return candidates_df.select(*df.columns).join(lookup_df.hint("merge"), join_key)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's broadcast row and byte limits. Triggers one scan."""
    return _within_broadcast_limits(
        df.sparkSession, *df.select(*_size_metrics()).first()
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add group statistics to each row with a null-safe join. ``stats_df`` must have one row per group.

    Without ``by``, ``stats_df`` must have at most one row, and its values are added as literals.
    """
    if by:
        keyed_stats_df = stats_df.withColumn("_group", F.struct(*by)).drop(*by)
        return (
            df.withColumn("_group", F.struct(*by))
            .join(prepare_lookup_table(keyed_stats_df), "_group", "left")
            .drop("_group")
        )
    stats_row = next(iter(stats_df.collect()), [None] * len(stats_df.columns))
    return df.withColumns(
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(stats_df.schema, stats_row)
        }
    )


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, evaluating expensive expressions such as parsing only once per row.

    Spark inlines a projected expression into every filter that references it, but cannot do so across a generator.
    The generator also prevents pruning of unused expressions, so pass only the columns you need.
    """
    if not columns:
        return df
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    output_cols = dict.fromkeys([*df.columns, *columns])
    exploded_df = df.withColumn("_once", F.explode(F.array(values)))
    return exploded_df.selectExpr(
        *(f"_once.`{name}`" if name in columns else f"`{name}`" for name in output_cols)
    )


def explode_range(
    df: DataFrame, output_col: str, start_sql: str, end_sql: str
) -> DataFrame:
    """Repeat each row for every integer from ``start_sql`` to ``end_sql`` inclusive, added as ``output_col``.

    The range is generated in blocks to avoid building an array with millions of elements in a single row.
    """
    blocks_df = df.withColumn(
        "_block",
        F.expr(f"explode(sequence({start_sql}, {end_sql}, {_NUMBERS_PER_BLOCK}))"),
    )
    explode_sql = f"explode(sequence(_block, least(_block + {_NUMBERS_PER_BLOCK - 1}, {end_sql})))"
    return blocks_df.withColumn(output_col, F.expr(explode_sql)).drop("_block")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _size_metrics(entries: Column | None = None) -> list[Column]:
    count = F.count("*") if entries is None else F.sum(entries)
    return [
        count.alias("count"),
        F.sum(F.octet_length(F.struct("*").cast("string"))).alias("size"),
    ]


def _within_broadcast_limits(
    spark: SparkSession, count: int | None, size: int | None
) -> bool:
    return (count or 0) <= max_broadcast_rows(spark) and (
        size or 0
    ) <= max_broadcast_bytes(spark)
