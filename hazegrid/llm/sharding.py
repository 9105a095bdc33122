"""Sharding by proportional stratified interleaving.

Each source is shuffled by a seeded hash, and the row with rank r of n gets the fractional rank (r + u) / n, where
u is a per-source offset between 0 and 1. Sorting by fractional rank distributes each source evenly, so every
contiguous range preserves the overall source proportions. Shards are equal-sized ranges of that ordering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.prefix_sums import block_index, with_prefix_sums
from hazegrid.llm.rows import (
    replicate_documents,
    with_copy_numbers,
    row_key,
    settle,
    uniform,
)


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row, and each shard, like any contiguous range of its slots, matches the
    overall source distribution. The result depends on the rows and the seed, not on the input partitioning.

    A null source is treated as a separate source. Null ids and null, empty or long texts get no special handling.
    Duplicate rows are shuffled independently, so copies of an upsampled document are not read consecutively.
    Ties are broken by row hash. With fewer rows than shards, some shards are empty; empty input produces empty
    output. Extra columns are preserved, but existing ``shard`` and ``slot`` columns are overwritten.
    """
    return replicate_documents(docs, shard_plan(docs, shards, seed))


def shard_manifest(
    docs: DataFrame, shards: int, *columns: Column | str, seed: int = 0
) -> DataFrame:
    """Return ``columns`` along with the ``shard`` and ``slot`` that :func:`shard_documents` assigns to each row.

    The columns are evaluated before the join, so no text is shuffled. See :func:`shard_documents` for edge cases.
    """
    metadata = docs.select(row_key(), *columns).distinct()
    return metadata.join(settle(shard_plan(docs, shards, seed)), "row_key").drop(
        "row_key", "copy"
    )


def shard_plan(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Compute the ``row_key``, ``copy``, ``shard`` and ``slot`` of every row without shuffling any text."""
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    copies = with_copy_numbers(docs.select(row_key(), "source"))
    shuffled = _rank_within_groups(copies, ["source"], uniform(seed, "row_key", "copy"))
    # Without the offsets, all single-row sources would get the same fractional rank.
    fractional_rank = (F.col("sum_before") + uniform(seed, "source")) / F.col(
        "group_sum"
    )
    interleaved = _rank_within_groups(shuffled, [], fractional_rank)
    return interleaved.withColumn(
        "shard", F.expr(f"int(sum_before * {shards} div group_sum)")
    ).selectExpr(
        "row_key",
        "copy",
        "shard",
        f"sum_before - (shard * group_sum + {shards - 1}) div {shards} AS slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with files and rows in slot order. ``path`` must not already exist.

    Nulls, duplicates and extra columns are written unchanged. Empty shards get no partition directory.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _rank_within_groups(
    df: DataFrame, group_cols: list[str], fraction: Column
) -> DataFrame:
    """Rank each group's rows by ``fraction``: ``sum_before`` is the zero-based rank, ``group_sum`` the group size."""
    with_fraction = settle(
        df.select("row_key", "copy", *group_cols, fraction.alias("fraction"))
    )
    with_block = with_fraction.withColumn("block", block_index(df, F.col("fraction")))
    return with_prefix_sums(
        with_block, group_cols, ["block"], ["fraction", "row_key", "copy"], F.lit(1)
    )
