"""Prefix sums over arbitrarily large groups whose sort order already splits into evenly sized blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.session import shuffle_partitions

# Use several blocks per shuffle partition so that hash partitioning distributes them evenly.
_BLOCKS_PER_PARTITION = 4


def block_index(df: DataFrame, fraction: Column) -> Column:
    """Return the block index for ``fraction``, which should be uniformly distributed between 0 and 1."""
    return F.floor(
        fraction * (_BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession))
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value`` within each group, and the total ``group_sum``.

    Each group is ordered by ``block_cols``, coarsest first, and then by ``order_cols``. To avoid a window over
    an entire group, rows are summed within their finest block, and block totals are summed recursively within
    the next coarser block. The input is scanned twice per block column, so it should be cheap or checkpointed.
    """
    keys = [*group_cols, *block_cols]
    window = Window.partitionBy("cell")
    preceding_window = window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_sum = F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
    keyed = df.withColumn("cell", F.struct(*keys) if keys else F.lit(0))
    if not block_cols:
        return keyed.select(
            *df.columns,
            local_sum.alias("sum_before"),
            F.sum(value).over(window).alias("group_sum")
        )

    totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    offsets = with_prefix_sums(
        totals, group_cols, block_cols[:-1], block_cols[-1:], F.col("total")
    )
    return (
        keyed.withColumn("within", local_sum)
        .join(
            offsets.select(F.struct(*keys).alias("cell"), "sum_before", "group_sum"),
            "cell",
        )
        .select(*df.columns, F.expr("sum_before + within AS sum_before"), "group_sum")
    )
