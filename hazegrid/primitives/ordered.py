"""Window functions over groups that may be too large for one task.

A standard window sends an entire group to one task. These functions count the groups first and use a standard
window if all are small. Otherwise they sample the large groups and use the sampled rows as *range boundaries*.
Each block spans a fixed number of boundaries, and the window runs per block. Sampling affects only load balancing:

* Boundaries are actual rows, so the range from n boundaries before a block to its start contains at least n rows.
  Replicating that overlap into the block gives each of its rows the same neighbours as in the full group.
* Running aggregates are merged with the totals of the group's preceding blocks.

The input is scanned up to four times, so materialize it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazegrid.primitives.execution import materialize, with_columns_once
from hazegrid.session import max_group_rows, shuffle_partitions

# Enough sampled boundaries to produce blocks of nearly equal size.
_BOUNDARIES_PER_BLOCK = 40

# Extra boundaries per neighbouring row in the window frame, so at most an eighth of the rows are replicated.
_BOUNDARIES_PER_NEIGHBOUR = 8


def with_bounded_window(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that use at most ``before`` preceding and ``after`` following rows in their group.

    ``build_columns`` receives the ordered window spec. ``order_cols`` must uniquely identify rows within a group.
    """
    boundaries_per_block = _BOUNDARIES_PER_BLOCK + _BOUNDARIES_PER_NEIGHBOUR * (
        before + after
    )
    indexed_df = _with_range_index(df, by, order_cols, boundaries_per_block)
    if indexed_df is None:
        return df.withColumns(
            build_columns(Window.partitionBy(*by).orderBy(*order_cols))
        )
    target_blocks_sql = f"sequence((_passed - {after}) div {boundaries_per_block}, (_passed + {before}) div {boundaries_per_block})"
    return (
        indexed_df.withColumn("_block", F.explode(F.expr(target_blocks_sql)))
        .withColumns(
            build_columns(Window.partitionBy(*by, "_block").orderBy(*order_cols))
        )
        .filter(f"_block = _passed div {boundaries_per_block}")
        .drop("_passed", "_block")
    )


def with_running_sum(
    df: DataFrame, by: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add ``sum_before``, the sum of ``value`` over the group's preceding rows, and the group total ``group_sum``."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _with_running_aggregate(
        df, by, order_cols, value, F.sum, null_safe_add
    ).withColumnsRenamed({"_before": "sum_before", "_whole": "group_sum"})


def with_running_max(
    df: DataFrame, by: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add ``max_before``, the maximum ``value`` over the group's preceding rows (null if none), and ``group_max``."""
    return _with_running_aggregate(
        df, by, order_cols, value, F.max, F.greatest
    ).withColumnsRenamed({"_before": "max_before", "_whole": "group_max"})


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or globally if ``by`` is empty."""
    materialized_df, by = materialize_grouped(df, by)
    running_count_df = with_running_sum(materialized_df, by, order_cols, F.lit(1))
    return running_count_df.select(*df.columns, (F.col("sum_before") + 1).alias(name))


def materialize_grouped(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the materialized DataFrame and its grouping columns, adding a constant group key if ``by`` is empty."""
    if by:
        return materialize(df), list(by)
    return materialize(df.withColumn("_all", F.lit(True))), ["_all"]


def top_rows(df: DataFrame, n: int, *order_cols: Column | str) -> DataFrame:
    """Return the first ``n`` rows in ascending order of ``order_cols``, with a 1-based ``position``."""
    keyed_df = df.select(F.struct(*order_cols).alias("key"), F.struct("*").alias("row"))
    top_df = (
        keyed_df.orderBy("key")
        .limit(n)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("best"))
    )
    return top_df.selectExpr("posexplode(best)").selectExpr(
        "col.row.*", "pos + 1 AS position"
    )


def _with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the aggregate over the group's preceding rows as ``_before`` and over the entire group as ``_whole``."""

    def build_preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    indexed_df = _with_range_index(df, by, order_cols, _BOUNDARIES_PER_BLOCK)
    if indexed_df is None:
        before = merge_fn(
            agg_fn(value).over(build_preceding_window(by, order_cols)), F.lit(None)
        )
        return df.withColumns(
            {"_before": before, "_whole": agg_fn(value).over(Window.partitionBy(*by))}
        )

    blocks_df = indexed_df.withColumns(
        {
            "_group": F.struct(*by),
            "_block": F.expr(f"_passed div {_BOUNDARIES_PER_BLOCK}"),
        }
    )
    block_totals_df = blocks_df.groupBy("_group", "_block").agg(
        agg_fn(value).alias("_total")
    )
    group_window = Window.partitionBy("_group")
    prefix_totals_df = block_totals_df.select(
        "_group",
        "_block",
        agg_fn("_total")
        .over(build_preceding_window(["_group"], ["_block"]))
        .alias("_carry"),
        agg_fn("_total").over(group_window).alias("_whole"),
        F.count("*").over(group_window).alias("_blocks"),
    ).filter("_blocks > 1")
    block_cols = [*by, "_block"]
    # Safe to broadcast: only split groups have prefix totals, with just a few blocks per shuffle partition.
    return blocks_df.join(
        F.broadcast(materialize(prefix_totals_df)), ["_group", "_block"], "left"
    ).select(
        *df.columns,
        merge_fn(
            agg_fn(value).over(build_preceding_window(block_cols, order_cols)),
            F.col("_carry"),
        ).alias("_before"),
        F.coalesce("_whole", agg_fn(value).over(Window.partitionBy(*block_cols))).alias(
            "_whole"
        ),
    )


def _with_range_index(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    boundaries_per_block: int,
) -> DataFrame | None:
    """Add ``_passed``, the count of the group's boundaries at or before each row. Return None if no group is large."""
    boundaries_df = _sample_range_boundaries(df, by, order_cols, boundaries_per_block)
    if boundaries_df is None:
        return None
    max_boundary_count = boundaries_df.agg(F.max(F.size("_marks"))).first()[0] or 0
    # The sample has about boundaries_per_block rows per block, with at most two blocks per shuffle partition.
    indexed_df = df.withColumns(
        {
            "_group": F.struct(*by),
            "_sort_key": F.struct(*order_cols),
            "_passed": F.lit(0),
        }
    )
    indexed_df = indexed_df.join(F.broadcast(boundaries_df), "_group", "left")
    for bit in reversed(range(max_boundary_count.bit_length())):
        probe_index = f"_passed + {2**bit}"
        binary_search_step = f"if(try_element_at(_marks, {probe_index}) <= _sort_key, {probe_index}, _passed)"
        indexed_df = indexed_df.withColumn("_passed", F.expr(binary_search_step))
    # Spark inlines a join key through all upstream projections, which would triple the search expression at each step.
    return with_columns_once(
        indexed_df.drop("_group", "_sort_key", "_marks"), {"_passed": F.col("_passed")}
    )


def _sample_range_boundaries(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    boundaries_per_block: int,
) -> DataFrame | None:
    """Return one row per large group with its sorted range boundaries in ``_marks``, or None if no group is large.

    A group is large if it exceeds both the session's group size limit and half of an evenly sized shuffle partition.
    """
    spark = df.sparkSession
    group_size_limit = max_group_rows(spark)
    max_blocks = 2 * shuffle_partitions(spark)
    group_sizes_df = df.groupBy(F.xxhash64(*by).alias("fingerprint")).agg(
        F.count("*").alias("size")
    )
    largest_groups = (
        group_sizes_df.filter(f"size > {group_size_limit}")
        .orderBy(F.desc("size"))
        .limit(max_blocks)
        .collect()
    )
    rows_per_block = max(
        group_size_limit, sum(group.size for group in largest_groups) / max_blocks
    )
    hot_key_hashes = [
        group.fingerprint for group in largest_groups if group.size > rows_per_block
    ]
    if not hot_key_hashes:
        return None
    sample_df = df.filter(F.xxhash64(*by).isin(hot_key_hashes)).sample(
        min(1.0, boundaries_per_block / rows_per_block), seed=0
    )
    boundaries = F.sort_array(F.collect_list(F.struct(*order_cols)))
    return materialize(
        sample_df.groupBy(F.struct(*by).alias("_group")).agg(boundaries.alias("_marks"))
    )
