"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module computes value counts
first, then locates the target ranks with a cumulative sum of the counts, split across tasks where needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.primitives.execution import join_group_stats
from hazegrid.primitives.ordered import materialize_grouped, with_running_sum

QUARTILES = {"q1": 0.25, "q3": 0.75}


class Distribution:
    """The distribution of a column's non-null values, per group or across the whole table.

    Set ``repetitive`` to False when a group's values are mostly distinct, such as means. This skips the shuffle
    that computes value counts and does not change the results.
    """

    def __init__(
        self,
        rows: DataFrame,
        value_col: str,
        by: Sequence[str] = (),
        repetitive: bool = True,
    ):
        self.by = list(by)
        values_df = rows.dropna(subset=[value_col]).select(
            *by, F.col(value_col).alias("value")
        )
        if repetitive:
            counts_df = values_df.groupBy(*by, "value").count()
            self._order = ["value"]
        else:
            counts_df = values_df.selectExpr(
                "*", "1L AS count", "monotonically_increasing_id() AS tie_break"
            )
            self._order = ["value", "tie_break"]
        self._counts, self._group = materialize_grouped(counts_df, by)

    def describe(self, quantiles: dict[str, float]) -> DataFrame:
        """Return one row per non-empty group with ``value_count``, ``mean_value`` and a column per named quantile.

        Quantile p is interpolated linearly at the 0-based rank p * (n - 1).
        """
        ranked_df = with_running_sum(
            self._counts, self._group, self._order, F.col("count")
        )
        summary_df = ranked_df.groupBy(*self._group).agg(
            F.sum("count").alias("value_count"),
            F.expr("sum(value * count) / sum(count) AS mean_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
        return summary_df.select(*self.by, "value_count", "mean_value", *quantiles)

    def describe_with_spread(self, quantiles: dict[str, float]) -> DataFrame:
        """Return the ``describe`` output plus the sample standard deviation ``stddev_value`` (null for a single value)."""
        summary_df = self.describe(quantiles)
        # The two-pass algorithm avoids the catastrophic cancellation of a naive sum of squares.
        stddev_sql = "sqrt(try_divide(sum(count * pow(value - mean_value, 2)), sum(count) - 1)) AS stddev_value"
        return (
            join_group_stats(self._counts, summary_df, self.by)
            .groupBy(*summary_df.columns)
            .agg(F.expr(stddev_sql))
        )


def _quantile(probability: float) -> Column:
    """Build the aggregate expression for one quantile. Each input row covers a rank range starting at ``sum_before``."""
    rank = f"({probability!r}d * (group_sum - 1))"
    lower, upper = (
        f"max(value) FILTER (WHERE sum_before <= {round_fn}{rank})"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor{rank})")
