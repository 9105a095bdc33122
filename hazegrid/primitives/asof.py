"""As-of join: match each left row to the latest right row at or before its timestamp.

Both tables are unioned and sorted per key, and a running maximum forward-fills the latest right row. No candidate
pairs are generated, so the cost is that of a sort regardless of how many right rows fall within the tolerance. A key
with too many rows for one task is split into blocks, and the latest right row is carried across block boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.clock import exceeds_interval
from hazegrid.primitives.execution import materialize
from hazegrid.primitives.ordered import with_running_max


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    by: Sequence[str],
    time_col: str,
    order_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the matching right row to each left row as a ``partner`` struct, or null if there is no match.

    The match is the row of ``right_df`` with the same ``by`` columns and the latest ``time_col`` in the inclusive range
    [left time - ``tolerance``, left time]. ``order_col`` is an integer column in both tables; ties on time are broken
    by its lowest value. Null join keys and null timestamps never match.
    """
    candidates_df = right_df.dropna(subset=[*by, time_col]).select(
        *by,
        time_col,
        order_col,
        F.struct(time_col, F.bitwise_not(order_col), F.struct("*").alias("row")).alias(
            "_offer"
        ),
    )
    # Right rows sort before left rows with the same timestamp, so exact matches are included.
    combined_df = left_df.unionByName(
        candidates_df, allowMissingColumns=True
    ).withColumn("_asks", F.isnull("_offer"))
    filled_df = with_running_max(
        materialize(combined_df), by, [time_col, "_asks", order_col], F.col("_offer")
    )
    within_tolerance = (
        F.lit(True)
        if tolerance is None
        else ~exceeds_interval(time_col, f"max_before.{time_col}", tolerance)
    )
    return filled_df.filter("_asks").select(
        *left_df.columns,
        F.when(within_tolerance, F.col("max_before.row")).alias("partner"),
    )
