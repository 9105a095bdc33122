"""An approximate air-quality index based only on PM2.5. It is for displays and alerts, not regulatory use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heuristic multipliers for estimating PM10 and the index from PM2.5.
PM10_PER_PM25 = 1.4
INDEX_PER_PM25 = 1.2

# Index thresholds for each status (inclusive) and for raising an alert (exclusive).
MODERATE_THRESHOLD = 100
POOR_THRESHOLD = 200
ALERT_THRESHOLD = 150

# The PM2.5 concentration that corresponds to the alert threshold.
HIGH_PM25 = 125.0

# Floating-point tolerance for threshold comparisons, so the result does not depend on summation order.
TOLERANCE = 1e-9


def index_proxy(pm25: Column) -> Column:
    """Compute the index from a PM2.5 value. Both the input and the result are truncated to integers."""
    return (pm25.cast("bigint") * INDEX_PER_PM25).cast("bigint")


def index_columns(pm25: Column) -> dict[str, Column]:
    """Return the index_proxy, status and alert columns for a PM2.5 value; all are null for null input."""
    index = index_proxy(pm25)
    status = F.when(index < MODERATE_THRESHOLD, "Good").when(
        index < POOR_THRESHOLD, "Moderate"
    )
    return {
        "index_proxy": index,
        "status": status.when(index >= POOR_THRESHOLD, "Poor"),
        "alert": index > ALERT_THRESHOLD,
    }


def summary_columns(pm25: Column) -> dict[str, Column]:
    """Return PM2.5 and estimated PM10 as integers, followed by the index columns."""
    pm25_int = pm25.cast("bigint")
    return {
        "pm25": pm25_int,
        "pm10_estimate": (pm25_int * PM10_PER_PM25).cast("bigint"),
        **index_columns(pm25),
    }


def exceeds_threshold(column: str, threshold: float = HIGH_PM25) -> Column:
    """Check whether a computed value exceeds the threshold by more than ``TOLERANCE``."""
    return F.col(column) > threshold + TOLERANCE
