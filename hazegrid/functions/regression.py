"""Aggregate expressions for least-squares linear regression and error metrics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# A fit requires at least MIN_PAIRS non-null pairs and a range of x values greater than MIN_SPAN.
MIN_PAIRS = 24
MIN_SPAN = 1e-6


def linear_fit(y: str, x: str, window: WindowSpec) -> dict[str, Column]:
    """Regress y on x over a window. ``intercept`` and ``slope`` are null given too few pairs or a near-constant x."""
    paired_x = F.expr(f"if({y} IS NULL, NULL, {x})")
    paired_y = F.expr(f"if({x} IS NULL, NULL, {y})")
    x_range = F.max(paired_x).over(window) - F.min(paired_x).over(window)
    can_fit = (F.count(paired_x).over(window) >= MIN_PAIRS) & (x_range > MIN_SPAN)
    return {
        "intercept": F.when(can_fit, F.regr_intercept(paired_y, paired_x).over(window)),
        "slope": F.when(can_fit, F.regr_slope(paired_y, paired_x).over(window)),
    }


def root_mean_square(error_expr: str) -> Column:
    """Compute the root mean square of a SQL expression."""
    return F.expr(f"sqrt(avg(({error_expr}) * ({error_expr})))")


def error_metrics(error_expr: str) -> list[Column]:
    """Return the hour_count, bias, mae and rmse aggregates for a SQL error expression (predicted minus actual)."""
    return [
        F.expr(f"count({error_expr}) AS hour_count"),
        F.expr(f"avg({error_expr}) AS bias"),
        F.expr(f"avg(abs({error_expr})) AS mae"),
        root_mean_square(error_expr).alias("rmse"),
    ]
