"""Period-over-period change and linear trends for counts.

The inputs are already aggregated to one row per series and period, so every window partition is
bounded by the number of calendar periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change to one decimal, or null if ``previous`` is null or zero.

    Rounds half to even, working in tenths of a percent so that ties are exact in a double.
    """
    return F.bround(F.try_divide((current - previous) * 1000, previous)) / 10


def with_change(
    df: DataFrame, series_keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Add ``previous``, the latest earlier period with a row, and ``change_pct`` relative to it."""
    window = Window.partitionBy(*series_keys).orderBy(period_col)
    change_pct = percent_change(F.col(value_col), F.lag(value_col).over(window))
    return df.withColumns(
        {"previous": F.lag(period_col).over(window), "change_pct": change_pct}
    )


def fit_linear_trends(
    df: DataFrame, series_keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Fit a least-squares line of ``value_col`` against the 0-based period index for each series.

    Missing periods are not indexed. Returns ``points``, ``last_period``, ``last_value`` and the
    sums required by ``predict_trend``.
    """
    period_index = (
        F.row_number().over(Window.partitionBy(*series_keys).orderBy(period_col)) - 1
    )
    return (
        df.withColumn("_x", period_index)
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("points"),
            F.max(period_col).alias("last_period"),
            F.max_by(value_col, period_col).alias("last_value"),
            F.expr(f"double(sum({value_col})) AS sum_y"),
            F.expr(f"double(sum(_x * {value_col})) AS sum_xy"),
        )
        .filter("points > 0")
    )


def predict_trend(horizon_col: str) -> Column:
    """Extrapolate a trend ``horizon_col`` steps past its last point; a one-point trend is flat.

    Uses a single division of two whole numbers so that exact rounding ties can be detected.
    """
    variance_term = "(points * points - 1)"
    trend_term = (
        f"3 * (2 * sum_xy - (points - 1) * sum_y) * (points - 1 + 2 * {horizon_col})"
    )
    return F.expr(
        f"if(points = 1, sum_y, (sum_y * {variance_term} + {trend_term}) / (points * {variance_term}))"
    )
