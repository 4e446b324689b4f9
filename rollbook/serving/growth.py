"""Registration time series: yearly and monthly growth, linear forecasts and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.functions.times import month_start, format_year_month
from rollbook.models.star import StarSchema
from rollbook.operators.trends import fit_linear_trends, predict_trend, with_change
from rollbook.sources.scratch import checkpoint

# Allowed ranges for the lookback window and forecast horizon, in months.
MONTHS_BACK_RANGE = (6, 60)
MONTHS_AHEAD_RANGE = (0, 12)
_EPSILON = 0.000001


def compute_yearly_growth(star: StarSchema) -> DataFrame:
    """Count registrations per year, with the change from the last prior year that has data."""
    return _aggregate_yearly(star.enterprises("registration_date"), []).drop(
        "previous_year"
    )


def compute_yearly_growth_by_state_industry(star: StarSchema) -> DataFrame:
    """Compute the ``compute_yearly_growth`` metrics for each state code and industry."""
    activities_df = star.activities("state_code", "registration_date")
    return _aggregate_yearly(activities_df, ["state_code", "nic_code"])


def compute_monthly_growth(
    star: StarSchema, as_of: date, months_back: int = 24
) -> DataFrame:
    """Return monthly counts and month-over-month change from ``months_back`` before ``as_of``."""
    growth_df = with_change(
        _aggregate_monthly(star, [], as_of, months_back), [], "month", "enterprises"
    )
    return growth_df.select(
        format_year_month("month").alias("period"),
        "enterprises",
        F.expr("change_pct AS mom_change_pct"),
    )


def forecast_monthly(
    star: StarSchema, as_of: date, months_back: int = 24, months_ahead: int = 3
) -> DataFrame:
    """Return the monthly actuals and their ``projected`` trend as non-negative integers."""
    history_df = checkpoint(_aggregate_monthly(star, [], as_of, months_back))
    forecast_df = _project_trend(history_df, [], months_ahead).selectExpr(
        "period", "bigint(bround(forecast)) AS enterprises", "true AS projected"
    )
    actuals_df = history_df.select(
        format_year_month("month").alias("period"),
        "enterprises",
        F.lit(False).alias("projected"),
    )
    return actuals_df.unionByName(forecast_df)


def forecast_by_district(
    star: StarSchema, as_of: date, months_back: int = 24, months_ahead: int = 3
) -> DataFrame:
    """Fit a trend per district and project it from the district's last month with registrations."""
    district_keys = ["state_code", "district_code"]
    forecast_df = _project_trend(
        _aggregate_monthly(star, district_keys, as_of, months_back),
        district_keys,
        months_ahead,
    )
    return forecast_df.selectExpr(
        *district_keys,
        "months_ahead",
        "period",
        "int(points) AS history_months",
        "forecast",
    )


def backtest(
    star: StarSchema, first_month: date, months_back: int = 24, months: int = 3
) -> DataFrame:
    """Forecast ``months`` from ``first_month`` for each state, fitting only on earlier months.

    ``naive`` is the baseline forecast, which repeats the last observed month's count.
    """
    require_range("the number of tested months", months, *MONTHS_AHEAD_RANGE)
    first_month = first_month.replace(day=1)
    counts_df = checkpoint(
        _aggregate_monthly(star, ["state_code"], first_month, months_back)
    )
    history_df = counts_df.filter(F.col("month") < first_month)
    abs_error = _zero_if_negligible(F.expr("abs(forecast - actual)"))
    return (
        fit_linear_trends(history_df, ["state_code"], "month", "enterprises")
        .withColumn("step", _steps(months))
        .withColumn("month", F.add_months(F.lit(first_month), F.expr("step - 1")))
        .withColumn("months_ahead", F.months_between("month", "last_period"))
        .join(counts_df, ["state_code", "month"], "left")
        .select(
            "state_code",
            format_year_month("month").alias("period"),
            _zero_if_negligible(predict_trend("months_ahead")).alias("forecast"),
            F.zeroifnull("enterprises").alias("actual"),
            F.expr("last_value AS naive"),
        )
        .withColumn("abs_error", abs_error)
    )


def _aggregate_yearly(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    counts_df = (
        df.dropna(subset=[*group_keys, "registration_date"])
        .groupBy(*group_keys, F.year("registration_date").alias("registration_year"))
        .agg(F.count("*").alias("enterprises"))
    )
    growth_df = with_change(counts_df, group_keys, "registration_year", "enterprises")
    return growth_df.withColumnsRenamed(
        {"previous": "previous_year", "change_pct": "yoy_change_pct"}
    )


def _aggregate_monthly(
    star: StarSchema, group_keys: Sequence[str], as_of: date, months_back: int
) -> DataFrame:
    require_range("the months of history", months_back, *MONTHS_BACK_RANGE)
    start_date = F.add_months(F.lit(as_of), -months_back)
    return (
        star.enterprises(*group_keys, "registration_date")
        .dropna()
        .filter(F.col("registration_date") >= start_date)
        .groupBy(*group_keys, month_start("registration_date").alias("month"))
        .agg(F.count("*").alias("enterprises"))
    )


def _project_trend(
    history_df: DataFrame, group_keys: Sequence[str], months_ahead: int
) -> DataFrame:
    require_range("the months of forecast", months_ahead, *MONTHS_AHEAD_RANGE)
    trends_df = fit_linear_trends(history_df, group_keys, "month", "enterprises")
    return trends_df.withColumn("months_ahead", _steps(months_ahead)).withColumns(
        {
            "period": format_year_month(F.add_months("last_period", "months_ahead")),
            "forecast": _zero_if_negligible(predict_trend("months_ahead")),
        }
    )


def _steps(horizon: int) -> Column:
    return F.explode(F.lit(list(range(1, horizon + 1))).cast("array<int>"))


def _zero_if_negligible(value: Column) -> Column:
    return F.when(value >= _EPSILON, value).otherwise(0.0)
