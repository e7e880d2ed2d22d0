"""Monthly forecasts based on level, seasonality and growth.

Monthly data for a single account is noisy, so the model fits few parameters per account. Growth is
mostly price inflation and is pooled across all accounts. Each account's seasonal component is
shrunk towards zero, and contributes only to the extent that the variance between calendar months
exceeds the year-to-year variance within a month.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero
from tallyhouse.functions.dates import month_index, month_index_from_date
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import RESULT_ACCOUNTS, get_measures
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.sources.folders import materialise


def forecast_months(
    series_df: DataFrame, key_col: str, training_months: int
) -> DataFrame:
    """Add a ``forecast`` column to gap-free series of ``actual`` indexed by zero-based ``month``.

    The model is fitted on the first ``training_months`` months only.
    """
    month = F.col("month")
    training_actual = F.when(month < training_months, F.col("actual"))
    # Compare periods a whole number of years apart so that seasonality cancels out.
    lag_years = max(training_months // 24, 1)
    later_total = F.sum(F.when(month >= 12 * lag_years, F.abs(training_actual)))
    earlier_total = F.sum(
        F.when(month < training_months - 12 * lag_years, F.abs(training_actual))
    )
    # Assume no growth if either period has no amounts, since the rate cannot be estimated.
    growth_ratio = F.coalesce(
        F.try_divide(F.nullifzero(later_total).cast("double"), earlier_total),
        F.lit(1.0),
    )
    annual_growth = series_df.select(F.pow(growth_ratio, 1 / lag_years)).scalar()

    # A fixed summation order keeps the floating-point results deterministic.
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    series_window = (
        Window.partitionBy(key_col).orderBy(month).rowsBetween(*unbounded_frame)
    )
    season_window = (
        Window.partitionBy(key_col, month % 12)
        .orderBy(month)
        .rowsBetween(*unbounded_frame)
    )
    detrended, level, season_mean, growth_index = map(
        F.col, ("value", "level", "season", "index")
    )
    within_variance = F.sum(F.pow(detrended - season_mean, 2)).over(
        series_window
    ) / max(training_months - 12, 1)
    between_variance = (
        F.sum(F.when(month < training_months, F.pow(season_mean - level, 2))).over(
            series_window
        )
        / 11
    )
    seasonal_weight = F.greatest(
        1 - F.try_divide(within_variance, between_variance), F.lit(0.0)
    )
    return (
        series_df.withColumn("index", F.pow(annual_growth, month / 12))
        .withColumn("value", training_actual / growth_index)
        .withColumn("level", coalesce_zero(F.avg(detrended).over(series_window)))
        .withColumn("season", F.coalesce(F.avg(detrended).over(season_window), level))
        .select(
            *series_df.columns,
            ((level + seasonal_weight * (season_mean - level)) * growth_index).alias(
                "forecast"
            )
        )
    )


def cost_forecast(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Forecast each result account's last twelve closed months from the preceding months.

    The output includes the actual and prior-year amounts for evaluating the forecast.
    """
    model = open_model(spark, source, today)
    calendar = model.calendar
    closed_months = month_index_from_date(calendar.first, calendar.last_closed_day) + 1
    training_months = closed_months - 12
    measures = get_measures("actual", "row_count")
    star = model.star(ACTUALS)
    monthly_df = evaluate_figures(
        star, measures, ["account_sk"], RESULT_ACCOUNTS, grains=["month"]
    )

    month = F.col("month")
    account_window = Window.partitionBy("account_sk")
    has_history = F.max(F.isnotnull("row_count") & (month < training_months)).over(
        account_window
    )
    series_df = (
        monthly_df.withColumn(
            "month", F.expr(month_index("period_start", calendar.first))
        )
        .withColumn("actual", coalesce_zero("actual"))
        .withColumn(
            "prev_year", F.lag("actual", 12).over(account_window.orderBy(month))
        )
        .withColumn("has_history", has_history)
        .where(F.col("has_history") & (month < closed_months))
    )
    return (
        forecast_months(
            materialise(series_df, "account-months"), "account_sk", training_months
        )
        .where(month >= training_months)
        .selectExpr(
            "account_sk",
            "period_start AS month_start",
            "actual",
            "prev_year",
            "forecast",
        )
    )
