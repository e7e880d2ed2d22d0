"""Period comparisons of a measure, from daily to yearly grain."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import Model, Source, open_model
from tallyhouse.model.measures import ACTUAL, AVERAGE_DEBIT, DEBIT, RESULT_ACCOUNTS
from tallyhouse.operators.calendar import CLOSED_MONTH
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import EMPTY_SCOPE, Condition, Scope, above, equals
from tallyhouse.operators.time_items import TIME_ITEMS


def _compare_periods(
    model: Model,
    measure: Measure,
    by: Sequence[str],
    grains: Sequence[str],
    items: Iterable[str],
    where: Condition = EMPTY_SCOPE,
) -> DataFrame:
    figures = {name: Figure(measure, time=TIME_ITEMS[name]) for name in items}
    df = evaluate_figures(model.star_for(measure), figures, by, where, grains=grains)
    return df if len(grains) > 1 else df.drop("grain")


def time_items_monthly(
    spark: SparkSession,
    source: Source,
    measure: Measure = ACTUAL,
    by: Sequence[str] = ("cost_centre_sk",),
    today: date | None = None,
) -> DataFrame:
    """Compute all twelve period comparisons for every month of the calendar."""
    df = _compare_periods(
        open_model(spark, source, today), measure, by, ["month"], TIME_ITEMS
    )
    return df.withColumnsRenamed(
        {"period_start": "month_start", "value": "month_value"}
    )


def time_items_daily(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Compute period-to-date and prior-period actuals per day and letting segment."""
    items = ["value", "mtd", "ytd", "prev_month", "prev_year", "prev_ytd"]
    df = _compare_periods(
        open_model(spark, source, today), ACTUAL, ["segment_sk"], ["day"], items
    )
    return df.withColumnsRenamed(
        {"period_start": "calendar_date", "value": "day_value"}
    )


def time_items_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each company's weekly costs with the same dates a month and a year earlier."""
    items = ["value", "prev_month", "prev_year", "yoy_pct", "ytd", "prev_ytd"]
    model = open_model(spark, source)
    df = _compare_periods(
        model, DEBIT, ["company_sk"], ["week"], items, RESULT_ACCOUNTS
    )
    return df.withColumnsRenamed({"period_start": "week_start", "value": "week_value"})


def closed_months_year_on_year(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Compare each year's closed months with the same months a year earlier, per statement line."""
    closed_scope = Scope(RESULT_ACCOUNTS, equals("month_state", CLOSED_MONTH))
    comparisons = ["prev_year", "yoy_diff", "yoy_pct"]
    model = open_model(spark, source, today)
    df = _compare_periods(
        model, ACTUAL, ["line_name"], ["year"], ["value", *comparisons], closed_scope
    )
    return df.selectExpr(
        "line_name",
        "year(period_start) AS year",
        "value AS closed_actual",
        *comparisons
    )


def time_items_long_periods(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Compute period comparisons of actuals per account, for quarters, tertials and years."""
    items = [
        "value",
        "mtd",
        "ytd",
        "prev_month",
        "prev_year",
        "yoy_diff",
        "yoy_pct",
        "ltm",
    ]
    grains = ["quarter", "tertial", "year"]
    df = _compare_periods(
        open_model(spark, source, today), ACTUAL, ["account_sk"], grains, items
    )
    return df.withColumnRenamed("value", "period_value")


def time_items_ratio_measure(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Compute period comparisons of the average debit per posting, a non-additive measure."""
    model = open_model(spark, source, today)
    items = ["value", "ytd", "ltm", "ltm_avg", "r12"]
    df = _compare_periods(
        model, AVERAGE_DEBIT, ["account_sk"], ["month"], items, above("actual", 0)
    )
    return df.withColumnsRenamed(
        {"period_start": "month_start", "value": "month_value"}
    )


def trailing_year_weekly(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Compute the trailing-year total and its monthly and daily averages at each week's end."""
    model = open_model(spark, source, today)
    items = ["ltm", "ltm_avg", "r12"]
    week_end = F.least(F.date_add("period_start", 6), F.lit(model.calendar.last))
    df = _compare_periods(model, ACTUAL, ["level2_id"], ["week"], items)
    return df.select("level2_id", week_end.alias("week_end"), *items)
