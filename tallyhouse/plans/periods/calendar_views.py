"""Calendar views of the ledger: period bounds, relative periods and the month-end close."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero
from tallyhouse.functions.dates import period_start
from tallyhouse.functions.money import total
from tallyhouse.functions.sql import Sql, literal, alias_expressions
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import ACTUAL, DEBIT, RESULT_ACCOUNTS, ROWS, get_measures
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import Condition, between

WEEKDAYS = between("weekday_no", 1, 5)

_RELATIVE_ATTRIBUTES = (
    """rel_day rel_week rel_month rel_quarter rel_year is_future is_current_month
    is_current_year""".split()
)
_DEFAULT_PERIOD_ATTRIBUTES = (
    "is_default_month",
    "is_default_year",
    "month_label",
    "year_label",
)


def period_bounds(
    spark: SparkSession,
    source: Source,
    days: Condition = WEEKDAYS,
    grains: Sequence[str] = ("week", "month", "quarter", "tertial", "year"),
) -> DataFrame:
    """Return each period's first and last calendar day and posting date under a calendar filter."""
    model = open_model(spark, source)
    calendar = model.calendar.days(spark, {"calendar_date", *days.attributes})
    posting_counts = evaluate_figures(
        model.star(ACTUALS), {"rows": ROWS}, ["calendar_date"]
    )
    daily = calendar.where(days.sql()).join(posting_counts, "calendar_date", "left")
    period_items = (
        {"grain": literal(grain), "period_start": period_start("calendar_date", grain)}
        for grain in grains
    )
    posting_date = F.when(F.isnotnull("rows"), F.col("calendar_date"))
    return (
        unpivot_items(daily, ["calendar_date", "rows"], period_items)
        .groupBy("grain", "period_start")
        .agg(
            F.min("calendar_date").alias("first_day"),
            F.max("calendar_date").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            coalesce_zero(F.sum("rows")).alias("posting_rows"),
            F.min(posting_date).alias("first_posted"),
            F.max(posting_date).alias("last_posted"),
        )
    )


def relative_periods(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Return each posting date's offsets from today, in days to years, for rolling filters."""
    model = open_model(spark, source, today)
    measures = {"posting_rows": ROWS, "debit": DEBIT}
    relative_exprs = {
        name: model.calendar.attributes()[name] for name in _RELATIVE_ATTRIBUTES
    }
    daily = evaluate_figures(model.star(ACTUALS), measures, ["calendar_date"], HAS_DATE)
    return daily.selectExpr(
        "calendar_date", *alias_expressions(relative_exprs), *measures
    )


def closed_month_actuals(
    spark: SparkSession,
    source: Source,
    as_of: Sequence[date] = (date(2025, 1, 5), date(2025, 9, 10), date(2025, 9, 11)),
) -> DataFrame:
    """Sum each account's actuals in closed and in future months for each ``as_of`` date."""
    model = open_model(spark, source)
    measures = get_measures("row_count", "actual")
    monthly = evaluate_figures(
        model.star(ACTUALS), measures, ["account_sk", "month_start"]
    )
    as_of_items = (
        {
            "as_of": literal(calendar.today),
            "month_state": calendar.attributes("month_start")["month_state"],
            "last_closed_day": literal(calendar.last_closed_day),
        }
        for calendar in (replace(model.calendar, today=day) for day in as_of)
    )
    return (
        unpivot_items(monthly, ["account_sk", *measures], as_of_items)
        .groupBy("as_of", "account_sk", "month_state", "last_closed_day")
        .agg(F.sum("row_count").alias("row_count"), total("actual").alias("actual"))
    )


def default_period_labels(
    spark: SparkSession,
    source: Source,
    closing_days: Sequence[int] = (1, 5, 11, 15, 20, 25),
    today: date | None = None,
) -> DataFrame:
    """Flag and label the default reporting month and year for each closing day."""
    model = open_model(spark, source, today)
    star = model.star(ACTUALS)
    monthly = evaluate_figures(
        star, {"result": ACTUAL}, where=RESULT_ACCOUNTS, grains=["month"]
    )

    def build_closing_day_item(closing_day: int) -> dict[str, Sql]:
        attributes = replace(model.calendar, closing_day=closing_day).attributes(
            "period_start"
        )
        return {
            "cutoff_day": literal(closing_day),
            "month_start": "period_start",
            **{name: attributes[name] for name in _DEFAULT_PERIOD_ATTRIBUTES},
            "result_actual": "result",
        }

    return unpivot_items(monthly, [], map(build_closing_day_item, closing_days))
