"""Jobs that compare actuals with the budget and forecasts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import add, safe_divide
from tallyhouse.functions.money import narrow_totals
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS, BUDGET
from tallyhouse.model.measures import (
    ACTUAL,
    BUDGETED,
    MEASURES,
    RESULT_ACCOUNTS,
    get_measures,
)
from tallyhouse.operators.calendar import CLOSED, HAS_DATE
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.report import Figure, evaluate_figures, build_timeline
from tallyhouse.operators.scopes import Condition, Scope
from tallyhouse.operators.spines import expand_to_full_years
from tallyhouse.operators.statements import compute_variances
from tallyhouse.operators.time_items import FULL_YEAR, PREV_MONTH, PREV_YEAR, YTD

STANDARD_PAIRS = (
    ("actual", "budget_t0"),
    ("actual", "budget_t1"),
    ("actual", "budget_t2"),
    ("budget_t2", "budget_t0"),
)
STANDARD_PLANS = {"budget": BUDGETED, "forecast": MEASURES["budget_t2"]}


def budget_follow_up_closed_month(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Return year-to-date totals and the remaining budget per cost centre and closed month."""
    model = open_model(spark, source, today)
    monthly_df = evaluate_figures(
        model.star(ACTUALS, BUDGET),
        get_measures("actual", "budget"),
        ["cost_centre_sk", "year", "month_no"],
        Scope(RESULT_ACCOUNTS, HAS_DATE),
    )
    return narrow_totals(
        expand_to_full_years(monthly_df, ["cost_centre_sk"])
        .where(F.col("month_start") <= model.calendar.last_closed_day)
        .select(
            "cost_centre_sk",
            "month_start",
            "ytd_actual",
            "ytd_budget",
            "full_year_actual",
            "full_year_budget",
            add("full_year_budget", "-ytd_actual").alias("remaining"),
            safe_divide("ytd_actual", "full_year_budget").alias("used_share"),
        )
    )


def result_follow_up(
    spark: SparkSession,
    source: Source,
    measure: Measure = ACTUAL,
    plans: Mapping[str, Measure] = STANDARD_PLANS,
    by: Sequence[str] = ("account_sk",),
    segment: Condition = RESULT_ACCOUNTS,
    grains: Sequence[str] = ("week", "quarter", "year"),
    days: Condition = CLOSED,
    today: date | None = None,
) -> DataFrame:
    """Return the P&L result per period, with prior-period, year-to-date and full-year plan values.

    Each period includes only the dates matching ``days``, which defaults to closed days. A year in
    progress is therefore compared with the same part of the previous year.
    """
    model = open_model(spark, source, today)
    figures = {
        "actual": Figure(measure),
        "prev_month": Figure(measure, time=PREV_MONTH),
        "prev_year": Figure(measure, time=PREV_YEAR),
        "ytd_actual": Figure(measure, time=YTD),
        **{
            f"full_year_{name}": Figure(plan, time=FULL_YEAR)
            for name, plan in plans.items()
        },
    }
    star = model.star_for(measure, *plans.values())
    where = Scope(segment, days)
    report_df = evaluate_figures(
        star, figures, by, where, grains=grains, every_series=True
    )
    periods_df = F.broadcast(
        build_timeline(model.calendar, where, grains).periods(spark)
    )
    return report_df.join(periods_df, ["grain", "period_start"]).select(
        *by, "grain", "first_day", "last_day", *figures
    )


def compare_measures(
    spark: SparkSession,
    source: Source,
    pairs: Sequence[tuple[str, str]] = STANDARD_PAIRS,
    by: Sequence[str] = ("cost_centre_sk", "year"),
) -> DataFrame:
    """Compute variances on P&L accounts between pairs of measures, such as actual and forecast."""
    measures = get_measures(*(name for pair in pairs for name in pair))
    star = open_model(spark, source).star_for(*measures.values())
    return compute_variances(
        star, measures, pairs, by, Scope(RESULT_ACCOUNTS, HAS_DATE)
    )
