"""Working time, headcount and staff cost per month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero, safe_divide
from tallyhouse.functions.day_sets import day_range, run_ends, run_starts, except_days
from tallyhouse.functions.sql import UNBOUNDED_FRAME, PRECEDING_FRAME, over
from tallyhouse.model import Source, open_model
from tallyhouse.model.investments import STAFF_ACCOUNTS
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import ACTUAL
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.intervals import MONTH_LENGTH, clip_to_day_numbers
from tallyhouse.operators.joins import drill_across
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import Scope
from tallyhouse.plans.workforce.contract_periods import (
    EMPLOYEE_MONTH_KEY,
    explode_employments_by_month,
    explode_schedules_by_month,
    get_reporting_months,
)
from tallyhouse.sources.shaping import union_by_name


def time_weighted_rate(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Compute day-weighted FTE, showing where a month's maximum rate overstates it.

    A day counts if it is covered by both a schedule and an employment, and is weighted by the
    highest rate scheduled for that day.
    """
    model = open_model(spark, source, today)
    months = get_reporting_months(model)
    scheduled_df = explode_schedules_by_month(model, months).selectExpr(
        *EMPLOYEE_MONTH_KEY,
        "coalesce(employment_rate, 0.00) AS rate",
        f"{day_range(*clip_to_day_numbers('valid_from', 'valid_to'))} AS scheduled",
    )
    employed_df = explode_employments_by_month(model, months).selectExpr(
        *EMPLOYEE_MONTH_KEY,
        f"{day_range(*clip_to_day_numbers('hire_date', 'leave_date'))} AS employed",
    )
    covered_mask = f"scheduled & bit_or(employed) {over(EMPLOYEE_MONTH_KEY, 'rate DESC', UNBOUNDED_FRAME)}"
    higher_rate_mask = f"coalesce(bit_or(scheduled) {over(EMPLOYEE_MONTH_KEY, 'rate DESC', PRECEDING_FRAME)}, 0)"
    return (
        union_by_name(scheduled_df, employed_df)
        .groupBy(*EMPLOYEE_MONTH_KEY, "rate")
        .agg(*(F.bit_or(name).alias(name) for name in ("scheduled", "employed")))
        .selectExpr(
            "*", f"bit_count({except_days(covered_mask, higher_rate_mask)}) AS days"
        )
        .where("days > 0")
        .groupBy(*EMPLOYEE_MONTH_KEY)
        .agg(
            F.sum("days").cast("int").alias("covered_days"),
            F.max("rate").alias("max_rate"),
            safe_divide("sum(days * rate)", "100 * day(last_day(month_start))").alias(
                "weighted_fte"
            ),
        )
    )


def monthly_headcount(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Compute monthly headcount, joiners and leavers, merging overlapping or adjacent employments."""
    model = open_model(spark, source, today)
    months = get_reporting_months(model)
    employments_df = model.source("employments").where(
        "employee_no IS NOT NULL AND (hire_date > leave_date) IS NOT TRUE"
    )
    # Pad the month by one day on each side to detect employment that continues across its boundaries.
    employed_mask = day_range(*clip_to_day_numbers("hire_date", "leave_date", margin=1))
    employed_days_df = (
        months.cut(employments_df, "hire_date - 1", "leave_date + 1")
        .groupBy(*EMPLOYEE_MONTH_KEY, "month_end")
        .agg(F.expr(f"bit_or({employed_mask}) AS days"))
    )
    month_mask = day_range("1", MONTH_LENGTH)
    metric_masks = {
        "employed_any_day": f"days & {month_mask}",
        "employed_last_day": f"days & {day_range(MONTH_LENGTH, MONTH_LENGTH)}",
        "joiners": f"{run_starts('days')} & {month_mask}",
        "leavers": f"{run_ends('days')} & {month_mask}",
    }
    counts = (
        F.expr(f"count_if(({mask}) <> 0) AS {name}")
        for name, mask in metric_masks.items()
    )
    return (
        union_by_name(employed_days_df, months.spine(spark))
        .groupBy("month_start")
        .agg(*counts)
    )


def staff_cost_per_fte(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ledger staff cost per payroll FTE, by cost centre and month."""
    model = open_model(spark, source)
    by = ["cost_centre_no", "month_start"]
    costs_df = evaluate_figures(
        model.star(ACTUALS), {"staff_cost": ACTUAL}, by, Scope(STAFF_ACCOUNTS, HAS_DATE)
    )
    staff_df = (
        model.source("fte_facts")
        .where(F.col("fte_date").between(model.calendar.first, model.calendar.last))
        .groupBy("cost_centre_no", F.trunc("fte_date", "month").alias("month_start"))
        .agg(
            F.sum("fte").alias("fte"),
            F.count_distinct("employee_no").alias("employee_count"),
        )
    )
    return drill_across(by, costs_df, staff_df).withColumns(
        {
            "employee_count": coalesce_zero("employee_count"),
            "cost_per_fte": safe_divide("staff_cost", "fte"),
        }
    )
