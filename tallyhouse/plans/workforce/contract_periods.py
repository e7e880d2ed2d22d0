"""Monthly contract periods in which an employee's work schedules and employments overlap.

Three payroll rules apply:

- Single-day overlaps are ignored.
- If an employment has no hire date, the period starts on the first of the month, even if the
  schedule starts later.
- A month's employment rate is the maximum across its schedules.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero
from tallyhouse.functions.day_sets import day_range, min_day, latest
from tallyhouse.functions.sql import Sql, when
from tallyhouse.model import Model, Source, open_model
from tallyhouse.operators.intervals import (
    MonthRange,
    clip_to_month,
    clip_to_day_numbers,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.shaping import union_by_name

EMPLOYEE_MONTH_KEY = ["employee_no", "month_start"]

_FTE_COLUMNS = (
    """employee_sk employee_no fte_date cost_centre_no fte contract_from contract_to
    period_start period_end employment_form source_system employment_rate""".split()
)


def get_reporting_months(model: Model, first_month: date | None = None) -> MonthRange:
    """Return the months from ``first_month`` (default: calendar start) through the current month."""
    return MonthRange(first_month or model.calendar.first, model.calendar.today)


def explode_schedules_by_month(model: Model, months: MonthRange) -> DataFrame:
    """Explode work schedules into one row per month, dropping those with no employee or start date."""
    is_valid = "employee_no IS NOT NULL AND valid_from IS NOT NULL"
    return months.cut(
        model.source("work_schedules").where(is_valid), "valid_from", "valid_to"
    )


def explode_employments_by_month(model: Model, months: MonthRange) -> DataFrame:
    """Explode employments into one row per month, dropping those with no employee."""
    employments_df = model.source("employments").where("employee_no IS NOT NULL")
    return months.cut(employments_df, "hire_date", "leave_date")


def _join_by_month(df: DataFrame, monthly_df: DataFrame, how: str) -> DataFrame:
    """Join on employee and month, avoiding a broadcast as Spark's size estimate omits exploded rows."""
    return salted_join(df, monthly_df.hint("merge"), EMPLOYEE_MONTH_KEY, how)


def _days_excluding_last(start: Sql, end: Sql) -> Sql:
    """Build a bitmask of the interval's days in the month, excluding the last day.

    Two such masks intersect if and only if their intervals overlap by at least two days.
    """
    first_day, last_day = clip_to_day_numbers(start, end)
    return day_range(first_day, f"{last_day} - 1")


def compute_monthly_periods(model: Model, months: MonthRange) -> DataFrame:
    """Compute the first and last overlapping day and the maximum rate per employee and month.

    Schedules and employments are each aggregated into day bitmasks rather than joined, so an
    employee with a thousand of each produces two thousand rows instead of a million pairs.
    """
    scheduled_df = explode_schedules_by_month(model, months).selectExpr(
        *EMPLOYEE_MONTH_KEY,
        "employment_rate",
        f"{_days_excluding_last('valid_from', 'valid_to')} AS scheduled",
        f"{_days_excluding_last('month_start', 'valid_to')} AS scheduled_from_first",
    )
    employed_mask = _days_excluding_last("hire_date", "leave_date")
    employed_df = explode_employments_by_month(model, months).selectExpr(
        *EMPLOYEE_MONTH_KEY,
        f"{when('hire_date IS NOT NULL', employed_mask)} AS employed",
        f"{when('hire_date IS NULL', employed_mask)} AS employed_from_first",
    )
    mask_cols = ("scheduled", "scheduled_from_first", "employed", "employed_from_first")
    employee_month_window = "OVER (PARTITION BY employee_no, month_start)"
    overlap_mask = f"""coalesce(scheduled & bit_or(employed) {employee_month_window}, 0)
        | coalesce(scheduled_from_first & bit_or(employed_from_first) {employee_month_window}, 0)"""
    return (
        union_by_name(scheduled_df, employed_df)
        .groupBy(*EMPLOYEE_MONTH_KEY, "employment_rate")
        .agg(*(F.bit_or(name).alias(name) for name in mask_cols))
        .selectExpr("*", f"{overlap_mask} AS overlap")
        .where("overlap <> 0")
        .groupBy(*EMPLOYEE_MONTH_KEY)
        .agg(
            F.bit_or("overlap").alias("days"),
            F.max("employment_rate").alias("employment_rate"),
        )
        .selectExpr(
            *EMPLOYEE_MONTH_KEY,
            f"month_start + ({min_day('days')} - 1) AS period_start",
            f"month_start + {latest('days')} AS period_end",
            "employment_rate",
        )
    )


def fte_with_periods(
    spark: SparkSession,
    source: Source,
    first_month: date | None = None,
    today: date | None = None,
) -> DataFrame:
    """Enrich each FTE row with that month's contract start, end and employment rate."""
    model = open_model(spark, source, today).checked()
    periods_df = compute_monthly_periods(
        model, get_reporting_months(model, first_month)
    )
    fte_df = model.source("fte_facts").withColumn(
        "month_start", F.trunc("fte_date", "month")
    )
    return _join_by_month(fte_df, periods_df, "left").selectExpr(*_FTE_COLUMNS)


def employee_month_periods(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Left join each monthly contract period to its reported FTE totals."""
    model = open_model(spark, source, today)
    monthly_fte_df = (
        model.source("fte_facts")
        .groupBy("employee_no", F.trunc("fte_date", "month").alias("month_start"))
        .agg(F.count("*").alias("fte_rows"), F.sum("fte").alias("fte"))
    )
    periods_df = compute_monthly_periods(model, get_reporting_months(model))
    # Use a sort-merge join: both sides are already partitioned by the join key, and file sizes
    # underestimate how large they are.
    joined_df = periods_df.join(
        monthly_fte_df.hint("merge"), EMPLOYEE_MONTH_KEY, "left"
    )
    return joined_df.withColumn("fte_rows", coalesce_zero("fte_rows"))


def schedule_month_slices(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """List the monthly schedule and employment overlaps that underlie the contract periods.

    Both sides are exploded by month first, so the join only pairs rows from the same month.
    """
    model = open_model(spark, source, today)
    months = get_reporting_months(model)
    start, end = clip_to_month(
        when("hire_date IS NOT NULL", "greatest(valid_from, hire_date)"),
        "least(valid_to, leave_date)",
    )
    employments_df = explode_employments_by_month(model, months).drop("month_end")
    return (
        _join_by_month(
            explode_schedules_by_month(model, months), employments_df, "inner"
        )
        .selectExpr(
            *EMPLOYEE_MONTH_KEY,
            f"{start} AS period_start",
            f"{end} AS period_end",
            "employment_rate",
        )
        .where("period_start < period_end")
    )
