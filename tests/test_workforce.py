"""Test the payroll rules for monthly contract periods against hand-calculated results."""

from datetime import date

import pytest

from tallyhouse.operators.intervals import MonthRange
from tallyhouse.plans.workforce.contract_periods import fte_with_periods
from tallyhouse.plans.workforce.staffing import monthly_headcount, time_weighted_rate
from tests.comparison import collect_as_dict

SINCE_JUNE = ("2020-06-01", None)

# Case name -> (schedules, employments, expected (start day, end day, rate) for January 2021).
CASES = {
    "open ends": ([(*SINCE_JUNE, 100)], [SINCE_JUNE], (1, 31, 100)),
    "hired in mid-month": ([(*SINCE_JUNE, 80)], [("2021-01-15", None)], (15, 31, 80)),
    "hired on the last day": ([(*SINCE_JUNE, 100)], [("2021-01-31", None)], None),
    "leaves on the first day": (
        [(*SINCE_JUNE, 100)],
        [("2020-06-01", "2021-01-01")],
        None,
    ),
    "gap and change of rate": (
        [("2021-01-01", "2021-01-10", 50), ("2021-01-20", "2021-01-25", 75)],
        [SINCE_JUNE],
        (1, 25, 75),
    ),
    "higher rate outside the employment": (
        [("2021-01-01", "2021-01-10", 50), ("2021-01-20", None, 100)],
        [("2020-06-01", "2021-01-20")],
        (1, 10, 50),
    ),
    "no hire date": ([("2021-01-15", None, 100)], [(None, None)], (1, 31, 100)),
    "no hire date, inverted": (
        [("2021-01-20", "2021-01-10", 60)],
        [(None, None)],
        (1, 10, 60),
    ),
    "no start of schedule": ([(None, None, 100)], [SINCE_JUNE], None),
    "rehired": (
        [(*SINCE_JUNE, None)],
        [("2020-06-01", "2021-01-05"), ("2021-01-25", "9999-12-31")],
        (1, 31, None),
    ),
    "adjacent single days": (
        [(*SINCE_JUNE, 100)],
        [("2021-01-05", "2021-01-05"), ("2021-01-06", "2021-01-06")],
        None,
    ),
}


def make_schedule_rows(employee_no, *rows):
    columns = ("employee_no", "valid_from", "valid_to", "employment_rate")
    return [dict(zip(columns, (employee_no, *row))) for row in rows]


def employments(employee_no, *rows):
    return [
        dict(zip(("employee_no", "hire_date", "leave_date"), (employee_no, *row)))
        for row in rows
    ]


def test_contract_periods(spark, model_of):
    indexed_cases = list(enumerate(CASES.values()))
    model = model_of(
        work_schedules=[
            row for i, case in indexed_cases for row in make_schedule_rows(i, *case[0])
        ],
        employments=[
            row for i, case in indexed_cases for row in employments(i, *case[1])
        ],
        fte_facts=[
            {"employee_no": i, "fte_date": "2021-01-09", "source_system": name}
            for i, name in enumerate(CASES)
        ],
    )
    periods_df = fte_with_periods(spark, model).selectExpr(
        "source_system", "day(period_start)", "day(period_end)", "employment_rate"
    )
    assert collect_as_dict(periods_df) == {
        name: case[2] or (None,) * 3 for name, case in CASES.items()
    }


def test_supports_date_ranges_over_100_months(spark, model_of):
    model = model_of(
        work_schedules=make_schedule_rows(1, ("2000-01-01", None, 100)),
        employments=employments(1, ("2000-01-01", None)),
        fte_facts=[
            {"employee_no": 1, "fte_date": fte_date}
            for fte_date in ("2009-12-31", "2010-01-01", "2030-01-31", "2030-02-01")
        ],
    )
    periods_df = fte_with_periods(
        spark, model, date(2010, 1, 1), date(2030, 1, 15)
    ).orderBy("fte_date")
    period_ends = [row.period_end for row in periods_df.collect()]
    assert period_ends == [None, date(2010, 1, 31), date(2030, 1, 31), None]
    assert MonthRange(date(2020, 1, 1), date(2030, 1, 15)).spine(spark).count() == 121
    assert len(MonthRange(date(2020, 1, 1), date(2019, 1, 1))) == 1


def test_skewed_employee_does_not_cause_join_explosion(spark, model_of):
    """A many-to-many join of these schedules and employments would produce ten billion rows."""
    model = model_of(
        work_schedules=make_schedule_rows(1, ("2021-01-03", "2021-01-20", 80))
        * 100_000,
        employments=employments(1, ("2021-01-10", "2021-01-25")) * 100_000,
        fte_facts=[{"employee_no": 1, "fte_date": "2021-01-01"}],
    )
    (row,) = fte_with_periods(spark, model).collect()
    assert (row.period_start.day, row.period_end.day) == (10, 20)


def test_time_weighted_rate_counts_each_day_once_at_max_rate(spark, model_of):
    model = model_of(
        work_schedules=make_schedule_rows(
            1,
            ("2021-04-01", "2021-04-20", 50),
            ("2021-04-11", "2021-04-15", 100),
            ("2021-04-25", "2021-04-25", None),
        ),
        employments=employments(1, ("2021-04-06", None), ("2021-04-10", "2021-04-12")),
    )
    (row,) = time_weighted_rate(spark, model).collect()
    assert (row.covered_days, row.max_rate) == (16, 100)
    assert row.weighted_fte == pytest.approx((10 * 0.5 + 5 * 1.0) / 30)


def test_monthly_headcount_merges_adjacent_employments(spark, model_of):
    contiguous_rows = employments(1, (None, "2020-01-31"), ("2020-02-01", "2020-03-31"))
    rows_with_gap = employments(
        2, ("2020-01-01", "2020-02-10"), ("2020-02-12", "2020-03-30")
    )
    model = model_of(employments=contiguous_rows + rows_with_gap)
    assert collect_as_dict(monthly_headcount(spark, model, today=date(2020, 4, 1))) == {
        date(2020, 1, 1): (2, 2, 1, 0),
        date(2020, 2, 1): (2, 2, 1, 1),
        date(2020, 3, 1): (2, 1, 0, 2),
        date(2020, 4, 1): (0, 0, 0, 0),
    }
