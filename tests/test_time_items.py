"""Tests for time items: a hand-calculated case, and all grains against a day-by-day reference."""

import calendar as gregorian
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest

from tallyhouse.model.measures import ACTUAL, AVERAGE_DEBIT
from tallyhouse.operators.calendar import Calendar
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import EMPTY_SCOPE, below, equals
from tallyhouse.operators.time_items import TIME_ITEMS
from tests.comparison import collect_as_dict
from tests.extracts import make_posting

DAY = timedelta(1)
# Starts and ends mid-month and includes a leap day.
CALENDAR = Calendar(date(2023, 1, 18), date(2026, 4, 9), today=date(2025, 3, 15))


def evaluate_time_items(model, measure, grains, where=EMPTY_SCOPE):
    figures = {name: Figure(measure, time=item) for name, item in TIME_ITEMS.items()}
    results = collect_as_dict(
        evaluate_figures(model.star_for(measure), figures, where=where, grains=grains),
        keys=2,
    )
    return {
        key: [value and float(value) for value in row] for key, row in results.items()
    }


def test_monthly_time_items_match_hand_calculated_values(model_of):
    amounts = {"2020-01-10": 100, "2020-02-29": 50, "2020-03-05": -30}
    amounts |= {"2021-01-10": 120, "2021-01-20": 60, "2021-03-05": 30}
    model = model_of(postings=[make_posting(*entry) for entry in amounts.items()])
    calendar = Calendar(date(2020, 1, 1), date(2022, 12, 31), today=date(2021, 3, 15))
    results = evaluate_time_items(model.on(calendar), ACTUAL, ["month"])
    _ = None
    expected = {
        (2020, 1): [100, 100, 100, _, _, _, _, _, 1, 100, 100, 100],
        (2021, 1): [180, 180, 180, _, 100, 80, 0.8, 100, 80 / 180, 50, 200, 200 / 3],
        (2021, 2): [_, _, 180, 180, 50, _, _, 150, 30 / 180, 50, 150, 75],
        (2021, 3): [30, _, 210, _, -30, _, _, 120, 90 / 210, 70, 210, 105],
        (2022, 1): [_, _, _, _, 180, _, _, 180, _, 30, 30, 30],
        (2022, 2): [_, _, _, _, _, _, _, 180, _, _, _, _],
    }
    assert len(results) == 36
    for month, row in expected.items():
        assert results["month", date(*month, 1)] == pytest.approx(row)


def date_range(start, end):
    return [start + DAY * offset for offset in range((end - start).days + 1)]


def month_end(day):
    return day.replace(day=gregorian.monthrange(day.year, day.month)[1])


def subtract_months(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    start = date(year, month + 1, 1)
    return min(start + DAY * (day.day - 1), month_end(start))


def moved_back(days, months):
    """Shift each contiguous date range back by ``months``, based on its endpoints.

    A multi-day range that ends on a month end still ends on a month end after the shift.
    """
    shifted_days = set()
    for range_start in (day for day in days if day - DAY not in days):
        range_end = range_start
        while range_end + DAY in days:
            range_end += DAY
        shifted_end = subtract_months(range_end, months)
        if range_start < range_end == month_end(range_end):
            shifted_end = month_end(shifted_end)
        shifted_days.update(
            date_range(subtract_months(range_start, months), shifted_end)
        )
    return shifted_days


def get_period_start(day, grain):
    if grain in ("day", "week"):
        return day - DAY * day.weekday() * (grain == "week")
    num_months = {"month": 1, "quarter": 3, "tertial": 4, "year": 12}[grain]
    return date(day.year, (day.month - 1) // num_months * num_months + 1, 1)


def compute_expected_time_items(days, aggregate):
    """Compute the twelve time items for a period's days. ``aggregate`` takes any set of days."""
    last_day = max(days)
    year_ago = subtract_months(last_day, 12)
    year_ago = month_end(year_ago) if last_day == month_end(last_day) else year_ago
    value = aggregate(days)
    prev_year = aggregate(moved_back(days, 12))
    ytd, prev_ytd = (
        aggregate(date_range(date(end.year, 1, 1), end)) for end in (last_day, year_ago)
    )
    yoy_change = (
        value - prev_year if (value or 0) > 0 and (prev_year or 0) > 0 else None
    )

    window_has_started = year_ago + DAY < CALENDAR.today.replace(day=1)
    trailing_days = date_range(year_ago + DAY, last_day) if window_has_started else []
    days_by_month = defaultdict(list)
    for day in trailing_days:
        days_by_month[day.year, day.month].append(day)
    monthly_values = [
        x for x in map(aggregate, days_by_month.values()) if x is not None
    ]
    daily_values = [x for day in trailing_days if (x := aggregate([day])) is not None]
    return [
        value,
        (
            aggregate(date_range(last_day.replace(day=1), last_day))
            if last_day <= CALENDAR.today
            else None
        ),
        ytd,
        aggregate(moved_back(days, 1)),
        prev_year,
        yoy_change,
        None if yoy_change is None else yoy_change / prev_year,
        prev_ytd,
        (ytd - (prev_ytd or 0)) / ytd if ytd else None,
        fmean(daily_values) if daily_values else None,
        sum(monthly_values) if monthly_values else None,
        fmean(monthly_values) if monthly_values else None,
    ]


DATE_FILTERS = {
    "all days": (EMPTY_SCOPE, lambda day: True),
    "some months": (
        equals("month_no", 2, 3, 5, 11),
        lambda day: day.month in (2, 3, 5, 11),
    ),
    "weekdays": (below("weekday_no", 6), lambda day: day.weekday() < 5),
    "scattered days": (equals("day_no", 1, 29, 31), lambda day: day.day in (1, 29, 31)),
}


@pytest.mark.parametrize(
    "measure, grains, selection",
    [
        (ACTUAL, ["day"], "all days"),
        (AVERAGE_DEBIT, ["month"], "all days"),
        (AVERAGE_DEBIT, ["week", "month"], "all days"),
        (ACTUAL, ["month", "quarter", "tertial", "year"], "some months"),
        (ACTUAL, ["day", "week", "month", "year"], "weekdays"),
        (ACTUAL, ["month", "quarter"], "scattered days"),
    ],
)
def test_time_items_match_day_by_day_reference(model_of, measure, grains, selection):
    rng = random.Random(7)
    days = date_range(CALENDAR.first, CALENDAR.last)
    amounts_by_day = {
        day: [rng.choice([None, 0, -40, 25, 60, 300]) for _ in range(rng.randint(1, 2))]
        for day in days
        if day.month != 7 and rng.random() < (0.9 if day.day > 27 else 0.15)
    }

    def aggregate_days(window_days):
        amounts = [
            x
            for day in window_days
            for x in amounts_by_day.get(day, ())
            if x is not None
        ]
        if measure == ACTUAL:
            return sum(amounts) if amounts else None
        debits = [amount for amount in amounts if amount > 0]
        return fmean(debits) if debits else None

    condition, is_selected = DATE_FILTERS[selection]
    days_by_period = defaultdict(set)
    for day in filter(is_selected, days):
        for grain in grains:
            days_by_period[grain, get_period_start(day, grain)].add(day)

    postings = [
        make_posting(str(day), amount)
        for day in amounts_by_day
        for amount in amounts_by_day[day]
    ]
    results = evaluate_time_items(
        model_of(postings=postings).on(CALENDAR), measure, grains, condition
    )
    assert results.keys() == days_by_period.keys()
    for period, period_days in days_by_period.items():
        assert results[period] == pytest.approx(
            compute_expected_time_items(period_days, aggregate_days)
        ), period
