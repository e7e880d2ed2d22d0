"""Date helpers for reporting periods and the month-end close."""

from datetime import date, timedelta

from tallyhouse.functions.sql import Sql, literal

# A tertial is a four-month period that starts in January, May or September.
MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "tertial": 4, "year": 12}
DAYS_PER_PERIOD = {"day": 1, "week": 7}
GRAINS = (*DAYS_PER_PERIOD, *MONTHS_PER_PERIOD)


def tertial(day: Sql) -> Sql:
    """Return the number (1 to 3) of the four-month period containing ``day``."""
    return f"int((month({day}) + 3) div 4)"


def period_start(day: Sql, grain: str) -> Sql:
    """Truncate ``day`` to the start of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose one of {', '.join(GRAINS)}")
    if grain == "day":
        return day
    if grain == "tertial":
        return f"make_date(year({day}), {tertial(day)} * 4 - 3, 1)"
    return f"trunc({day}, '{grain}')"


def periods_between(origin: date, day: Sql, grain: str) -> Sql:
    """Return the signed offset in calendar periods from ``origin`` to ``day`` (0 if the same)."""
    period_starts = (
        f"{period_start(day, grain)}, {period_start(literal(origin), grain)}"
    )
    if grain in DAYS_PER_PERIOD:
        return f"int(datediff({period_starts}) / {DAYS_PER_PERIOD[grain]})"
    return f"int(months_between({period_starts}) / {MONTHS_PER_PERIOD[grain]})"


def month_index(day: Sql, origin: date) -> Sql:
    """Return the zero-based month index of ``day``, relative to the month of ``origin``."""
    return f"(year({day}) * 12 + month({day}) - {origin.year * 12 + origin.month})"


def month_index_from_date(origin: date, day: date) -> int:
    """Compute ``month_index`` for a Python date known at planning time."""
    return (day.year - origin.year) * 12 + day.month - origin.month


def is_month_end(day: Sql) -> Sql:
    """Check whether ``day`` is the last day of its month."""
    return f"({day} = last_day({day}))"


def subtract_months(day: Sql, months: int) -> Sql:
    """Subtract months from a date, mapping month ends to month ends."""
    shifted = f"add_months({day}, -{months})"
    return f"if({is_month_end(day)}, last_day({shifted}), {shifted})"


def subtract_year(day: Sql) -> Sql:
    """Subtract one year, mapping month ends to month ends so that leap days are not skipped."""
    return subtract_months(day, 12)


def previous_month_end(day: date) -> date:
    """Return the last day of the previous month."""
    return day.replace(day=1) - timedelta(days=1)


def last_closed_day(today: date, closing_day: int) -> date:
    """Return the end of the last closed month. Each month closes on ``closing_day`` of the next."""
    month_end = previous_month_end(today)
    return month_end if today.day >= closing_day else previous_month_end(month_end)
