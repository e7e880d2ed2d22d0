"""Time intelligence for measures: period-to-date, prior-period and trailing calculations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import safe_divide_sql
from tallyhouse.functions.dates import (
    DAYS_PER_PERIOD,
    subtract_months,
    period_start,
    previous_month_end,
    subtract_year,
)
from tallyhouse.functions.formats import PERCENT_FORMAT, NumberFormat
from tallyhouse.functions.money import sum_subtotals
from tallyhouse.functions.sql import Sql, literal, alias_expressions, when
from tallyhouse.operators.calendar import HAS_DATE, Calendar
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.operators.measures import MeasureComponents
from tallyhouse.operators.scopes import EMPTY_SCOPE, Condition, Scope, between
from tallyhouse.operators.spines import DaySpine, MonthSpine, Spine
from tallyhouse.sources.shaping import union_by_name


@dataclass(frozen=True)
class TimeItem:
    """A time calculation applied to a measure, such as year to date.

    ``dates`` holds the start and end of the date range covered, as SQL expressions over the
    period's ``first_day`` and ``last_day``. If ``is_share`` is set, the result is a ratio and is
    never scaled. ``format``, if given, overrides the measure's format.
    """

    name: str
    read: Callable[[Spine, MeasureComponents], Sql]
    dates: tuple[Sql, Sql] | None = None
    is_share: bool = False
    needs_days: bool = False
    format: NumberFormat | None = None


def _value(spine: Spine, parts: MeasureComponents) -> Sql:
    return parts.value(spine.in_period)


def _month_to_date(spine: Spine, parts: MeasureComponents) -> Sql:
    """Return the month-to-date value for the period's last month, or null until the period ends."""
    period_has_ended = f"{spine.day} <= {literal(spine.calendar.today)}"
    return when(period_has_ended, parts.value(spine.month_to_date))


def _year_to_date(spine: Spine, parts: MeasureComponents) -> Sql:
    return parts.value(spine.year_to_date)


def _full_year(spine: Spine, parts: MeasureComponents) -> Sql:
    """Return the value for the whole year in which the period ends, ignoring date filters."""
    return parts.value(spine.whole_year)


def _previous_month(spine: Spine, parts: MeasureComponents) -> Sql:
    return parts.value(lambda component: spine.moved_back(component, 1))


def _previous_year(spine: Spine, parts: MeasureComponents) -> Sql:
    return parts.value(lambda component: spine.moved_back(component, 12))


def _yoy_change(spine: Spine, parts: MeasureComponents) -> Sql:
    """Return the year-over-year change, or null unless both years are positive.

    Accounts with a net credit therefore show no change.
    """
    current = _value(spine, parts)
    previous = _previous_year(spine, parts)
    return when(f"{current} > 0 AND {previous} > 0", f"{current} - {previous}")


def _yoy_change_pct(spine: Spine, parts: MeasureComponents) -> Sql:
    return safe_divide_sql(_yoy_change(spine, parts), _previous_year(spine, parts))


def _previous_year_to_date(spine: Spine, parts: MeasureComponents) -> Sql:
    return parts.value(
        lambda component: spine.year_earlier(spine.year_to_date(component))
    )


def _ytd_yoy_change_pct(spine: Spine, parts: MeasureComponents) -> Sql:
    """Return the year-over-year change in YTD, divided by this year's value, not last year's.

    The result is 100% when last year has no value.
    """
    current = _year_to_date(spine, parts)
    previous = _previous_year_to_date(spine, parts)
    return safe_divide_sql(f"{current} - coalesce({previous}, 0)", current)


def _if_trailing_year_started(spine: Spine, value: Sql) -> Sql:
    """Return ``value`` if the trailing year starts before the current month, otherwise null."""
    start = f"greatest({subtract_year(spine.day)} + 1, {literal(spine.calendar.first)})"
    return when(
        f"{start} <= {literal(previous_month_end(spine.calendar.today))}", value
    )


def _trailing_total(spine: Spine, parts: MeasureComponents) -> Sql:
    """Sum the monthly values over the trailing year, even for ratio measures."""
    return _if_trailing_year_started(spine, spine.trailing_year(parts))


def _trailing_monthly_mean(spine: Spine, parts: MeasureComponents) -> Sql:
    """Average the non-null monthly values over the trailing year."""
    month_count = spine.trailing_year(parts, count=True)
    return _if_trailing_year_started(
        spine, safe_divide_sql(spine.trailing_year(parts), month_count)
    )


def _trailing_daily_mean(spine: Spine, parts: MeasureComponents) -> Sql:
    """Average the non-null daily values over the trailing year."""
    mean = _daily_mean_components(parts).value(
        lambda component: spine.trailing_year(MeasureComponents(component))
    )
    return _if_trailing_year_started(spine, mean)


def _daily_mean_components(parts: MeasureComponents) -> MeasureComponents:
    """Return the column names for the sum and the count of a measure's non-null daily values."""
    daily_value_col = f"{parts.amount}{parts.per}_daily" if parts.per else parts.amount
    return MeasureComponents(daily_value_col, f"{daily_value_col}_days")


_PERIOD_RANGE = "first_day", "last_day"
_MTD_RANGE = "trunc(last_day, 'month')", "last_day"
_YTD_RANGE = "trunc(last_day, 'year')", "last_day"
_FULL_YEAR_RANGE = "trunc(last_day, 'year')", "make_date(year(last_day), 12, 31)"
_TRAILING_YEAR_RANGE = f"{subtract_year('last_day')} + 1", "last_day"
_PERCENTAGE_OPTIONS = {"is_share": True, "format": PERCENT_FORMAT}


def _shift_range_back(date_range: tuple[Sql, Sql], months: int) -> tuple[Sql, Sql]:
    return f"add_months({date_range[0]}, -{months})", subtract_months(
        date_range[1], months
    )


VALUE = TimeItem("Value", _value, _PERIOD_RANGE)
MTD = TimeItem("Month to date", _month_to_date, _MTD_RANGE)
YTD = TimeItem("Year to date", _year_to_date, _YTD_RANGE)
PREV_MONTH = TimeItem(
    "Previous month", _previous_month, _shift_range_back(_PERIOD_RANGE, 1)
)
PREV_YEAR = TimeItem(
    "Previous year", _previous_year, _shift_range_back(_PERIOD_RANGE, 12)
)
YOY_DIFF = TimeItem("Change on previous year", _yoy_change, _PERIOD_RANGE)
YOY_PCT = TimeItem("Change on previous year %", _yoy_change_pct, **_PERCENTAGE_OPTIONS)
PREV_YTD = TimeItem(
    "Previous year to date", _previous_year_to_date, _shift_range_back(_YTD_RANGE, 12)
)
YTD_YOY_PCT = TimeItem("Change to date %", _ytd_yoy_change_pct, **_PERCENTAGE_OPTIONS)
R12 = TimeItem(
    "Trailing daily average",
    _trailing_daily_mean,
    _TRAILING_YEAR_RANGE,
    needs_days=True,
)
LTM = TimeItem("Trailing total", _trailing_total, _TRAILING_YEAR_RANGE)
LTM_AVG = TimeItem(
    "Trailing monthly average", _trailing_monthly_mean, _TRAILING_YEAR_RANGE
)
FULL_YEAR = TimeItem("Full year", _full_year, _FULL_YEAR_RANGE)

TIME_ITEMS = {
    "value": VALUE,
    "mtd": MTD,
    "ytd": YTD,
    "prev_month": PREV_MONTH,
    "prev_year": PREV_YEAR,
    "yoy_diff": YOY_DIFF,
    "yoy_pct": YOY_PCT,
    "prev_ytd": PREV_YTD,
    "ytd_yoy_pct": YTD_YOY_PCT,
    "r12": R12,
    "ltm": LTM,
    "ltm_avg": LTM_AVG,
}

# Time items available to reports: the twelve above, plus the full year as a baseline.
REPORT_TIME_ITEMS = TIME_ITEMS | {"full_year": FULL_YEAR}


@dataclass(frozen=True)
class Timeline:
    """The reporting periods, at each grain, that contain a day matching ``selection``.

    If ``every_series`` is set, a series is included even if it has no rows near these periods.
    """

    calendar: Calendar
    grains: Sequence[str]
    selection: Scope = EMPTY_SCOPE
    every_series: bool = False

    @property
    def _cuts_months(self) -> bool:
        return (
            any(grain in DAYS_PER_PERIOD for grain in self.grains)
            or not self.selection.attributes.isdisjoint(self.calendar.day_attributes())
            or not self.calendar.has_whole_months
        )

    def reach(self, spark: SparkSession) -> Condition:
        """Return a filter that prunes fact rows outside the years the report needs.

        No time item looks back further than 1 January of the previous year.
        """
        date_range = not self.every_series and self.calendar.span(
            spark, Scope(self.selection, HAS_DATE)
        )
        return (
            between("year", date_range[0].year - 1, date_range[1].year)
            if date_range
            else HAS_DATE
        )

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return the selected ``first_day`` and ``last_day`` per ``grain`` and ``period_start``."""
        date_col = "calendar_date"
        days_df = self.calendar.days(spark, [date_col]).where(
            self.calendar.passes(self.selection)
        )
        row_specs = (
            {"grain": literal(g), "period_start": period_start(date_col, g)}
            for g in self.grains
        )
        return (
            unpivot_items(days_df, [date_col], row_specs)
            .groupBy("grain", "period_start")
            .agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))
        )

    def resolution(self, time_items: Iterable[TimeItem]) -> str:
        """Return the calendar column that the fact table must be aggregated by."""
        needs_days = self._cuts_months or any(item.needs_days for item in time_items)
        return "calendar_date" if needs_days else "month_start"

    def read(
        self,
        sums: DataFrame,
        keys: Sequence[str],
        calculations: Mapping[str, tuple[MeasureComponents, TimeItem]],
    ) -> DataFrame:
        """Evaluate each calculation as a column, per series, ``grain`` and ``period_start``."""
        resolution = self.resolution(item for _, item in calculations.values())
        sums = sums.withColumnRenamed(resolution, "period_start")
        for parts in dict.fromkeys(
            parts for parts, item in calculations.values() if item.needs_days
        ):
            value_col, day_count_col = _daily_mean_components(parts)
            has_value = f"int({parts.value()} IS NOT NULL)"
            sums = sums.withColumns(
                {value_col: F.expr(parts.value()), day_count_col: F.expr(has_value)}
            )
        day_grains = [grain for grain in self.grains if grain in DAYS_PER_PERIOD]
        month_timeline = replace(
            self, grains=[grain for grain in self.grains if grain not in day_grains]
        )
        # Whole-month grains need only a monthly spine, even when combined with day or week grains.
        is_mixed = (
            day_grains and month_timeline.grains and not month_timeline._cuts_months
        )
        timelines = (
            [replace(self, grains=day_grains), month_timeline] if is_mixed else [self]
        )
        is_daily = resolution == "calendar_date"
        period_dfs = (
            timeline._on_spine(sums, keys, calculations, is_daily)
            for timeline in timelines
        )
        return union_by_name(*period_dfs)

    def _on_spine(
        self,
        sums: DataFrame,
        keys: Sequence[str],
        calculations: Mapping[str, tuple[MeasureComponents, TimeItem]],
        is_daily: bool,
    ) -> DataFrame:
        if is_daily and not self._cuts_months:
            sums = _aggregate_to_months(sums, keys)
        spine_cls = DaySpine if self._cuts_months else MonthSpine
        spine = spine_cls(keys, self.calendar, self.grains, self.selection)
        columns = {
            name: item.read(spine, parts)
            for name, (parts, item) in calculations.items()
        }
        return spine.periods(sums).selectExpr(
            *keys, "grain", "period_start", *alias_expressions(columns)
        )


def _aggregate_to_months(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [
        name for name in daily_df.columns if name not in (*keys, "period_start")
    ]
    month = F.trunc("period_start", "month").alias("period_start")
    # Repartition by the series keys so this aggregation and all later windows share one shuffle.
    partitioned_df = daily_df.repartition(*keys) if keys else daily_df
    return partitioned_df.groupBy(*keys, month).agg(*sum_subtotals(value_cols))
