"""Gap-filled time series of sums, and the window functions used for period comparisons.

The fact table is pre-aggregated by series and month, or day. A window partition therefore never
has more rows than the calendar has days, regardless of the number of postings in the series.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.blanks import null_safe_add_sql
from tallyhouse.functions.dates import (
    is_month_end,
    month_index,
    period_start,
    subtract_year,
)
from tallyhouse.functions.sql import (
    FOLLOWING_FRAME,
    UNBOUNDED_FRAME,
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    Sql,
    literal,
    alias_expressions,
    over,
    when,
)
from tallyhouse.operators.calendar import Calendar
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.operators.measures import MeasureComponents
from tallyhouse.operators.scopes import Scope


def _explode_steps(
    sums: DataFrame, keys: Sequence[str], step_col: str, first_step: Sql, last_step: Sql
) -> DataFrame:
    """Explode each row over its own step and the following gap, with the step in ``_filled``.

    The first row of a series also covers the preceding steps, so each series gets every step from
    ``first_step`` to ``last_step``. Unlike a calendar join, this needs no list of distinct series.
    """
    window = over(keys, step_col)
    start = f"if(lag({step_col}) {window} IS NULL, least({step_col}, {first_step}), {step_col})"
    end = f"coalesce(lead({step_col}) {window} - 1, {last_step})"
    return (
        sums.selectExpr("*", f"{start} AS _start", f"{end} AS _end")
        .selectExpr("*", "explode(sequence(_start, _end)) AS _filled")
        .where(f"_filled >= {first_step}")
    )


def fill_gaps(
    sums: DataFrame, keys: Sequence[str], step_col: str, first_step: Sql, last_step: Sql
) -> DataFrame:
    """Return a row per series and step from ``first_step`` to ``last_step``, with null sums in gaps.

    A row before ``first_step`` only ensures that its series appears in the output.
    """
    value_cols = [name for name in sums.columns if name not in (*keys, step_col)]
    value_exprs = {name: when(f"_filled = {step_col}", name) for name in value_cols}
    exploded_df = _explode_steps(sums, keys, step_col, first_step, last_step)
    return exploded_df.selectExpr(
        *keys, f"_filled AS {step_col}", *alias_expressions(value_exprs)
    )


def expand_to_full_years(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand sums by ``year`` and ``month_no`` to every ``month_start`` in each series' years.

    Adds a ``ytd_`` and a ``full_year_`` column for each sum.
    """
    partition_cols = [*keys, "year"]
    window_exprs = {}
    output_exprs = {"month_start": "make_date(year, _filled, 1)"}
    for name in sums.drop(*partition_cols, "month_no").columns:
        ytd_col = f"ytd_{name}"
        full_year_col = f"full_year_{name}"
        window_exprs[ytd_col] = (
            f"sum({name}) {over(partition_cols, 'month_no', CUMULATIVE_FRAME)}"
        )
        window_exprs[full_year_col] = (
            f"sum({name}) {over(partition_cols, 'month_no', UNBOUNDED_FRAME)}"
        )
        output_exprs[name] = when("_filled = month_no", name)
        output_exprs[ytd_col] = when("_filled >= month_no", ytd_col)
        output_exprs[full_year_col] = full_year_col
    months_df = _explode_steps(
        sums.selectExpr("*", *alias_expressions(window_exprs)),
        partition_cols,
        "month_no",
        "1",
        "12",
    )
    return months_df.selectExpr(*keys, *alias_expressions(output_exprs))


class Spine(ABC):
    """Window calculations over a date spine, with one row per series and calendar step.

    A period consists of its selected steps and is evaluated at the last of them. Selecting steps
    never truncates a window's lookback. Each window method returns the name of a column in the
    output of ``periods``, so a window shared by several figures is computed only once.
    """

    step_grain: str
    day = "_day"

    def __init__(
        self,
        keys: Sequence[str],
        calendar: Calendar,
        grains: Sequence[str],
        selection: Scope,
    ):
        self.calendar = calendar
        self._series_keys = keys
        self._grains = grains
        self._selection = selection
        self._origin = calendar.first.replace(day=1)
        self._steps_are_periods = list(grains) == [self.step_grain]
        self._keys = [*keys, "grain"] if len(grains) > 1 else list(keys)
        self._names: dict[Sql, str] = {}
        self._stages: dict[str, int] = {}

    def periods(self, sums: DataFrame) -> DataFrame:
        """Return one row per series and period, given sums by series and step ``period_start``."""
        df = self._steps(sums)
        is_period_end = "_selected"
        if not self._steps_are_periods:
            is_period_end = f"{self.day} = {self._last_selected_day(UNBOUNDED_FRAME)}"
        for stage in sorted(set(self._stages.values())):
            stage_exprs = {
                name: sql
                for sql, name in self._names.items()
                if self._stages[name] == stage
            }
            df = df.selectExpr("*", *alias_expressions(stage_exprs))
        return df.where(is_period_end)

    def _steps(self, sums: DataFrame) -> DataFrame:
        first_day = literal(self.calendar.first)
        last_day = literal(self.calendar.last)
        step = self._step_of("period_start")
        numbered_df = sums.selectExpr("* EXCEPT (period_start)", f"{step} AS _step")
        df = fill_gaps(
            numbered_df, self._series_keys, "_step", "0", self._step_of(last_day)
        )
        df = df.selectExpr(
            "*", f"least({self._last_day_of('_step')}, {last_day}) AS {self.day}"
        )
        is_selected = self.calendar.passes(self._selection, self.day)
        step_exprs = {
            "_year": f"year({self.day})",
            "_month": month_index(self.day, self._origin),
            "_selected": f"{is_selected} AND {self.day} >= {first_day}",
        }
        period_exprs = [
            {"grain": literal(grain), "period_start": period_start(self.day, grain)}
            for grain in self._grains
        ]
        if len(period_exprs) == 1:
            return df.selectExpr("*", *alias_expressions(step_exprs | period_exprs[0]))
        return unpivot_items(
            df.selectExpr("*", *alias_expressions(step_exprs)), ["*"], period_exprs
        )

    def in_period(self, component: str) -> str:
        """Sum the component over the period's selected steps."""
        if self._steps_are_periods:
            return component
        return self._column(
            f"sum({when('_selected', component)}) {self._over_period(UNBOUNDED_FRAME)}"
        )

    def year_to_date(self, component: str) -> str:
        """Sum the component from 1 January through the current step."""
        return self._column(f"sum({component}) {self._over_year(CUMULATIVE_FRAME)}")

    def whole_year(self, component: str) -> str:
        """Sum the component over the current step's full year."""
        return self._column(f"sum({component}) {self._over_year(UNBOUNDED_FRAME)}")

    @abstractmethod
    def month_to_date(self, component: str) -> str:
        """Sum the component from the first of the month through the current step."""

    @abstractmethod
    def moved_back(self, component: str, months: int) -> str:
        """Sum the component over the period's dates, each shifted back by one or twelve months."""

    @abstractmethod
    def year_earlier(self, column: str) -> str:
        """Look up the column's value one year before the current step."""

    @abstractmethod
    def trailing_year(self, components: MeasureComponents, count: bool = False) -> str:
        """Sum or count the measure's monthly values over the year ending at the current step."""

    @abstractmethod
    def _step_of(self, day: Sql) -> Sql:
        """Return the index of the step that contains the day."""

    @abstractmethod
    def _last_day_of(self, step: Sql) -> Sql:
        """Return the last day of the step."""

    def _column(self, expression: Sql) -> str:
        """Register the expression one stage after its dependencies and return its column name."""
        if expression not in self._names:
            name = self._names[expression] = f"_window{len(self._names)}"
            dependencies = re.findall(r"\b_window\d+", expression)
            self._stages[name] = max(
                (self._stages[column] + 1 for column in dependencies), default=0
            )
        return self._names[expression]

    def _last_selected_day(self, frame: Sql) -> str:
        return self._column(
            f"max({when('_selected', self.day)}) {self._over_period(frame)}"
        )

    def _over_period(self, frame: Sql) -> Sql:
        return over([*self._keys, "period_start"], "_step", frame)

    # These three windows require the same sort order, so Spark sorts only once for all of them.

    def _over_series(self, frame: Sql = "") -> Sql:
        return over(self._keys, "_year, _month, _step", frame)

    def _over_year(self, frame: Sql) -> Sql:
        return over([*self._keys, "_year"], "_month, _step", frame)

    def _over_month(self, frame: Sql) -> Sql:
        return over([*self._keys, "_year", "_month"], "_step", frame)


class MonthSpine(Spine):
    """A monthly spine, sufficient when every period consists of whole months."""

    step_grain = "month"

    def month_to_date(self, component: str) -> str:
        return component

    def moved_back(self, component: str, months: int) -> str:
        return self.in_period(self._earlier(component, months))

    def year_earlier(self, column: str) -> str:
        return self._earlier(column, 12)

    def trailing_year(self, components: MeasureComponents, count: bool = False) -> str:
        window = self._over_series("ROWS 11 PRECEDING")
        return self._column(
            f"{'count' if count else 'sum'}({components.value()}) {window}"
        )

    def _earlier(self, column: str, months: int) -> str:
        return self._column(f"lag({column}, {months}) {self._over_series()}")

    def _step_of(self, day: Sql) -> Sql:
        return month_index(day, self._origin)

    def _last_day_of(self, step: Sql) -> Sql:
        return f"add_months({literal(self._origin)}, {step} + 1) - 1"


class DaySpine(Spine):
    """A daily spine, for day and week grains and for periods filtered to partial months."""

    step_grain = "day"
    _DAYS_BACK = {1: (28, 29, 30, 31), 12: (365, 366)}

    def month_to_date(self, component: str) -> str:
        return self._column(f"sum({component}) {self._over_month(CUMULATIVE_FRAME)}")

    def moved_back(self, component: str, months: int) -> str:
        target_day = f"add_months({self.day}, -{months})"
        target_value = self._value_on(target_day, component, months)
        if self._steps_are_periods:
            return target_value
        # Months differ in length. If several days map to the same target day, count it once. If a
        # run of selected days reaches month end, extend it to the end of the earlier month too.
        previous_day = self._last_selected_day(PRECEDING_FRAME)
        is_new_target = (
            f"{target_day} IS DISTINCT FROM add_months({previous_day}, -{months})"
        )
        adjacent_window = self._over_period("ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING")
        is_in_run = self._column(f"count_if(_selected) {adjacent_window} > 1")
        run_ends_month = f"{is_month_end(self.day)} AND {is_in_run}"
        month_remainder = self._value_on(
            target_day, self._rest_of_month(component), months
        )
        contribution = null_safe_add_sql(
            when(is_new_target, target_value), when(run_ends_month, month_remainder)
        )
        return self.in_period(self._column(contribution))

    def year_earlier(self, column: str) -> str:
        return self._value_on(subtract_year(self.day), column, 12)

    def trailing_year(self, components: MeasureComponents, count: bool = False) -> str:
        # A year ending mid-month spans thirteen months: eleven full ones and a partial at each end.
        newest_month = components.value(self.month_to_date)
        oldest_month = components.value(
            lambda component: self.year_earlier(self._rest_of_month(component))
        )
        full_month = when(is_month_end(self.day), newest_month)
        full_months_window = over(
            self._keys, "_month", "RANGE BETWEEN 11 PRECEDING AND 1 PRECEDING"
        )
        if count:
            boundary_count = (
                f"int({oldest_month} IS NOT NULL) + int({newest_month} IS NOT NULL)"
            )
            return self._column(
                f"{boundary_count} + count({full_month}) {full_months_window}"
            )
        return self._column(
            null_safe_add_sql(
                oldest_month,
                self._column(f"sum({full_month}) {full_months_window}"),
                newest_month,
            )
        )

    def _rest_of_month(self, component: str) -> str:
        return self._column(f"sum({component}) {self._over_month(FOLLOWING_FRAME)}")

    def _value_on(self, target_day: Sql, column: str, months_back: int) -> str:
        """Look up the column on an earlier day, with one ``lag`` per offset as it must be constant."""
        cases = (
            f"WHEN {days} THEN lag({column}, {days}) {self._over_series()}"
            for days in self._DAYS_BACK[months_back]
        )
        return self._column(
            f"CASE datediff({self.day}, {target_day}) {' '.join(cases)} END"
        )

    def _step_of(self, day: Sql) -> Sql:
        return f"datediff({day}, {literal(self._origin)})"

    def _last_day_of(self, step: Sql) -> Sql:
        return f"date_add({literal(self._origin)}, {step})"
