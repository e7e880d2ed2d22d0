"""Compute a report's cells from its axes, subtotals, filter and periods in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import previous_month_end
from tallyhouse.functions.sql import literal, alias_expressions
from tallyhouse.operators.measures import Measure, MeasureComponents
from tallyhouse.operators.scopes import Scope, get_common_scope
from tallyhouse.operators.star import StarSchema, ScopedSum
from tallyhouse.operators.summaries import roll_up
from tallyhouse.operators.time_items import TimeItem, Timeline
from tallyhouse.sources.shaping import union_by_name

_MATCHED_ROW_COUNT = "_passing_rows"


class CellMetric(NamedTuple):
    """A value computed for each cell: a fully scoped measure evaluated under a time item."""

    measure: Measure
    time: TimeItem


@dataclass(frozen=True)
class Grid:
    """A report's cells. Axes in ``left_out`` are aggregated over, which gives coarser cells."""

    star: StarSchema
    by: Sequence[str]
    rollup: Sequence[str]
    where: Scope
    timeline: Timeline | None = None
    left_out: frozenset[str] = frozenset()

    @property
    def keys(self) -> list[str]:
        """The columns that identify a cell."""
        return self._series + (["grain", "period_start"] if self.timeline else [])

    @property
    def _series(self) -> list[str]:
        return (
            self._kept(self.by)
            + (["depth"] if self.rollup else [])
            + self._kept(self.rollup)
        )

    def _kept(self, axes: Sequence[str]) -> list[str]:
        return [axis for axis in axes if axis not in self.left_out]

    def cells(self, metrics: Mapping[str, CellMetric]) -> DataFrame:
        """Return one row per cell, with its keys and a column for each metric."""
        sum_names: dict[ScopedSum, str] = {}

        def register_components(measure: Measure) -> MeasureComponents:
            scope = measure.within(self.where).scope
            sums = [
                ScopedSum(amount, scope)
                for amount in (measure.amount, measure.per)
                if amount
            ]
            return MeasureComponents(
                *(
                    sum_names.setdefault(scoped_sum, f"_sum{len(sum_names)}")
                    for scoped_sum in sums
                )
            )

        metric_specs = {
            column: (register_components(measure), time)
            for column, (measure, time) in metrics.items()
        }
        sums = {name: scoped_sum for scoped_sum, name in sum_names.items()}
        if self.timeline is None:
            value_exprs = {
                column: components.value()
                for column, (components, _) in metric_specs.items()
            }
            return self._sums(sums, []).selectExpr(
                *self._series, *alias_expressions(value_exprs)
            )

        time_col = self.timeline.resolution(metric.time for metric in metrics.values())
        sums_df = self._sums(sums, [time_col])
        if not self.by:
            sums_df = union_by_name(sums_df, self._empty_grand_total(time_col))
        return self.timeline.read(sums_df, self._series, metric_specs)

    def _sums(self, sums: dict[str, ScopedSum], time_cols: list[str]) -> DataFrame:
        axes = self._kept([*self.by, *self.rollup])
        scopes = [scoped_sum.scope for scoped_sum in sums.values()]
        defines_cells = bool(axes) and not self.left_out
        scan_filter = get_common_scope(
            [self.where, *scopes] if defines_cells else scopes
        )

        # A scope that overrides the filter reads rows outside it, and those must not add cells.
        may_add_cells = defines_cells and bool(self.where - scan_filter or not sums)
        if may_add_cells:
            sums = sums | {_MATCHED_ROW_COUNT: ScopedSum("1", self.where)}
        if self.timeline:
            scan_filter = Scope(
                scan_filter, self.timeline.reach(self.star.fact.sparkSession)
            )
        sums_df = self.star.sums(sums, axes + time_cols, scan_filter)
        if self.rollup:
            sums_df = roll_up(sums_df, self.rollup, self._kept(self.by) + time_cols)
        return self._with_passing_rows(sums_df) if may_add_cells else sums_df

    def _with_passing_rows(self, sums: DataFrame) -> DataFrame:
        if self.timeline:
            series_window = Window.partitionBy(*self._series)
            sums = sums.withColumn(
                _MATCHED_ROW_COUNT, F.max(_MATCHED_ROW_COUNT).over(series_window)
            )
        is_grand_total = "depth = 0" if self.rollup and not self.by else "false"
        return sums.where(f"{_MATCHED_ROW_COUNT} IS NOT NULL OR {is_grand_total}").drop(
            _MATCHED_ROW_COUNT
        )

    def _empty_grand_total(self, time_col: str) -> DataFrame:
        """Return a placeholder row dated before the calendar, so the grand total always has periods."""
        date_expr = (
            f"{literal(previous_month_end(self.star.calendar.first))} AS {time_col}"
        )
        depth_exprs = ["0 AS depth"] if self.rollup else []
        return self.star.fact.sparkSession.range(1, numPartitions=1).selectExpr(
            date_expr, *depth_exprs
        )
