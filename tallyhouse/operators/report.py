"""Aggregate figures by axes and periods. Nearly every report is built on this aggregation."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from math import prod

from pyspark.sql import DataFrame

from tallyhouse.functions.blanks import null_safe_add_sql
from tallyhouse.functions.formats import NumberFormat
from tallyhouse.functions.money import narrow_totals
from tallyhouse.functions.sql import Sql, alias_expressions
from tallyhouse.operators.calendar import HAS_DATE, Calendar
from tallyhouse.operators.display import UNITS, apply_positive_sign, apply_scale
from tallyhouse.operators.grid import Grid, CellMetric
from tallyhouse.operators.joins import join_coarser_cells
from tallyhouse.operators.measures import Line, Measure
from tallyhouse.operators.scopes import EMPTY_SCOPE, Condition, Scope
from tallyhouse.operators.star import StarSchema
from tallyhouse.operators.time_items import VALUE, TimeItem, Timeline


@dataclass(frozen=True)
class Figure:
    """A measure with calculation items applied. From outermost to innermost: sign, lines, time, scale.

    ``lines`` are nested, outermost first, and the inner scope takes precedence when both reference
    the same attribute. The time item is applied to each term before the terms are summed, which
    matters for averages and period-over-period changes.
    """

    measure: Measure
    lines: Sequence[Line] = ()
    time: TimeItem = VALUE
    scale: int = UNITS
    positive: bool = False

    @property
    def format(self) -> NumberFormat:
        """The display format. The time item's format overrides the measure's."""
        return self.time.format or self.measure.format

    def weights(self) -> Counter[CellMetric]:
        """Return each metric's coefficient. Zero weights are kept because they turn null into 0."""
        weights: Counter[CellMetric] = Counter()
        for terms in product(*(line.terms for line in self.lines)):
            innermost_first = terms[::-1]
            measure = next(
                (term.measure for term in innermost_first if term.measure), self.measure
            )
            for term in innermost_first:
                measure = measure.within(term.scope)
            weights[CellMetric(measure, self.time)] += prod(term.sign for term in terms)
        return weights

    def value(self, metric_columns: Mapping[CellMetric, str]) -> Sql:
        """Build the figure's SQL expression from the columns that hold its metrics."""
        scale = UNITS if self.time.is_share else self.scale
        terms = []
        for metric, weight in self.weights().items():
            term = apply_scale(metric_columns[metric], metric.measure.name, scale)
            terms.append({1: term, -1: f"-{term}"}.get(weight, f"{weight} * {term}"))
        value = null_safe_add_sql(*terms)
        if any(line.never_blank for line in self.lines):
            value = f"coalesce({value}, 0)"
        return apply_positive_sign(value, self.measure.name) if self.positive else value


def evaluate_figures(
    star: StarSchema,
    figures: Mapping[str, Figure | Measure],
    by: Sequence[str] = (),
    where: Condition = EMPTY_SCOPE,
    *,
    rollup: Sequence[str] = (),
    grains: Sequence[str] = (),
    every_series: bool = False,
) -> DataFrame:
    """Return one row per cell, with a column for each figure.

    The cells are the combinations of ``by`` and ``rollup`` that have rows matching ``where``.

    A figure's scope overrides the ``where`` conditions on the attributes it references. If it
    references an axis, it also overrides the cell's member, so the figure repeats along that axis.
    All other figures are computed in a single scan of the fact table.

    ``rollup`` lists the levels of a hierarchy, top level first, and adds subtotal rows identified
    by ``depth``. Totals are computed from the underlying sums, never from the displayed figures.

    ``grains`` gives each cell a row for every ``grain`` and ``period_start`` in the calendar, and
    excludes undated rows. Calendar conditions then select the periods and their days, but time
    items still look back as far as the start of the previous year. Rows from other years are not
    read unless ``every_series`` is set to include their cells too.
    """
    figures = {
        name: Figure(figure) if isinstance(figure, Measure) else figure
        for name, figure in figures.items()
    }
    if not grains and any(figure.time != VALUE for figure in figures.values()):
        raise ValueError("a time item needs a grain")
    grid = _build_grid(star, by, Scope(where), rollup, grains, every_series)

    metrics = dict.fromkeys(
        metric for figure in figures.values() for metric in figure.weights()
    )
    metric_columns = {
        metric: f"_reading{index}" for index, metric in enumerate(metrics)
    }
    metrics_by_overridden_axes: dict[frozenset[str], dict[str, CellMetric]] = (
        defaultdict(dict)
    )
    for metric, column in metric_columns.items():
        metrics_by_overridden_axes[metric.measure.scope.overrides & {*by, *rollup}][
            column
        ] = metric

    cells_df = grid.cells(metrics_by_overridden_axes.pop(frozenset(), {}))
    for axes, metric_subset in metrics_by_overridden_axes.items():
        coarser_grid = replace(grid, left_out=axes)
        cells_df = join_coarser_cells(
            cells_df, coarser_grid.cells(metric_subset), coarser_grid.keys
        )
    figure_exprs = {
        name: figure.value(metric_columns) for name, figure in figures.items()
    }
    return narrow_totals(
        cells_df.selectExpr(*grid.keys, *alias_expressions(figure_exprs))
    )


def build_timeline(
    calendar: Calendar, where: Condition, grains: Sequence[str]
) -> Timeline:
    """Build the timeline of periods selected by the calendar conditions in ``where``."""
    calendar_attributes = calendar.attributes().keys()
    selection = (
        Scope(where) - Scope(where).ignoring(calendar_attributes) - Scope(HAS_DATE)
    )
    if non_calendar_attributes := sorted(selection.attributes - calendar_attributes):
        raise ValueError(
            f"with a grain, no condition may mix the calendar with {non_calendar_attributes}"
        )
    return Timeline(calendar, grains, selection)


def _build_grid(
    star: StarSchema,
    by: Sequence[str],
    where: Scope,
    rollup: Sequence[str],
    grains: Sequence[str],
    every_series: bool,
) -> Grid:
    """Build the grid. With a grain, calendar conditions move from the filter to the timeline."""
    if not grains:
        return Grid(star, by, rollup, where)
    timeline = replace(
        build_timeline(star.calendar, where, grains), every_series=every_series
    )
    calendar_attributes = star.calendar.attributes().keys()
    if calendar_axes := [
        axis for axis in (*by, *rollup) if axis in calendar_attributes
    ]:
        raise ValueError(
            f"with a grain, the periods take the place of the axes {calendar_axes}"
        )
    return Grid(star, by, rollup, where.ignoring(calendar_attributes), timeline)
