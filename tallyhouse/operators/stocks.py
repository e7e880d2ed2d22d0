"""Semi-additive measures, such as floor area, joined to the figures of a report.

A semi-additive measure is recorded as occasional readings and cannot be summed over time. For
each time item, every measured entity contributes its latest reading in the item's date range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, over
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.joins import join_coarser_cells
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.operators.measures import Line, Measure
from tallyhouse.operators.report import build_timeline
from tallyhouse.operators.scopes import EMPTY_SCOPE, Condition, Scope
from tallyhouse.operators.star import StarSchema, ScopedSum
from tallyhouse.operators.statements import build_stacked_report
from tallyhouse.operators.time_items import VALUE, TimeItem, Timeline

# No time item spans more than a year, so a reading can apply for at most this many months.
_READING_VALIDITY_MONTHS = 12


@dataclass(frozen=True)
class SemiAdditiveMeasure:
    """Readings of the ``amount`` column in a fact table; ``keys`` identify the measured entity."""

    star: StarSchema
    keys: Sequence[str]
    amount: str

    def in_force(self, timeline: Timeline, time_items: Sequence[TimeItem]) -> DataFrame:
        """Return each entity's latest reading per ``grain``, ``period_start`` and time item."""
        if unsupported := [item.name for item in time_items if item.dates is None]:
            raise ValueError(f"a stock cannot be set beside {', '.join(unsupported)}")
        ranges = (
            dict(
                zip(
                    ("time_item_ordinal", "_from", "_to"),
                    (literal(ordinal), *item.dates),
                )
            )
            for ordinal, item in enumerate(time_items)
        )
        periods_df = timeline.periods(self.star.fact.sparkSession)
        ranges = unpivot_items(periods_df, ["grain", "period_start"], ranges)

        date_col = "calendar_date"
        expiry_date = f"add_months({date_col}, {_READING_VALIDITY_MONTHS})"
        readings_df = (
            self.star.sums(
                {self.amount: ScopedSum(self.amount)}, [*self.keys, date_col], HAS_DATE
            )
            .selectExpr(
                "*",
                f"least(lead({date_col}) {over(self.keys, date_col)} - 1, {expiry_date}) AS _until",
            )
            .withColumn(
                "_month",
                F.expr(f"sequence(trunc({date_col}, 'MM'), _until, INTERVAL 1 MONTH)"),
            )
            .withColumn("_month", F.explode("_month"))
        )
        # Safe to broadcast: there is at most one range per calendar day, grain and time item.
        ranges_by_month = F.broadcast(ranges.withColumn("_month", F.trunc("_to", "MM")))
        return (
            readings_df.join(ranges_by_month, "_month")
            .where(f"{date_col} BETWEEN _from AND _to AND _to <= _until")
            .select(
                *self.keys, "grain", "period_start", "time_item_ordinal", self.amount
            )
        )

    def beside(
        self,
        cells: DataFrame,
        by: Sequence[str] = (),
        where: Condition = EMPTY_SCOPE,
        *,
        rollup: Sequence[str] = (),
        grains: Sequence[str],
        line_groups: Mapping[str, Sequence[Line]] | None = None,
        time_items: Sequence[TimeItem] = (),
    ) -> DataFrame:
        """Join ``amount`` to the output of ``build_stacked_report`` called with the same arguments.

        Grouping columns and filters on dimensions unrelated to the readings, such as accounts, do
        not affect the amount.
        """
        if not grains:
            raise ValueError("a stock needs a grain")
        timeline = build_timeline(self.star.calendar, where, grains)
        star = replace(self.star, fact=self.in_force(timeline, time_items or [VALUE]))
        related_attrs = star.attributes

        def drop_unrelated_filters(scope: Scope) -> Scope:
            return scope.ignoring(scope.attributes - related_attrs)

        def rescope_line(line: Line) -> Line:
            return Line.of(
                line.name, *(drop_unrelated_filters(term.scope) for term in line.terms)
            )

        group_cols = [
            *(name for name in by if name in related_attrs),
            "grain",
            "period_start",
        ]
        levels = [level for level in rollup if level in related_attrs]
        amounts_df = build_stacked_report(
            star,
            {self.amount: Measure(self.amount, self.amount)},
            group_cols + ["time_item_ordinal"] * bool(time_items),
            drop_unrelated_filters(Scope(where)),
            rollup=levels,
            line_groups={
                name: list(map(rescope_line, lines))
                for name, lines in (line_groups or {}).items()
            },
        ).withColumnRenamed("depth", "_depth")
        depth_terms = (
            f"int(depth > {index})"
            for index, level in enumerate(rollup)
            if level in related_attrs
        )
        cells = cells.withColumn("_depth", F.expr(" + ".join(["0", *depth_terms])))
        return join_coarser_cells(
            cells, amounts_df, amounts_df.drop(self.amount).columns
        ).drop("_depth")
