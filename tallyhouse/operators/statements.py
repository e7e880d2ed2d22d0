"""Reports with statement lines, time items or selected values on an axis instead of dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import add, safe_divide
from tallyhouse.functions.formats import NumberFormat
from tallyhouse.functions.money import narrow_totals
from tallyhouse.functions.sql import Sql, Value, literal, alias_expressions, over, when
from tallyhouse.operators.display import UNITS
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.operators.measures import Line, Measure
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import EMPTY_SCOPE, Condition, Scope, equals
from tallyhouse.operators.star import StarSchema
from tallyhouse.operators.time_items import VALUE, TimeItem


def _evaluate_as_rows(
    star: StarSchema,
    row_specs: Sequence[tuple[Mapping[str, Sql], Mapping[str, Figure]]],
    by: Sequence[str],
    where: Condition,
    **axes: Sequence[str],
) -> DataFrame:
    """Evaluate all distinct figures together, then unpivot them into labelled rows."""
    unique_figures = dict.fromkeys(
        figure for _, figures in row_specs for figure in figures.values()
    )
    aliases = {figure: f"_figure{index}" for index, figure in enumerate(unique_figures)}
    cells = evaluate_figures(
        star, {name: figure for figure, name in aliases.items()}, by, where, **axes
    )
    return unpivot_items(
        cells,
        cells.columns[: -len(aliases)],
        (
            {**labels, **{name: aliases[figure] for name, figure in figures.items()}}
            for labels, figures in row_specs
        ),
    )


def build_statement(
    star: StarSchema,
    lines: Sequence[Line],
    measures: Mapping[str, Measure],
    by: Sequence[str] = (),
    where: Condition = EMPTY_SCOPE,
) -> DataFrame:
    """Build a statement with one row per ``by`` group and line.

    Each row has ``ordinal``, ``line_name``, one column per measure, and ``is_total``.
    ``is_total`` is 1 for total lines and null otherwise, so a front end can format totals.
    """
    row_specs = [
        (
            {
                "ordinal": literal(ordinal),
                "line_name": literal(line.name),
                "is_total": "1" if line.is_total else "int(NULL)",
            },
            {name: Figure(measure, (line,)) for name, measure in measures.items()},
        )
        for ordinal, line in enumerate(lines)
    ]
    statement_df = _evaluate_as_rows(star, row_specs, by, where)
    return statement_df.select(*by, "ordinal", "line_name", *measures, "is_total")


def build_stacked_report(
    star: StarSchema,
    measures: Mapping[str, Measure],
    by: Sequence[str] = (),
    where: Condition = EMPTY_SCOPE,
    *,
    rollup: Sequence[str] = (),
    grains: Sequence[str] = (),
    positive: bool = False,
    line_groups: Mapping[str, Sequence[Line]] | None = None,
    time_items: Sequence[TimeItem] = (),
    scale: int = UNITS,
) -> DataFrame:
    """Evaluate the measures for every combination of one line per group and one time item.

    ``line_groups`` are ordered outermost first. Each non-empty group adds two columns: ``<name>``
    for the line's label and ``<name>_ordinal`` for its position. Time items add ``time_item`` and
    ``time_item_ordinal`` in the same way.
    """
    groups = {name: lines for name, lines in (line_groups or {}).items() if lines}
    if time_items:
        groups["time_item"] = time_items
    row_specs = []
    for combination in product(*map(enumerate, groups.values())):
        labels: dict[str, Sql] = {}
        for group, (ordinal, item) in zip(groups, combination):
            labels |= {f"{group}_ordinal": literal(ordinal), group: literal(item.name)}
        items = tuple(item for _, item in combination)
        lines, time_item = (items[:-1], items[-1]) if time_items else (items, VALUE)
        figures = {
            name: Figure(measure, lines, time_item, scale, positive)
            for name, measure in measures.items()
        }
        row_specs.append((labels, figures))
    return _evaluate_as_rows(star, row_specs, by, where, rollup=rollup, grains=grains)


def with_formatted_columns(
    report_df: DataFrame,
    formats: Mapping[str, NumberFormat],
    time_items: Sequence[TimeItem] = (),
) -> DataFrame:
    """Add formatted ``<column>_text`` columns to the output of ``build_stacked_report``.

    If a row's time item has its own format, it overrides the column's format.
    """

    def format_column(name: str) -> Column:
        formatted = formats[name].text(name)
        for ordinal, item in enumerate(time_items):
            if item.format:
                matches_item = F.col("time_item_ordinal") == ordinal
                formatted = F.when(matches_item, item.format.text(name)).otherwise(
                    formatted
                )
        return formatted

    return report_df.withColumns(
        {f"{name}_text": format_column(name) for name in formats}
    )


def apply_statement_layout(
    sums: DataFrame, layout_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Map sums per ``line_sk`` onto a statement layout, returning every line for every group.

    The layout is a small table with ``line_sk``, ``row_index``, ``line_name`` and
    ``is_subtotal``. A subtotal is the sum of the detail lines with a lower ``row_index``. Amounts
    with no matching line, or posted directly to a subtotal line, are ignored.
    """
    value_cols = [name for name in sums.columns if name not in (*by, "line_sk")]
    map_entry = when(
        "line_sk IS NOT NULL", f"struct(line_sk, struct({', '.join(value_cols)}))"
    )
    line_struct = (
        "struct(line_sk, row_index, line_name, is_subtotal <=> 1 AS is_subtotal)"
    )
    lines_df = (
        sums.groupBy(*by)
        .agg(F.expr(f"map_from_entries(collect_list({map_entry})) AS _booked"))
        .withColumn(
            "_layout", layout_df.selectExpr(f"collect_list({line_struct})").scalar()
        )
        .selectExpr(*by, "_booked", "inline(_layout)")
    )
    preceding_window = over(
        by, "row_index", "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )

    def build_amount_sql(name: str) -> Sql:
        line_amount = f"_booked[line_sk].{name}"
        detail_amount = when("NOT is_subtotal AND row_index IS NOT NULL", line_amount)
        return (
            f"if(is_subtotal, sum({detail_amount}) {preceding_window}, {line_amount})"
        )

    amounts = {name: build_amount_sql(name) for name in value_cols}
    return narrow_totals(
        lines_df.selectExpr("* EXCEPT (_booked)", *alias_expressions(amounts))
    )


def aggregate_over_members(
    star: StarSchema,
    measure: Measure,
    member_col: str,
    by: Sequence[str] = (),
    where: Condition = EMPTY_SCOPE,
) -> DataFrame:
    """Aggregate a measure's per-member values to ``member_count``, ``member_sum``, ``member_avg``.

    Members with a null value are excluded. The average is unweighted, so for a ratio measure it
    differs from evaluating the measure over the whole group.
    """
    return narrow_totals(
        evaluate_figures(star, {"value": measure}, [*by, member_col], where)
        .groupBy(*by)
        .agg(F.count("value").alias("member_count"), F.sum("value").alias("member_sum"))
        .withColumn("member_avg", safe_divide("member_sum", "member_count"))
    )


def compute_variances(
    star: StarSchema,
    measures: Mapping[str, Measure],
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    where: Condition = EMPTY_SCOPE,
) -> DataFrame:
    """Return one row per group and measure pair with both values, ``a - b`` and ``(a - b) / b``."""
    cells = evaluate_figures(
        star, {name: measures[name] for pair in pairs for name in pair}, by, where
    )
    row_specs = (
        {"measure_a": literal(a), "measure_b": literal(b), "value_a": a, "value_b": b}
        for a, b in pairs
    )
    return narrow_totals(
        unpivot_items(cells, by, row_specs)
        .withColumn("difference", add("value_a", "-value_b"))
        .withColumn("difference_share", safe_divide("difference", "value_b"))
    )


def pivot_measures(
    star: StarSchema,
    measures: Mapping[str, Measure],
    group_cols: Sequence[str],
    pivot_col: str,
    values: Sequence[Value],
    where: Condition = EMPTY_SCOPE,
) -> DataFrame:
    """Pivot the measures into ``<measure>_<value>`` columns, including values with no data."""
    if pivot_col in group_cols:
        raise ValueError(f"{pivot_col!r} cannot be both a row and the column")
    # Apply filters on the pivot column first; otherwise each pivot value would override them.
    other_filters = Scope(where).ignoring([pivot_col])
    if pivot_filters := Scope(where) - other_filters:
        star = replace(star, fact=star.rows(*star.fact.columns, where=pivot_filters))
    figures = {
        f"{name}_{value}": measure.within(equals(pivot_col, value))
        for name, measure in measures.items()
        for value in values
    }
    return evaluate_figures(star, figures, group_cols, other_filters)
