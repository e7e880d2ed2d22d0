"""Maintenance spend, classified into report lines by controller-defined rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import narrow_totals, sum_subtotals
from tallyhouse.functions.sql import literal, alias_expressions
from tallyhouse.model import Model, Source, open_model
from tallyhouse.model.ledger import ACTUALS, BUDGET, ORDERS
from tallyhouse.model.maintenance import (
    DEVELOPMENT_PROJECTS,
    MAINTENANCE,
    OTHER_LINE,
    RULE_ATTRIBUTES,
    with_matching_rules,
)
from tallyhouse.model.measures import get_measures
from tallyhouse.operators.measures import Measure, MeasureComponents
from tallyhouse.operators.scopes import Condition, Scope
from tallyhouse.operators.star import StarSchema, ScopedSum
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.shaping import conform_to_schema

_OTHER_LINE_STRUCT = (
    f"struct(bigint(NULL) AS line_no, {literal(OTHER_LINE)} AS line_name)"
)


def maintenance_segment_report(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("property_sk", "year"),
    measures: Sequence[str] = ("row_count", "actual", "budget_t0", "ordered"),
    rules: DataFrame | None = None,
) -> DataFrame:
    """Report maintenance actuals, budget and orders per maintenance segment.

    Each row is assigned to the line of its first matching rule, falling back to "Other
    maintenance", so the lines sum to total maintenance for any grouping. ``rules`` defaults to the
    model's rule table.
    """
    model = open_model(spark, source)
    selected_measures = get_measures(*measures)
    star = model.star(ACTUALS, BUDGET, ORDERS)
    matched_df = _aggregate_and_match_rules(
        star, selected_measures, by, MAINTENANCE, _rules(model, rules), "segment"
    )
    classified_df = matched_df.selectExpr(
        "*", f"nvl(get(matches.line, 0), {_OTHER_LINE_STRUCT}) AS line"
    )
    return _compute_measures(
        classified_df, [*by, "line.line_no", "line.line_name"], selected_measures
    )


def maintenance_development_report(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("project_sk", "year"),
    measures: Sequence[str] = ("row_count", "actual", "budget_t0"),
    rules: DataFrame | None = None,
) -> DataFrame:
    """Report maintenance booked on property development projects, by type of work and in total.

    Lines can overlap: a row counts once in every line with a matching rule, or in "Other
    maintenance" if none match. The ``is_total`` line counts each row once, regardless of ``rules``.
    """
    model = open_model(spark, source)
    selected_measures = get_measures(*measures)
    star = model.star(ACTUALS, BUDGET)
    where = Scope(MAINTENANCE, DEVELOPMENT_PROJECTS)
    matched_df = _aggregate_and_match_rules(
        star, selected_measures, by, where, _rules(model, rules), "development"
    )
    lines_expr = f"if(size(matches) > 0, array_distinct(matches.line), array({_OTHER_LINE_STRUCT}))"
    classified_df = matched_df.selectExpr(
        "*", f"explode(concat({lines_expr}, array(NULL))) AS line"
    )
    classified_df = classified_df.selectExpr("*", "line IS NULL AS is_total")
    return _compute_measures(
        classified_df,
        [*by, "is_total", "line.line_no", "line.line_name"],
        selected_measures,
    )


def _rules(model: Model, custom_rules: DataFrame | None) -> DataFrame:
    if custom_rules is None:
        return model.table("maintenance_rule")
    return conform_to_schema(
        custom_rules, SOURCE_SCHEMAS["maintenance_rules"], "the table of rules"
    )


def _get_measure_components(
    measures: Mapping[str, Measure],
) -> dict[str, MeasureComponents]:
    return {
        name: MeasureComponents(f"_{name}", measure.per and f"_{name}_per")
        for name, measure in measures.items()
    }


def _aggregate_and_match_rules(
    star: StarSchema,
    measures: Mapping[str, Measure],
    by: Sequence[str],
    where: Condition,
    rules: DataFrame,
    report_name: str,
) -> DataFrame:
    sums = {
        component_col: ScopedSum(amount)
        for components, measure in zip(
            _get_measure_components(measures).values(), measures.values()
        )
        for component_col, amount in zip(components, (measure.amount, measure.per))
        if component_col
    }
    keys = list(dict.fromkeys([*by, *RULE_ATTRIBUTES]))
    return with_matching_rules(star.sums(sums, keys, where), keys, rules, report_name)


def _compute_measures(
    classified_df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    components_by_measure = _get_measure_components(measures)
    sums_df = classified_df.groupBy(*group_cols).agg(
        *sum_subtotals(filter(None, sum(components_by_measure.values(), ())))
    )
    value_exprs = alias_expressions(
        {name: components.value() for name, components in components_by_measure.items()}
    )
    return narrow_totals(
        sums_df.selectExpr(*sums_df.columns[: len(group_cols)], *value_exprs)
    )
