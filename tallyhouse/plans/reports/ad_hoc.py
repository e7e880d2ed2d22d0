"""Ad hoc reports with user-selected measures, filters and dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import safe_divide
from tallyhouse.functions.dates import GRAINS
from tallyhouse.functions.formats import TWO_DECIMAL_FORMAT
from tallyhouse.model import CALENDAR, Model, Source, open_model
from tallyhouse.model.dimensions import DIMENSIONS, REGISTERS, SORT_KEYS
from tallyhouse.model.investments import (
    ABANDONED_DESIGN,
    INVESTMENT_LINES,
    RESULT_LINES,
    SPENDING,
)
from tallyhouse.model.ledger import LEDGER_COLUMNS
from tallyhouse.model.measures import ACTUAL, MEASURES, select_by_name, get_measures
from tallyhouse.model.segments import OPERATING_RESULT, ORDINARY_FOLLOW_UP, SEGMENTS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.display import SCALES
from tallyhouse.operators.joins import join_coarser_cells
from tallyhouse.operators.layout import with_label_position
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import (
    EMPTY_SCOPE,
    Condition,
    Scope,
    above,
    below,
    between,
    equals,
    is_not,
    starts_with,
)
from tallyhouse.operators.statements import (
    pivot_measures,
    build_stacked_report,
    with_formatted_columns,
)
from tallyhouse.operators.time_items import REPORT_TIME_ITEMS
from tallyhouse.sources.folders import materialise

_FILTER_OPERATORS = {
    op.__name__: op for op in (equals, is_not, below, above, between, starts_with)
}


@dataclass(frozen=True)
class Report:
    """A report definition that references measures and items by their model catalogue names.

    Items are applied in field order, from ``positive`` (outermost) to ``scale``. Each non-empty
    item list becomes a report axis. Labels with a sort key get a ``<label>_position`` column.

    The last three fields add columns: ``per_area`` adds each measure per square metre,
    ``district_mean`` adds each figure's unweighted mean across districts, and ``formatted`` adds
    each figure as a display string.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Condition = EMPTY_SCOPE
    rollup: Sequence[str] = ()
    grains: Sequence[str] = ()
    positive: bool = False
    segments: Sequence[str] = ()
    result_lines: Sequence[str] = ()
    investment_lines: Sequence[str] = ()
    time_items: Sequence[str] = ()
    scale: str = "units"
    per_area: bool = False
    district_mean: bool = False
    formatted: bool = False

    @classmethod
    def from_settings(cls, settings: Mapping) -> "Report":
        """Build a report from a mapping of plain values, such as a parsed JSON file.

        ``where`` is a list of filters like ``["account_no", "between", 4000, 4999]``. Dates use
        ISO format, e.g. 2025-09-15.
        """
        conditions = []
        for attribute, op_name, *values in settings.get("where", ()):
            build_condition = select_by_name(_FILTER_OPERATORS, [op_name], "test")[
                op_name
            ]
            conditions.append(build_condition(attribute, *values))
        return cls(**{**settings, "where": Scope(*conditions)})


def list_report_options() -> dict[str, list[str]]:
    """List the valid names for each ``Report`` field, followed by each table's attributes."""
    options = {
        "measures": MEASURES,
        "grains": GRAINS,
        "segments": SEGMENTS,
        "result_lines": RESULT_LINES,
        "investment_lines": INVESTMENT_LINES,
        "time_items": REPORT_TIME_ITEMS,
        "scale": SCALES,
        "tests in where": _FILTER_OPERATORS,
        "attributes of ledger": LEDGER_COLUMNS,
        "attributes of calendar": CALENDAR.attributes(),
        **{
            f"attributes of {name}": table.columns for name, table in DIMENSIONS.items()
        },
        **{f"attributes of {name}": table.columns for name, table in REGISTERS.items()},
    }
    return {kind: list(names) for kind, names in options.items()}


TERTIAL_REVIEW = Report(
    measures=("actual", "budget", "over_budget", "opening_balance", "ordered"),
    by=("company_code",),
    where=between("rel_year", -1, 0),
    rollup=("line_name",),
    grains=("tertial",),
    positive=True,
    segments=("operating_result", "management"),
    time_items=("value", "ytd", "prev_ytd"),
    scale="thousands",
)

PROPERTY_COSTS = Scope(
    between("account_no", 4000, 4999), equals("account_flag_mgmt", 1)
)
ABANDONED_DESIGN_FIGURES = {
    "plain_actual": ACTUAL,
    "narrowed_actual": ACTUAL.within(equals("follow_up_code", "907")),
    "override_actual": ACTUAL.within(ABANDONED_DESIGN),
}
OVERHEAD_CELL = Scope(
    is_not("account_flag_mgmt", 2),
    OPERATING_RESULT,
    ORDINARY_FOLLOW_UP,
    SPENDING,
    equals("function_code", "NYP") | starts_with("cost_centre_label", "1"),
)
_DETAIL_COLUMNS = (
    """voucher_no sequence_no time_sk account_no cost_centre_sk actual voucher_text
    web_url""".split()
)


def ad_hoc_report(
    spark: SparkSession,
    source: Source,
    report: Report = TERTIAL_REVIEW,
    today: date | None = None,
) -> DataFrame:
    """Run a ledger report; defaults to this and last year's tertials by company and line."""
    model = open_model(spark, source, today)
    formats = {
        name: measure.format for name, measure in get_measures(*report.measures).items()
    }
    if report.per_area:
        formats |= {f"{name}_per_m2": TWO_DECIMAL_FORMAT for name in report.measures}
    report_df = _evaluate_report(model, report)
    if report.district_mean:
        report_df = _with_district_means(model, report, report_df, list(formats))
        formats |= {f"{name}_district_avg": fmt for name, fmt in formats.items()}
    for label in (*report.by, *report.rollup):
        if label in SORT_KEYS:
            report_df = with_label_position(report_df, model.labels(label))
    if report.formatted:
        time_items = _resolve_items(REPORT_TIME_ITEMS, report.time_items, "time item")
        report_df = with_formatted_columns(report_df, formats, time_items)
    return report_df


def _resolve_items(catalogue: Mapping, names: Sequence[str], kind: str) -> list:
    return list(select_by_name(catalogue, names, kind).values())


def _evaluate_report(model: Model, report: Report) -> DataFrame:
    """Compute the report's figures, reading only the scenarios they depend on."""
    measures = get_measures(*report.measures)
    segments = {
        "business_segment": _resolve_items(SEGMENTS, report.segments, "segment")
    }
    statements = {
        "result_line": _resolve_items(RESULT_LINES, report.result_lines, "result line"),
        "investment_line": _resolve_items(
            INVESTMENT_LINES, report.investment_lines, "investment line"
        ),
    }
    terms = (
        term for lines in statements.values() for line in lines for term in line.terms
    )
    layout = {
        "by": report.by,
        "where": report.where,
        "rollup": report.rollup,
        "grains": report.grains,
        "time_items": _resolve_items(REPORT_TIME_ITEMS, report.time_items, "time item"),
    }
    report_df = build_stacked_report(
        model.star_for(
            *measures.values(), *(term.measure for term in terms if term.measure)
        ),
        measures,
        positive=report.positive,
        line_groups=segments | statements,
        scale=_resolve_items(SCALES, [report.scale], "scale")[0],
        **layout,
    )
    if not report.per_area:
        return report_df
    report_df = model.floor_area().beside(report_df, line_groups=segments, **layout)
    return report_df.withColumns(
        {f"{name}_per_m2": safe_divide(name, "area_m2") for name in measures}
    )


def _with_district_means(
    model: Model, report: Report, report_df: DataFrame, figure_cols: Sequence[str]
) -> DataFrame:
    """Add each figure's mean across districts.

    Districts with a null value are ignored. Rows with a null district count as one district.
    """
    if "district" in report.rollup:
        raise ValueError(
            "for a mean per district, put district in by rather than in rollup"
        )
    if "district" in report.by:
        report_df = district_df = materialise(report_df, "cells")
    else:
        district_df = _evaluate_report(
            model, replace(report, by=[*report.by, "district"])
        )
    group_cols = report_df.drop("district", "area_m2", *figure_cols).columns
    means = (
        F.avg(F.col(name).cast("double")).alias(f"{name}_district_avg")
        for name in figure_cols
    )
    return join_coarser_cells(
        report_df, district_df.groupBy(*group_cols).agg(*means), group_cols
    )


def scoped_measure_override(
    spark: SparkSession,
    source: Source,
    measures: Mapping[str, Measure] = ABANDONED_DESIGN_FIGURES,
    by: Sequence[str] = ("cost_centre_sk", "account_no"),
    where: Condition = PROPERTY_COSTS,
) -> DataFrame:
    """Evaluate measures whose scopes override report filters and grouping on the same attributes.

    By default, returns property costs per cost centre and account, alongside the cost centre's
    abandoned design work. That scope filters on accounts, so it overrides the report's account
    filter and its value repeats on every account row.
    """
    return evaluate_figures(
        open_model(spark, source).star_for(*measures.values()), measures, by, where
    )


def blank_aware_drillthrough(
    spark: SparkSession, source: Source, cell: Condition = OVERHEAD_CELL
) -> DataFrame:
    """Drill through from a report cell to its postings, including invoice links."""
    model = open_model(spark, source)
    return model.star_of(model.source("postings")).rows(*_DETAIL_COLUMNS, where=cell)


def selectable_pivot(
    spark: SparkSession,
    source: Source,
    measures: Sequence[str] = ("actual", "budget"),
    rows: Sequence[str] = ("cost_centre_sk", "year"),
    column: str = "tertial",
    values: Sequence[int | str] = (1, 2, 3),
) -> DataFrame:
    """Pivot the selected measures by the given rows and column, e.g. actuals and budget by tertial."""
    selected_measures = get_measures(*measures)
    star = open_model(spark, source).star_for(*selected_measures.values())
    return pivot_measures(star, selected_measures, rows, column, values, HAS_DATE)
