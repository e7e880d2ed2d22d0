"""Month-end report pack: statements through the last closed month, published atomically."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import safe_divide
from tallyhouse.functions.sql import literal
from tallyhouse.model import Model, Source, open_model
from tallyhouse.model.ledger import ACTUALS, BUDGET
from tallyhouse.model.measures import ACTUAL, BALANCE, BUDGETED
from tallyhouse.operators.layout import unpivot_items, sort_position
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import Scope, between, equals, known
from tallyhouse.operators.time_items import YTD, YTD_YOY_PCT
from tallyhouse.plans.finance.statements import balance_sheet, income_statement
from tallyhouse.plans.investments.capital import investment_statement
from tallyhouse.plans.segments.business import segment_report
from tallyhouse.sources.store import open_store

FRONT_PAGE = "front_page"


def get_report_table_name(month: date, report: str) -> str:
    """Return the table name for the given month's report."""
    return f"{month:%Y-%m}-{report}"


def month_end_report_pack(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Publish formatted statements for the last closed month and return the front page.

    The pack is committed atomically, and all its reports read the same ledger snapshot. A rerun
    overwrites that month's pack and leaves other months unchanged.
    """
    model = open_model(spark, source, today).pinned()
    last_closed_day = model.calendar.last_closed_day
    model = model.on(replace(model.calendar, last=last_closed_day))
    balances_df = balance_sheet(spark, model).where(
        F.col("month_start") <= last_closed_day
    )
    reports = {
        FRONT_PAGE: _build_front_page(model, last_closed_day),
        "income_statement": _format_for_display(
            income_statement(spark, model),
            ["company_sk", "year"],
            ["row_index"],
            {"actual": ACTUAL, "budget_t0": BUDGETED},
        ),
        "balance_sheet": _format_for_display(
            balances_df,
            ["company_sk", "month_start"],
            ["balance1_name", "balance2_name"],
            {
                "opening_balance": BALANCE,
                "movement": ACTUAL,
                "closing_balance": BALANCE,
            },
        ),
        "segment_report": _format_for_display(
            segment_report(spark, model), ["year"], ["ordinal"], {"amount": ACTUAL}
        ),
        "investment_statement": _format_for_display(
            investment_statement(spark, model),
            ["project_sk", "year"],
            ["ordinal"],
            {"amount": ACTUAL},
        ),
    }
    store = open_store(spark, target, "month-end")
    store.replace(
        {
            get_report_table_name(last_closed_day, name): df
            for name, df in reports.items()
        }
    )
    return store.read(get_report_table_name(last_closed_day, FRONT_PAGE))


def _format_for_display(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    text_cols = {
        f"{name}_text": measure.format.text(name) for name, measure in measures.items()
    }
    return rows.withColumns(
        {"sort_position": sort_position(partition_cols, order)} | text_cols
    )


def _build_front_page(model: Model, last_closed_day: date) -> DataFrame:
    """Compute month and YTD actuals, YTD budget and YoY change per company and statement line."""
    this_year = equals("year", last_closed_day.year)
    last_year = equals("year", last_closed_day.year - 1)
    measures = {
        "in_month": ACTUAL.within(this_year, equals("month_no", last_closed_day.month)),
        "to_date": ACTUAL.within(this_year),
        "budget": BUDGETED.within(this_year),
        "earlier": ACTUAL.within(last_year),
    }
    label_cols = ["company_sk", "line_sk", "line_name"]
    period_filters = between(
        "year", last_closed_day.year - 1, last_closed_day.year
    ), between("month_no", 1, last_closed_day.month)
    star = model.star(ACTUALS, BUDGET)
    lines_df = evaluate_figures(
        star,
        measures,
        [*label_cols, "row_index"],
        Scope(known("line_sk"), *period_filters),
    )
    lines_df = lines_df.withColumn(
        "sort_position", sort_position(["company_sk"], ["row_index"])
    )

    # Express each figure as a ratio of exact sums so its display text is rounded from the exact value.
    figures = (
        (Figure(ACTUAL), "in_month", "1"),
        (Figure(ACTUAL, time=YTD), "to_date", "1"),
        (Figure(BUDGETED, time=YTD), "budget", "1"),
        (Figure(ACTUAL, time=YTD_YOY_PCT), "to_date - coalesce(earlier, 0)", "to_date"),
    )
    row_exprs = []
    for ordinal, (figure, numerator, denominator) in enumerate(figures):
        value_col = f"_value{ordinal}"
        text_col = f"_text{ordinal}"
        formatted = figure.format.text(F.expr(numerator), F.expr(denominator))
        lines_df = lines_df.withColumns(
            {value_col: safe_divide(numerator, denominator), text_col: formatted}
        )
        row_exprs.append(
            {"ordinal": literal(ordinal), "figure": value_col, "figure_text": text_col}
        )
    return unpivot_items(lines_df, [*label_cols, "sort_position"], row_exprs)
