"""Combined and per-segment reports for the business segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import Source, open_model, segments
from tallyhouse.model.ledger import ACTUALS, BUDGET
from tallyhouse.model.measures import ACTUAL, get_measures
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.display import THOUSANDS
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import Scope, equals
from tallyhouse.operators.statements import build_statement
from tallyhouse.operators.time_items import YTD


def segment_report(
    spark: SparkSession,
    source: Source,
    measure: Measure = ACTUAL,
    by: Sequence[str] = ("year",),
) -> DataFrame:
    """Evaluate a measure for all eight overlapping business segments as ordered report rows."""
    star = open_model(spark, source).star_for(measure)
    statement_df = build_statement(
        star, list(segments.SEGMENTS.values()), {"amount": measure}, by, HAS_DATE
    )
    return statement_df.selectExpr(
        *by, "ordinal", "line_name AS segment_name", "amount"
    )


def management_ytd_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the management segment's YTD actuals at each tertial end, unsigned and in thousands."""
    figure = Figure(ACTUAL, time=YTD, scale=THOUSANDS, positive=True)
    report_df = evaluate_figures(
        open_model(spark, source).star(ACTUALS),
        {"ytd_thousands": figure},
        where=Scope(segments.MANAGEMENT, equals("month_no", 4, 8, 12)),
        rollup=["level1_id"],
        grains=["month"],
    )
    return report_df.selectExpr(
        "period_start AS month_start",
        "depth = 0 AS is_total",
        "level1_id",
        "ytd_thousands",
    )


def _actuals_and_budget(
    spark: SparkSession, source: Source, segment: Scope, *by: str
) -> DataFrame:
    star = open_model(spark, source).star(ACTUALS, BUDGET)
    return evaluate_figures(
        star, get_measures("row_count", "actual", "budget_t0"), by, segment
    )


def segment_operating_result(spark: SparkSession, source: Source) -> DataFrame:
    """Report operating result actuals and budget per company, letting segment and month."""
    by = ("company_sk", "segment_sk", "month_start")
    return _actuals_and_budget(spark, source, segments.OPERATING_RESULT, *by)


def segment_management(spark: SparkSession, source: Source) -> DataFrame:
    """Report actuals and budget for all estate management, per cost centre and year."""
    return _actuals_and_budget(
        spark, source, segments.MANAGEMENT, "cost_centre_sk", "year"
    )


def segment_shared_cost_centre(spark: SparkSession, source: Source) -> DataFrame:
    """Report actuals and budget for the shared cost centre 2998, per account and year."""
    return _actuals_and_budget(
        spark, source, segments.SHARED_COST_CENTRE, "account_sk", "year"
    )


def segment_management_external(spark: SparkSession, source: Source) -> DataFrame:
    """Report actuals and budget for external estate management, per letting segment and month."""
    by = ("segment_sk", "month_start")
    return _actuals_and_budget(spark, source, segments.MANAGEMENT_EXTERNAL, *by)


def segment_au(spark: SparkSession, source: Source) -> DataFrame:
    """Report actuals and budget for the AU segment (cost centre 2990), per project and year."""
    return _actuals_and_budget(spark, source, segments.AU, "project_sk", "year")


def segment_operations(spark: SparkSession, source: Source) -> DataFrame:
    """Report actuals and budget for property operations, per cost centre and month."""
    return _actuals_and_budget(
        spark, source, segments.OPERATIONS, "cost_centre_sk", "month_start"
    )


def segment_lth(spark: SparkSession, source: Source) -> DataFrame:
    """Report actuals and budget for the LTH segment (summary account 4513), per dwelling and year."""
    return _actuals_and_budget(
        spark, source, segments.LTH, "cost_centre_sk", "flat_code", "year"
    )


def segment_admin(spark: SparkSession, source: Source) -> DataFrame:
    """Report actuals and budget for the administrative cost centres, per function and year."""
    by = ("cost_centre_sk", "function_sk", "year")
    return _actuals_and_budget(spark, source, segments.ADMINISTRATION, *by)
