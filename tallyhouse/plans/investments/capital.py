"""Investment statements and result reports for the investment business."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import Source, open_model
from tallyhouse.model.investments import INVESTMENT_LINES, RESULT_LINES
from tallyhouse.model.ledger import ACTUALS, BUDGET
from tallyhouse.model.measures import ACTUAL, BUDGETED
from tallyhouse.model.segments import SEGMENTS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.display import THOUSANDS
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.statements import build_statement
from tallyhouse.operators.time_items import LTM_AVG


def investment_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the eight-line investment statement of actuals per project and year."""
    star = open_model(spark, source).star(ACTUALS)
    lines = list(INVESTMENT_LINES.values())
    return build_statement(
        star, lines, {"amount": ACTUAL}, ["project_sk", "year"], HAS_DATE
    )


def investment_statement_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Return the budget investment statement per project unit and year, one column per line."""
    star = open_model(spark, source).star(ACTUALS, BUDGET)
    figures = {
        name: Figure(BUDGETED, (line,)) for name, line in INVESTMENT_LINES.items()
    }
    return evaluate_figures(star, figures, ["unit_code", "year"], HAS_DATE)


def investment_result_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return actuals and budget for the five investment result lines per project and year."""
    star = open_model(spark, source).star(ACTUALS, BUDGET)
    measures = {"with_actual": ACTUAL, "with_budget": BUDGETED}
    return build_statement(
        star, list(RESULT_LINES.values()), measures, ["project_sk", "year"], HAS_DATE
    )


def stacked_investment_report(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Return trailing monthly averages of AU segment investments, unsigned and in thousands."""
    figures = {
        name: Figure(
            ACTUAL, (SEGMENTS["au"], INVESTMENT_LINES[name]), LTM_AVG, THOUSANDS, True
        )
        for name in ("investments", "parking", "land", "abortive")
    }
    monthly_df = evaluate_figures(
        open_model(spark, source, today).star(ACTUALS), figures, grains=["month"]
    )
    return monthly_df.selectExpr("period_start AS month_start", *figures)
