"""Jobs that break down the P&L result by customer and by supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import safe_divide
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import ACTUAL, RESULT_ACCOUNTS, ROWS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import Scope, known


def customer_actuals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the P&L result per customer.

    Postings without a known customer are grouped into one row so that totals reconcile.
    """
    return evaluate_figures(
        open_model(spark, source).star(ACTUALS),
        {"row_count": ROWS, "result_actual": ACTUAL.within(RESULT_ACCOUNTS)},
        ["customer_member", "customer_code", "customer_name"],
    ).withColumnRenamed("customer_member", "customer_sk")


def top_suppliers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top suppliers by spend per company and year, with their share of total spend."""
    group_cols = ["company_sk", "year"]
    cost_filter = Scope(
        known("supplier_sk"), known("actual"), RESULT_ACCOUNTS, HAS_DATE
    )
    supplier_spend_df = (
        open_model(spark, source)
        .star(ACTUALS)
        .rows(*group_cols, "supplier_sk", "voucher_no", "actual", where=cost_filter)
        .groupBy(*group_cols, "supplier_sk")
        .agg(
            F.sum("actual").alias("spend"),
            F.count_distinct("voucher_no").alias("voucher_count"),
        )
        .where("spend > 0")
    )
    return top_n_per_group(
        supplier_spend_df, group_cols, "supplier_sk", "spend", count
    ).select(
        *group_cols,
        F.col("rank").alias("spend_rank"),
        "supplier_sk",
        "spend",
        safe_divide("spend", "group_total").alias("spend_share"),
        "voucher_count",
    )
