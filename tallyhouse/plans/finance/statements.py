"""Financial statements and supporting summary reports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import add, coalesce_zero
from tallyhouse.functions.money import cast_money
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS, BUDGET, LEDGER_AMOUNTS, OPENING
from tallyhouse.model.measures import ACTUAL, BALANCE_ACCOUNTS, ROWS, get_measures
from tallyhouse.model.segments import OPERATING_RESULT
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.display import THOUSANDS
from tallyhouse.operators.joins import estimate_num_partitions
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import (
    EMPTY_SCOPE,
    Condition,
    Scope,
    equals,
    is_not,
    known,
)
from tallyhouse.operators.spines import expand_to_full_years
from tallyhouse.operators.statements import apply_statement_layout
from tallyhouse.operators.summaries import (
    subtotals_with_distinct,
    sums_with_bits,
    sums_with_distinct,
)
from tallyhouse.operators.time_items import YTD

RESULT_HIERARCHY = ("level1_id", "level2_id", "level3_id", "level4_id", "level5_id")
BALANCE_HIERARCHY = ("balance1_name", "balance2_name", "balance3_name", "balance4_name")

# Counterparty elimination levels. Any other value denotes an external counterparty.
OWN_COMPANY, GROUP, OWNER = "1", "2", "3"

# Roughly a few hundred thousand stored postings, whose subtotals fit easily in one task's memory.
_LEDGER_BYTES_PER_TASK = 8 << 20


def income_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the actual and budget income statement per company and year, with subtotal lines."""
    model = open_model(spark, source)
    group_cols = ["company_sk", "year"]
    measures = get_measures("actual", "budget_t0")
    totals_df = evaluate_figures(
        model.star(ACTUALS, BUDGET), measures, [*group_cols, "line_sk"], HAS_DATE
    )
    return apply_statement_layout(totals_df, model.table("statement_line"), group_cols)


def operating_result_by_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly and YTD actuals, in thousands, for each line down to the operating result."""
    figures = {
        "month_thousands": Figure(ACTUAL, scale=THOUSANDS),
        "ytd_thousands": Figure(ACTUAL, time=YTD, scale=THOUSANDS),
    }
    star = open_model(spark, source).star(ACTUALS)
    group_cols = ["row_index", "line_name"]
    monthly_df = evaluate_figures(
        star, figures, group_cols, OPERATING_RESULT, grains=["month"]
    )
    return monthly_df.selectExpr("period_start AS month_start", *group_cols, *figures)


def balance_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-end balances (opening balance plus YTD actuals) per company and account."""
    key_cols = ["company_sk", "account_sk"]
    name_cols = ["balance1_name", "balance2_name"]
    monthly_df = evaluate_figures(
        open_model(spark, source).star(ACTUALS, OPENING),
        get_measures("opening_balance", "actual"),
        [*key_cols, *name_cols, "year", "month_no"],
        Scope(BALANCE_ACCOUNTS, HAS_DATE),
    )
    return expand_to_full_years(monthly_df, [*key_cols, *name_cols]).select(
        *key_cols,
        "month_start",
        *name_cols,
        cast_money("ytd_opening_balance").alias("opening_balance"),
        F.col("actual").alias("movement"),
        cast_money(add("ytd_opening_balance", "ytd_actual")).alias("closing_balance"),
    )


def trial_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return opening balance, debits, credits and closing balance per company, year and account."""
    model = open_model(spark, source)
    group_cols = ["company_sk", "year", "account_sk"]
    measures = get_measures("opening_balance", "debit", "credit")
    amounts = {name: measure.amount for name, measure in measures.items()}
    ledger_df = model.star(ACTUALS, OPENING).rows(
        *group_cols, "voucher_no", "opening_balance", "actual"
    )
    totals_df = (
        sums_with_distinct(ledger_df, group_cols, "voucher_no", amounts)
        .withColumnRenamed("distinct_count", "voucher_count")
        .withColumn("closing_balance", cast_money(coalesce_zero(add(*amounts))))
    )
    return model.star_of(totals_df).rows(
        *group_cols,
        "account_no",
        "account_name",
        *amounts,
        "closing_balance",
        "voucher_count",
    )


def auditor_report(
    spark: SparkSession,
    source: Source,
    rows: Sequence[str] = ("company_code", "account_no", "supplier_no"),
    column: str = "voucher_type_code",
    where: Condition = EMPTY_SCOPE,
) -> DataFrame:
    """Return yearly balances, movements and voucher counts by the given row and column attributes.

    Any attribute can be an axis. Distinct voucher counts are recomputed for each subtotal to avoid
    double counting.
    """
    axes = ["year", *rows, column]
    if len(set(axes)) < len(axes):
        raise ValueError(
            f"an attribute can be on one axis only, but the axes are {axes}"
        )
    measures = get_measures("opening_balance", "debit", "credit")
    amounts = {name: measure.amount for name, measure in measures.items()}
    aggregate_fn = partial(sums_with_bits, number="voucher_no", sums=amounts)
    star = open_model(spark, source).star(ACTUALS, OPENING)
    finest_grain_df = star.summaries(aggregate_fn, axes, where)
    num_partitions = estimate_num_partitions(star.fact, _LEDGER_BYTES_PER_TASK)
    subtotals_df = subtotals_with_distinct(
        finest_grain_df, ["year"], rows, column, amounts, num_partitions
    )
    return subtotals_df.select(
        *subtotals_df.columns[:-1],
        cast_money(coalesce_zero(add(*amounts))).alias("closing_balance"),
        F.col("distinct_count").alias("voucher_count"),
    )


def ledger_amount_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger row count and the sum of each amount column per account and year."""
    measures = get_measures("row_count", *LEDGER_AMOUNTS)
    return evaluate_figures(
        open_model(spark, source).star(), measures, ["account_sk", "year"]
    )


def account_hierarchy_rollup(
    spark: SparkSession, source: Source, levels: Sequence[str] = RESULT_HIERARCHY
) -> DataFrame:
    """Roll up actuals and budget over an account hierarchy, with a grand total per year."""
    star = open_model(spark, source).star(ACTUALS, BUDGET)
    measures = get_measures("row_count", "actual", "budget_t0")
    return evaluate_figures(star, measures, ["year"], rollup=levels)


def balance_hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the year-end balance sheet per company, with subtotals at every hierarchy level."""
    return evaluate_figures(
        open_model(spark, source).star(ACTUALS, OPENING),
        get_measures("opening_balance", "actual", "closing_balance"),
        ["company_sk", "year"],
        Scope(BALANCE_ACCOUNTS, HAS_DATE),
        rollup=BALANCE_HIERARCHY,
    ).withColumnRenamed("actual", "movement")


def group_elimination_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return actuals in the owner's chart of accounts, before and after internal eliminations."""
    level_col = "elimination_level"
    figures = {
        "gross": ACTUAL,
        "after_company": ACTUAL.within(is_not(level_col, OWN_COMPANY)),
        "after_group": ACTUAL.within(is_not(level_col, OWN_COMPANY, GROUP)),
        "after_owner": ACTUAL.within(is_not(level_col, OWN_COMPANY, GROUP, OWNER)),
        "eliminated": ACTUAL.within(equals(level_col, OWN_COMPANY, GROUP, OWNER)),
    }
    return evaluate_figures(
        open_model(spark, source).star(ACTUALS), figures, ["owner_account", "year"]
    )


def vat_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly taxable base and computed VAT per company, VAT code and VAT system."""
    tax_base_df = evaluate_figures(
        open_model(spark, source).star(ACTUALS),
        {"row_count": ROWS, "base_amount": ACTUAL},
        [
            "company_sk",
            "month_start",
            "vat_code_sk",
            "vat_system_sk",
            "vat_code",
            "vat_percent",
        ],
        known("vat_code_member"),
    )
    vat_amount = F.expr("round(base_amount * vat_percent * 0.01, 2)")
    return tax_base_df.withColumn("vat_amount", cast_money(vat_amount))
