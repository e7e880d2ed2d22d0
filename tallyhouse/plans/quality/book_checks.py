"""Internal consistency checks for the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero
from tallyhouse.functions.money import cast_money, total
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS, OPENING
from tallyhouse.model.measures import BALANCE_ACCOUNTS, RESULT_ACCOUNTS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.operators.scopes import Scope
from tallyhouse.operators.summaries import sums_with_distinct


def unbalanced_vouchers(spark: SparkSession, source: Source) -> DataFrame:
    """Find vouchers that do not sum to zero, with likely causes: null amounts, duplicate lines."""
    postings = (
        open_model(spark, source).source("postings").where("voucher_no IS NOT NULL")
    )
    sum_exprs = {
        "imbalance": "actual",
        "row_count": "1",
        "null_amounts": "int(actual IS NULL)",
        "numbered_rows": "int(sequence_no IS NOT NULL)",
    }
    vouchers = sums_with_distinct(
        postings, ["voucher_no"], "sequence_no", sum_exprs, ["created"]
    )
    return vouchers.where("imbalance <> 0").selectExpr(
        "voucher_no",
        "imbalance",
        "row_count",
        "null_amounts",
        "numbered_rows - distinct_count AS extra_rows",
        "created AS last_created",
    )


def opening_balance_rollforward(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Find opening balances that differ from the previous year's opening balance plus its actuals.

    Covers the calendar's second year through the current one. A missing balance counts as 0.
    """
    model = open_model(spark, source, today)
    keys = ["company_sk", "account_sk", "cost_centre_sk"]
    ledger_rows = model.star(ACTUALS, OPENING).rows(
        *keys,
        "year",
        "opening_balance",
        "actual",
        where=Scope(BALANCE_ACCOUNTS, HAS_DATE),
    )
    balance_items = [
        {
            "year": "year + 1",
            "expected": "coalesce(opening_balance, actual)",
            "reported": "NULL",
        },
        {"year": "year", "expected": "NULL", "reported": "opening_balance"},
    ]
    return (
        unpivot_items(ledger_rows, keys, balance_items)
        .where("coalesce(expected, reported) IS NOT NULL")
        .where(
            F.col("year").between(
                model.calendar.first.year + 1, model.calendar.today.year
            )
        )
        .groupBy(*keys, "year")
        .agg(
            *(
                coalesce_zero(F.sum(column)).alias(column)
                for column in ("expected", "reported")
            )
        )
        .withColumn("difference", cast_money(F.col("reported") - F.col("expected")))
        .where("difference <> 0")
    )


def late_postings_after_close(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the change in each month's result from postings imported after month-end close."""
    model = open_model(spark, source)
    postings = model.star_of(model.source("postings")).rows(
        "company_sk", "month_start", "created", "account_type", "actual", where=HAS_DATE
    )
    close_date = F.date_add(F.last_day("month_start"), model.calendar.closing_day)
    days_late = F.datediff("created", close_date)
    is_late = F.isnotnull("days_late")
    result = F.col("result")
    return (
        postings.withColumns(
            {
                "days_late": F.when(days_late >= 0, days_late),
                "result": F.when(F.expr(RESULT_ACCOUNTS.sql()), F.col("actual")),
            }
        )
        .groupBy("company_sk", "month_start")
        .agg(
            F.count("*").alias("row_count"),
            F.count("days_late").alias("late_rows"),
            F.sum(F.when(~is_late, result)).alias("result_at_close"),
            F.sum(F.when(is_late, result)).alias("late_result"),
            F.max("days_late").alias("max_days_late"),
        )
    )


def budget_version_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find budget keys with multiple versions, which the ledger sums rather than deduplicates.

    ``excess`` is the total of all versions except the most recently imported one.
    """
    model = open_model(spark, source)
    keys = ["cost_centre_sk", "account_sk", "project_sk", "year"]
    budget_lines = model.source("budget_lines").withColumn(
        "time_sk", F.col("time_sk").cast("string")
    )
    versions = (
        model.star_of(budget_lines)
        .rows(*keys, "budget_version", "created", "budget_t0", where=HAS_DATE)
        .groupBy(*keys, F.lower("budget_version").alias("version"))
        .agg(F.max("created").alias("imported"), F.sum("budget_t0").alias("amount"))
    )
    version_summary = versions.groupBy(*keys).agg(
        F.count("*").alias("version_count"),
        F.count("amount").alias("versions_with_amount"),
        total("amount").alias("all_versions"),
        F.max(F.struct("imported", "version", "amount")).alias("latest"),
    )
    has_older_amounts = F.col("versions_with_amount") > F.isnotnull(
        "latest.amount"
    ).cast("int")
    excess = F.when(
        has_older_amounts, F.col("all_versions") - coalesce_zero("latest.amount")
    )
    return version_summary.where("version_count > 1").select(
        *keys,
        "version_count",
        "all_versions",
        F.col("latest.version").alias("latest_version"),
        F.col("latest.amount").alias("latest_only"),
        cast_money(excess).alias("excess"),
    )
