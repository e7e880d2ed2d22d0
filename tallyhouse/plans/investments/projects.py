"""Project cost reports: by activity, against approved amounts, and including sub-projects."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero, safe_divide
from tallyhouse.functions.money import (
    cast_money,
    narrow_totals,
    conditional_sum,
    sum_subtotals,
    total,
)
from tallyhouse.functions.sql import literal
from tallyhouse.model import Source, open_model
from tallyhouse.model.investments import SPENDING
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import ACTUAL, get_measures
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.graphs import compute_subtree_totals
from tallyhouse.operators.joins import lookup_by_text
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import Scope, known
from tallyhouse.operators.statements import compute_variances
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.shaping import require_columns

ESTIMATE_PAIRS = (
    ("amount_t1", "amount_t0"),
    ("amount_t2", "amount_t1"),
    ("amount_proj_current", "amount_proj_orig"),
    ("actual", "amount_proj_current"),
)


def project_activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up project costs and estimates by unit, project, main activity and activity."""
    return evaluate_figures(
        open_model(spark, source).star(ACTUALS),
        get_measures("row_count", "actual", "amount_proj_orig", "amount_proj_current"),
        rollup=["unit_code", "project_no", "main_activity", "activity_code"],
    )


def project_spend_vs_approved(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each project's spend with its approved amount and find the first overrun month."""
    model = open_model(spark, source)
    project_cols = ["project_sk", "project_no", "approved_amount"]
    projects_df = (
        model.table("project")
        .select(*project_cols)
        .where("approved_amount IS NOT NULL")
    )
    spend_scope = Scope(SPENDING, HAS_DATE, known("actual"))
    group_cols = ["project_sk", "month_start"]
    monthly_df = evaluate_figures(
        model.star(ACTUALS), {"actual": ACTUAL}, group_cols, spend_scope
    )
    cumulative_spend = F.sum("actual").over(
        Window.partitionBy("project_sk").orderBy("month_start")
    )
    spent = coalesce_zero(total("actual"))
    approved = F.col("approved_amount")
    return (
        projects_df.join(monthly_df, "project_sk", "left")
        .withColumn(
            "overrun_month", F.when(cumulative_spend > approved, F.col("month_start"))
        )
        .groupBy(*project_cols)
        .agg(
            spent.alias("spent"),
            cast_money(approved - spent).alias("remaining"),
            safe_divide("coalesce(sum(actual), 0)", "approved_amount").alias(
                "used_share"
            ),
            F.min("overrun_month").alias("first_overrun_month"),
        )
    )


def project_family_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's root project and its actuals including all descendants.

    Projects whose parent chain leads into a cycle have no root and no subtree total.
    """
    model = open_model(spark, source)
    projects_df = model.table("project")
    parents_df = projects_df.selectExpr(
        "project_sk AS main_sk", "project_no AS main_no"
    )
    actuals_df = evaluate_figures(
        model.star(ACTUALS), {"amount": ACTUAL}, ["project_sk"]
    )
    nodes_df = (
        lookup_by_text(projects_df, "main_project_no", parents_df, "main_no", "main_sk")
        .join(actuals_df, "project_sk", "left")
        .selectExpr(
            "project_sk AS node", "nullif(main_sk, project_sk) AS parent", "amount"
        )
    )
    subtree_totals_df = compute_subtree_totals(nodes_df).selectExpr(
        "node AS project_sk",
        "root AS root_sk",
        "int(depth) AS depth",
        "amount AS own_actual",
        "total AS family_actual",
    )
    return narrow_totals(subtree_totals_df)


def project_estimate_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-project variances between successive estimates, and of spend versus the latest."""
    measures = get_measures(*(name for pair in ESTIMATE_PAIRS for name in pair))
    star = open_model(spark, source).star(ACTUALS)
    spend_scope = Scope(known("project_member"), SPENDING)
    return compute_variances(
        star, measures, ESTIMATE_PAIRS, ["project_sk", "project_no"], spend_scope
    )


def project_warranties(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Return each inspected project's warranty end dates and the spend in each warranty period.

    The contractor may be liable for this spend. The two warranties run for two and five years from
    the final inspection.
    """
    model = open_model(spark, source, today)
    projects_df = model.table("project").where("final_inspection IS NOT NULL")
    warranties_df = projects_df.selectExpr(
        "project_sk",
        "project_no",
        "final_inspection",
        "add_months(final_inspection, 24) AS short_warranty_end",
        "add_months(final_inspection, 60) AS long_warranty_end",
    )
    group_cols = ["project_sk", "calendar_date"]
    daily_df = evaluate_figures(
        model.star(ACTUALS), {"actual": ACTUAL}, group_cols, Scope(SPENDING, HAS_DATE)
    )
    predicate_prefix = "calendar_date > final_inspection AND calendar_date"
    is_under_warranty = F.lit(model.calendar.today).between(
        F.col("final_inspection"), F.col("long_warranty_end")
    )
    return (
        warranties_df.join(daily_df, "project_sk", "left")
        .groupBy(*warranties_df.columns)
        .agg(
            conditional_sum(
                "actual", "spent_in_short", f"{predicate_prefix} <= short_warranty_end"
            ),
            conditional_sum(
                "actual", "spent_in_long", f"{predicate_prefix} <= long_warranty_end"
            ),
        )
        .withColumn("is_under_warranty", is_under_warranty)
    )


def project_portfolio_follow_up(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("manager", "phase"),
    today: date | None = None,
) -> DataFrame:
    """Summarise the investment portfolio's delays, approved amounts, total and contractor spend.

    ``by`` lists the project attributes to group by. For projects without a final inspection, the
    delay is measured up to today.
    """
    model = open_model(spark, source, today)
    portfolio_df = model.table("project").join(
        model.table("project_detail"), "project_sk"
    )
    require_columns(portfolio_df, by, "the portfolio")
    delay_expr = f"datediff(coalesce(final_inspection, {literal(model.calendar.today)}), planned_end)"

    key_cols = ["project_sk", "supplier_sk"]
    spend_df = evaluate_figures(
        model.star(ACTUALS), {"actual": ACTUAL}, key_cols, Scope(SPENDING, HAS_DATE)
    )
    spend_df = model.star_of(materialise(spend_df, "paid")).rows(
        *key_cols, "actual", "contractor_sk"
    )
    spend_conditions = {
        "spent": "true",
        "contractor_spent": "supplier_sk = contractor_sk",
        "other_supplier_spent": "supplier_sk IS NOT NULL AND NOT supplier_sk <=> contractor_sk",
    }
    project_spend_df = spend_df.groupBy("project_sk").agg(
        *(
            conditional_sum("actual", name, condition)
            for name, condition in spend_conditions.items()
        )
    )
    sort_key = [F.min("phase_order").alias("phase_order")] * ("phase_order" not in by)
    return narrow_totals(
        portfolio_df.join(project_spend_df, "project_sk", "left")
        .groupBy(*by)
        .agg(
            *sort_key,
            F.count("*").alias("project_count"),
            F.expr(f"count_if({delay_expr} > 0) AS late_count"),
            F.expr(
                f"avg({delay_expr}) FILTER (WHERE {delay_expr} > 0) AS mean_delay_days"
            ),
            F.sum("approved_amount").alias("approved"),
            *sum_subtotals(spend_conditions),
        )
    )
