"""Report presentation: scaling, sign removal, formatting and sorting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import formats
from tallyhouse.functions.blanks import null_safe_add_sql
from tallyhouse.functions.sql import literal
from tallyhouse.model import Source, measures, open_model
from tallyhouse.model.ledger import ACTUALS, BUDGET
from tallyhouse.model.measures import (
    ACTUAL,
    ACTUAL_PER_POSTING,
    OVER_BUDGET,
    RESULT_ACCOUNTS,
)
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.display import SCALES, apply_positive_sign, apply_scale
from tallyhouse.operators.layout import unpivot_items, sort_position
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import Scope
from tallyhouse.operators.time_items import PREV_YEAR


def scaled_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Report result measures in units, thousands and millions. Percentages and ratios are unscaled."""
    by = ["cost_centre_sk", "year"]
    selected_measures = measures.get_measures(
        "actual", "budget", "budget_share", "actual_per_posting", "budget_used"
    )
    star = open_model(spark, source).star(ACTUALS, BUDGET)
    row_exprs = (
        {"measure_name": literal(measure.name)}
        | {
            f"in_{unit}": apply_scale(f"double({column})", measure.name, scale)
            for unit, scale in SCALES.items()
        }
        for column, measure in selected_measures.items()
    )
    return unpivot_items(
        evaluate_figures(star, selected_measures, by, Scope(RESULT_ACCOUNTS, HAS_DATE)),
        by,
        row_exprs,
    )


def positive_sign_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Report signed and unsigned result measures per account group and year, with totals.

    A total's sign is removed only after income and costs have been netted.
    """
    figures = {
        "row_count": measures.ROWS,
        "actual": ACTUAL,
        "previous": Figure(ACTUAL, time=PREV_YEAR),
        "over_budget": OVER_BUDGET,
        "per_posting": ACTUAL_PER_POSTING,
    }
    star = open_model(spark, source).star(ACTUALS, BUDGET)
    report_df = evaluate_figures(
        star, figures, where=RESULT_ACCOUNTS, rollup=["level1_id"], grains=["year"]
    )
    value_exprs = {
        ACTUAL.name: "actual",
        "Fg år-1": "previous",
        "Diff year": null_safe_add_sql("actual", "-previous"),
        OVER_BUDGET.name: "over_budget",
        ACTUAL_PER_POSTING.name: "per_posting",
    }
    row_exprs = (
        {
            "measure_name": literal(name),
            "signed_value": f"double({value})",
            "shown_value": apply_positive_sign(f"double({value})", name),
        }
        for name, value in value_exprs.items()
    )
    keys = ["year(period_start) AS year", "depth = 0 AS is_total", "level1_id"]
    return unpivot_items(report_df.where("row_count IS NOT NULL"), keys, row_exprs)


def formatted_report(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Build a yearly account report with formatted amounts, counts, percentages, dates and flags."""
    model = open_model(spark, source, today)
    prev_year_window = (
        Window.partitionBy("account_sk").orderBy("year").rangeBetween(-1, -1)
    )
    yearly_df = (
        model.star_of(model.source("postings"))
        .rows(
            "account_sk", "year", "calendar_date", "created", "actual", where=HAS_DATE
        )
        .groupBy("account_sk", "year")
        .agg(
            F.sum("actual").alias("actual"),
            F.count("*").alias("row_count"),
            F.max("calendar_date").alias("last_day"),
            F.max("created").alias("imported"),
        )
        .withColumn("previous", F.max("actual").over(prev_year_window))
    )
    actual = F.col("actual")
    previous = F.col("previous")
    change = F.when((actual > 0) & (previous > 0), actual - previous)
    return yearly_df.select(
        "account_sk",
        "year",
        formats.format_number(actual).alias("actual_text"),
        formats.format_number("row_count", decimals=2).alias("rows_text"),
        formats.format_percent(change, previous).alias("change_text"),
        formats.format_date("last_day").alias("last_day_text"),
        formats.format_month("last_day").alias("last_month_text"),
        formats.format_timestamp("imported").alias("import_text"),
        formats.format_boolean(
            F.col("last_day") <= model.calendar.last_closed_day
        ).alias("closed_text"),
    )


def sorted_report_axis(spark: SparkSession, source: Source) -> DataFrame:
    """Report each cost centre's actuals with a sort position by segment code and statement row."""
    label_cols = [
        "cost_centre_sk",
        "segment_member",
        "line_sk",
        "segment_name",
        "line_name",
    ]
    sort_keys = ["segment_code", "row_index"]
    star = open_model(spark, source).star(ACTUALS)
    position = sort_position(["cost_centre_sk"], sort_keys).alias("sort_position")
    return (
        evaluate_figures(star, {"actual": ACTUAL}, label_cols + sort_keys)
        .select(*label_cols, "actual", position)
        .withColumnRenamed("segment_member", "segment_sk")
    )
