"""Ledger reports by property, district and floor area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import safe_divide
from tallyhouse.functions.money import conditional_sum
from tallyhouse.functions.sql import UNBOUNDED_FRAME, over
from tallyhouse.model import Model, Source, open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import (
    ACTUAL,
    FLOOR_AREA,
    ROWS,
    select_by_name,
    get_measures,
)
from tallyhouse.model.segments import LTH, MAINTENANCE_ROW, OPERATIONS, OPERATIONS_ROW
from tallyhouse.operators.calendar import CLOSED, HAS_DATE
from tallyhouse.operators.joins import drill_across
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.report import Figure, evaluate_figures, build_timeline
from tallyhouse.operators.scopes import Scope, equals, known
from tallyhouse.operators.statements import aggregate_over_members
from tallyhouse.operators.summaries import with_group_mean, get_latest_reading
from tallyhouse.operators.time_items import REPORT_TIME_ITEMS


def property_statement_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Sum yearly actuals per property and statement line, joined via cost centre and account."""
    by = [
        "property_sk",
        "line_sk",
        "year",
        "property_no",
        "district",
        "line_name",
        "row_index",
    ]
    star = open_model(spark, source).star(ACTUALS)
    return evaluate_figures(star, get_measures("row_count", "actual"), by)


def _get_latest_areas(model: Model, by: list[str]) -> DataFrame:
    """Return each group's latest floor area. Area is semi-additive: it is not summed over time."""
    area_star = model.star_of(model.table("floor_area"))
    daily = evaluate_figures(
        area_star, {"area_m2": FLOOR_AREA}, [*by, "calendar_date"], HAS_DATE
    )
    return get_latest_reading(daily, by, "calendar_date", "area_m2")


def ledger_area_drill_across(spark: SparkSession, source: Source) -> DataFrame:
    """Combine actuals and floor area per cost centre, letting segment and month."""
    model = open_model(spark, source)
    by = ["cost_centre_member", "segment_member", "month_start"]
    actuals = evaluate_figures(
        model.star(ACTUALS), {"actual": ACTUAL, "posting_rows": ROWS}, by, HAS_DATE
    )
    return drill_across(by, actuals, _get_latest_areas(model, by)).withColumnsRenamed(
        {
            "cost_centre_member": "cost_centre_sk",
            "segment_member": "segment_sk",
            "calendar_date": "area_date",
        }
    )


def cost_per_floor_area(spark: SparkSession, source: Source) -> DataFrame:
    """Compute operating and maintenance cost per square metre, by property and year."""
    model = open_model(spark, source)
    by = ["property_sk", "year"]
    cost_scope = Scope(equals("row_index", OPERATIONS_ROW, MAINTENANCE_ROW), HAS_DATE)
    costs = evaluate_figures(
        model.star(ACTUALS), {"cost_amount": ACTUAL}, by, cost_scope
    )
    latest_areas = _get_latest_areas(model, ["cost_centre_sk", "segment_sk", "year"])
    areas = evaluate_figures(model.star_of(latest_areas), {"area_m2": FLOOR_AREA}, by)
    return drill_across(by, costs, areas).withColumn(
        "cost_per_m2", safe_divide("cost_amount", "area_m2")
    )


def average_per_district(spark: SparkSession, source: Source) -> DataFrame:
    """Return each district's actuals and the mean across districts, per account group and year."""
    star = open_model(spark, source).star(ACTUALS)
    by = ["level1_id", "year"]
    actuals = evaluate_figures(star, {"actual": ACTUAL}, [*by, "district"], HAS_DATE)
    return with_group_mean(
        actuals, "actual", by, count="district_count", mean="district_avg"
    )


def district_area_benchmark(
    spark: SparkSession,
    source: Source,
    measure: Measure = ACTUAL,
    segment: Scope = OPERATIONS,
    time_item: str = "ltm",
    grain: str = "month",
    today: date | None = None,
) -> DataFrame:
    """Benchmark each district's measure per square metre against all districts, per closed period.

    ``district_avg`` is an unweighted mean; ``overall_per_m2`` is weighted by area. The area is
    filtered only by the ``segment`` conditions on cost centres or letting segments.
    """
    model = open_model(spark, source, today)
    item = select_by_name(REPORT_TIME_ITEMS, [time_item], "time item")[time_item]
    area = model.floor_area()
    series_options = {"grains": [grain], "every_series": True}
    area_scope = segment.ignoring(segment.attributes - area.star.attributes)
    effective_areas = area.in_force(
        build_timeline(model.calendar, CLOSED, [grain]), [item]
    )
    figures = {time_item: Figure(measure, time=item)}
    join_keys = ["district", "period_start"]
    district_metrics = drill_across(
        join_keys,
        evaluate_figures(
            model.star_for(measure),
            figures,
            ["district"],
            Scope(segment, CLOSED),
            **series_options,
        ),
        evaluate_figures(
            model.star_of(effective_areas),
            {"area_m2": FLOOR_AREA},
            join_keys,
            area_scope,
        ),
        # Ensure that districts with only floor area data also get a row for every period.
        evaluate_figures(
            area.star,
            {"readings": ROWS},
            ["district"],
            Scope(area_scope, CLOSED),
            **series_options,
        ),
    ).withColumn("per_m2", safe_divide(time_item, "area_m2"))
    period_window = over(["period_start"], "district", UNBOUNDED_FRAME)
    return district_metrics.select(
        "district",
        F.col("period_start").alias(f"{grain}_start"),
        time_item,
        "area_m2",
        "per_m2",
        F.expr(f"avg(per_m2) {period_window} AS district_avg"),
        safe_divide(
            f"sum({time_item}) {period_window}", f"sum(area_m2) {period_window}"
        ).alias("overall_per_m2"),
    )


def average_per_cost_centre(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average actuals per cost centre, by district, statement line and year."""
    star = open_model(spark, source).star(ACTUALS)
    scope = Scope(known("cost_centre_member"), known("line_sk"), HAS_DATE)
    averages = aggregate_over_members(
        star, ACTUAL, "cost_centre_sk", ["district", "line_name", "year"], scope
    )
    return averages.withColumnsRenamed(
        {
            "member_count": "cost_centres",
            "member_sum": "actual",
            "member_avg": "cost_centre_avg",
        }
    )


def dwelling_register(spark: SparkSession, source: Source) -> DataFrame:
    """List the ledger's dwellings, for report filters, with their maintenance (LTH) to date."""
    star = open_model(spark, source).star(ACTUALS)
    columns = ["flat_code", "calendar_date", "actual", *LTH.attributes]
    last_maintenance_date = F.max(F.when(F.expr(LTH.sql()), F.col("calendar_date")))
    return (
        star.rows(*columns, where=known("flat_code"))
        .groupBy("flat_code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("calendar_date").alias("first_posted"),
            F.max("calendar_date").alias("last_posted"),
            conditional_sum("actual", "upkeep_actual", LTH.sql()),
            last_maintenance_date.alias("last_upkeep"),
        )
    )
