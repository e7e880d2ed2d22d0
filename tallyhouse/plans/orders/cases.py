"""Order case reports. Postings join to cases on voucher text = case number, case-insensitively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero
from tallyhouse.functions.money import cast_money, total
from tallyhouse.model import Model, Source, open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import CANCELLED
from tallyhouse.model.segments import LTH
from tallyhouse.operators.bridge import (
    semi_join_by_text,
    prefilter_by_keys,
    aggregate_across_bridge,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.operators.scopes import Condition
from tallyhouse.operators.summaries import get_latest_snapshot
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.shaping import union_by_name


def _with_case_key(df: DataFrame, text_col: str) -> DataFrame:
    return df.where(f"{text_col} IS NOT NULL").withColumn("case_key", F.lower(text_col))


def _get_case_postings(model: Model, orders: DataFrame) -> DataFrame:
    """Return postings prefiltered on the orders' ``case_key``; unmatched rows may remain."""
    postings = _with_case_key(model.ledger(ACTUALS), "voucher_text")
    return prefilter_by_keys(postings, orders.select("case_key"), "case_key")


def actuals_by_order_status(spark: SparkSession, source: Source) -> DataFrame:
    """Sum yearly actuals by every status their case has had, avoiding join fan-out."""
    model = open_model(spark, source)
    return aggregate_across_bridge(
        model.star(ACTUALS).rows("voucher_text", "year", "actual"),
        "voucher_text",
        model.table("order_list"),
        "case_no",
        amounts={"row_count": "1", "actual": "actual"},
        by=["year"],
        bridge_by=["order_status"],
    )


def orders_behind_postings(
    spark: SparkSession, source: Source, where: Condition = LTH
) -> DataFrame:
    """Return the order rows, from any snapshot, referenced by postings matching a ledger filter."""
    model = open_model(spark, source)
    postings = model.star(ACTUALS).rows("voucher_text", where=where)
    orders = model.table("order_list").select(
        "case_no",
        "line_no",
        "frozen_on",
        "order_status",
        "cost_centre_sk",
        "supplier_sk",
        "amount_orig",
        "description",
    )
    return semi_join_by_text(orders, "case_no", postings, "voucher_text")


def postings_behind_orders(
    spark: SparkSession, source: Source, where: Condition = CANCELLED
) -> DataFrame:
    """Return postings for cases matching an order filter (default: cases with a cancelled line)."""
    model = open_model(spark, source)
    orders = model.star_of(model.table("order_list")).rows("case_no", where=where)
    postings = model.ledger(ACTUALS).select(
        "voucher_no", "time_sk", "account_sk", "supplier_sk", "actual", "voucher_text"
    )
    return semi_join_by_text(postings, "voucher_text", orders, "case_no")


def open_order_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each open case's ordered, matched and posted amounts and its remaining commitment."""
    model = open_model(spark, source)
    orders = _with_case_key(
        get_latest_snapshot(model.table("order_list"), "frozen_on"), "case_no"
    )
    cases = orders.groupBy("case_key").agg(
        F.count("*").alias("order_rows"),
        F.sum("amount_orig").alias("ordered"),
        F.sum("match_dw").alias("match_dw"),
        F.sum("match_erp").alias("match_erp"),
    )
    posted = (
        _get_case_postings(model, orders)
        .groupBy("case_key")
        .agg(F.sum("actual").alias("posted"))
    )
    return cases.join(posted, "case_key", "left").withColumns(
        {
            "match_gap": cast_money(
                coalesce_zero("match_dw") - coalesce_zero("match_erp")
            ),
            "committed": cast_money(
                F.greatest(coalesce_zero("ordered") - coalesce_zero("posted"), F.lit(0))
            ),
        }
    )


def order_snapshot_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cases added, removed or changed in amount between consecutive snapshots."""
    orders = (
        open_model(spark, source).table("order_list").where("frozen_on IS NOT NULL")
    )
    orders = _with_case_key(orders, "case_no")
    # Safe to broadcast: at most one row per day, regardless of the order list's size.
    snapshot_dates = (
        orders.select(F.sort_array(F.collect_set("frozen_on")).alias("days"))
        .select("days", F.posexplode("days").alias("place", "frozen_on"))
        .selectExpr(
            "frozen_on",
            "get(days, place - 1) AS earlier",
            "get(days, place + 1) AS later",
        )
    )
    # Each row is used in two comparisons: with the previous snapshot and with the next one.
    amount = "coalesce(amount_orig, 0)"
    columns = ("frozen_on", "previous_frozen_on", "before", "after")
    comparison_items = [
        dict(zip(columns, ("frozen_on", "earlier", "NULL", amount))),
        dict(zip(columns, ("later", "frozen_on", amount, "NULL"))),
    ]
    before, after = F.sum("before"), F.sum("after")
    change_kind = (
        F.when(before.isNull(), "new")
        .when(after.isNull(), "gone")
        .when(before != after, "changed")
    )
    return (
        unpivot_items(
            orders.join(F.broadcast(snapshot_dates), "frozen_on"),
            ["case_key"],
            comparison_items,
        )
        .where("frozen_on IS NOT NULL AND previous_frozen_on IS NOT NULL")
        .groupBy("frozen_on", "case_key", "previous_frozen_on")
        .agg(
            change_kind.alias("change_kind"),
            before.alias("amount_before"),
            after.alias("amount_after"),
        )
        .where("change_kind IS NOT NULL")
    )


def case_voucher_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster cases connected by shared vouchers, since they must be reconciled as a group."""
    model = open_model(spark, source)
    cases = (
        _with_case_key(model.table("order_list"), "case_no")
        .select("case_key")
        .distinct()
    )
    postings = _get_case_postings(model, cases)
    voucher_totals = postings.groupBy("case_key", "voucher_no").agg(
        F.sum("actual").alias("actual")
    )
    case_vouchers = materialise(
        lookup_join(voucher_totals, cases, ["case_key"], "left_semi", census=postings),
        "case-bookings",
    )
    # An edge from each case to its voucher's first case gives the same components as all pairs.
    shared_vouchers = (
        case_vouchers.groupBy("voucher_no")
        .agg(F.min("case_key").alias("first_case"), F.count("*").alias("cases"))
        .where("cases > 1")
    )
    edges = lookup_join(case_vouchers, shared_vouchers, ["voucher_no"], "inner")
    components = connected_components(
        edges.selectExpr("case_key AS a", "first_case AS b")
    )

    members = materialise(
        union_by_name(cases, case_vouchers)
        .groupBy("case_key")
        .agg(F.sum("actual").alias("actual"))
        .join(components.toDF("case_key", "component"), "case_key", "left")
        .withColumn("component", F.coalesce("component", "case_key")),
        "case-clusters",
    )
    clusters = members.groupBy("component").agg(
        F.min("case_key").alias("cluster_key"),
        F.count("*").alias("cluster_cases"),
        total("actual").alias("cluster_actual"),
    )
    return lookup_join(members, clusters, ["component"]).drop("component", "actual")
