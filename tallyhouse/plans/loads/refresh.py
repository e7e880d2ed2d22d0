"""Full loads of the model's tables.

Each job overwrites its tables in the store at ``target``. If no target is given, it performs a
trial run that writes to a new directory under the cluster's shared directory.
"""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import Model, Source, open_model
from tallyhouse.model.dimensions import DIMENSIONS, DimensionTable
from tallyhouse.model.ledger import LEDGER_COLUMNS, STORED_COLUMNS
from tallyhouse.model.tables import RETAINED_SOURCES, LEDGER_FILES, TABLES
from tallyhouse.operators.summaries import get_latest_snapshot
from tallyhouse.sources.schemas import DIMENSION_KEYS
from tallyhouse.sources.shaping import union_by_name
from tallyhouse.sources.store import Update, open_store, publish_table
from tallyhouse.sources.warehouse import FileWarehouse

log = logging.getLogger(__name__)

AMBIGUOUS_LINKS = "ambiguous_links"

_ORDER_SNAPSHOT_COLUMNS = (
    """case_no line_no frozen_on order_status time_sk posting_date company_sk
    account_sk cost_centre_sk project_sk segment_sk follow_up_sk function_sk supplier_sk
    follow_up_text amount_orig match_dw match_erp""".split()
)
_CALENDAR_COLUMNS = (
    """calendar_date time_sk period_code year quarter tertial month_no day_no
    weekday_no iso_year iso_week month_start tertial_start is_first_day is_last_day month_name
    weekday_name year_tertial""".split()
)

# Human-readable identifier columns for dimension members, as (number, code, name).
_MEMBER_COLUMNS = {
    "account": ("account_no", None, "account_name"),
    "cost_centre": (None, "cost_centre_no", "cost_centre_label"),
    "project": (None, "project_no", "project_name"),
    "counterparty": ("counterparty_no", None, "counterparty_name"),
}


class DimensionKeyError(ValueError):
    """A dimension has a null or duplicate key, which would drop or fan out ledger rows in joins."""


def model_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Load the full model, publish it as one snapshot and return each table's row count.

    All source files are validated before anything is written. Readers see the previous snapshot
    until every table has been written.
    """
    model = open_model(spark, source, today).checked()
    tables = {name: model.table(name) for name in TABLES if name != "ledger"}
    tables |= {name: model.source(name) for name in RETAINED_SOURCES}
    check_dimension_keys(model, DIMENSION_KEYS)
    store = open_store(spark, target, "model")
    with store.update() as transaction:
        _write_ledger(transaction, model)
        for name, table_df in tables.items():
            transaction.replace(name, table_df)
    table_names_df = spark.range(1).select(
        F.explode(F.lit(list(TABLES))).alias("table_name")
    )
    row_marker_dfs = (
        store.read(name).selectExpr(f"'{name}' AS table_name", "1 AS row")
        for name in TABLES
    )
    combined_df = union_by_name(table_names_df, *row_marker_dfs)
    return combined_df.groupBy("table_name").agg(F.count("row").alias("row_count"))


def ledger_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rebalance: bool = False,
) -> DataFrame:
    """Union actuals, budget, opening balances and the latest order list into the stored ledger.

    ``rebalance`` adds a shuffle to write fewer files, each covering few months and sorted by date.
    Otherwise, rows keep their source order within each file.
    """
    store = open_store(spark, target, "ledger")
    with store.update() as transaction:
        _write_ledger(transaction, open_model(spark, source).checked(), rebalance)
    return store.read("ledger").selectExpr(*LEDGER_COLUMNS)


def _write_ledger(transaction: Update, model: Model, rebalance: bool = False) -> None:
    """Write the ledger, partitioned by year and scenario to enable partition pruning.

    The ingested posting files are recorded so that the streaming job does not load them again.
    """
    partition_cols = ["year", "scenario"]
    ledger_df = model.star().rows(*STORED_COLUMNS, "year", "month_no")
    if rebalance:
        ledger_df = ledger_df.hint("rebalance", *partition_cols, "month_no")
        sorted_df = ledger_df.drop("month_no").sortWithinPartitions(
            *partition_cols, "time_sk"
        )
        transaction.replace("ledger", sorted_df, partition_by=partition_cols)
    else:
        # Each input split covers one scenario and a few years, but has too many wide rows to sort.
        transaction.replace_unsorted(
            "ledger", ledger_df.drop("month_no"), partition_by=partition_cols
        )

    ingested_files_df = model.spark.range(0).selectExpr("string(id) AS name")
    if isinstance(model.warehouse, FileWarehouse):
        ingested_files_df = model.warehouse.files_behind(
            "postings", model.source("postings")
        )
    transaction.replace(LEDGER_FILES, ingested_files_df)


def budget_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load all budget versions, tagged and ready to be appended to the ledger."""
    return publish_table(
        open_model(spark, source).checked().table("budget"), "budget", target
    )


def order_list_latest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the latest order list snapshot, with integer keys matching the ledger's."""
    orders_df = open_model(spark, source).checked().table("order_list")
    latest_df = get_latest_snapshot(orders_df, "frozen_on").selectExpr(
        *_ORDER_SNAPSHOT_COLUMNS
    )
    return publish_table(latest_df, "order_list_latest", target)


def calendar_dimension(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Store the daily calendar dimension and return it with a posting count per day."""
    model = open_model(spark, source)
    calendar = replace(
        model.calendar,
        first=start_date or model.calendar.first,
        last=end_date or model.calendar.last,
    )
    calendar_df = publish_table(calendar.days(spark), "calendar", target)
    postings_df = model.source("postings").join(
        F.broadcast(calendar_df), "time_sk", "left_semi"
    )
    daily_counts_df = postings_df.groupBy("time_sk").count()
    return calendar_df.join(daily_counts_df, "time_sk", "left").selectExpr(
        *_CALENDAR_COLUMNS, "coalesce(count, 0) AS posting_rows"
    )


def dimension_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load each dimension into its own table and return the members of all dimensions.

    Duplicate statement line names and current property codes are logged and written to the
    ``ambiguous_links`` table, because a lookup can resolve to only one of the matching rows.
    """
    model = open_model(spark, source).checked()
    store = open_store(spark, target, "dimensions")
    check_dimension_keys(model, {dimension.source for dimension in DIMENSIONS.values()})
    with store.update() as transaction:
        transaction.replace(AMBIGUOUS_LINKS, ambiguous_links(model))
        for name in DIMENSIONS:
            transaction.replace(name, model.table(name))
    if ambiguous_count := store.read(AMBIGUOUS_LINKS).count():
        log.warning(
            "%d link texts name several members; see %s",
            ambiguous_count,
            AMBIGUOUS_LINKS,
        )
    member_dfs = (
        _members(dimension, store.read(name)) for name, dimension in DIMENSIONS.items()
    )
    return union_by_name(*member_dfs)


def _members(dimension: DimensionTable, df: DataFrame) -> DataFrame:
    default_cols = (None, dimension.renames.get("code"), dimension.renames.get("name"))
    number_col, code_col, name_col = _MEMBER_COLUMNS.get(dimension.name, default_cols)
    return df.selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{dimension.key} AS member_sk",
        f"CAST({number_col or 'NULL'} AS bigint) AS member_no",
        f"CAST({code_col or 'NULL'} AS string) AS member_code",
        f"{name_col} AS member_name",
    )


def check_dimension_keys(model: Model, source_names: Iterable[str]) -> None:
    """Raise ``DimensionKeyError`` if any given dimension source has a null or duplicate key."""
    keys_df = union_by_name(
        *(
            model.source(name).selectExpr(
                f"'{name}' AS source", f"{DIMENSION_KEYS[name]} AS key"
            )
            for name in source_names
        )
    )
    violation = (
        keys_df.groupBy("source", "key")
        .count()
        .where("key IS NULL OR count > 1")
        .first()
    )
    if violation:
        reason = (
            "a null key"
            if violation.key is None
            else f"key {violation.key} {violation['count']} times"
        )
        raise DimensionKeyError(f"{violation.source} has {reason}")


def ambiguous_links(model: Model) -> DataFrame:
    """Return the text join keys between dimensions that match more than one member."""
    links = [dimension.link for dimension in DIMENSIONS.values() if dimension.link]
    target_dfs = (
        model.table(link.dimension).select(
            F.lit(link.dimension).alias("dimension"),
            F.lower(link.target).alias("link_text"),
            F.col(DIMENSIONS[link.dimension].key).alias("member_sk"),
        )
        for link in links
    )
    return (
        union_by_name(*target_dfs)
        .groupBy("dimension", "link_text")
        .agg(F.count("*").alias("member_count"), F.min("member_sk").alias("linked_sk"))
        .where("member_count > 1 AND link_text IS NOT NULL")
    )
