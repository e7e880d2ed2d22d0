"""Extracts and exports for use outside the model."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero
from tallyhouse.model import Source, open_model
from tallyhouse.sources.schemas import Schema
from tallyhouse.sources.shaping import require_columns
from tallyhouse.sources.store import publish_table

log = logging.getLogger(__name__)

UNREADABLE_CELLS = "unreadable_cells"

_EXPORT_COLUMNS = """voucher_no sequence_no calendar_date account_no cost_centre_no project_no
    company_code segment_code counterparty_no follow_up_code activity_code function_code
    voucher_type_code kind_code vat_code vat_system_code customer_code supplier_sk actual""".split()


class ControlTotalColumns(NamedTuple):
    """Source columns used to compute control totals; None if the source has no such column."""

    period: str | None = "posting_period"
    amount: str | None = "actual"
    number: str | None = "voucher_no"
    text: str | None = "voucher_text"


CONTROL_TOTAL_COLUMNS = {
    "budget_lines": ControlTotalColumns("time_sk", "budget_t0"),
    "opening_balances": ControlTotalColumns("time_sk", "opening_balance", None, None),
    "order_list": ControlTotalColumns("frozen_on", "amount_orig", None, "description"),
    "floor_areas": ControlTotalColumns("time_sk", "area_m2", None, None),
}


def source_extract(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
    schema: str | None = None,
    name: str = "postings",
    control_cols: ControlTotalColumns | None = None,
) -> DataFrame:
    """Land a raw copy of a source and return per-period control totals computed from the copy.

    Fails before writing anything if the source is missing a control column.
    """
    control_cols = control_cols or CONTROL_TOTAL_COLUMNS.get(
        name, ControlTotalColumns()
    )
    raw_df = open_model(spark, source).warehouse.within(database, schema).scan(name)
    require_columns(raw_df, filter(None, control_cols), name)
    period, amount, voucher_no, text = (
        F.col(column) if column else F.lit(None) for column in control_cols
    )
    by_period = publish_table(raw_df, name, target).groupBy(
        period.alias(control_cols.period or "period")
    )
    return by_period.agg(
        F.count("*").alias("row_count"),
        F.sum(F.when(amount > 0, amount)).alias("debit"),
        F.sum(F.when(amount < 0, amount)).alias("credit"),
        F.min(voucher_no).cast("bigint").alias("first_voucher_no"),
        F.max(voucher_no).cast("bigint").alias("last_voucher_no"),
        coalesce_zero(F.sum(F.length(text))).alias("text_chars"),
    )


def mixed_schema_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    name: str = "postings",
    columns: Schema | None = None,
) -> DataFrame:
    """Load source files with differing column types and order into one table of declared types.

    Columns are resolved by name, and undeclared columns are dropped. If any file is missing one of
    the ``columns``, nothing is written. No rows are dropped: unparseable values become null and are
    counted in the row's ``unreadable_cells`` column, whose total is logged.
    """
    source_df = open_model(spark, source).warehouse.load(
        name, columns, UNREADABLE_CELLS
    )
    observation = Observation()
    published_df = publish_table(
        source_df.observe(observation, F.sum(UNREADABLE_CELLS).alias("lost")),
        name,
        target,
    )
    if unreadable_count := observation.get["lost"]:
        log.warning(
            "%d cells of %s could not be read; see %s",
            unreadable_count,
            name,
            UNREADABLE_CELLS,
        )
    return published_df


def ledger_star_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export every posting with the business codes of its dimensions, for analysts and auditors."""
    model = open_model(spark, source).checked()
    denormalised_df = model.star_of(model.source("postings")).rows(*_EXPORT_COLUMNS)
    return publish_table(denormalised_df, "ledger_export", target)
