"""Incremental loads that apply new postings to stored tables.

Each job records the source files it has ingested. Rerunning it against the same target applies only
newly arrived files, regardless of their rows' import timestamps, and is otherwise a no-op.
To load a store from another source, pass each batch with a unique idempotency key to
``merge_voucher_lines`` or ``update_monthly_summary``; each batch is applied exactly once.
"""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import last_closed_day
from tallyhouse.functions.money import total
from tallyhouse.model import Model, Source, open_model
from tallyhouse.operators.upserts import (
    flag_null_key_rows,
    merge_delivery,
    month_locator,
)
from tallyhouse.sources.arrivals import iter_pending_batches
from tallyhouse.sources.store import IdempotencyKey, VersionedTableStore, open_store

VOUCHER_LINES = "voucher_lines"
MONTHLY_SUMMARY = "monthly_summary"

_LINE_KEY = ("voucher_no", "sequence_no")
# Ordered by deduplication precedence: the latest import wins, and the other columns break ties.
_LINE_VALUES = ("created", "actual", "account_sk", "cost_centre_sk", "time_sk")
_SUMMARY_KEY = ("month_start", "account_sk", "cost_centre_sk")


def deliveries(
    postings: DataFrame,
    cuts: Sequence[date],
    table: str = VOUCHER_LINES,
    number: int = 0,
) -> Iterator[tuple[IdempotencyKey, DataFrame]]:
    """Split postings into batches by import time at ``cuts``; nulls go in the first batch."""
    for start, end in zip([None, *cuts], [*cuts, None]):
        batch_df = (
            postings.where(f"created >= TIMESTAMP_NTZ '{start}'") if start else postings
        )
        batch_df = (
            batch_df.where(f"created IS NULL OR created < TIMESTAMP_NTZ '{end}'")
            if end
            else batch_df
        )
        yield IdempotencyKey(
            f"{table} imported {start or ''}..{end or ''}", number
        ), batch_df


def merge_voucher_lines(
    store: VersionedTableStore, delivery: IdempotencyKey, postings: DataFrame
) -> None:
    """Upsert voucher lines, keeping the latest version of each regardless of batch order.

    Rows with a null voucher or sequence number are quarantined once, even if they are resent.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*_LINE_VALUES)).alias("latest")
        return df.groupBy(*_LINE_KEY).agg(latest).select(*_LINE_KEY, "latest.*")

    lines_df = flag_null_key_rows(postings, _LINE_KEY, *_LINE_KEY, *_LINE_VALUES)
    merge_delivery(
        store,
        VOUCHER_LINES,
        delivery,
        lines_df,
        deduplicate_lines,
        "voucher_no",
        may_repeat=True,
    )


def ledger_incremental_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cuts: Sequence[date] = (date(2025, 7, 1), date(2025, 8, 1), date(2025, 9, 1)),
) -> DataFrame:
    """Merge pending postings into the table of current voucher lines, one batch at a time."""
    store = open_store(spark, target, VOUCHER_LINES)
    warehouse = open_model(spark, source).warehouse
    for batch in iter_pending_batches(
        store, VOUCHER_LINES, warehouse, "postings", may_repeat=True
    ):
        for idempotency_key, postings_df in deliveries(
            batch.rows, cuts, VOUCHER_LINES, batch.number
        ):
            merge_voucher_lines(store, idempotency_key, postings_df)
    return store.read(VOUCHER_LINES)


def update_monthly_summary(
    store: VersionedTableStore,
    delivery: IdempotencyKey,
    postings: DataFrame,
    model: Model,
    *,
    is_update: bool = True,
    afresh: bool = False,
) -> None:
    """Merge new postings into the stored monthly summary, including backdated postings of any age.

    Alongside its totals, each row tracks ``actual_before`` (the amount before any updates) and
    ``new_rows`` (the number of postings added by updates). If ``afresh`` is set, the summary is
    overwritten using only these postings.
    """
    postings_df = model.star_of(postings).rows(*_SUMMARY_KEY, "actual")
    increment_df = postings_df.select(
        *_SUMMARY_KEY,
        F.lit(1).alias("row_count"),
        "actual",
        F.when(F.lit(not is_update), F.col("actual")).alias("actual_before"),
        F.lit(int(is_update)).alias("new_rows"),
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SUMMARY_KEY).agg(
            F.sum("row_count").alias("row_count"),
            total("actual").alias("actual"),
            total("actual_before").alias("actual_before"),
            F.sum("new_rows").alias("new_rows"),
        )

    locator = month_locator(*_SUMMARY_KEY)
    merge_delivery(
        store,
        MONTHLY_SUMMARY,
        delivery,
        increment_df,
        aggregate_totals,
        locator,
        afresh=afresh,
    )


def ledger_month_restatement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    stored_on: date = date(2025, 6, 11),
) -> DataFrame:
    """Store a monthly summary, update it with later postings, and flag the restated rows."""
    model = open_model(spark, source)
    store = open_store(spark, target, MONTHLY_SUMMARY)
    for batch in iter_pending_batches(
        store, MONTHLY_SUMMARY, model.warehouse, "postings", may_repeat=False
    ):
        baseline_batch, update_batch = deliveries(
            batch.rows, [stored_on], MONTHLY_SUMMARY, batch.number
        )
        update_monthly_summary(
            store, *baseline_batch, model, is_update=False, afresh=batch.is_whole
        )
        update_monthly_summary(store, *update_batch, model)

    was_closed = F.col("month_start") <= last_closed_day(
        stored_on, model.calendar.closing_day
    )
    is_restated = ((F.col("new_rows") > 0) & was_closed).eqNullSafe(True)
    return store.read(MONTHLY_SUMMARY).withColumn("is_restated", is_restated)
