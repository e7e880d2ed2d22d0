"""Streaming jobs for postings and order list snapshots.

Each job stores its checkpoint next to its table in ``target``, so a rerun processes only new files.
By default, a job processes all available files and returns the table. If ``every`` is set to a
trigger interval such as ``"1 minute"``, it runs continuously instead.

The stream itself only discovers new files. Each micro-batch validates just its own files and casts
them to the declared schema, regardless of their stored types.

There is no watermark, because late postings must always be counted in accounting. State is kept in
the target table rather than in executor memory, where it would grow without bound.
"""

from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS, STORED_COLUMNS, postings_to_ledger
from tallyhouse.model.segments import OPERATING_RESULT
from tallyhouse.model.tables import LEDGER_FILES
from tallyhouse.operators.upserts import (
    flag_null_key_rows,
    merge_delivery,
    month_locator,
    serial_locator,
)
from tallyhouse.sources.folders import StorageDirectory
from tallyhouse.sources.layouts import UnreadableFileError
from tallyhouse.sources.shaping import MissingColumnError, create_empty_df
from tallyhouse.sources.store import IdempotencyKey, VersionedTableStore, open_store
from tallyhouse.sources.warehouse import FileWarehouse, Warehouse

OPERATING_RESULT_TABLE = "operating_result"
ORDER_LINES_TABLE = "order_lines"

_OUTPUT_COLUMNS = tuple(
    """scenario voucher_no time_sk posting_date company_sk account_sk cost_centre_sk project_sk
    actual voucher_text""".split()
)


class _FileStreamSource:
    """Streams a source's files, validating each file's columns before it is merged."""

    def __init__(self, warehouse: Warehouse, source: str, files_per_batch: int | None):
        if not isinstance(warehouse, FileWarehouse):
            raise ValueError(f"{source} can be streamed only from files")
        self._warehouse, self._source = warehouse, source
        self._files = warehouse.arriving_files(source, files_per_batch)

    def keep_current(
        self,
        table: str,
        merge_fn: Callable[[VersionedTableStore, IdempotencyKey, DataFrame], None],
        target: str | None,
        every: str | None,
        loaded: str | None = None,
    ) -> DataFrame:
        """Merge each micro-batch into a stored table, skipping batches that were already applied.

        Files listed in the store's ``loaded`` table are also skipped. An invalid file fails the
        stream before its batch is committed; restart it after fixing or removing the file.
        """
        spark = self._files.sparkSession
        root = open_store(spark, target, table).root
        checkpoint_dir = f"{root}/progress/{table}"
        validation_errors = []
        if not StorageDirectory(spark, checkpoint_dir).exists():
            # Validate before the first run so that an invalid source writes nothing to the target.
            self._warehouse.load(self._source)

        def process_batch(files_df: DataFrame, delivery: IdempotencyKey) -> None:
            store = VersionedTableStore(spark, root)
            if store.has_applied(delivery):
                return
            if loaded in store.tables:
                files_df = files_df.join(store.read(loaded), "name", "left_anti")
            try:
                batch_df = self._warehouse.load_files(self._source, files_df)
            except (MissingColumnError, UnreadableFileError) as error:
                validation_errors.append(error)
                raise
            merge_fn(store, delivery, batch_df)

        writer = self._files.writeStream.option("checkpointLocation", checkpoint_dir)
        writer = writer.foreachBatch(
            lambda files_df, batch_id: process_batch(
                files_df, IdempotencyKey(table, batch_id)
            )
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        try:
            writer.trigger(**trigger).start().awaitTermination()
        except StreamingQueryException as query_error:
            if validation_errors:
                raise validation_errors[0] from query_error
            raise
        if table not in VersionedTableStore(spark, root).tables:
            process_batch(
                create_empty_df(spark, self._files.schema),
                IdempotencyKey(f"{table} before any file"),
            )
        return VersionedTableStore(spark, root).read(table)


def stream_ledger_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    columns: Iterable[str] = _OUTPUT_COLUMNS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new postings to the stored ledger exactly once.

    Rows are written with the full ledger schema, so reports on the published model see them
    immediately. Files already loaded by a full refresh are skipped. Returns the selected
    ``columns`` of the ledger's actuals.
    """
    model = open_model(spark, source)
    stream = _FileStreamSource(model.warehouse, "postings", files_per_batch)

    def append_batch(
        store: VersionedTableStore, delivery: IdempotencyKey, postings_df: DataFrame
    ) -> None:
        new_rows_df = model.star_of(postings_to_ledger(postings_df)).rows(
            *STORED_COLUMNS, "year"
        )
        with store.update(delivery) as update:
            update.append("ledger", new_rows_df)

    ledger_df = stream.keep_current(
        "ledger", append_batch, target, every, loaded=LEDGER_FILES
    )
    return ledger_df.where(F.col("scenario") == ACTUALS).select(*columns)


def stream_operating_result(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly operating result per cost centre as postings arrive."""
    model = open_model(spark, source)
    group_keys = ["cost_centre_sk", "month_start"]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("row_count").alias("row_count"),
            total("actual").alias("actual"),
            F.max("latest_import").alias("latest_import"),
        )

    def merge_batch(
        store: VersionedTableStore, delivery: IdempotencyKey, postings_df: DataFrame
    ) -> None:
        operating_df = model.star_of(postings_df).rows(
            *group_keys, "actual", "created", where=OPERATING_RESULT
        )
        updates_df = operating_df.selectExpr(
            *group_keys, "1L AS row_count", "actual", "created AS latest_import"
        )
        locator = month_locator("month_start", "cost_centre_sk")
        merge_delivery(
            store,
            OPERATING_RESULT_TABLE,
            delivery,
            updates_df,
            aggregate_totals,
            locator,
        )

    stream = _FileStreamSource(model.warehouse, "postings", files_per_batch)
    return stream.keep_current(OPERATING_RESULT_TABLE, merge_batch, target, every)


def merge_order_lines(
    store: VersionedTableStore, delivery: IdempotencyKey, orders: DataFrame
) -> None:
    """Upsert the latest state of each order line. An older snapshot never overwrites a newer one.

    Rows with a null case number, line number or snapshot date are quarantined.
    """
    lines_df = flag_null_key_rows(
        orders,
        ["case_no", "line_no", "frozen_on"],
        "lower(case_no) AS case_key",
        "line_no",
        "frozen_on AS first_frozen_on",
        "frozen_on AS last_frozen_on",
        "order_status",
        "amount_orig",
    )

    def get_latest_state(states_df: DataFrame) -> DataFrame:
        return (
            states_df.groupBy("case_key", "line_no")
            .agg(
                F.min("first_frozen_on").alias("first_frozen_on"),
                F.max(F.struct("last_frozen_on", "amount_orig", "order_status")).alias(
                    "last"
                ),
            )
            .select("*", "last.last_frozen_on", "last.order_status", "last.amount_orig")
            .drop("last")
        )

    merge_delivery(
        store,
        ORDER_LINES_TABLE,
        delivery,
        lines_df,
        get_latest_state,
        serial_locator("case_key"),
    )


def stream_order_status(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest state of each order line, including closed cases, as snapshots arrive."""
    stream = _FileStreamSource(
        open_model(spark, source).warehouse, "order_list", files_per_batch
    )
    return stream.keep_current(ORDER_LINES_TABLE, merge_order_lines, target, every)
