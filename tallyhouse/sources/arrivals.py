"""Incremental ingestion: track the source files a job has processed so it reads only new ones.

The source file listing and the job's manifest are both DataFrames, compared with a join. Only the
names of the files about to be loaded are collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.folders import materialise
from tallyhouse.sources.store import IdempotencyKey, VersionedTableStore
from tallyhouse.sources.warehouse import FileWarehouse, Warehouse


class MissingProcessedFileError(RuntimeError):
    """An already aggregated file is missing, so its rows could be re-ingested under another name."""


class IncrementalBatch(NamedTuple):
    """A batch of rows to process. ``is_whole`` marks a full load of the source."""

    number: int
    rows: DataFrame
    is_whole: bool


def iter_pending_batches(
    store: VersionedTableStore,
    job: str,
    warehouse: Warehouse,
    source: str,
    *,
    may_repeat: bool,
) -> Iterator[IncrementalBatch]:
    """Yield a job's pending batches: any left unfinished by an interrupted run, then new files.

    A batch's files are written to the manifest before it is yielded, so a restart replays the same
    batch. It is marked as finished when the caller requests the next one.

    Set ``may_repeat`` if reprocessing rows is idempotent: modified files then count as new, and old
    files may be archived. Otherwise, a modified file triggers a full reload and a missing file
    raises an error. Sources that are not file-based are fully loaded on every run.
    """
    manifest_table = f"{job}_files"
    finished_key = f"{job} finished"
    if not isinstance(warehouse, FileWarehouse):
        batch_id = dict(store.deliveries).get(manifest_table, -1) + 1
        batch_df = warehouse.load(source)
        store.note(IdempotencyKey(manifest_table, batch_id))
        yield IncrementalBatch(batch_id, batch_df, is_whole=True)
        return

    batch_id = dict(store.deliveries).get(finished_key, -1) + 1
    if store.has_applied(IdempotencyKey(manifest_table, batch_id)):
        unfinished_df = store.read(manifest_table).where(F.col("number") == batch_id)
        is_full_load = not unfinished_df.where("is_whole").isEmpty()
        yield IncrementalBatch(
            batch_id, warehouse.load_files(source, unfinished_df), is_full_load
        )
        store.note(IdempotencyKey(finished_key, batch_id))
        batch_id += 1

    files_df = materialise(
        _join_with_file_manifest(warehouse.files(source), store, manifest_table),
        "files",
    )
    missing_file, n_present, n_new, n_changed = files_df.selectExpr(
        "min(name) FILTER (WHERE size IS NULL)",
        "count(size)",
        "count_if(is_new)",
        "count_if(is_new AND was_taken)",
    ).first()
    if missing_file is not None and not may_repeat:
        raise MissingProcessedFileError(
            f"{source} has lost {missing_file}; load it into a new target"
        )
    if batch_id and not n_new:
        return
    is_full_load = n_new == n_present or (n_changed > 0 and not may_repeat)
    entries_df = files_df.where(
        "size IS NOT NULL" if is_full_load else "is_new"
    ).selectExpr(
        "name",
        "size",
        "modified",
        f"{batch_id}L AS number",
        f"{is_full_load} AS is_whole",
    )
    batch_df = warehouse.load_files(source, entries_df)
    with store.update(IdempotencyKey(manifest_table, batch_id)) as update:
        update.append(manifest_table, entries_df.coalesce(1))
    yield IncrementalBatch(batch_id, batch_df, is_full_load)
    store.note(IdempotencyKey(finished_key, batch_id))


def _join_with_file_manifest(
    listing_df: DataFrame, store: VersionedTableStore, manifest_table: str
) -> DataFrame:
    """Full outer join the current file listing with the manifest.

    ``was_taken`` flags files already in the manifest, and ``is_new`` flags new or modified files.
    """
    if manifest_table not in store.tables:
        return listing_df.selectExpr("*", "false AS was_taken", "true AS is_new")
    latest_state = F.max_by(F.struct("size", "modified"), "number").alias("taken")
    processed_df = store.read(manifest_table).groupBy("name").agg(latest_state)
    return listing_df.join(processed_df, "name", "full").selectExpr(
        "* EXCEPT (taken)",
        "taken IS NOT NULL AS was_taken",
        "size IS NOT NULL AND taken IS DISTINCT FROM struct(size, modified) AS is_new",
    )
