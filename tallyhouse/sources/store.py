"""Versioned Parquet tables with atomic multi-table commits, so readers never see a partial load.

Every write goes to a new directory under ``data/``. Once all writes in an update have finished, a
small manifest in ``versions/`` lists the directories that make up each table. If a run fails before
that, the previous version stays current. Files are never deleted while a report is reading them.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import Sql
from tallyhouse.sources.folders import StorageDirectory, work_folder
from tallyhouse.sources.shaping import union_by_name, create_empty_df

_PARTITION_COLUMN = "stored_part"
_DEFAULT_PARTITION = "all"
_MAX_PARALLEL_WRITES = 8

# Each open file buffers one row group, so together these limits bound a task's memory usage.
_MAX_OPEN_FILES = 16
_OPEN_ROW_GROUP_BYTES = 16 << 20


class IdempotencyKey(NamedTuple):
    """Identifies a load to apply exactly once: a named delivery or a numbered batch of a feed."""

    name: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.name}#{self.number}"


class VersionedTableStore:
    """The tables under a root directory, as of the latest version when the store was opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = StorageDirectory(spark, f"{self.root}/versions")
        file_names = self._versions.names() if self._versions.exists() else []
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        self._content = {"tables": {}, "deliveries": {}}
        if self.version:
            self._content = json.loads(self._versions.read_text(f"{self.version}.json"))

    @property
    def tables(self) -> list[str]:
        """The names of the stored tables."""
        return list(self._content["tables"])

    @property
    def deliveries(self) -> list[IdempotencyKey]:
        """The idempotency keys of all applied loads. For a feed, only the last batch is listed."""
        return [IdempotencyKey(*entry) for entry in self._content["deliveries"].items()]

    def has_applied(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the load with this key has already been committed."""
        return (
            self._content["deliveries"].get(idempotency_key.name, -1)
            >= idempotency_key.number
        )

    def parts(self, table: str) -> list[int]:
        """Return the partition numbers of a table written by ``replace_parts``."""
        metadata = self._content["tables"][table]
        if metadata.get("part"):
            raise ValueError(
                f"{table} has an earlier release's layout; load it into a new store"
            )
        return sorted(map(int, metadata["folders"]))

    def folders(
        self, table: str, partitions: Collection[int | str] | None = None
    ) -> list[str]:
        """Return the directories of a table or the given partitions, excluding superseded ones."""
        partition_dirs = self._content["tables"][table]["folders"]
        selected = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & set(map(str, partitions))
        )
        return [
            f"{self.root}/{partition_dirs[partition]}" for partition in sorted(selected)
        ]

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, or only the given partitions of a table written by ``replace_parts``."""
        if table not in self.tables:
            raise LookupError(f"no table {table!r} has been published in {self.root}")
        schema = StructType.fromJson(self._content["tables"][table]["schema"])
        base_paths = (
            [] if partitions is not None else self.folders(table, [_DEFAULT_PARTITION])
        )
        # A full overwrite may have partition subdirectories, which Spark cannot read together with
        # unpartitioned directories.
        path_groups = base_paths, [
            path for path in self.folders(table, partitions) if path not in base_paths
        ]
        dfs = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in path_groups
            if paths
        ]
        rows = union_by_name(*dfs) if dfs else create_empty_df(self.spark, schema)
        return rows if rows.columns == schema.names else rows.to(schema)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a single commit."""
        with self.update() as update:
            for table, rows in tables.items():
                update.replace(table, rows)

    def note(self, idempotency_key: IdempotencyKey) -> None:
        """Mark a load as applied without modifying any table."""
        with self.update(idempotency_key):
            pass

    @contextmanager
    def update(
        self, idempotency_key: IdempotencyKey | None = None
    ) -> Iterator["Update"]:
        """Run the block's writes concurrently and commit them atomically if all succeed."""
        with ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool:
            update = Update(self, pool)
            yield update
        tables = dict(self._content["tables"])
        for write in update.writes:
            retained_dirs = (
                tables.get(write.table, {}).get("folders", {})
                if write.keeps_rest
                else {}
            )
            tables[write.table] = write.description | {
                "folders": retained_dirs | write.folders.result()
            }
        applied_keys = self._content["deliveries"] | dict(
            [idempotency_key] if idempotency_key else []
        )
        manifest = {"tables": tables, "deliveries": applied_keys}
        self._versions.add_text(f"{self.version + 1}.json", json.dumps(manifest))
        self._content = manifest
        self.version += 1


class _PendingWrite(NamedTuple):
    table: str
    description: dict
    keeps_rest: bool
    folders: Future


class Update:
    """A transaction that collects the writes for a store's next version."""

    def __init__(self, store: VersionedTableStore, pool: ThreadPoolExecutor):
        self._store = store
        self._pool = pool
        self.writes: list[_PendingWrite] = []

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the entire table with ``rows``."""

        def write(path: str) -> dict[str, str]:
            rows.write.parquet(path, partitionBy=list(partition_by) or None)
            return {_DEFAULT_PARTITION: ""}

        self._start(table, rows, write, keeps_rest=False)

    def replace_unsorted(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Like ``replace``, for tasks that write many rows to a few output partitions.

        Spark normally sorts a task's rows by the partition columns, buffering all of them before
        writing any. This streams each row directly to its output file instead.
        """

        def write(path: str) -> dict[str, str]:
            _create_concurrent_writer(rows).parquet(
                path, partitionBy=list(partition_by)
            )
            return {_DEFAULT_PARTITION: ""}

        self._start(table, rows, write, keeps_rest=False)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""

        def write(path: str) -> dict[str, str]:
            observation = Observation()
            rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
            return {uuid.uuid4().hex: ""} if observation.get["rows"] else {}

        self._start(table, rows, write, keeps_rest=True)

    def replace_parts(
        self, table: str, rows: DataFrame, partition_expr: Sql, keeps_rest: bool = True
    ) -> None:
        """Overwrite the numbered partitions in ``rows``, keeping the others if ``keeps_rest``."""

        def write(path: str) -> dict[str, str]:
            # Rebalance first, or every task would write a file to every partition.
            rebalanced_df = rows.selectExpr(
                "*", f"{partition_expr} AS {_PARTITION_COLUMN}"
            ).hint("rebalance", _PARTITION_COLUMN)
            rebalanced_df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
            names = StorageDirectory(self._store.spark, path).names()
            return {
                name.split("=")[1]: name
                for name in names
                if name.startswith(_PARTITION_COLUMN)
            }

        self._start(table, rows, write, keeps_rest)

    def _start(
        self,
        table: str,
        rows: DataFrame,
        write: Callable[[str], dict[str, str]],
        keeps_rest: bool,
    ) -> None:
        """Submit ``write``, which fills a new directory and maps partitions to subdirectories."""
        data_dir = f"data/{table}-{uuid.uuid4().hex}"

        @inheritable_thread_target(self._store.spark)
        def run_write() -> dict[str, str]:
            subdirs = write(f"{self._store.root}/{data_dir}")
            return {
                partition: f"{data_dir}/{subdir}".rstrip("/")
                for partition, subdir in subdirs.items()
            }

        metadata = {"schema": rows.schema.toNullable().jsonValue()}
        self.writes.append(
            _PendingWrite(table, metadata, keeps_rest, self._pool.submit(run_write))
        )


def _create_concurrent_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that keeps a file open per partition and sorts only if there are too many.

    This is controlled by a session config, so the write runs in its own cloned session.
    """
    spark = rows.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    cloned_df = DataFrame(
        dataset_cls.ofRows(cloned_session, rows._jdf.logicalPlan()), spark
    )
    return cloned_df.write.option("parquet.block.size", _OPEN_ROW_GROUP_BYTES)


def open_store(
    spark: SparkSession, target: str | None, purpose: str
) -> VersionedTableStore:
    """Open the store at ``target``, or a new one in the shared scratch directory if it is unset."""
    return VersionedTableStore(spark, target or work_folder(spark, purpose))


def publish_table(rows: DataFrame, table: str, target: str | None) -> DataFrame:
    """Overwrite one table in the store at ``target`` and read it back."""
    store = open_store(rows.sparkSession, target, table)
    store.replace({table: rows})
    return store.read(table)
