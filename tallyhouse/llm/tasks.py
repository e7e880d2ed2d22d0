"""Helpers that pass rows from the corpus operators to Python workers in bounded Arrow batches."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size to limit Python worker memory, unless one is already set.

    Intended for job setup. The operators work without it and never change the session config.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


@contextmanager
def _scoped_worker_env(rows: DataFrame) -> Iterator[None]:
    """Set the worker environment only for UDFs that are added to a plan inside this block.

    This lets local workers import the package even if it is neither installed nor shipped.
    """
    sc = rows.sparkSession.sparkContext
    original_env = sc.environment
    python_path = os.pathsep.join(
        filter(None, [original_env.get("PYTHONPATH"), _IMPORT_ROOT])
    )
    # Arrow's default allocator retains freed memory, making it unavailable to NumPy.
    sc.environment = {
        "ARROW_DEFAULT_MEMORY_POOL": "system",
        **original_env,
        "PYTHONPATH": python_path,
    }
    try:
        yield
    finally:
        sc.environment = original_env


def slice_by_bytes(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_BYTES``, keeping values intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def with_derived_columns(
    rows: DataFrame,
    column: Column,
    func: Callable[[pa.Array], pa.StructArray],
    fields: str,
) -> DataFrame:
    """Add the ``fields`` that ``func`` computes from slices of one column, without a shuffle.

    Only that column is sent to Python. Existing columns with the same name as a field are replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch):
                yield func(batch[batch_slice])
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic so that filtering on a field does not make Spark run the UDF twice.
    derive_udf = F.arrow_udf(run, f"struct<{fields}>").asNondeterministic()
    temp_col = "_" + max(rows.columns, key=len)
    derived_cols = {
        name: F.col(quoted(temp_col))[name] for name in derive_udf.returnType.names
    }
    with _scoped_worker_env(rows):
        return (
            rows.withColumn(temp_col, derive_udf(column))
            .withColumns(derived_cols)
            .drop(temp_col)
        )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow record batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    with _scoped_worker_env(rows):
        return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must keep groups small."""
    with _scoped_worker_env(rows):
        return rows.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def repartition_file_list(rows: DataFrame, key: str) -> DataFrame:
    """Spread a materialised file list over many tasks, as it is small but costly to process."""
    return rows.repartitionByRange(max(rows.count(), 1), key)


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
