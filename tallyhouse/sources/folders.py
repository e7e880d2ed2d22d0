"""Directory utilities for any file system available to Spark: local, HDFS or an object store."""

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_work_area: ContextVar[str | None] = ContextVar("work_area", default=None)


class StorageDirectory:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves the same on any node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._to_path(self._path, name))

    def names(self) -> list[str]:
        """List the names of the entries in the directory."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in the directory. The file must not already exist."""
        temp_path = self._to_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._to_path(self._path, name)
        if self._files.getScheme() == "file":
            # A local rename would overwrite a concurrent writer's file; a hard link fails instead.
            os.link(
                *(
                    self._files.makeQualified(path).toUri().getPath()
                    for path in (temp_path, target_path)
                )
            )
            self._files.delete(temp_path, False)
        elif self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self._path.toString()}/{name} already exists")


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the input file URIs in an ``address`` column, reusing Spark's cached file listing."""
    spark = rows.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    file_uris = to_scala_seq(rows._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    files_jdf = spark._jsparkSession.createDataset(file_uris, string_encoder).toDF()
    return DataFrame(files_jdf, spark).toDF("address")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder that every executor can reach, below ``spark.checkpoint.dir``."""
    if parent_dir := _work_area.get():
        return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _create_local_temp_dir()
    return f"{shared_dir.rstrip('/')}/tallyhouse/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def work_area(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Nest the block's scratch directories under one parent, so they can be cleaned up together."""
    token = _work_area.set(work_folder(spark, purpose))
    try:
        yield _work_area.get()
    finally:
        _work_area.reset(token)


@cache
def _create_local_temp_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tallyhouse-")


def materialise(
    frame: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet in a shared scratch directory and read it back.

    The result survives executor loss. Unlike a checkpoint, it is compressed, supports column
    pruning, and provides accurate size statistics for downstream joins.
    """
    spark = frame.sparkSession
    path = work_folder(spark, purpose)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)
