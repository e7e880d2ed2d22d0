"""Per-file schema detection for file sources.

Spark reads all files of a source with a single schema. A column missing from a file is read as
nulls, and a text file with reordered columns puts values in the wrong columns. To detect this,
every file is inspected up front. Tasks read the footers or header lines and group the files by
schema signature; Spark then infers the types from one sample file per group.
"""

import hashlib
import io
import json
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs, orc
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import list_input_files, escape_glob_path, materialise

# Number of files inspected concurrently. Up to this many, a Spark job would only add overhead.
_MAX_CONCURRENT_FILES = 16

# With these options, the first line of a CSV file is not enough to determine its schema.
_HEADER_UNSUPPORTED_OPTIONS = {"comment", "inferschema", "linesep"}
_MAX_HEADER_BYTES = 1 << 20


class UnreadableFileError(ValueError):
    """Raised when a source file is corrupt or not in the expected format."""


class FileSchemaGroup(NamedTuple):
    """A group of files that share a schema.

    ``types`` maps column names to types in stored order, ``example`` is the URI of one sample file,
    and ``addresses`` lazily fetches the URIs of all files in the group.
    """

    types: dict[str, str]
    example: str
    addresses: Callable[[], list[str]]


def group_files_by_schema(
    rows: DataFrame, file_format: str, options: Mapping[str, str]
) -> list[FileSchemaGroup]:
    """Group the input files of ``rows`` by schema. Several groups may have the same schema."""
    input_files = rows._jdf.inputFiles()
    if len(input_files) <= _MAX_CONCURRENT_FILES:
        groups = {uri: [uri].copy for uri in input_files}
    else:
        add_signatures = _make_schema_signature_task(file_format, options)
        signatures_df = list_input_files(rows).mapInArrow(
            add_signatures, "address string, signature string"
        )
        signatures_df = materialise(signatures_df, "file-signatures")
        samples = (
            signatures_df.groupBy("signature")
            .agg(F.min("address"), F.count("*"))
            .collect()
        )
        # Collected only when a group's URIs are requested, then cached for all groups.
        files = cache(signatures_df.toArrow)
        groups = {
            uri: (
                partial(_get_paths_with_signature, files, signature)
                if count > 1
                else [uri].copy
            )
            for signature, uri, count in samples
        }

    def build_schema_group(uri: str) -> FileSchemaGroup:
        try:
            schema = _schema_of(rows.sparkSession, unquote(uri), file_format, options)
        except (Py4JJavaError, PySparkException) as error:
            raise UnreadableFileError(
                f"cannot read {unquote(uri)} as {file_format}"
            ) from error
        types = {field.name: field.dataType.simpleString() for field in schema}
        return FileSchemaGroup(types, uri, groups[uri])

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(
            (pool.map if len(groups) > 1 else map)(build_schema_group, sorted(groups))
        )


def _get_paths_with_signature(
    files: Callable[[], pa.Table], signature: str
) -> list[str]:
    return files().filter(pc.field("signature") == signature)["address"].to_pylist()


def _make_schema_signature_task(
    file_format: str, options: Mapping[str, str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that gives files equal signatures only if schemas match.

    If a task cannot determine a file's schema, or Arrow cannot access the file, its URI is used as
    the signature, so it is inspected individually. The functions are nested so that executors do
    not need this package installed.
    """
    options = {name.lower(): value for name, value in options.items()}
    use_header = file_format == "csv" and _HEADER_UNSUPPORTED_OPTIONS.isdisjoint(
        options
    )
    quote_char = (options.get("quote") or '"').encode()

    def read_raw_schema(uri: str) -> bytes:
        filesystem, path = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", quote(uri, "%/:@"))
        )
        if use_header:
            with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
                header = stream.readline(_MAX_HEADER_BYTES).rstrip(b"\r\n")
            # An unclosed quote means the header continues on the next line.
            return b"" if header.count(quote_char) % 2 else header
        with filesystem.open_input_file(path) as file:
            if file_format == "parquet":
                return str(pq.read_metadata(file).schema).partition("\n")[2].encode()
            return (
                str(orc.ORCFile(file).schema).encode() if file_format == "orc" else b""
            )

    def compute_signature(uri: str) -> str:
        try:
            raw_schema = read_raw_schema(uri)
        except (OSError, pa.ArrowException):
            return uri
        partition_keys = "".join(re.findall("/[^/=]+=(?=.*/)", uri))
        return (
            hashlib.sha256(raw_schema).hexdigest() + partition_keys
            if raw_schema.strip()
            else uri
        )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = pa.array(
                map(compute_signature, batch["address"].to_pylist()), pa.string()
            )
            yield batch.append_column("signature", signatures)

    return add_signatures


def _schema_of(
    spark: SparkSession, path: str, file_format: str, options: Mapping[str, str]
) -> StructType:
    """Return the schema of one file. Parquet footers are read directly to avoid a Spark job."""
    if file_format != "parquet":
        return spark.read.load(escape_glob_path(path), file_format, **options).schema
    path_cls, input_file_cls, read_options_cls, reader_cls, converter_cls = (
        getattr(spark._jvm, f"org.apache.{class_name}")
        for class_name in (
            "hadoop.fs.Path",
            "parquet.hadoop.util.HadoopInputFile",
            "parquet.HadoopReadOptions",
            "parquet.hadoop.ParquetFileReader",
            "spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
        )
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file = input_file_cls.fromPath(path_cls(path), hadoop_conf)
    reader = reader_cls.open(file, read_options_cls.builder(hadoop_conf).build())
    try:
        parquet_schema = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    return StructType.fromJson(
        json.loads(converter_cls(spark._jconf).convert(parquet_schema).json())
    )
