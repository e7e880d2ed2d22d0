"""Readers for source tables stored in files, a Spark catalog or a relational database.

A source is identified by database, schema and name. The first two are set on the warehouse object
and can be omitted if the backend has no such levels.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from typing import Self
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.folders import (
    StorageDirectory,
    list_input_files,
    escape_glob_path,
)
from tallyhouse.sources.layouts import (
    FileSchemaGroup,
    UnreadableFileError,
    group_files_by_schema,
)
from tallyhouse.sources.schemas import (
    SOURCE_SCHEMAS,
    JDBC_PARTITION_COLUMNS,
    Schema,
    to_ddl,
)
from tallyhouse.sources.shaping import (
    MissingColumnError,
    union_by_name,
    conform_to_schema,
)
from tallyhouse.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    CORRUPT_RECORD_OPTIONS,
    cast_variants_to_string,
    find_worst_file,
)

log = logging.getLogger(__name__)

# Readers for these formats resolve columns by name rather than by position.
_NAME_RESOLVED_FORMATS = ("parquet", "orc")

# Validation relies on these options, and amounts inferred as doubles would lose precision.
_REQUIRED_READER_OPTIONS = {
    "csv": CORRUPT_RECORD_OPTIONS,
    "json": {**CORRUPT_RECORD_OPTIONS, "prefersDecimal": "true"},
}

# Schema of Spark's binaryFile source. Files are only opened if the content column is selected.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(?://[^/]*)?"

# Databases have no common error code for a missing table, so match on the error message.
_TABLE_NOT_FOUND_PATTERN = re.compile(
    r"invalid object name|no such table|unknown table|undefined name"
    r"|\b(table|view|relation|object)\b.*(not exist|n't exist|not found|not be found)",
    re.IGNORECASE,
)


class UnknownSourceError(LookupError):
    """Raised when the warehouse has no readable source with the given name."""


class ColumnTypeConflictError(ValueError):
    """Raised when a source's files disagree on a column's type and cannot be unioned as stored."""


@dataclass(frozen=True)
class Warehouse(ABC):
    """Base class for backends that provide source tables."""

    spark: SparkSession
    _: KW_ONLY
    database: str | None = None
    schema: str | None = None

    @abstractmethod
    def scan(self, name: str) -> DataFrame:
        """Read the source with its stored schema, without casting."""

    def load(
        self,
        name: str,
        columns: Schema | None = None,
        invalid_count_column: str | None = None,
    ) -> DataFrame:
        """Read the source and cast it to ``columns``, by default its ``SOURCE_SCHEMAS`` entry.

        A missing column raises an error. Values that cannot be cast become null. If
        ``invalid_count_column`` is given, a column with that name counts such values per row.
        """
        columns = columns or SOURCE_SCHEMAS[name]
        dfs = self.parts(name, columns)
        return union_by_name(
            *(conform_to_schema(df, columns, name, invalid_count_column) for df in dfs)
        )

    def parts(self, name: str, columns: Schema) -> list[DataFrame]:
        """Return one DataFrame for each distinct set of stored types of ``columns``."""
        return [self.scan(name)]

    def within(self, database: str | None, schema: str | None) -> Self:
        """Return a copy of this warehouse that uses another database or schema."""
        return replace(
            self, database=database or self.database, schema=schema or self.schema
        )

    def _address(self, name: str) -> list[str]:
        return [part for part in (self.database, self.schema, name) if part]

    def _unknown(self, name: str, location: str) -> UnknownSourceError:
        return UnknownSourceError(
            f"no readable source {'.'.join(self._address(name))} in {location}"
        )


@dataclass(frozen=True)
class FileWarehouse(Warehouse):
    """Reads extracts at ``root/[database/][schema/]name.format``, each a file or a directory.

    All files are validated before any are loaded. A column missing from any file is an error, as is
    a CSV line with the wrong number of fields or a malformed JSON record. A JSON file has a column
    if any of its records contains that key, even with a null value.

    A file's ``name`` is its path relative to the source, so it is independent of the warehouse root.
    """

    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def scan(self, name: str) -> DataFrame:
        df = self._open(name)
        if self.format == "json":
            self._checked_text(name, self._open_json(name, df.columns), {})
            return df
        schema_groups = group_files_by_schema(df, self.format, self.options)
        first_group_by_column = {
            column: group for group in reversed(schema_groups) for column in group.types
        }
        self._require(name, schema_groups, first_group_by_column)
        for group in schema_groups:
            for column, dtype in group.types.items():
                if dtype != (
                    expected_type := first_group_by_column[column].types[column]
                ):
                    first_file, conflicting_file = self._names(
                        name, [first_group_by_column[column].example, group.example]
                    )
                    raise ColumnTypeConflictError(
                        f"{column} is {expected_type} in {name}{first_file} but {dtype} in {name}{conflicting_file}"
                    )
        if self.format in _NAME_RESOLVED_FORMATS or not schema_groups:
            return df
        return union_by_name(*self._as_stored(name, schema_groups, {}))

    def parts(
        self, name: str, columns: Schema, file_names: Sequence[str] | None = None
    ) -> list[DataFrame]:
        if self.format == "json":
            return [
                self._checked_text(
                    name, self._open_json(name, columns, file_names), columns
                )
            ]
        df = self._open(name, file_names, columns)
        schema_groups = group_files_by_schema(df, self.format, self.options)
        self._require(name, schema_groups, columns)
        if self.format not in _NAME_RESOLVED_FORMATS:
            return self._as_stored(name, schema_groups, columns) or [df]

        typed_groups = [
            (
                {
                    column: group.types.get(column, dtype)
                    for column, dtype in columns.items()
                },
                group,
            )
            for group in schema_groups
        ]
        if mismatched_group := next(
            (group for types, group in typed_groups if types != columns), None
        ):
            (file_name,) = self._names(name, [mismatched_group.example])
            log.warning(
                "%s%s has other types than declared; misfits load as null",
                name,
                file_name,
            )
        return self._by_types(name, typed_groups) if mismatched_group else [df]

    def load_files(self, name: str, files_df: DataFrame) -> DataFrame:
        """Like ``load``, but read only the files listed in the ``name`` column of ``files_df``."""
        file_names = [row.name for row in files_df.select("name").collect()]
        dfs = self.parts(name, SOURCE_SCHEMAS[name], file_names)
        return union_by_name(
            *(conform_to_schema(df, SOURCE_SCHEMAS[name], name) for df in dfs)
        )

    def files(self, name: str) -> DataFrame:
        """List the source's files with their ``name``, ``size`` and ``modified`` time (epoch ms)."""
        files_df = self.spark.read.load(
            self._existing(name), "binaryFile", recursiveFileLookup=True
        )
        # Limit the task count: Spark partitions by file size even though no content is read.
        files_df = files_df.coalesce(self.spark.sparkContext.defaultParallelism)
        metadata_exprs = "length AS size", "unix_millis(modificationTime) AS modified"
        return self._named(name, files_df.selectExpr("path", *metadata_exprs))

    def arriving_files(
        self, name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame with the ``name`` of each new file in the source."""
        reader = self.spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files that are more than a week older than the newest one.
        reader = reader.option("maxFileAge", "100000d")
        # Streaming sources reject a single file path, but accept a glob that matches only that file.
        parent, _, basename = self._existing(name).rpartition("/")
        return self._named(
            name, reader.load(f"{parent}/{{{basename}}}", "binaryFile").select("path")
        )

    def files_behind(self, name: str, df: DataFrame) -> DataFrame:
        """Return the ``name`` of each input file of a loaded source."""
        path = F.url_decode(F.replace("address", F.lit("+"), F.lit("%2B")))
        return self._named(name, list_input_files(df).select(path.alias("path")))

    def _by_types(
        self, name: str, typed_groups: Iterable[tuple[Schema, FileSchemaGroup]]
    ) -> list[DataFrame]:
        uris_by_schema = defaultdict(list)
        for types, group in typed_groups:
            uris_by_schema[tuple(types.items())] += group.addresses()
        return [
            self._open(name, self._names(name, uris), dict(types))
            for types, uris in uris_by_schema.items()
        ]

    def _as_stored(
        self,
        name: str,
        schema_groups: Iterable[FileSchemaGroup],
        declared_schema: Schema,
    ) -> list[DataFrame]:
        """Return one DataFrame per column order, for readers that resolve columns by position."""
        if self.format != "csv":
            return self._by_types(
                name, [(group.types, group) for group in schema_groups]
            )
        dfs = self._by_types(
            name,
            [
                (group.types | {CORRUPT_RECORD_COLUMN: "string"}, group)
                for group in schema_groups
            ],
        )
        return [self._checked_text(name, df, declared_schema) for df in dfs]

    def _open_json(
        self, name: str, columns: Iterable[str], file_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all files in a single scan, with each non-partition data column as a variant."""
        string_columns = self._open(
            name, file_names, {CORRUPT_RECORD_COLUMN: "string"}
        ).columns
        types = {
            column: "string" if column in string_columns else "variant"
            for column in (*columns, CORRUPT_RECORD_COLUMN)
        }
        return self._open(name, file_names, types)

    def _checked_text(
        self, name: str, df: DataFrame, declared_schema: Schema
    ) -> DataFrame:
        if issues := find_worst_file(df, declared_schema):
            file_path = name + self._names(name, [issues.address])[0]
            if issues.broken:
                raise UnreadableFileError(
                    f"{file_path} has broken records: {issues.broken}"
                )
            if issues.missing:
                raise MissingColumnError(
                    f"{file_path} has no column {', '.join(issues.missing)}"
                )
            log.warning(
                "misfits load as null; %s has the most: %d", file_path, issues.misfits
            )
        return cast_variants_to_string(df.drop(CORRUPT_RECORD_COLUMN))

    def _require(
        self,
        name: str,
        schema_groups: Iterable[FileSchemaGroup],
        columns: Iterable[str],
    ) -> None:
        """Raise if a file lacks a column. Partition directories like ``year=2025`` also count."""
        for group in schema_groups:
            if not_in_file := [
                column for column in columns if column not in group.types
            ]:
                (file_name,) = self._names(name, [group.example])
                partition_path = file_name.rpartition("/")[0]
                if missing := [
                    column
                    for column in not_in_file
                    if f"/{column}=" not in partition_path
                ]:
                    raise MissingColumnError(
                        f"{name}{file_name} has no column {', '.join(missing)}"
                    )

    def _path(self, name: str) -> str:
        return (
            "/".join([str(self.root).rstrip("/"), *self._address(name)])
            + f".{self.format}"
        )

    def _existing(self, name: str) -> str:
        if not StorageDirectory(self.spark, self._path(name)).exists():
            raise self._unknown(name, self.root)
        return escape_glob_path(self._path(name))

    def _before_names(self, name: str) -> str:
        """Build a regex matching the source's prefix in a file URI, however the URI is written."""
        source_path = re.sub(
            _SCHEME_AND_HOST_PATTERN,
            "",
            StorageDirectory(self.spark, self._path(name)).uri,
        )
        return f"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]+){{{source_path.count('/')}}}"

    def _names(self, name: str, uris: Iterable[str]) -> list[str]:
        prefix_pattern = re.compile(self._before_names(name))
        return [prefix_pattern.sub("", unquote(uri)) for uri in uris]

    def _named(self, name: str, files_df: DataFrame) -> DataFrame:
        file_name = F.regexp_replace("path", self._before_names(name), "")
        return files_df.select(file_name.alias("name"), *files_df.columns[1:])

    def _open(
        self,
        name: str,
        file_names: Sequence[str] | None = None,
        types: Schema | None = None,
    ) -> DataFrame:
        path = self._path(name)
        options = {**self.options, **_REQUIRED_READER_OPTIONS.get(self.format, {})}
        if file_names and any(file_names):
            options["basePath"] = path
        paths = [
            escape_glob_path(path + file_name)
            for file_name in ([""] if file_names is None else file_names)
        ]
        try:
            return self.spark.read.load(
                paths, self.format, types and to_ddl(types), **options
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND" and file_names is None:
                raise self._unknown(name, self.root) from error
            raise


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """Reads tables and views from the session's catalogs; ``database`` is the catalog name.

    A catalog does not validate files added to a table's directory, so every file of a Parquet or
    ORC table is checked for the requested columns, except those with a default value. For views and
    other table formats, the catalog schema is trusted.
    """

    def scan(self, name: str) -> DataFrame:
        return self._checked(name)

    def parts(self, name: str, columns: Schema) -> list[DataFrame]:
        return [self._checked(name, columns)]

    def _checked(self, name: str, columns: Schema | None = None) -> DataFrame:
        table = ".".join(_quote_identifier(part, "`") for part in self._address(name))
        if not self.spark.catalog.tableExists(table):
            raise self._unknown(name, "the catalog")
        df = self.spark.table(table)
        table_metadata = dict(
            row[:2] for row in self.spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        )
        if (
            file_format := table_metadata.get("Provider", "").lower()
        ) not in _NAME_RESOLVED_FORMATS:
            return df

        optional_columns = {
            column.name
            for column in self.spark.catalog.listColumns(table)
            if column.isPartition
        }
        optional_columns.update(
            column.name for column in df.schema if "EXISTS_DEFAULT" in column.metadata
        )
        required_columns = [
            column for column in columns or df.columns if column not in optional_columns
        ]
        for group in group_files_by_schema(df, file_format, {}):
            file_columns = {column.lower() for column in group.types}
            if missing := [
                column
                for column in required_columns
                if column.lower() not in file_columns
            ]:
                file_path = unquote(group.example)
                raise MissingColumnError(
                    f"{file_path} of {name} has no column {', '.join(missing)}"
                )
        return df


@dataclass(frozen=True)
class JdbcWarehouse(Warehouse):
    """Reads tables and views from a relational database over JDBC.

    Sources that grow over time are read in ``connections`` parallel range partitions on a numeric
    or date column; rows where it is null go to the first partition. ``split_on`` sets the partition
    column for additional sources or overrides the default.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_on: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def scan(self, name: str) -> DataFrame:
        table = ".".join(_quote_identifier(part, '"') for part in self._address(name))
        partition_column = self.split_on.get(name, JDBC_PARTITION_COLUMNS.get(name))
        try:
            return self._fetch(dbtable=table, **self._ranges(table, partition_column))
        except (Py4JJavaError, PySparkException) as error:
            if _TABLE_NOT_FOUND_PATTERN.search(str(error)):
                raise self._unknown(name, "the database") from error
            raise

    def _ranges(self, table: str, partition_column: str | None) -> dict[str, str]:
        if partition_column is None:
            return {}
        quoted_column = _quote_identifier(partition_column, '"')
        bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}"
        lower_bound, upper_bound = self._fetch(query=bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }

    def _fetch(self, **options: str) -> DataFrame:
        options = {
            "url": self.url,
            "preferTimestampNTZ": "true",
            **self.options,
            **options,
        }
        return self.spark.read.load(format="jdbc", **options)


def _quote_identifier(identifier: str, quote: str) -> str:
    return quote + identifier.replace(quote, quote * 2) + quote
