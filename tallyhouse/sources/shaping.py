"""Transformations from source data to model tables. Every referenced column must exist."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.parsing import (
    float_to_integer,
    parse_integer,
    float_to_string,
)
from tallyhouse.sources.schemas import Schema


class MissingColumnError(ValueError):
    """Raised when a table is missing a column that a load step requires."""


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the table"
) -> None:
    """Raise if any column is missing. Spark's drop and rename silently ignore missing columns."""
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise MissingColumnError(f"{table} has no column {', '.join(missing)}")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the given columns."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so that two columns can swap names."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def cast_columns(
    df: DataFrame, types: Schema, error_count_col: str | None = None
) -> DataFrame:
    """Cast columns to the given types. Values that fail to cast become null; no rows are dropped.

    If ``error_count_col`` is set, add a column of that name counting the failed casts in each row.
    """
    casts = build_cast_expressions(df, types)
    if error_count_col:
        error_flags = [
            (F.isnotnull(name) & value.isNull()).cast("int")
            for name, value in casts.items()
        ]
        casts[error_count_col] = sum(error_flags, F.lit(0))
    return df.withColumns(casts) if casts else df


def build_cast_expressions(df: DataFrame, types: Schema) -> dict[str, Column]:
    """Build a cast for each column not already of its target type. Failed casts yield null."""
    require_columns(df, types)
    source_types = dict(df.dtypes)
    return {
        name: _read_as(df, name, source_types[name], target_type)
        for name, target_type in types.items()
        if source_types[name] != target_type
    }


def _read_as(df: DataFrame, name: str, source_type: str, target_type: str) -> Column:
    column = F.col(name)
    if target_type == "bigint":
        # A plain cast would truncate 12.7 to 12 and join the row to the wrong dimension member.
        if source_type == "string":
            return parse_integer(column)
        if source_type in ("float", "double"):
            return float_to_integer(column)
        if source_type.startswith("decimal"):
            return F.when(column % 1 == 0, column.try_cast(target_type))
    if target_type == "string" and source_type in ("float", "double"):
        return float_to_string(column)
    try:
        df.select(column.try_cast(target_type))
    except AnalysisException:
        return column.cast("string").try_cast(target_type)
    return column.try_cast(target_type)


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    table: str = "the table",
    error_count_col: str | None = None,
) -> DataFrame:
    """Select exactly the schema's columns, in schema order and cast to the declared types.

    If ``error_count_col`` is set, append a column of that name counting each row's failed casts.
    """
    require_columns(df, schema, table)
    typed_df = cast_columns(df, schema, error_count_col)
    output_cols = [*schema, *filter(None, [error_count_col])]
    return (
        typed_df if typed_df.columns == output_cols else typed_df.select(*output_cols)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with a nullable version of the given schema."""
    return spark.range(0).select().to(schema.toNullable())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
