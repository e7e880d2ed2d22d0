"""Validation of CSV and JSON files for errors that a header check cannot detect.

Spark's readers pad CSV lines with too few fields, truncate lines with too many, and parse malformed
JSON records as all-null rows. Each of these would silently drop amounts, so text files are scanned
once before use, in a job that shuffles at most one small row per file and task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import float_to_string
from tallyhouse.sources.schemas import Schema
from tallyhouse.sources.shaping import cast_columns

# With these options, the reader stores each record it cannot parse in the corrupt record column.
CORRUPT_RECORD_COLUMN = "_broken_record"
CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}


class FileValidationResult(NamedTuple):
    """A file's corrupt records (``broken``), ``missing`` columns and failed casts (``misfits``)."""

    address: str
    broken: int
    missing: list[str]
    misfits: int


def find_worst_file(df: DataFrame, schema: Schema) -> FileValidationResult | None:
    """Return the first file with a fatal error, else the one with the most failed casts, if any.

    JSON values must be read as variants, which are null only when the key is absent from a record.
    """
    json_keys = _get_variant_columns(df)
    # Reference every column, since the reader skips the field count check if any are pruned.
    full_record = F.to_json(F.struct(*map(_column, df.columns)))
    validation_cols = {
        "_address": F.col("_metadata.file_path"),
        "_if_broken": F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), full_record),
        **{f"_has_{i}": _column(key).isNotNull() for i, key in enumerate(json_keys)},
    }
    typed_df = cast_columns(
        cast_variants_to_string(df.withColumns(validation_cols)), schema, "_misfits"
    )
    missing_keys = (
        F.when(~F.bool_or(f"_has_{i}"), key) for i, key in enumerate(json_keys)
    )
    file_stats_df = typed_df.groupBy("_address").agg(
        F.count("_if_broken").alias("broken"),
        F.array_compact(F.array(*missing_keys).cast("array<string>")).alias("missing"),
        F.sum("_misfits").alias("misfits"),
    )
    is_fatal = F.expr("broken > 0 OR size(missing) > 0")
    severity_order = F.when(~is_fatal, F.col("misfits")).desc_nulls_first()
    worst_file = (
        file_stats_df.where(is_fatal | (F.col("misfits") > 0))
        .orderBy(severity_order, "_address")
        .first()
    )
    return worst_file and FileValidationResult(*worst_file)


def cast_variants_to_string(df: DataFrame) -> DataFrame:
    """Convert variant columns to strings, so each JSON value is cast independently of other rows.

    Amounts keep their full precision, unlike with a double, and integers have no fractional part.
    """

    def variant_to_string(value: Column) -> Column:
        has_exponent = F.schema_of_variant(value) == "DOUBLE"
        formatted_double = F.when(
            has_exponent, float_to_string(value.try_cast("double"))
        )
        return formatted_double.otherwise(value.cast("string"))

    return df.withColumns(
        {name: variant_to_string(_column(name)) for name in _get_variant_columns(df)}
    )


def _get_variant_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "variant"]


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
