"""Helpers for monetary amounts, stored as decimals so sums are exact regardless of row order."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.blanks import ColumnOrName, as_column
from tallyhouse.functions.sql import Sql

MONEY_PRECISION = 28
MONEY_TYPE = f"decimal({MONEY_PRECISION},2)"


def cast_money(value: ColumnOrName) -> Column:
    """Cast a value to ``MONEY_TYPE``, the type of all reported totals."""
    return as_column(value).cast(MONEY_TYPE)


def total(value: ColumnOrName) -> Column:
    """Sum amounts or subtotals and cast the result to ``MONEY_TYPE``."""
    return cast_money(F.sum(value))


def conditional_sum(amount: Sql, alias: str, condition: Sql = "true") -> Column:
    """Sum ``amount`` over the rows matching ``condition`` and name the result ``alias``.

    A plain sum reads and rewrites its decimal buffer for every row, even for nulls. The FILTER
    clause skips those rows, making a statement with many sparse terms about three times as fast.
    """
    return F.expr(
        f"sum({amount}) FILTER (WHERE {condition} AND ({amount}) IS NOT NULL) AS {alias}"
    )


def sum_subtotals(columns: Iterable[str]) -> list[Column]:
    """Sum each subtotal column, preserving its name."""
    return [conditional_sum(column, column) for column in columns]


def narrow_totals(frame: DataFrame) -> DataFrame:
    """Cap decimal columns at ``MONEY_PRECISION``, since Spark widens precision on every sum."""
    casts = {
        field.name: F.expr(
            f"`{field.name}`::decimal({MONEY_PRECISION},{field.dataType.scale})"
        )
        for field in frame.schema
        if isinstance(field.dataType, DecimalType)
        and field.dataType.precision > MONEY_PRECISION
    }
    return frame.withColumns(casts) if casts else frame
