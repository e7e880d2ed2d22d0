"""Null-safe arithmetic for report cells, where null means "no postings" rather than "unknown"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.sql import Sql, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def null_safe_add_sql(*terms: Sql) -> Sql:
    """Add the terms, treating nulls as 0. Return null if every term is null."""
    if len(terms) == 1:
        return terms[0]
    any_not_null = f"coalesce({', '.join(terms)}) IS NOT NULL"
    return when(any_not_null, " + ".join(f"coalesce({term}, 0)" for term in terms))


def safe_divide_sql(numerator: Sql, denominator: Sql) -> Sql:
    """Divide as doubles. Return null if either operand is null or the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def add(*terms: Sql) -> Column:
    """Return ``null_safe_add_sql`` as a Column. To subtract, use ``add("budget", "-actual")``."""
    return F.expr(null_safe_add_sql(*terms))


def safe_divide(numerator: Sql, denominator: Sql) -> Column:
    """Return ``safe_divide_sql`` as a Column."""
    return F.expr(safe_divide_sql(numerator, denominator))
