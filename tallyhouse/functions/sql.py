"""Helpers for building Spark SQL expression strings.

A statement can have hundreds of terms. Each Column operation is a call into the JVM, so building
such a report from Columns takes seconds, whereas the equivalent SQL strings are passed in a single
call.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

# A SQL expression string, which may be just a column name.
Sql = str
Value = str | bool | int | float | Decimal | date

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FOLLOWING_FRAME = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def literal(value: Value | None) -> Sql:
    """Render a value as a SQL literal. Strings are escaped, so user input is safe to pass."""
    match value:
        case None:
            return "NULL"
        case str():
            # Spark applies ${name} variable substitution even inside quoted strings.
            return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case int() | float() | Decimal():
            return str(value)
    raise TypeError(f"{value!r} cannot be written as an SQL constant")


def alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    """Alias each expression with its key, for use in ``selectExpr``."""
    return [
        f"{expr} AS `{name.replace('`', '``')}`" for name, expr in expressions.items()
    ]


def when(condition: Sql, value: Sql) -> Sql:
    """Return ``value`` if ``condition`` is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"


def over(partition_by: Sequence[str], order_by: Sql, frame: Sql = "") -> Sql:
    """Build the OVER clause of a window function."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"OVER ({partition_clause}ORDER BY {order_by} {frame})"
