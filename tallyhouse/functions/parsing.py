"""Strict parsers for keys and codes. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_KEY_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_LONG_LIMIT = 2.0**63


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign, leading zeros and surrounding spaces."""
    return F.when(
        as_column(text).rlike(_INTEGER_PATTERN), F.trim(text).try_cast("bigint")
    )


def float_to_integer(number: ColumnOrName) -> Column:
    """Cast a float to bigint, returning null if it is fractional or out of range."""
    number = as_column(number)
    in_range = (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT)
    return F.when(in_range & (F.rint(number) == number), number.try_cast("bigint"))


def float_to_string(number: ColumnOrName) -> Column:
    """Convert a float to a string. A plain cast would render the key 20250131 as 2.0250131E7."""
    return F.coalesce(
        float_to_integer(number).cast("string"), as_column(number).cast("string")
    )


def parse_date_key(key: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd key as a date. The year must be at least 1."""
    iso_date = F.regexp_replace(key, _DATE_KEY_PATTERN, "$1-$2-$3")
    return F.when(as_column(key).rlike(_DATE_KEY_PATTERN), iso_date.try_cast("date"))
