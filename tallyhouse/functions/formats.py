"""Display formatting for report cells. Numbers round half away from zero, and nulls stay null."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import ColumnOrName, as_column


def format_number(value: ColumnOrName, decimals: int = 0) -> Column:
    """Format a number with thousands separators, e.g. ``-1,234,568`` or ``1,204.00``."""
    # Round first, because F.format_number rounds half to even.
    return F.format_number(F.round(value, decimals), decimals)


def format_key(value: ColumnOrName) -> Column:
    """Format a key or voucher number as an integer without separators, e.g. ``10005416``."""
    return as_column(value).cast("decimal(38,0)").cast("string")


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio as a one-decimal percentage, e.g. ``-3.5 %``. Null if the denominator is 0."""
    # Decimal division rounds its result, which can cause a double-rounding error. Avoid this by
    # truncating the quotient one digit beyond the displayed precision.
    scaled = as_column(numerator) * 10_000
    divisor = F.nullifzero(denominator)
    basis_points = ((scaled - scaled % divisor) / divisor).cast("decimal(32,0)")
    percent = F.round(basis_points / 100, 1)
    return F.concat(percent.cast("string"), F.lit(" %"))


class NumberFormat(NamedTuple):
    """Display format for a number: either a fixed number of decimal places or a percentage."""

    decimals: int = 0
    is_percentage: bool = False

    def text(
        self, value: ColumnOrName, denominator: ColumnOrName | None = None
    ) -> Column:
        """Format a value, or the exact quotient of two decimals if ``denominator`` is given."""
        if denominator is None:
            # Scale 10 preserves cents for amounts in millions but discards floating-point noise.
            value = as_column(value).try_cast("decimal(30,10)")
            denominator = F.lit(1)
        if self.is_percentage:
            return format_percent(value, denominator)
        return format_number(F.try_divide(value, denominator), self.decimals)


INTEGER_FORMAT = NumberFormat()
TWO_DECIMAL_FORMAT = NumberFormat(decimals=2)
PERCENT_FORMAT = NumberFormat(is_percentage=True)


def format_date(day: ColumnOrName) -> Column:
    """Format a date in ISO format, e.g. ``2025-09-15``."""
    return F.date_format(day, "yyyy-MM-dd")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. ``2025-09``."""
    return F.date_format(day, "yyyy-MM")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp without fractional seconds, e.g. ``2025-09-15 05:00:00``."""
    # date_format uses the session time zone and would shift times that fall in a DST gap.
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_boolean(flag: ColumnOrName) -> Column:
    """Format a boolean as ``TRUE`` or ``FALSE``."""
    return F.upper(as_column(flag).cast("string"))
