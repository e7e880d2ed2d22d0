"""Sets of days within a month, stored as bigint bitmasks where bit ``d`` represents day ``d``.

Union is ``bit_or`` and intersection is ``&``, so any number of intervals can be combined in a
regular aggregation, without a self-join or exploding them into one row per day.
"""

from tallyhouse.functions.sql import Sql


def day_range(first: Sql, last: Sql) -> Sql:
    """Return the bitmask of days ``first`` to ``last`` inclusive; empty if ``first > last``."""
    return f"greatest(shiftleft(2L, {last}) - shiftleft(1L, {first}), 0)"


def except_days(mask: Sql, exclude_mask: Sql) -> Sql:
    """Return the days in ``mask`` that are not in ``exclude_mask``."""
    return f"({mask} & ~{exclude_mask})"


def run_starts(mask: Sql) -> Sql:
    """Return a bitmask with the first day of each run of consecutive days."""
    return except_days(mask, f"shiftleft({mask}, 1)")


def run_ends(mask: Sql) -> Sql:
    """Return a bitmask with the last day of each run of consecutive days."""
    return except_days(mask, f"shiftright({mask}, 1)")


def min_day(mask: Sql) -> Sql:
    """Return the lowest day number in a non-empty bitmask."""
    return f"bit_count(({mask} & -{mask}) - 1)"


def latest(mask: Sql) -> Sql:
    """Return the highest day number in a non-empty bitmask."""
    return f"(length(bin({mask})) - 1)"
