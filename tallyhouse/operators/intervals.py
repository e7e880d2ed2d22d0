"""Split validity intervals into months. Both bounds are inclusive, and a null bound is open-ended."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_index, month_index_from_date
from tallyhouse.functions.sql import Sql, literal, when

MONTH_LENGTH = "day(month_end)"


@dataclass(frozen=True)
class MonthRange:
    """The months from ``first`` through ``last``. Always includes at least the month of ``first``."""

    first: date
    last: date

    def __len__(self) -> int:
        return max(month_index_from_date(self.first, self.last), 0) + 1

    def _bounds(self, index: Sql) -> list[Sql]:
        start = f"add_months({literal(self.first.replace(day=1))}, {index})"
        return [f"{start} AS month_start", f"last_day({start}) AS month_end"]

    def spine(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with ``month_start`` and ``month_end``."""
        return spark.range(len(self), numPartitions=1).selectExpr(
            *self._bounds("int(id)")
        )

    def cut(self, df: DataFrame, start: Sql, end: Sql) -> DataFrame:
        """Explode each row into one row per month from ``start`` to ``end``, with the spine's columns.

        This avoids a range join to the spine, which would compare each row with every month.
        """
        first_index = f"greatest({month_index(start, self.first)}, 0)"
        last_index = f"least({month_index(end, self.first)}, {len(self) - 1})"
        month_indexes = when(
            f"{first_index} <= {last_index}", f"sequence({first_index}, {last_index})"
        )
        monthly_df = df.selectExpr("*", f"explode({month_indexes}) AS _month")
        return monthly_df.selectExpr("* EXCEPT (_month)", *self._bounds("_month"))


def clip_to_month(start: Sql, end: Sql, margin: int = 0) -> tuple[Sql, Sql]:
    """Clip an interval's start and end dates to within ``margin`` days of the row's month."""
    return (
        f"greatest({start}, month_start - {margin})",
        f"least({end}, month_end + {margin})",
    )


def clip_to_day_numbers(start: Sql, end: Sql, margin: int = 0) -> tuple[Sql, Sql]:
    """Return ``clip_to_month`` as day numbers in the row's month. Day 0 is the day before the month."""
    clipped_start, clipped_end = clip_to_month(start, end, margin)
    return (
        f"datediff({clipped_start}, month_start) + 1",
        f"datediff({clipped_end}, month_start) + 1",
    )
