"""The reporting calendar: one row per day, with its periods and its offsets from today."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import (
    is_month_end,
    last_closed_day,
    period_start,
    periods_between,
    tertial,
)
from tallyhouse.functions.sql import Sql, literal, alias_expressions
from tallyhouse.operators.scopes import Scope, equals, known

# A row has a date if its time_sk exactly matches the key of a day in the calendar.
HAS_DATE = known("calendar_date")

# Labels for months whose books are closed, and for all later months.
CLOSED_MONTH = "Stängd månad"
FUTURE_MONTH = "Framtida månad"
CLOSED = equals("month_state", CLOSED_MONTH)

# A saved report that filters on one of these labels rolls forward automatically when a month closes.
DEFAULT_MONTH = "Last closed month"
DEFAULT_YEAR = "Year of last closed month"

# These values repeat every year, so a filter on them cannot narrow the scanned date range.
_RECURRING_ATTRIBUTES = (
    """day_no weekday_no weekday_name iso_week is_first_day is_last_day quarter tertial
    month_no month_name month_short_name""".split()
)


def _get_attribute_type(attribute: str) -> str:
    """Infer a calendar attribute's Spark type from its name."""
    if attribute.startswith("is_"):
        return "boolean"
    if attribute.endswith(("_date", "_start")):
        return "date"
    is_string = "year_" in attribute or attribute.endswith(
        ("name", "label", "state", "code")
    )
    return "string" if is_string else "int"


@dataclass(frozen=True)
class Calendar:
    """The reportable date range. A month's books close on ``closing_day`` of the next month."""

    first: date
    last: date
    today: date
    closing_day: int = 11

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"the calendar starts on {self.first}, after its end on {self.last}"
            )

    @property
    def last_closed_day(self) -> date:
        """The last day of the latest month that is closed as of ``today``."""
        return last_closed_day(self.today, self.closing_day)

    @property
    def has_whole_months(self) -> bool:
        """Whether the calendar starts and ends on month boundaries."""
        return self.first.day == (self.last + timedelta(days=1)).day == 1

    def days(
        self, spark: SparkSession, attributes: Iterable[str] | None = None
    ) -> DataFrame:
        """Return one row per day, with its key ``time_sk`` and the given attributes (default: all)."""
        day = f"date_add({literal(self.first)}, int(id))"
        columns = self.attributes(day)
        if attributes is not None:
            columns = {name: columns[name] for name in attributes}
        offsets_df = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets_df.selectExpr(
            f"date_format({day}, 'yyyyMMdd') AS time_sk", *alias_expressions(columns)
        )

    def span(self, spark: SparkSession, where: Scope) -> tuple[date, date] | None:
        """Return the date range containing all rows that match a filter, or None if it sets none."""
        non_calendar_attributes = where.attributes - self.attributes().keys()
        date_filter = where.ignoring([*non_calendar_attributes, *_RECURRING_ATTRIBUTES])
        if not date_filter - Scope(HAS_DATE):
            return None
        days = f"sequence({literal(self.first)}, {literal(self.last)})"
        matches_null_date, min_date, max_date = (
            spark.sql(f"SELECT explode(array_append({days}, NULL)) AS calendar_date")
            .where(self.passes(date_filter))
            .selectExpr(
                "any(calendar_date IS NULL)", "min(calendar_date)", "max(calendar_date)"
            )
            .first()
        )
        return None if matches_null_date or min_date is None else (min_date, max_date)

    def passes(self, scope: Scope, day: Sql = "calendar_date") -> Sql:
        """Build a SQL predicate that tests a date against conditions on calendar attributes."""
        attributes = self.attributes(day)
        return scope.sql(
            lambda cond: cond.holds_for(
                attributes[cond.attribute], _get_attribute_type(cond.attribute)
            )
        )

    def attributes(self, day: Sql = "calendar_date") -> dict[str, Sql]:
        """Return the SQL expressions for all calendar attributes of a date."""
        return self.day_attributes(day) | self._month_attributes(day)

    def day_attributes(self, day: Sql = "calendar_date") -> dict[str, Sql]:
        """Return the SQL expressions for the attributes that vary within a month."""
        return {
            "calendar_date": day,
            "day_no": f"day({day})",
            "weekday_no": f"weekday({day}) + 1",
            "weekday_name": f"date_format({day}, 'EEEE')",
            "week_start": period_start(day, "week"),
            "iso_year": f"extract(YEAROFWEEK FROM {day})",
            "iso_week": f"weekofyear({day})",
            "year_week": f"extract(YEAROFWEEK FROM {day}) || printf('-W%02d', weekofyear({day}))",
            "is_first_day": f"day({day}) = 1",
            "is_last_day": is_month_end(day),
            "rel_day": periods_between(self.today, day, "day"),
            "rel_week": periods_between(self.today, day, "week"),
            "is_future": f"{day} > {literal(self.today)}",
        }

    def _month_attributes(self, day: Sql) -> dict[str, Sql]:
        month_name = f"date_format({day}, 'MMMM')"
        is_closed = f"{day} <= {literal(self.last_closed_day)}"
        is_default_month = f"{periods_between(self.last_closed_day, day, 'month')} = 0"
        is_default_year = f"year({day}) = {self.last_closed_day.year}"
        return {
            "year": f"year({day})",
            "quarter": f"quarter({day})",
            "tertial": tertial(day),
            "month_no": f"month({day})",
            "period_code": f"date_format({day}, 'yyyyMM')",
            "month_start": period_start(day, "month"),
            "quarter_start": period_start(day, "quarter"),
            "tertial_start": period_start(day, "tertial"),
            "month_name": month_name,
            "month_short_name": f"date_format({day}, 'MMM')",
            "year_tertial": f"concat(year({day}), ' T', {tertial(day)})",
            "rel_month": periods_between(self.today, day, "month"),
            "rel_quarter": periods_between(self.today, day, "quarter"),
            "rel_year": periods_between(self.today, day, "year"),
            "is_current_month": f"{periods_between(self.today, day, 'month')} = 0",
            "is_current_year": f"year({day}) = {self.today.year}",
            "month_state": f"decode({is_closed}, true, '{CLOSED_MONTH}', false, '{FUTURE_MONTH}')",
            "is_default_month": is_default_month,
            "is_default_year": is_default_year,
            "month_label": f"if({is_default_month}, '{DEFAULT_MONTH}', {month_name})",
            "year_label": f"if({is_default_year}, '{DEFAULT_YEAR}', string(year({day})))",
        }
