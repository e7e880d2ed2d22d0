"""Measures and statement lines, which define the values shown in report cells."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from tallyhouse.functions.blanks import safe_divide_sql
from tallyhouse.functions.formats import INTEGER_FORMAT, NumberFormat
from tallyhouse.functions.sql import Sql
from tallyhouse.operators.scopes import EMPTY_SCOPE, Condition, Scope


@dataclass(frozen=True)
class Measure:
    """The sum of ``amount`` over the rows in scope, divided by the sum of ``per`` if that is given.

    Both are SQL expressions over fact columns. A measure with no input values is null, so a count,
    written as the sum of ``1``, is null rather than 0 when there are no rows. The name determines
    whether scaling and the positive sign apply.
    """

    name: str
    amount: Sql
    per: Sql | None = None
    scope: Scope = EMPTY_SCOPE
    format: NumberFormat = INTEGER_FORMAT

    def within(self, *outer_conditions: Condition) -> "Measure":
        """Return the measure with extra conditions. Its own scope overrides them per attribute."""
        return replace(self, scope=Scope(*outer_conditions).overridden_by(self.scope))


class MeasureComponents(NamedTuple):
    """The columns that hold a measure's numerator and optional denominator.

    Sums are additive across members and periods, but ratios are not. Subtotals and windows
    therefore aggregate each component separately, and the division comes last.
    """

    amount: str
    per: str | None = None

    def value(
        self, resolve_column: Callable[[str], str] = lambda component: component
    ) -> Sql:
        """Build the measure's SQL. ``resolve_column`` maps a component to its aggregated column."""
        if self.per is None:
            return resolve_column(self.amount)
        return safe_divide_sql(resolve_column(self.amount), resolve_column(self.per))


@dataclass(frozen=True)
class Term:
    """The report's measure within a scope. If set, ``measure`` overrides the report's measure."""

    scope: Scope
    measure: Measure | None = None
    sign: int = 1

    def __neg__(self) -> "Term":
        return replace(self, sign=-self.sign)


@dataclass(frozen=True)
class Line:
    """A business segment or statement line: a sum of terms, with nulls as 0 unless all are null.

    Terms may overlap, and so may the lines of a statement.
    """

    name: str
    terms: tuple[Term, ...]
    is_total: bool = False
    never_blank: bool = False

    @classmethod
    def of(cls, name: str, *conditions: Condition) -> "Line":
        """Create a line that shows the report's measure filtered by the conditions."""
        return cls(name, (Term(Scope(*conditions)),))

    @classmethod
    def total(cls, name: str, *lines: "Line", never_blank: bool = False) -> "Line":
        """Create a total line that sums other lines."""
        return cls(
            name,
            tuple(term for line in lines for term in line.terms),
            True,
            never_blank,
        )
