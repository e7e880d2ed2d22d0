"""Filter conditions that define which ledger rows a figure covers.

A scope is a list of conditions on attributes. It is stored as data rather than as a Column because
a report needs to know which attributes it references: they determine which dimensions are joined
and which of the report's own filters the scope overrides.

Conditions never evaluate to null. A null number compares as 0 and a null string as empty, so a row
with no dimension member matches "not 2" and "below 7", but not "equals 1". String comparisons are
case-insensitive but sensitive to accents and whitespace. Constants are cast to the attribute's type.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from tallyhouse.functions.sql import Sql, Value, literal

ComparisonResolver = Callable[["Comparison"], Sql]


def _resolve_on_attribute(comparison: "Comparison") -> Sql:
    return comparison.holds_for(comparison.attribute)


class Condition(ABC):
    """A row predicate. Use ``a | b`` for logical OR and ``~a`` for negation."""

    @property
    @abstractmethod
    def comparisons(self) -> tuple["Comparison", ...]:
        """The single-attribute comparisons that make up this condition."""

    @abstractmethod
    def sql(self, resolver: ComparisonResolver = _resolve_on_attribute) -> Sql:
        """Render the condition as SQL. By default, attributes resolve to columns of the same name."""

    @property
    def attributes(self) -> frozenset[str]:
        """The attributes that this condition references."""
        return frozenset(comparison.attribute for comparison in self.comparisons)

    @property
    def overrides(self) -> frozenset[str]:
        """The attributes whose report filter and axis this condition overrides in a figure's scope."""
        return self.attributes

    def __or__(self, other: "Condition") -> "Condition":
        return ~Scope(~self, ~other)

    def __invert__(self) -> "Condition":
        return _NegatedCondition(self)


@dataclass(frozen=True)
class Comparison(Condition):
    """A predicate on a single attribute. Create one with ``equals``, ``below``, etc."""

    attribute: str
    template: str
    values: tuple[Value, ...] = ()

    @property
    def comparisons(self) -> tuple["Comparison", ...]:
        return (self,)

    def sql(self, resolver: ComparisonResolver = _resolve_on_attribute) -> Sql:
        return resolver(self)

    def holds_for(self, value: Sql, data_type: str | None = None) -> Sql:
        """Build the SQL predicate for ``value``. ``data_type`` is the attribute's Spark type."""
        values = (
            [self._read_as(data_type, constant) for constant in self.values]
            if data_type
            else self.values
        )
        literals = [literal(constant) for constant in values]
        match values:
            case [str(), *_]:
                value = f"lower(coalesce(string({value}), ''))"
                literals = [f"lower({sql_literal})" for sql_literal in literals]
            case [date(), *_]:
                value = f"coalesce({value}, {literal(date.min)})"
            case [bool(), *_]:
                value = f"coalesce({value}, false)"
            case [_, *_]:
                value = f"coalesce({value}, 0)"
        return (
            f"({self.template.format(*literals, value=value, all=', '.join(literals))})"
        )

    def _read_as(self, data_type: str, constant: Value) -> Value:
        """Cast the constant to the attribute's type, raising if the cast is invalid or ambiguous."""
        text = str(constant)
        is_ordering = "<" in self.template or ">" in self.template
        if data_type == "string" or self.template.startswith("startswith"):
            # Reject ordering a string by a number: lexicographically, 9 sorts after 10.
            if isinstance(constant, str | date) or not is_ordering:
                return text
        elif data_type == "boolean":
            if text.lower() in ("true", "false"):
                return text.lower() == "true"
        elif data_type.startswith(("date", "timestamp")):
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
                return date.fromisoformat(text)
        elif re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text):
            return Decimal(text)
        raise ValueError(
            f"{self.attribute} is of type {data_type}, which {constant!r} does not fit"
        )


@dataclass(frozen=True)
class _NegatedCondition(Condition):
    condition: Condition

    @property
    def comparisons(self) -> tuple[Comparison, ...]:
        return self.condition.comparisons

    def sql(self, resolver: ComparisonResolver = _resolve_on_attribute) -> Sql:
        return f"(NOT {self.condition.sql(resolver)})"


@dataclass(frozen=True)
class _NarrowingCondition(Condition):
    condition: Condition

    @property
    def comparisons(self) -> tuple[Comparison, ...]:
        return self.condition.comparisons

    @property
    def overrides(self) -> frozenset[str]:
        return frozenset()

    def sql(self, resolver: ComparisonResolver = _resolve_on_attribute) -> Sql:
        return self.condition.sql(resolver)


@dataclass(frozen=True, init=False)
class Scope(Condition):
    """A set of conditions combined with logical AND."""

    conditions: tuple[Condition, ...]

    def __init__(self, *conditions: Condition):
        flattened = (
            operand
            for condition in conditions
            for operand in (
                condition.conditions if isinstance(condition, Scope) else [condition]
            )
        )
        object.__setattr__(self, "conditions", tuple(dict.fromkeys(flattened)))

    @property
    def comparisons(self) -> tuple[Comparison, ...]:
        all_comparisons = (
            comparison
            for condition in self.conditions
            for comparison in condition.comparisons
        )
        return tuple(dict.fromkeys(all_comparisons))

    def sql(self, resolver: ComparisonResolver = _resolve_on_attribute) -> Sql:
        return f"({' AND '.join(condition.sql(resolver) for condition in self.conditions) or 'true'})"

    @property
    def overrides(self) -> frozenset[str]:
        return frozenset().union(
            *(condition.overrides for condition in self.conditions)
        )

    def ignoring(self, attributes: Collection[str]) -> "Scope":
        """Return a scope without the conditions that reference any of the given attributes."""
        return Scope(
            *(
                condition
                for condition in self.conditions
                if condition.attributes.isdisjoint(attributes)
            )
        )

    def overridden_by(self, inner: "Scope") -> "Scope":
        """Merge both scopes, with ``inner`` taking precedence on the attributes it overrides."""
        merged = Scope(self.ignoring(inner.overrides), inner)
        # When a condition on a replaces "a or b", any outer condition on b must stay overridden.
        return Scope(merged, *map(whatever, sorted(self.overrides - merged.overrides)))

    def __sub__(self, other: "Scope") -> "Scope":
        return Scope(
            *(
                condition
                for condition in self.conditions
                if condition not in other.conditions
            )
        )

    def __bool__(self) -> bool:
        return bool(self.conditions)


EMPTY_SCOPE = Scope()


def get_common_scope(scopes: Iterable[Scope]) -> Scope:
    """Return the conditions shared by all of the scopes."""
    return reduce(lambda shared, scope: shared - (shared - scope), scopes)


def keep_filters(*conditions: Condition) -> Condition:
    """Wrap conditions so that, in a scope, they narrow a report's filter and axes without overriding."""
    return _NarrowingCondition(Scope(*conditions))


def equals(attribute: str, value: Value, *others: Value) -> Comparison:
    """Match rows where the attribute equals any of the values."""
    return Comparison(attribute, "{value} IN ({all})", (value, *others))


def is_not(attribute: str, value: Value, *others: Value) -> Comparison:
    """Match rows where the attribute equals none of the values."""
    return Comparison(attribute, "{value} NOT IN ({all})", (value, *others))


def below(attribute: str, limit: Value) -> Comparison:
    """Match rows where the attribute is less than the limit."""
    return Comparison(attribute, "{value} < {0}", (limit,))


def above(attribute: str, limit: Value) -> Comparison:
    """Match rows where the attribute is greater than the limit."""
    return Comparison(attribute, "{value} > {0}", (limit,))


def between(attribute: str, lowest: Value, highest: Value) -> Comparison:
    """Match rows where the attribute is within the inclusive range."""
    return Comparison(attribute, "{value} >= {0} AND {value} <= {1}", (lowest, highest))


def starts_with(attribute: str, start: str) -> Comparison:
    """Match rows where the attribute starts with the given prefix."""
    return Comparison(attribute, "startswith({value}, {0})", (start,))


def known(attribute: str) -> Comparison:
    """Match rows where the attribute is not null."""
    return Comparison(attribute, "isnotnull({value})")


def whatever(attribute: str) -> Comparison:
    """Match any value. In a scope, this removes the report's filter and axis on the attribute."""
    return Comparison(attribute, "true")
