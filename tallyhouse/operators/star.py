"""A star schema: a fact table and the dimensions that its foreign keys reference.

A dimension is joined only if one of its attributes is requested. Fact rows with a null or unmatched
key are never dropped by the join: they belong to the blank member, whose attributes are all null.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import conditional_sum
from tallyhouse.functions.sql import Sql, alias_expressions
from tallyhouse.operators.calendar import Calendar
from tallyhouse.operators.joins import can_broadcast, needs_salting, salted_join
from tallyhouse.operators.scopes import EMPTY_SCOPE, Comparison, Condition, Scope
from tallyhouse.sources.folders import materialise


class UnknownAttributeError(ValueError):
    """Raised when a report references an attribute not found in the fact table or any dimension."""


class DimensionMembers(NamedTuple):
    """A dimension's rows, one per key, and whether they are known to be small enough to broadcast."""

    rows: DataFrame
    is_small: bool


@dataclass(frozen=True)
class Dimension:
    """A many-to-one relationship from a fact table's foreign key.

    ``members`` is called with the attributes that a report needs, and only if it needs any.
    """

    key: str
    attributes: Collection[str]
    members: Callable[[Collection[str]], DimensionMembers]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Dimension":
        """Create a dimension from a table with a unique key, using its other columns as attributes."""
        return cls(
            key,
            set(df.columns) - {key},
            lambda _: DimensionMembers(df, can_broadcast(df)),
        )


class ScopedSum(NamedTuple):
    """The sum of an SQL expression on fact columns, over the rows in a scope."""

    amount: Sql
    scope: Scope = EMPTY_SCOPE


@dataclass(frozen=True)
class StarSchema:
    """A fact table, its dimensions, and the calendar that its ``time_sk`` references."""

    fact: DataFrame
    dimensions: Sequence[Dimension]
    calendar: Calendar

    def rows(self, *columns: str, where: Condition = EMPTY_SCOPE) -> DataFrame:
        """Return the fact rows matching ``where``, with the requested fact columns and attributes."""
        lookups = _DimensionLookups(self, columns, Scope(where))
        df = lookups.join_small()
        if lookups.has_large:
            df = lookups.join_large(
                df.selectExpr(*lookups.still_needed(df)), lookups.fact
            )
        return df.selectExpr(*columns)

    @property
    def attributes(self) -> set[str]:
        """All fact columns and dimension attributes that a report can reference."""
        fact_columns = set(self.fact.columns)
        dimension_attributes = (
            dimension.attributes
            for dimension in self.dimensions
            if dimension.key in fact_columns
        )
        return fact_columns.union(
            *dimension_attributes,
            self.calendar.attributes() if "time_sk" in fact_columns else (),
        )

    def sums(
        self,
        sums: Mapping[str, ScopedSum],
        by: Sequence[str],
        where: Condition = EMPTY_SCOPE,
    ) -> DataFrame:
        """Compute all the sums together for each group that has rows matching ``where``.

        If a dimension is too large to broadcast, the fact table is pre-aggregated by its join key.
        The fact table is still scanned once, and only the subtotals are checked for skewed keys and
        shuffled for the join.
        """
        where = Scope(where)
        sums = {
            name: ScopedSum(amount, scope - where)
            for name, (amount, scope) in sums.items()
        }
        lookups = _DimensionLookups(
            self, by, where, Scope(*(scoped_sum.scope for scoped_sum in sums.values()))
        )

        def aggregate(
            df: DataFrame, keys: Sequence[str], scoped_sums: Mapping[str, ScopedSum]
        ) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(
                    conditional_sum(amount, name, scope.sql(lookups.outcome))
                    for name, (amount, scope) in scoped_sums.items()
                )
            )

        joined_df = lookups.join_small()
        if lookups.has_large:
            partial_sums = {
                name: ScopedSum(amount, lookups.early(scope))
                for name, (amount, scope) in sums.items()
            }
            subtotals_df = materialise(
                aggregate(joined_df, lookups.still_needed(joined_df), partial_sums),
                "subtotals",
            )
            joined_df = lookups.join_large(subtotals_df, subtotals_df)
            sums = {
                name: ScopedSum(name, lookups.late(scoped_sum.scope))
                for name, scoped_sum in sums.items()
            }
        return aggregate(joined_df, by, sums)

    def summaries(
        self,
        aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
        by: Sequence[str],
        where: Condition = EMPTY_SCOPE,
    ) -> DataFrame:
        """Like ``sums``, but for any mergeable aggregate. May return several partial rows per group.

        ``aggregate`` reduces fact rows by the keys passed to it, before any large dimension is
        joined.
        """
        lookups = _DimensionLookups(self, by, Scope(where))
        joined_df = lookups.join_small()
        if not lookups.has_large:
            return aggregate(joined_df, by)
        subtotals_df = materialise(
            aggregate(joined_df, lookups.still_needed(joined_df)), "subtotals"
        )
        return lookups.join_large(subtotals_df, subtotals_df)


class _DimensionLookups:
    """The dimension joins that add output attributes and comparison results to a fact table.

    Each comparison is evaluated once per dimension member rather than once per fact row, and joined
    to the fact table as a boolean column. Small dimensions are joined first so that their filters
    reduce the row count before any shuffle.
    """

    def __init__(
        self,
        star: StarSchema,
        output_columns: Sequence[str],
        where: Scope,
        scopes: Scope = EMPTY_SCOPE,
    ):
        self.fact = _filter_by_time_key_range(star, where)
        self._shown = output_columns
        self._where = where
        self._all_conditions = Scope(where, scopes)
        self._types = dict(star.fact.dtypes)
        fact_columns = set(self._types)
        comparisons = [
            c
            for c in self._all_conditions.comparisons
            if c.attribute not in fact_columns
        ]
        self._flags = {c: f"_test{index}" for index, c in enumerate(comparisons)}
        self._small: list[tuple[str, DataFrame]] = []
        self._large: list[tuple[str, DataFrame]] = []
        self._late_attributes: set[str] = set()

        required = dict.fromkeys([*(c.attribute for c in comparisons), *output_columns])
        for dimension, attributes in _group_attributes_by_dimension(
            star, [name for name in required if name not in fact_columns]
        ):
            dimension_df, is_small = dimension.members(attributes)
            columns = [
                dimension.key,
                *(name for name in attributes if name in output_columns),
            ]
            if dimension_comparisons := [
                c for c in comparisons if c.attribute in attributes
            ]:
                self._types = dict(dimension_df.dtypes) | self._types
                columns += alias_expressions(
                    {
                        self._flags[c]: self._holds(c, c.attribute)
                        for c in dimension_comparisons
                    }
                )
            joins = self._small if is_small else self._large
            joins.append((dimension.key, dimension_df.selectExpr(*columns)))
            if not is_small:
                self._late_attributes.update(attributes)

    @property
    def has_large(self) -> bool:
        """Whether any dimension in use is too large to broadcast."""
        return bool(self._large)

    def join_small(self) -> DataFrame:
        """Broadcast-join the small dimensions and apply the filters that need no large dimension."""
        df = self.fact
        for key, dimension_df in self._small:
            df = df.join(F.broadcast(dimension_df), key, "left")
        return self._keep(df, self.early(self._where))

    def join_large(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Join the large dimensions to fact rows or subtotals and apply the remaining filters.

        Join key frequencies for all the dimensions are counted in a single pass over ``keys_df``.
        """
        keys = list(dict.fromkeys(key for key, _ in self._large))
        keys_df, counts_by_key = keys_df.select(*keys), {}
        if needs_salting(keys_df):
            grouped = keys_df.groupingSets([[key] for key in keys], *keys)
            key_counts_df = materialise(grouped.count(), "keys")
            counts_by_key = {key: key_counts_df.dropna(subset=key) for key in keys}
        for key, dimension_df in self._large:
            df = salted_join(
                df, dimension_df, [key], census=keys_df, counts=counts_by_key.get(key)
            )
        return self._keep(df, self.late(self._where))

    def early(self, scope: Scope) -> Scope:
        """Return the conditions that can be evaluated before joining the large dimensions."""
        return scope.ignoring(self._late_attributes)

    def late(self, scope: Scope) -> Scope:
        """Return the conditions that depend on the large dimensions."""
        return scope - self.early(scope)

    def still_needed(self, df: DataFrame) -> list[str]:
        """Return the columns that must be carried through the joins to the large dimensions."""
        comparisons = self.late(self._all_conditions).comparisons
        required = {self._flags.get(c, c.attribute) for c in comparisons}
        required.update(self._shown, (key for key, _ in self._large))
        return [name for name in df.columns if name in required]

    def outcome(self, comparison: Comparison) -> Sql:
        """Build the SQL predicate that evaluates the comparison on a joined row."""
        if comparison in self._flags:
            return f"coalesce({self._flags[comparison]}, {self._holds(comparison, 'NULL')})"
        return self._holds(comparison, comparison.attribute)

    def _holds(self, comparison: Comparison, value: Sql) -> Sql:
        return comparison.holds_for(value, self._types[comparison.attribute])

    def _keep(self, df: DataFrame, scope: Scope) -> DataFrame:
        return df.where(scope.sql(self.outcome)) if scope else df


def _filter_by_time_key_range(star: StarSchema, where: Scope) -> DataFrame:
    """Filter on a ``time_sk`` range, since calendar filters cannot be pushed down through a join."""
    date_range = "time_sk" in star.fact.columns and star.calendar.span(
        star.fact.sparkSession, where
    )
    if not date_range:
        return star.fact
    return star.fact.where(
        f"time_sk >= '{date_range[0]:%Y%m%d}' AND time_sk <= '{date_range[1]:%Y%m%d}'"
    )


def _group_attributes_by_dimension(
    star: StarSchema, attributes: Sequence[str]
) -> list[tuple[Dimension, list[str]]]:
    """Group the attributes by the dimension that provides them, in order of first use."""
    spark = star.fact.sparkSession
    calendar = star.calendar
    date_dimension = Dimension(
        "time_sk",
        calendar.attributes(),
        lambda requested: DimensionMembers(calendar.days(spark, requested), True),
    )
    dimensions = [*star.dimensions, date_dimension]
    attributes_by_index: dict[int, list[str]] = {}
    for name in attributes:
        index = next(
            (
                i
                for i, dimension in enumerate(dimensions)
                if name in dimension.attributes
            ),
            None,
        )
        if index is None or dimensions[index].key not in star.fact.columns:
            raise UnknownAttributeError(
                f"{name!r} is not a column of the fact or its dimensions"
            )
        attributes_by_index.setdefault(index, []).append(name)
    return [(dimensions[index], names) for index, names in attributes_by_index.items()]
