"""The model's tables, either derived from the sources on demand or read from a published snapshot."""

from collections.abc import Collection
from copy import copy
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import ledger
from tallyhouse.model.dimensions import (
    DIMENSIONS,
    LEDGER_DIMENSIONS,
    REGISTERS,
    SORT_KEYS,
    DimensionTable,
)
from tallyhouse.operators.calendar import Calendar
from tallyhouse.operators.joins import can_broadcast, lookup_by_text
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.star import Dimension, DimensionMembers, StarSchema
from tallyhouse.operators.stocks import SemiAdditiveMeasure
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.shaping import union_by_name, conform_to_schema
from tallyhouse.sources.store import VersionedTableStore
from tallyhouse.sources.warehouse import FileWarehouse, Warehouse

# The default calendar for jobs. "Today" is an input rather than the system date, so that reports
# are reproducible.
CALENDAR = Calendar(
    first=date(2020, 1, 1), last=date(2026, 12, 31), today=date(2025, 9, 15)
)

TABLES = (
    *("ledger", "budget", "order_list", "floor_area", "maintenance_rule", "calendar"),
    *DIMENSIONS,
    *REGISTERS,
)

# Sources published in full, because the model's tables omit some of their rows or columns.
RETAINED_SOURCES = ("budget_lines", "code_lists")

# Stored alongside the ledger to track the posting files loaded by its last full refresh.
LEDGER_FILES = "ledger_files"

# Fixed-size dimensions are broadcast up to this size even if the session's threshold is lower.
_FIXED_LIST_BYTES = 4 << 20


class Model:
    """The model as a set of lazy views over a warehouse. Only the tables a job uses are read.

    A source's files are listed on first use; open a new model to see files that arrive later.
    """

    def __init__(self, warehouse: Warehouse, calendar: Calendar = CALENDAR):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.calendar = calendar
        self._read = warehouse.load
        self._sources: dict[str, DataFrame] = {}

    def on(self, calendar: Calendar) -> Self:
        """Return a copy of the model that uses the given calendar."""
        model = copy(self)
        model.calendar = calendar
        return model

    def checked(self) -> "Model":
        """Return a model that reads the sources directly and validates each against its schema."""
        return Model(self.warehouse, self.calendar)

    def pinned(self) -> Self:
        """Return a model that gives several reports the same rows, even if the sources change.

        File sources are already listed only once. Other sources are materialised on first use.
        """
        if isinstance(self.warehouse, FileWarehouse):
            return self
        model = copy(self)
        model._sources = {}
        model._read = lambda name: materialise(self.source(name), name)
        return model

    def source(self, name: str) -> DataFrame:
        """Return a source table, including the columns that the model's own tables omit."""
        if name not in self._sources:
            self._sources[name] = self._read(name)
        return self._sources[name]

    def table(self, name: str) -> DataFrame:
        """Return one of ``TABLES`` by name."""
        match name:
            case "ledger":
                return self.ledger(*ledger.SCENARIOS)
            case "budget":
                return ledger.prepare_budget(self.source("budget_lines"))
            case "order_list":
                return ledger.prepare_order_list(self.source("order_list"))
            case "floor_area":
                return self.source("floor_areas")
            case "maintenance_rule":
                return self.source("maintenance_rules")
            case "calendar":
                return self.calendar.days(self.spark)
        dimension = (DIMENSIONS | REGISTERS)[name]
        return dimension.load(self.source(dimension.source))

    def labels(self, label: str) -> DataFrame:
        """Return a label column from ``SORT_KEYS`` and its sort key, one row per dimension member."""
        for table in (DIMENSIONS | REGISTERS).values():
            if label in table.columns:
                return self.table(table.name).select(label, SORT_KEYS[label])
        return self.calendar.days(self.spark).select(label, SORT_KEYS[label])

    def ledger(self, *scenarios: str) -> DataFrame:
        """Return the ledger rows for the given scenarios."""
        loaders = {
            ledger.ACTUALS: lambda: ledger.postings_to_ledger(self.source("postings")),
            ledger.BUDGET: lambda: ledger.budget_to_ledger(self.table("budget")),
            ledger.OPENING: lambda: ledger.opening_balances_to_ledger(
                self.source("opening_balances")
            ),
            ledger.ORDERS: lambda: ledger.order_list_to_ledger(
                self.table("order_list")
            ),
        }
        return union_by_name(*(loaders[scenario]() for scenario in scenarios))

    def star(self, *scenarios: str) -> StarSchema:
        """Build a star schema over the ledger rows for the given scenarios (default: all)."""
        return self.star_of(self.ledger(*(scenarios or ledger.SCENARIOS)))

    def star_for(self, *measures: Measure) -> StarSchema:
        """Build a star schema over only the scenarios that the measures require."""
        amounts = (
            expr
            for measure in measures
            for expr in (measure.amount, measure.per)
            if expr
        )
        return self.star(*ledger.get_required_scenarios(amounts))

    def floor_area(self) -> SemiAdditiveMeasure:
        """Return the lettable area, which is measured per cost centre and letting segment."""
        area_star = self.star_of(self.table("floor_area"))
        return SemiAdditiveMeasure(
            area_star, ("cost_centre_sk", "segment_sk"), "area_m2"
        )

    def star_of(self, fact: DataFrame) -> StarSchema:
        """Build a star schema from the model's dimensions and any fact table with ledger keys.

        In addition to its columns, each dimension exposes ``<dimension>_member``: the key if it
        matches a member, or null if the row maps to the blank member.
        """
        dimensions = []
        for table in (*LEDGER_DIMENSIONS, *REGISTERS.values()):
            attributes = {*table.columns, f"{table.name}_member"} - {table.key}
            if table.link:
                attributes.update(DIMENSIONS[table.link.dimension].columns)
            dimensions.append(
                Dimension(table.key, attributes, partial(self._members, table))
            )
        return StarSchema(fact, dimensions, self.calendar)

    def _members(
        self, table: DimensionTable, attributes: Collection[str]
    ) -> DimensionMembers:
        members_df = self.table(table.name)
        is_broadcastable = can_broadcast(
            members_df, 0 if table.grows else _FIXED_LIST_BYTES
        )
        if not is_broadcastable:
            used_cols = {table.key, *attributes, table.link and table.link.attribute}
            is_broadcastable = can_broadcast(
                members_df.selectExpr(*used_cols.intersection(table.columns))
            )
        if f"{table.name}_member" in attributes:
            members_df = members_df.withColumn(f"{table.name}_member", F.col(table.key))
        linked_dim = table.link and DIMENSIONS[table.link.dimension]
        if linked_dim and (
            linked_cols := [name for name in attributes if name in linked_dim.columns]
        ):
            link_col, _, text_col = table.link
            linked_df = self.table(linked_dim.name).selectExpr(
                *sorted({linked_dim.key, text_col, *linked_cols})
            )
            members_df = lookup_by_text(
                members_df,
                link_col,
                linked_df,
                text_col,
                linked_dim.key,
                _FIXED_LIST_BYTES,
            )
            is_broadcastable = is_broadcastable and can_broadcast(
                linked_df, _FIXED_LIST_BYTES
            )
        return DimensionMembers(members_df, is_broadcastable)


class PublishedModel(Model):
    """A snapshot published by a model refresh. All its tables come from the same refresh.

    Sources are also read from the snapshot, so reports are isolated from changes in the warehouse.
    Only the payroll tables, which are not part of the model, are read from the warehouse.
    """

    def __init__(self, warehouse: Warehouse, path: str):
        self._store = VersionedTableStore(warehouse.spark, path)
        calendar_dates_df = self._store.read("calendar").select(
            F.min("calendar_date"),
            F.max("calendar_date"),
            F.max(F.date_sub("calendar_date", "rel_day")),
        )
        super().__init__(warehouse, Calendar(*calendar_dates_df.first()))

    def source(self, name: str) -> DataFrame:
        match name:
            case "postings":
                df = self.ledger(ledger.ACTUALS)
            case "opening_balances":
                df = self.ledger(ledger.OPENING)
            case "floor_areas" | "maintenance_rules":
                df = self.table(name.removesuffix("s"))
            case _ if name in ("order_list", *RETAINED_SOURCES):
                df = self._store.read(name)
            case _ if table := (DIMENSIONS | REGISTERS).get(name.removesuffix("s")):
                df = table.as_source(self.table(table.name))
            case _:
                return super().source(name)
        return conform_to_schema(df, SOURCE_SCHEMAS[name], f"the published {name}")

    def table(self, name: str) -> DataFrame:
        return self._store.read(name)

    def ledger(self, *scenarios: str) -> DataFrame:
        return self.table("ledger").where(F.col("scenario").isin(*scenarios))


Source = str | Warehouse | Model


def open_model(spark: SparkSession, source: Source, today: date | None = None) -> Model:
    """Open the model for a job's source: a folder of Parquet extracts, a warehouse or a model."""
    if not isinstance(source, Model):
        source = Model(
            source if isinstance(source, Warehouse) else FileWarehouse(spark, source)
        )
    return source.on(replace(source.calendar, today=today)) if today else source
