"""Dimension table definitions: source tables and attribute names.

Attribute names are unique across the model, so reports can reference them without a table name.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.parsing import parse_integer
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.shaping import rename_columns


class TextLink(NamedTuple):
    """A relationship from a dimension to an outrigger dimension, joined on a text attribute."""

    attribute: str
    dimension: str
    target: str


@dataclass(frozen=True)
class DimensionTable:
    """Load specification for a dimension. ``grows`` marks those that scale with the business."""

    name: str
    source: str
    key: str
    renames: Mapping[str, str]
    row_filter: str | None = None
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    link: TextLink | None = None
    grows: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names of the loaded table."""
        return [
            *(self.renames.get(name, name) for name in SOURCE_SCHEMAS[self.source]),
            *self.derived,
        ]

    def load(self, source: DataFrame) -> DataFrame:
        """Build the dimension: filter the source, rename its columns and add derived columns."""
        df = source.where(self.row_filter) if self.row_filter else source
        df = rename_columns(df, self.renames)
        if self.derived:
            df = df.withColumns(
                {name: build_column() for name, build_column in self.derived.items()}
            )
        return df

    def as_source(self, dimension_df: DataFrame) -> DataFrame:
        """Convert a loaded dimension back to its source schema."""
        columns = SOURCE_SCHEMAS[self.source]
        return dimension_df.select(
            *(self.renames.get(name, name) for name in columns)
        ).toDF(*columns)


def _define_dimension(
    name: str, source: str, shared_columns: str, **options
) -> DimensionTable:
    """Define a dimension, prefixing only the column names it shares with other tables."""
    renames = {column: f"{name}_{column}" for column in shared_columns.split()}
    return DimensionTable(name, source, f"{name}_sk", renames, **options)


def _define_code_list_dimension(
    name: str, renames: Mapping[str, str] | None = None, keep: str = "true", **options
) -> DimensionTable:
    """Define a dimension from one list in ``code_lists``.

    Columns are named ``<list>_<column>`` unless overridden in ``renames``.
    """
    column_mapping = {
        column: f"{name}_{column}" for column in SOURCE_SCHEMAS["code_lists"]
    }
    column_mapping |= {"code_sk": f"{name}_sk", **(renames or {})}
    row_filter = f"list_name = '{name}' AND {keep}"
    return DimensionTable(
        name,
        "code_lists",
        column_mapping["code_sk"],
        column_mapping,
        row_filter,
        **options,
    )


DIMENSIONS = {
    table.name: table
    for table in (
        _define_dimension(
            "account",
            "accounts",
            "flag_mgmt flag_ext flag_cc flag_au",
            link=TextLink("pnl_group", "statement_line", "line_name"),
        ),
        _define_dimension(
            "cost_centre",
            "cost_centres",
            "label property_no flag_mgmt flag_ext",
            link=TextLink("cost_centre_property_no", "property", "property_no"),
            grows=True,
        ),
        _define_dimension("project", "projects", "flag_mgmt flag_ext", grows=True),
        _define_code_list_dimension("company"),
        _define_code_list_dimension("segment"),
        _define_code_list_dimension(
            "counterparty",
            {"group_code": "elimination_level"},
            derived={"counterparty_no": lambda: parse_integer("counterparty_code")},
        ),
        _define_code_list_dimension("follow_up"),
        _define_code_list_dimension(
            "activity",
            {"group_code": "main_activity", "group_name": "main_activity_name"},
        ),
        _define_code_list_dimension("function"),
        _define_code_list_dimension("voucher_type"),
        _define_code_list_dimension("kind"),
        _define_code_list_dimension(
            "vat_code", {"code": "vat_code", "vat_percent": "vat_percent"}
        ),
        _define_code_list_dimension("vat_system"),
        _define_code_list_dimension("customer", keep="code IS DISTINCT FROM ''"),
        _define_code_list_dimension(
            "statement_line",
            {
                "code_sk": "line_sk",
                "name": "line_name",
                "row_index": "row_index",
                "is_subtotal": "is_subtotal",
            },
        ),
        _define_code_list_dimension(
            "property",
            {
                "code": "property_no",
                "group_code": "district_code",
                "group_name": "district",
            },
            keep="is_current = 1",
        ),
    )
}

# Additional attributes for two of the ledger's foreign keys. Stored only on a full model refresh.
REGISTERS = {
    "supplier": DimensionTable("supplier", "suppliers", "supplier_sk", {}, grows=True),
    "project_detail": DimensionTable(
        "project_detail", "project_details", "project_sk", {}, grows=True
    ),
}

# Maps each label attribute to the attribute it is sorted by.
SORT_KEYS = {
    "line_name": "row_index",
    "account_name": "account_no",
    **{f"level{level}_name": f"level{level}_id" for level in range(1, 6)},
    "segment_name": "segment_code",
    "kind_name": "kind_code",
    "counterparty_name": "counterparty_no",
    "main_activity_name": "main_activity",
    "district": "district_code",
    "phase": "phase_order",
    "weekday_name": "weekday_no",
    **dict.fromkeys(("month_name", "month_short_name", "month_label"), "month_no"),
    "year_label": "year",
}

_OUTRIGGER_DIMENSIONS = {
    table.link.dimension for table in DIMENSIONS.values() if table.link
}

# Dimensions referenced directly by a foreign key in the ledger.
LEDGER_DIMENSIONS = [
    table for name, table in DIMENSIONS.items() if name not in _OUTRIGGER_DIMENSIONS
]
