"""Lay out computed cells for display: unpivot items into rows and assign sort positions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import Sql, alias_expressions
from tallyhouse.operators.joins import join_coarser_cells


def unpivot_items(
    cells_df: DataFrame, keys: Sequence[Sql], items: Iterable[Mapping[str, Sql]]
) -> DataFrame:
    """Return one row per cell and item. Each item maps the output columns to SQL expressions."""
    structs = (f"struct({', '.join(alias_expressions(item))})" for item in items)
    return cells_df.selectExpr(*keys, f"inline(array({', '.join(structs)}))")


def sort_position(partition_cols: Sequence[str], sort_keys: Sequence[str]) -> Column:
    """Return a row's 1-based dense rank within its partition, ordered by the labels' sort keys.

    Nulls sort first, strings sort by code point, and ties share a rank.
    """
    return F.dense_rank().over(Window.partitionBy(*partition_cols).orderBy(*sort_keys))


def with_label_position(cells_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add ``<label>_position``, given the label and sort key of each dimension member.

    A label shared by several members sorts by their minimum key. A null label sorts first, as 0.
    """
    label_col, sort_key = members_df.columns
    position_col = f"{label_col}_position"
    min_keys_df = (
        members_df.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(F.min(sort_key).alias(sort_key))
    )
    positions_df = min_keys_df.select(
        label_col, sort_position([], [sort_key]).alias(position_col)
    )
    return join_coarser_cells(cells_df, positions_df, [label_col]).fillna(
        {position_col: 0}
    )
