"""Source data checks: freshness, type validity and referential integrity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import coalesce_zero
from tallyhouse.functions.parsing import parse_date_key, parse_integer
from tallyhouse.functions.sql import literal
from tallyhouse.model import Model, Source, open_model
from tallyhouse.model.dimensions import DIMENSIONS, LEDGER_DIMENSIONS, DimensionTable
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.layout import unpivot_items
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.shaping import union_by_name, build_cast_expressions
from tallyhouse.sources.store import publish_table

_IMPORTED_SOURCES = ("postings", "budget_lines")
_DATED_SOURCES = (*_IMPORTED_SOURCES, "opening_balances", "order_list", "floor_areas")
_VIOLATION_COLUMNS = ("table_name", "column_name", "raw_value", "problem")
_COUNTED_DIMENSIONS = ("account", "customer", "project")


def load_error_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count source values that fail to parse or match no calendar date, so they can be fixed.

    The invalid rows are written as JSON to the ``load_errors`` table.
    """
    model = open_model(spark, source)
    date_keys = F.broadcast(model.calendar.days(spark, ()).toDF("raw_value"))
    is_date = F.isnotnull(parse_date_key("raw_value"))
    date_error_type = F.when(is_date, "outside_calendar").otherwise("unreadable")
    invalid_date_dfs = [
        _select_non_null_values(model.source(table), table, "time_sk")
        .join(date_keys, "raw_value", "left_anti")
        .withColumn("problem", date_error_type)
        for table in _DATED_SOURCES
    ]
    counterparties = model.source("code_lists").where(
        DIMENSIONS["counterparty"].row_filter
    )
    invalid_code_df = (
        _select_non_null_values(counterparties, "code_lists", "code")
        .where(F.isnull(parse_integer("raw_value")))
        .withColumn("problem", F.lit("unreadable"))
    )
    errors = union_by_name(
        *map(_with_row_as_json, [*invalid_date_dfs, invalid_code_df])
    )
    published = publish_table(errors, "load_errors", target)
    return published.groupBy(*_VIOLATION_COLUMNS).agg(F.count("*").alias("row_count"))


def _select_non_null_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Return the rows where ``column`` is not null, adding its value as a string."""
    return df.where(f"{column} IS NOT NULL").selectExpr(
        f"{literal(table)} AS table_name",
        f"{literal(column)} AS column_name",
        f"string({column}) AS raw_value",
        "*",
    )


def _with_row_as_json(faults: DataFrame) -> DataFrame:
    source_columns = ", ".join(
        name for name in faults.columns if name not in _VIOLATION_COLUMNS
    )
    return faults.selectExpr(
        *_VIOLATION_COLUMNS, f"to_json(struct({source_columns})) AS source_row"
    )


def source_type_audit(
    spark: SparkSession, source: Source, names: Sequence[str] = _DATED_SOURCES
) -> DataFrame:
    """Report each column's stored types and how many values fail to cast to the declared type.

    Returns one row per column and stored type. ``null_cells`` counts nulls in the source;
    ``unreadable_cells`` counts non-null values, such as ``example_value``, that load as null.
    """
    warehouse = open_model(spark, source).warehouse
    parts = (
        (name, df)
        for name in names
        for df in warehouse.parts(name, SOURCE_SCHEMAS[name])
    )
    counts = [
        F.sum(name).alias(name)
        for name in ("row_count", "null_cells", "unreadable_cells")
    ]
    return (
        union_by_name(*(_profile_columns(name, df) for name, df in parts))
        .groupBy("source_name", "column_name", "declared_type", "stored_type")
        .agg(*counts, F.min("example_value").alias("example_value"))
    )


def _profile_columns(source_name: str, df: DataFrame) -> DataFrame:
    """Profile files that share a schema in a single scan, returning one row per column."""
    stored_types = dict(df.dtypes)
    aggs = [F.count("*").alias("_rows")]
    items = []
    casts = build_cast_expressions(df, SOURCE_SCHEMAS[source_name])
    for name, declared_type in SOURCE_SCHEMAS[source_name].items():
        aggs.append(F.count(name).alias(f"_filled_{name}"))
        if name in casts:
            invalid_value = F.when(casts[name].isNull(), F.col(name).cast("string"))
            aggs += [
                F.count(invalid_value).alias(f"_lost_{name}"),
                F.min(invalid_value).alias(f"_example_{name}"),
            ]
        items.append(
            {
                "source_name": literal(source_name),
                "column_name": literal(name),
                "declared_type": literal(declared_type),
                "stored_type": literal(stored_types[name]),
                "row_count": "_rows",
                "null_cells": f"_rows - _filled_{name}",
                "unreadable_cells": f"_lost_{name}" if name in casts else "0L",
                "example_value": (
                    f"_example_{name}" if name in casts else "string(NULL)"
                ),
            }
        )
    return unpivot_items(df.agg(*aggs), [], items)


def data_freshness(
    spark: SparkSession, source: Source, today: date | None = None
) -> DataFrame:
    """Report when actuals and budgets were last imported, overall and per company."""
    model = open_model(spark, source, today)
    source_dfs = (
        model.source(name).selectExpr(
            f"'{name}' AS source_name", "company_sk", "created"
        )
        for name in _IMPORTED_SOURCES
    )
    return (
        union_by_name(*source_dfs)
        .groupBy("source_name", "company_sk")
        .agg(F.count("*").alias("row_count"), F.max("created").alias("latest_import"))
        .selectExpr(
            "*",
            "max(latest_import) OVER (PARTITION BY source_name) AS source_latest_import",
            f"datediff({literal(model.calendar.today)}, latest_import) AS age_days",
        )
    )


def _union_dimension_keys(model: Model, tables: list[DimensionTable]) -> DataFrame:
    """Return every dimension member's ``key``, with its table's index in ``tables`` as ``link``."""
    return union_by_name(
        *(
            model.table(table.name).selectExpr(
                f"{index} AS link", f"{table.key} AS key", "true AS is_member"
            )
            for index, table in enumerate(tables)
        )
    )


def _explode_foreign_keys(tables: list[DimensionTable]) -> Column:
    """Explode foreign keys into ``(link, key)`` rows, matching ``_union_dimension_keys``."""
    return F.posexplode(F.array(*(table.key for table in tables))).alias("link", "key")


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count fact rows that map to each dimension's blank member due to a null or orphan key."""
    model = open_model(spark, source)
    exploded_keys = _explode_foreign_keys(LEDGER_DIMENSIONS)
    fact_keys = union_by_name(
        *(
            model.source(name).select(F.lit(index).alias("table"), exploded_keys)
            for index, name in enumerate(_IMPORTED_SOURCES)
        )
    )
    key_counts = (
        fact_keys.groupBy("table", "link", "key")
        .count()
        .join(_union_dimension_keys(model, LEDGER_DIMENSIONS), ["link", "key"], "left")
    )
    all_relationships = spark.range(len(_IMPORTED_SOURCES), numPartitions=1).selectExpr(
        "int(id) AS table",
        f"explode(sequence(0, {len(LEDGER_DIMENSIONS) - 1})) AS link",
    )
    is_orphan = F.isnotnull("key") & F.isnull("is_member")

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("count"))))

    return (
        union_by_name(key_counts, all_relationships)
        .groupBy(
            F.get(F.lit(list(_IMPORTED_SOURCES)), "table").alias("table_name"),
            F.get(F.lit([table.key for table in LEDGER_DIMENSIONS]), "link").alias(
                "key_column"
            ),
        )
        .agg(
            count_rows_where(F.isnull("key")).alias("null_rows"),
            count_rows_where(F.col("is_member")).alias("matched_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def dimension_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts, customers and projects, in total and as referenced by each year's postings.

    Filters propagate only from a dimension to the ledger, so ``member_count`` ignores the year.
    """
    model = open_model(spark, source)
    tables = [DIMENSIONS[name] for name in _COUNTED_DIMENSIONS]
    years = range(model.calendar.first.year, model.calendar.last.year + 1)
    postings = model.star(ACTUALS).rows(
        "year", *(table.key for table in tables), where=HAS_DATE
    )
    members = (
        union_by_name(
            postings.select("year", _explode_foreign_keys(tables)),
            _union_dimension_keys(model, tables),
        )
        .groupBy("link", "key")
        .agg(
            F.max("is_member").alias("is_member"),
            *(F.max(F.col("year") == year).alias(f"used_{year}") for year in years),
        )
        .where("is_member")
    )
    all_dimensions = spark.range(len(tables), numPartitions=1).selectExpr(
        "int(id) AS link"
    )
    flag_columns = ["is_member", *(f"used_{year}" for year in years)]
    counts = (
        union_by_name(members, all_dimensions)
        .groupBy(F.get(F.lit(list(_COUNTED_DIMENSIONS)), "link").alias("dimension"))
        .agg(*(F.nullifzero(F.count_if(name)).alias(name) for name in flag_columns))
    )
    year_items = (
        {"year": str(year), "member_count": "is_member", "used_count": f"used_{year}"}
        for year in years
    )
    return unpivot_items(counts, ["dimension"], year_items)


def account_level_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts mapped to each of the five levels of the P&L hierarchy."""
    accounts = open_model(spark, source).table("account")
    group_keys = [F.lower(name).alias(name) for name in ("account_type", "pnl_group")]
    level_counts = [
        F.nullifzero(F.count(f"level{level}_id")).alias(f"level{level}_count")
        for level in range(1, 6)
    ]
    return accounts.groupBy(*group_keys).agg(
        F.count("*").alias("account_count"), *level_counts
    )
