"""Two-stage aggregations, where the second stage runs on pre-aggregated rows."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import safe_divide_sql
from tallyhouse.functions.money import narrow_totals, conditional_sum, sum_subtotals
from tallyhouse.functions.sql import Sql, alias_expressions, when


def roll_up(
    sums: DataFrame, levels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Subtotal all value columns at each ``depth`` of a hierarchy; depth 0 is the grand total.

    Levels below a row's depth are null, so only ``depth`` distinguishes a total from a null member.
    A level that is missing from ``sums`` does not split its parent.
    """
    value_cols = [name for name in sums.columns if name not in (*levels, *by)]
    masked_levels = [
        F.expr(f"{when(f'depth > {index}', level)} AS {level}")
        for index, level in enumerate(levels)
        if level in sums.columns
    ]
    exploded_df = sums.selectExpr("*", f"explode(sequence(0, {len(levels)})) AS depth")
    return exploded_df.groupBy(*by, "depth", *masked_levels).agg(
        *sum_subtotals(value_cols)
    )


def sums_with_distinct(
    rows: DataFrame,
    by: Sequence[str],
    number: str,
    sums: Mapping[str, Sql],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute sums, maxima and the exact ``distinct_count`` of a serial number per group.

    ``count(DISTINCT)`` would shuffle one row, including all the sums, per number. Instead, each
    block of 64 consecutive numbers is packed into one row as a bigint bitmap.
    """
    max_exprs = [F.max(name).alias(name) for name in max_cols]
    return narrow_totals(
        rows.groupBy(*by, F.shiftright(number, 6))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int({number} & 63))) AS _seen"),
            *(conditional_sum(amount, name) for name, amount in sums.items()),
            *max_exprs,
        )
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(bit_count(_seen)), 0) AS distinct_count"),
            *sum_subtotals(sums),
            *max_exprs,
        )
    )


def sums_with_bits(
    rows: DataFrame, by: Sequence[str], number: str, sums: Mapping[str, Sql]
) -> DataFrame:
    """Sum per group and block of 64 consecutive serial numbers, with a bitmap of those present."""
    return rows.groupBy(*by, F.shiftright(number, 6).alias("_word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({number} & 63))) AS _seen"),
        *(conditional_sum(amount, name) for name, amount in sums.items()),
    )


def subtotals_with_distinct(
    bitmap_df: DataFrame,
    by: Sequence[str],
    levels: Sequence[str],
    pivot_col: str,
    sums: Collection[str],
    tasks: int | None = None,
) -> DataFrame:
    """Compute sums and distinct counts at each ``row_depth``, per ``pivot_col`` value and overall.

    ``bitmap_df`` is the output of ``sums_with_bits``. A number that occurs in several rows of a
    subtotal is counted only in the first. This makes the counts additive, so the data can be
    aggregated to one row per cell before it is exploded for each subtotal. The cells of a report
    row, one per ``pivot_col`` value, share a partition. The leaf rows, which make up most of a
    report, therefore need no further shuffle.

    Both steps use ``tasks`` partitions, defaulting to ``spark.sql.shuffle.partitions``. Otherwise
    Spark would size the partitions by their compressed input, a fraction of their in-memory size.
    """
    tasks = tasks or int(
        bitmap_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys = [*by, *levels, pivot_col]
    # Rows with a null serial number set no bits, so they can go to any partition.
    df = bitmap_df.withColumn("_word", F.coalesce("_word", F.xxhash64(*keys)))
    df = df.repartition(tasks, "_word", *by)
    count_structs = {}
    # In this order, the windows for all depths need only two sorts.
    for is_total, sort_cols in (
        (True, [*levels, pivot_col]),
        (False, [pivot_col, *levels]),
    ):
        for depth in range(len(levels) + 1):
            name = f"_new{len(count_structs)}"
            prefix_len = depth if is_total else depth + 1
            count_expr = _count_new_bits(
                ["_word", *by, *sort_cols[:prefix_len]],
                [*sort_cols[prefix_len:], "_seen"],
            )
            df = df.selectExpr("*", f"{count_expr} AS {name}")
            count_structs[name] = (
                f"({depth} AS row_depth, {is_total} AS is_column_total, {name} AS _new)"
            )

    exploded_df = (
        df.groupBy(*keys)
        .agg(*sum_subtotals([*sums, *count_structs]))
        .repartition(tasks, *by, *levels)
        .selectExpr(*keys, *sums, f"inline(array({', '.join(count_structs.values())}))")
        .withColumn(pivot_col, F.expr(when("NOT is_column_total", pivot_col)))
    )
    output_keys = [*by, "row_depth", *levels, "is_column_total", pivot_col]
    masked_levels = {
        level: F.expr(when(f"row_depth > {n}", level)) for n, level in enumerate(levels)
    }
    agg_exprs = [
        *sum_subtotals(sums),
        F.expr("coalesce(sum(_new), 0) AS distinct_count"),
    ]

    subtotal_df = exploded_df.where(f"row_depth < {len(levels)}").withColumns(
        masked_levels
    )
    leaf_df = exploded_df.where(f"row_depth = {len(levels)}")
    # The union branches reuse one shuffle. Spark computes it twice unless the subtotals come first.
    return narrow_totals(
        subtotal_df.groupBy(*output_keys)
        .agg(*agg_exprs)
        .union(leaf_df.where("is_column_total").groupBy(*output_keys).agg(*agg_exprs))
        .union(
            leaf_df.where("NOT is_column_total").selectExpr(
                *output_keys, *sums, "coalesce(_new, 0)"
            )
        )
    )


def _count_new_bits(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Sql:
    """Return SQL counting the bits set in a row but in no preceding row of its window partition."""
    window_spec = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"bit_count(_seen & ~coalesce(bit_or(_seen) OVER ({window_spec}), 0))"


def with_group_mean(
    df: DataFrame, value_col: str, by: Sequence[str], count: str, mean: str
) -> DataFrame:
    """Add the count and unweighted mean of each group's non-null values.

    Intended for small groups, such as a list of districts: each group is processed in one task.
    """
    window = f"OVER (PARTITION BY {', '.join(by)})"
    count_expr = f"count({value_col}) {window}"
    mean_expr = safe_divide_sql(f"sum({value_col}) {window}", count_expr)
    return df.selectExpr("*", *alias_expressions({count: count_expr, mean: mean_expr}))


def get_latest_reading(
    daily_df: DataFrame, by: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return each group's latest date and its value, for semi-additive measures like floor area."""
    return daily_df.groupBy(*by).agg(
        F.max(date_col).alias(date_col), F.max_by(value_col, date_col).alias(value_col)
    )


def get_latest_snapshot(rows: DataFrame, snapshot_date_col: str) -> DataFrame:
    """Return the rows of the latest snapshot in a table of periodic full snapshots."""
    return rows.where(
        F.col(snapshot_date_col) == rows.select(F.max(snapshot_date_col)).scalar()
    )
