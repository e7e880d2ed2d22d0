"""Rankings and running totals within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import narrow_totals
from tallyhouse.functions.sql import UNBOUNDED_FRAME, CUMULATIVE_FRAME, Sql, over
from tallyhouse.operators.joins import lookup_join, join_coarser_cells
from tallyhouse.sources.folders import materialise

_TOP_N_BUCKETS = 1024
_MAX_BLOCKS = 500_000
_MIN_BLOCK_ROWS = 128
_HIT_RANGES_BYTES = 4 << 20


def top_n_per_group(
    df: DataFrame, by: Sequence[str], member_col: str, amount_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` members of each group by amount, breaking ties by ascending member.

    Adds ``rank`` and ``group_total``, which covers all members. Members are first ranked within
    hash buckets, so the final window processes a bounded number of rows per group.
    """

    def select_top_n(
        input_df: DataFrame, partition_by: Sequence[Sql], total_input: Sql
    ) -> DataFrame:
        order_by = f"{amount_col} DESC, {member_col}"
        return input_df.selectExpr(
            *df.columns,
            f"row_number() {over(partition_by, order_by)} AS rank",
            f"sum({total_input}) {over(partition_by, order_by, UNBOUNDED_FRAME)} AS group_total",
        ).where(f"rank <= {n}")

    candidates_df = select_top_n(
        df, [*by, f"pmod(xxhash64({member_col}), {_TOP_N_BUCKETS})"], amount_col
    )
    return select_top_n(candidates_df, by, "CASE WHEN rank = 1 THEN group_total END")


def monetary_unit_sample(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    amount_col: str,
    num_points: int,
    range_bits: int = 4,
) -> DataFrame:
    """Sample rows at evenly spaced points along each group's running total of a positive amount.

    Point ``k`` lies at ``(k - 0.5) / num_points`` of the total. Adds ``hits`` and
    ``population_total``.

    To avoid sorting the whole population, amounts are aggregated over ranges of ``2 ** range_bits``
    values of the first ``order_by`` column, a serial number. Only rows in ranges that contain a
    sampling point are sorted.
    """
    range_number = F.shiftright(order_by[0], range_bits).alias("_number")
    ranged_df = df.withColumn("_range", F.struct(*by, range_number))
    range_totals_df = narrow_totals(
        ranged_df.groupBy("_range").agg(F.sum(amount_col).alias("_total"))
    )
    hit_ranges_df = _select_sampled_rows(
        range_totals_df.select("*", "_range.*"), by, ["_number"], "_total", num_points
    )
    hit_ranges_df = hit_ranges_df.selectExpr(
        "_range", "_running - _total AS _start", "population_total"
    )
    hit_ranges_df = materialise(narrow_totals(hit_ranges_df), "hit-ranges")
    candidates_df = lookup_join(
        ranged_df, hit_ranges_df, ["_range"], "inner", allowance=_HIT_RANGES_BYTES
    ).drop("_range")
    range_keys = [*by, "_start", "population_total"]
    sample_df = _select_sampled_rows(
        materialise(candidates_df, "hit-rows"),
        range_keys,
        order_by,
        amount_col,
        num_points,
    )
    return sample_df.select(*df.columns, "hits", "population_total")


def _select_sampled_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    amount_col: str,
    num_points: int,
) -> DataFrame:
    """Return the sampled rows with their ``hits``, ``_running`` total and ``population_total``.

    If a group is only a subrange of its population, ``by`` must include ``_start`` and
    ``population_total``. Rows are sorted globally and split into evenly sized blocks, regardless of
    group boundaries. Block totals give each block's starting offset, and only blocks that contain a
    sampling point are read.
    """
    start_offset = "_start" if "_start" in by else "0"
    population_total_expr = (
        f"sum(_size) {over(by, '_block', UNBOUNDED_FRAME)} AS population_total"
    )
    total_exprs = [] if "_start" in by else [population_total_expr]
    # Break ties by input partition ID so that even a run of identical rows is split across tasks.
    sorted_df = df.withColumn("_row", F.spark_partition_id()).orderBy(
        *by, *order_by, "_row"
    )
    numbered_df = materialise(
        sorted_df.withColumn("_row", F.monotonically_increasing_id()), "sorted"
    )
    rows_per_block = max(numbered_df.count() // _MAX_BLOCKS, _MIN_BLOCK_ROWS)
    numbered_df = numbered_df.selectExpr("*", f"_row div {rows_per_block} AS _block")

    def count_hits(end: Sql, size: Sql) -> Sql:
        points_through_end, points_before_start = (
            f"(({offset}) * {2 * num_points} + population_total) div (population_total * 2)"
            for offset in (end, f"{end} - {size}")
        )
        return f"int({points_through_end} - {points_before_start})"

    block_keys = [*by, "_block"]
    hit_blocks_df = (
        numbered_df.groupBy(*block_keys)
        .agg(F.sum(amount_col).alias("_size"))
        .selectExpr(
            "*",
            f"{start_offset} + sum(_size) {over(by, '_block', CUMULATIVE_FRAME)} AS _end",
            *total_exprs,
        )
        .transform(narrow_totals)
        .where(f"{count_hits('_end', '_size')} > 0")
    )
    candidates_df = numbered_df.join(
        F.broadcast(hit_blocks_df.select("_block").distinct()), "_block", "left_semi"
    )
    running_total_expr = f"_end - _size + sum({amount_col}) {over(block_keys, '_row', CUMULATIVE_FRAME)} AS _running"
    return (
        join_coarser_cells(candidates_df, hit_blocks_df, block_keys)
        .selectExpr("*", running_total_expr)
        .transform(narrow_totals)
        .selectExpr("*", f"{count_hits('_running', amount_col)} AS hits")
        .where("hits > 0")
    )
