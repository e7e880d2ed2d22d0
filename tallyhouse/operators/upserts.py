"""Upserts into a stored table that rewrite only the partitions affected by a delivery.

A table is range-partitioned on a *locator*: a number derived from a row's key, such that keys that
tend to arrive together have nearby values. Each partition is named after its lower bound.
Oversized partitions are split, so partition size stays bounded as the table grows.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import Sql
from tallyhouse.operators.joins import approx_filter_by_keys
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.store import IdempotencyKey, VersionedTableStore

QUARANTINE_TABLE = "quarantine"

_REJECTED = "_rejected"
_MIN_LOCATOR = -(2**63)
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 4_000_000


def merge_delivery(
    store: VersionedTableStore,
    table: str,
    idempotency_key: IdempotencyKey,
    df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    locator: Sql,
    *,
    afresh: bool = False,
    may_repeat: bool = False,
) -> None:
    """Upsert a delivery into a stored table, skipping it if it has already been applied.

    ``df`` has the table's columns and is read only once. ``combine`` must reduce its input to one
    row per key, even if that input includes its own earlier output. If ``afresh`` is set, the
    delivery overwrites the table. Set ``may_repeat`` if the delivery can overlap earlier ones;
    rejected rows that are already quarantined are then not appended again.

    The table, the quarantine and the idempotency key are committed atomically, so an interrupted
    run is safe to retry.
    """
    if store.has_applied(idempotency_key):
        return
    has_quarantine = _REJECTED in df.columns
    df = materialise(df if has_quarantine else combine(df), "delivery")
    with store.update(idempotency_key) as transaction:
        if has_quarantine:
            rejected_df = df.where(f"{_REJECTED} IS NOT NULL").select(f"{_REJECTED}.*")
            if (
                may_repeat
                and QUARANTINE_TABLE in store.tables
                and not rejected_df.isEmpty()
            ):
                rejected_df = _except_existing(
                    rejected_df,
                    store.read(QUARANTINE_TABLE).select(*rejected_df.columns),
                )
            transaction.append(
                QUARANTINE_TABLE,
                rejected_df.withColumn("delivery", F.lit(str(idempotency_key))),
            )
            df = df.where(f"{_REJECTED} IS NULL").drop(_REJECTED)
        partition_starts = affected_starts = {_MIN_LOCATOR}
        if table in store.tables and not afresh:
            partition_starts = {_MIN_LOCATOR, *store.parts(table)}
            affected_starts = {
                *df.selectExpr(
                    f"collect_set({_find_partition_start(locator, partition_starts)})"
                ).first()[0]
            }
            if not affected_starts:
                return
            df = df.unionByName(store.read(table, affected_starts))
        split_points = _compute_split_points(
            df.selectExpr(f"{locator} AS locator"),
            affected_starts,
            len(partition_starts),
        )
        partition_expr = _find_partition_start(
            locator, {_MIN_LOCATOR, *affected_starts, *split_points}
        )
        transaction.replace_parts(
            table, combine(df), partition_expr, keeps_rest=not afresh
        )


def _except_existing(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return ``df EXCEPT ALL existing_df``, pre-filtering by row hash to reduce the shuffle."""
    row_hash = F.xxhash64(*df.columns)
    return df.exceptAll(
        approx_filter_by_keys(existing_df, row_hash, df.select(row_hash))
    )


def _find_partition_start(locator: Sql, partition_starts: set[int]) -> Sql:
    """Return SQL that binary-searches for the greatest partition start at or below the locator."""
    sorted_starts = (
        f"from_json('{json.dumps(sorted(partition_starts))}', 'array<bigint>')"
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(partition_starts).bit_length()))
    )
    search_step = f"(at, stride) -> if(get({sorted_starts}, at + stride) <= {locator}, at + stride, at)"
    return f"get({sorted_starts}, aggregate(array({strides}), 0, {search_step}))"


def _compute_split_points(
    locators_df: DataFrame, affected_starts: set[int], num_partitions: int
) -> list[int]:
    """Return split points for the affected partitions that exceed twice the target size.

    The target size grows with the square root of the table's row count, up to a fixed limit. This
    balances the cost of rewriting one partition against the cost of listing them all.
    """
    assigned_df = locators_df.selectExpr(
        f"{_find_partition_start('locator', {_MIN_LOCATOR, *affected_starts})} AS part",
        "locator",
    )
    row_counts = dict(assigned_df.groupBy("part").count().take(len(affected_starts)))
    target_size = max(8 * math.isqrt(sum(row_counts.values())), 64 * num_partitions)
    target_size = min(max(target_size, _MIN_PARTITION_ROWS), _MAX_PARTITION_ROWS)
    oversized = {
        start: count for start, count in row_counts.items() if count > 2 * target_size
    }
    if not oversized:
        return []
    num_splits = sum(oversized.values()) // target_size
    # Unlike the standard quantile functions, the KLL sketch returns exact values from its input.
    sketch = f"kll_sketch_agg_bigint(locator, {min(max(8 * num_splits, 200), 65_535)})"
    probabilities = json.dumps([index / num_splits for index in range(1, num_splits)])
    quantiles_expr = f"kll_sketch_get_quantile_bigint({sketch}, from_json('{probabilities}', 'array<double>'))"
    return (
        assigned_df.where(assigned_df.part.isin(*oversized))
        .selectExpr(quantiles_expr)
        .first()[0]
    )


def flag_null_key_rows(
    df: DataFrame, key_cols: Sequence[str], *columns: Sql
) -> DataFrame:
    """Select ``columns`` for ``merge_delivery``, flagging rows with a null in any key column.

    Flagged rows are quarantined with all of their original columns.
    """
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    return df.selectExpr(
        *columns, f"if({has_complete_key}, NULL, struct(*)) AS {_REJECTED}"
    )


def month_locator(month: Sql, *other_keys: Sql) -> Sql:
    """Return a locator that clusters rows by month; hashing the other keys lets a month split."""
    return f"shiftleft(bigint(nvl(unix_date({month}), 0)), 32) + hash({', '.join(other_keys)})"


def serial_locator(text: Sql) -> Sql:
    """Return a locator from the serial number in a string, falling back to the string's hash."""
    return f"nvl(bigint(regexp_substr({text}, '[0-9]{{1,18}}')), xxhash64({text}))"
