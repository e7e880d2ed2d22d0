"""Many-to-many joins on a text key, such as from voucher texts to the order list's case numbers.

A plain join would duplicate each amount once per matching row, so one side is always deduplicated
first. Matching is case-insensitive, and null keys never match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import narrow_totals
from tallyhouse.operators.joins import can_broadcast, approx_filter_by_keys, salted_join
from tallyhouse.sources.folders import materialise

# Distinct keys are broadcast up to this size even if the session's threshold is lower, since the
# only alternative is to shuffle the matching rows.
_KEY_LIST_BYTES = 4 << 20


def aggregate_across_bridge(
    fact: DataFrame,
    text: str,
    bridge_df: DataFrame,
    bridge_text: str,
    amounts: Mapping[str, str],
    by: Sequence[str],
    bridge_by: Sequence[str],
) -> DataFrame:
    """Sum SQL expressions over the matched fact rows, grouped by columns from both sides.

    A fact row counts once in each group it matches, and once in the row flagged ``is_total``, so
    the groups may not add up to the total.
    """
    is_total = F.col("is_total")
    groups_df = (
        bridge_df.withColumn("is_total", F.explode(F.lit([False, True])))
        .select(
            F.lower(bridge_text).alias("_link"),
            is_total,
            *(F.when(~is_total, F.col(name)).alias(name) for name in bridge_by),
        )
        .distinct()
    )
    keyed_df = fact.withColumn("_link", F.lower(text))
    keys_df = bridge_df.select(F.lower(bridge_text).alias("_link"))
    sums_by_key_df = (
        prefilter_by_keys(keyed_df, keys_df, "_link")
        .groupBy("_link", *by)
        .agg(*(F.sum(F.expr(amount)).alias(name) for name, amount in amounts.items()))
    )
    return narrow_totals(
        sums_by_key_df.join(groups_df, "_link")
        .groupBy(*by, "is_total", *bridge_by)
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )


def semi_join_by_text(
    rows: DataFrame, text: str, other_df: DataFrame, other_text: str
) -> DataFrame:
    """Return the rows with at least one match in ``other_df``. Works in either direction."""
    keys_df = materialise(
        other_df.select(F.lower(other_text).alias("_link")).distinct(), "links"
    )
    keyed_df = rows.withColumn("_link", F.lower(text))
    if can_broadcast(keys_df, _KEY_LIST_BYTES):
        return keyed_df.join(F.broadcast(keys_df), "_link", "left_semi").drop("_link")
    candidates_df = materialise(
        approx_filter_by_keys(keyed_df, F.col("_link"), keys_df), "linked-rows"
    )
    return salted_join(candidates_df, keys_df, ["_link"], "left_semi").drop("_link")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop rows that a later join to ``keys`` would not match, without shuffling them.

    If the keys are too large to broadcast, use a Bloom filter, which keeps a few false positives.
    """
    if can_broadcast(keys):
        return rows.join(F.broadcast(keys.distinct()), key, "left_semi")
    return approx_filter_by_keys(rows, F.col(key), keys)
