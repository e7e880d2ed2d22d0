"""Joins for tables too large to broadcast and for skewed keys, e.g. one with a third of the rows."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.folders import materialise
from tallyhouse.sources.shaping import union_by_name

# Skew detection is skipped up to this many bytes of join keys, as one task can handle any key.
SKEW_JOIN_BYTES_CONF = "spark.tallyhouse.spreadJoinBytes"

# Aggregates of these types can be non-deterministic, because they depend on the input order.
_ORDER_DEPENDENT_TYPES = ("float", "double", "array", "map", "struct")

# High enough that the other keys in a skewed bucket add little to the replicated rows.
_BUCKETS_PER_PARTITION = 64

# The size of the Bloom filter's bit array. The default stays selective up to about ten million keys.
PREFILTER_BYTES_CONF = "spark.tallyhouse.sieveBytes"

# An estimate this large comes from Spark's default for an unknown size.
_UNKNOWN_SIZE_BYTES = 1 << 50


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its files or statistics.

    A source of unknown size gets a very large estimate. Rows added by ``explode`` are not counted.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _parse_bytes(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def can_broadcast(df: DataFrame, allowance: int = 0) -> bool:
    """Check whether the estimated size is within the broadcast threshold or ``allowance`` bytes."""
    threshold = _parse_bytes(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return estimate_size_bytes(df) <= max(threshold, allowance)


def needs_salting(keys_df: DataFrame) -> bool:
    """Check whether a table of join keys is large enough for a skewed key to overload a task."""
    return estimate_size_bytes(keys_df) > _parse_bytes(
        keys_df.sparkSession.conf.get(SKEW_JOIN_BYTES_CONF, "1m")
    )


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count for about ``bytes_per_task`` stored bytes each, at least one per core.

    A source of unknown size gets the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / bytes_per_task)
    )


def approx_filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in the single-column ``keys_df``, without shuffling ``df``.

    There are no false negatives, so an exact join can follow; ``left_anti`` returns the dropped
    rows instead. Uses a fixed-size Bloom filter that is broadcast regardless of the key count;
    more keys only raise the false positive rate. Both keys must have the same type.
    """
    num_words = _parse_bytes(df.sparkSession.conf.get(PREFILTER_BYTES_CONF, "4m")) // 8

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), shifted.bitwiseAND(63).cast("int")
            )
            for shifted in (F.shiftright(hashed, shift) for shift in (40, 46, 52))
        )
        return F.pmod(hashed, F.lit(num_words)), first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)

    word_index, mask = hash_to_word_and_mask(keys_df[0])
    bloom_df = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    word_index, mask = hash_to_word_and_mask(key)
    might_contain = (word_index == bloom_df["_sieve_word"]) & (
        mask.bitwiseAND(bloom_df["_sieve_bits"]) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def filter_by_keys(
    df: DataFrame, key: Column, keep_keys_df: DataFrame, drop_keys_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keep_keys_df``, for rows that are too wide to shuffle.

    Every row's key must be non-null and in exactly one of the two single-column key tables. A row
    rejected by the Bloom filter of the keys to drop is always kept. That filter's few false
    positives form a second Bloom filter, and a remaining row that it rejects is always dropped.
    Only the rest need an exact join.
    """
    drop_keys_df = materialise(drop_keys_df.toDF("_key"), "dropped-keys")
    keyed_df = df.select(key.alias("_key"), F.struct("*").alias("_row"))
    key = F.col("_key")
    if can_broadcast(drop_keys_df):
        return keyed_df.join(F.broadcast(drop_keys_df), "_key", "left_anti").select(
            "_row.*"
        )
    false_positives_df = materialise(
        approx_filter_by_keys(keep_keys_df.toDF("_key"), key, drop_keys_df).distinct(),
        "mistaken-keys",
    )
    result_df = approx_filter_by_keys(keyed_df, key, drop_keys_df, "left_anti")
    if not false_positives_df.isEmpty():
        candidates_df = approx_filter_by_keys(
            approx_filter_by_keys(keyed_df, key, drop_keys_df), key, false_positives_df
        )
        all_keys_df = keep_keys_df.toDF("_key").union(drop_keys_df)
        result_df = result_df.union(
            lookup_join(
                candidates_df,
                false_positives_df,
                ["_key"],
                "left_semi",
                census=all_keys_df,
            )
        )
    return result_df.select("_row.*")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    census: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size, salting skewed keys to spread them across tasks.

    Keys are counted by hash bucket, so skew detection shuffles very little even if all keys are
    distinct. A bucket is skewed if it has more rows than the average shuffle partition. There are
    therefore fewer skewed buckets than partitions, and their list can be broadcast. Rows in a
    skewed bucket are salted, and the bucket's lookup rows are replicated for each salt value.

    ``census`` is an optional cheaper table to count the keys in; ``counts`` holds the keys with
    their precomputed ``count``, if available. ``how`` is ``left``, ``inner``, ``left_semi`` or
    ``left_anti``.
    """
    keys = list(keys)
    census = (df if census is None else census).selectExpr(*keys)
    if not needs_salting(census):
        return df.join(lookup_df, keys, how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    # Equal keys only have the same hash if they have the same type.
    left_dtypes = dict(df.dtypes)
    right_dtypes = dict(lookup_df.dtypes)
    cast_keys = (
        k if right_dtypes[k] == left_dtypes[k] else f"try_cast({k} AS {left_dtypes[k]})"
        for k in keys
    )
    bucket_expr = f"pmod(xxhash64({', '.join(cast_keys)}), {_BUCKETS_PER_PARTITION * num_partitions}) AS _bucket"
    counts = census.selectExpr("*", "1 AS count") if counts is None else counts
    counts = (
        counts.where(keys_not_null)
        .groupBy(F.expr(bucket_expr))
        .agg(F.sum("count").alias("count"))
    )
    avg_partition_rows = counts.select(F.sum("count") / num_partitions).scalar()
    skewed_buckets_df = counts.withColumn(
        "shares", F.col("count") / avg_partition_rows
    ).where("shares > 1")
    # Splits well below the average partition size keep tasks balanced even if a few share a task.
    salt_counts_df = F.broadcast(
        skewed_buckets_df.selectExpr("_bucket", "ceil(4 * shares) AS _pieces")
    )

    # A row with a null key matches nothing, so it can go to any task.
    num_salts = f"if({keys_not_null}, coalesce(_pieces, 1), {num_partitions})"
    # The input partition ID distinguishes exact duplicates. Unlike a random salt, it and the row's
    # deterministic columns stay the same when a failed task is retried.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if not dtype.startswith(_ORDER_DEPENDENT_TYPES)
    ]
    row_salt_expr = f"pmod(xxhash64({', '.join(['spark_partition_id()', *hash_cols])}), {num_salts}) AS _piece"
    all_salts_expr = f"explode(sequence(0, {num_salts} - 1)) AS _piece"
    salted_df, replicated_df = (
        side_df.selectExpr("*", bucket_expr)
        .join(salt_counts_df, "_bucket", "left")
        .selectExpr("* EXCEPT (_bucket, _pieces)", salt_expr)
        for side_df, salt_expr in (
            (df, row_salt_expr),
            (lookup_df.where(keys_not_null), all_salts_expr),
        )
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_piece"], how).drop(
        "_piece"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    census: DataFrame | None = None,
    counts: DataFrame | None = None,
    allowance: int = 0,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, and ``salted_join`` otherwise."""
    if can_broadcast(lookup_df, allowance):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, census=census, counts=counts)


def lookup_by_text(
    df: DataFrame,
    link_col: str,
    lookup_df: DataFrame,
    text_col: str,
    key: str,
    allowance: int = 0,
) -> DataFrame:
    """Add the columns of the lookup row whose ``text_col`` equals ``link_col``, ignoring case.

    If several rows match, the one with the lowest ``key`` is used, so the join never fans out.
    """
    deduplicated_df = (
        lookup_df.selectExpr(
            f"lower({text_col}) AS _link", f"struct({key}, * EXCEPT ({key})) AS member"
        )
        .groupBy("_link")
        .agg(F.expr("min(member) AS member"))
        .selectExpr("_link", "member.*")
    )
    keyed_df = df.selectExpr("*", f"lower({link_col}) AS _link")
    return lookup_join(keyed_df, deduplicated_df, ["_link"], allowance=allowance).drop(
        "_link"
    )


def join_coarser_cells(
    cells_df: DataFrame, coarser_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each cell the values of the coarser cell that contains it, using a null-safe join."""
    value_cols = [name for name in coarser_df.columns if name not in keys]
    if not keys:
        return cells_df.withColumns(
            {name: coarser_df.select(name).scalar() for name in value_cols}
        )
    key_aliases = {key: f"_coarser_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = cells_df.join(
        coarser_df.withColumnsRenamed(key_aliases), join_condition, "left"
    )
    return joined_df.drop(*key_aliases.values())


def drill_across(keys: Sequence[str], *summary_dfs: DataFrame) -> DataFrame:
    """Combine summaries of different fact tables, each with one row per key, into one wide table.

    As in a null-safe full outer join, every key gets a row and null keys match each other.
    """
    unioned_df = union_by_name(*summary_dfs)
    value_cols = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
