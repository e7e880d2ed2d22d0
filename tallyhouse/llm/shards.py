"""Exhaustive vector search for a given set of queries, over shards of bounded size.

Each vector is shuffled once, to its shard. A task prepares each shard once and streams the queries
through it in batches. Only the queries are replicated, once per shard that they must search.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.shaping import union_by_name

# Runs a batch of queries against one prepared shard.
SearchFn = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]

# Lower bound on shard size when splitting groups further to increase parallelism.
_MIN_SHARD_ROWS = 1024


def assign_shards(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    group_cols: Sequence[str],
    shard_values: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to one ``shard`` of its group, and replicate queries to all of its shards.

    ``vectors_df`` must have ``id`` and ``dimension`` columns. A shard holds about ``shard_values``
    vector components, so large groups are spread across many tasks.
    """
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    shards_by_size = f"sum(dimension + 1) / {shard_values}"
    shard_count_expr = f"ceil(greatest({shards_by_size}, least(count(*) / {_MIN_SHARD_ROWS}, {parallelism})))"
    groups_df = vectors_df.groupBy(*group_cols).agg(
        F.expr(f"{shard_count_expr} AS shards"), F.count("*").alias("count")
    )
    groups_df = materialise(groups_df, "shard-counts")
    shard_expr = f"xxhash64({', '.join(group_cols)}, part) AS shard"
    sharded_vectors_df, replicated_queries_df = (
        lookup_join(df, groups_df.drop("count"), group_cols, "inner", counts=groups_df)
        .selectExpr("*", f"{part_expr} AS part")
        .selectExpr("* EXCEPT (shards, part)", shard_expr)
        for df, part_expr in (
            (vectors_df, "pmod(xxhash64(id), shards)"),
            (queries_df, "explode(sequence(0L, shards - 1))"),
        )
    )
    return sharded_vectors_df, replicated_queries_df


def sweep(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    prepare: Callable[[pa.Table], SearchFn],
    schema: str,
) -> DataFrame:
    """Call ``prepare`` once per ``shard`` and run the resulting search on that shard's queries."""
    combined_df = union_by_name(
        vectors_df.withColumn("is_query", F.lit(0)),
        queries_df.withColumn("is_query", F.lit(1)),
    )
    # An explicit count stops AQE from coalescing partitions that are small but compute-heavy.
    n_partitions = int(vectors_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = combined_df.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard", "is_query"
    )
    return map_batches(sorted_df, partial(_search_shard_batches, prepare), schema)


def first_n_per_key_mask(sorted_keys: np.ndarray, n: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``n`` occurrences of each key in a sorted array."""
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys) < n


def _search_shard_batches(
    prepare: Callable[[pa.Table], SearchFn], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prepared_shard = search = None
    for (shard, is_query), group in groupby(
        _split_batches_by_shard(batches), key=lambda item: item[0]
    ):
        shard_batches = (batch for _, batch in group)
        if not is_query:
            prepared_shard = shard
            search = prepare(pa.Table.from_batches(shard_batches))
        elif shard == prepared_shard:
            for batch in shard_batches:
                yield from search(batch)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        shards = batch["shard"].to_numpy()
        is_query = batch["is_query"].to_numpy()
        starts = (
            np.flatnonzero(
                (shards[1:] != shards[:-1]) | (is_query[1:] != is_query[:-1])
            )
            + 1
        )
        for start, end in pairwise([0, *starts.tolist(), len(batch)]):
            yield (shards[start], is_query[start]), batch[start:end]
