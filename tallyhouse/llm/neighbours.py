"""Approximate nearest neighbour search by inner product, using query-aware collision counting.

The index is a set of one-dimensional projections, each stored as a sorted array. A query scans a
window centred on itself in each projection and verifies the vectors that collide in enough of them.
Widening the windows replaces rehashing at a larger radius ("virtual rehashing") and continues until
the radius covers the query's k-th best result (Huang et al., "Query-aware locality-sensitive
hashing", 2015). An extra coordinate maps vectors of similar norm onto a sphere, which reduces
maximum inner product search to nearest neighbour search.

The index is sharded by norm and searched in waves, in descending norm order. Each wave starts from
the k-th best scores of the previous waves, so its initial windows are narrow, and a query skips any
shard whose norms are too small to beat its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import over
from tallyhouse.llm.shards import sweep
from tallyhouse.llm.vectors import (
    IS_VALID_VECTOR,
    SortedProjections,
    as_matrix,
    compute_collision_threshold,
    directions,
    inner_products,
    deduplicate_by_id,
    rescale_rows,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import materialise

# Window half-width as a multiple of the search radius on the unit sphere.
_WINDOW_FACTOR = 1.5
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH_FACTOR = 1.5
_UNIT_SPHERE_DIAMETER = 2.0

# A computed inner product never exceeds the product of the two norms by more than this factor.
_ROUNDING_MARGIN = 1.000001

# The first shard's shells start small, so that queries find an initial radius cheaply.
_FIRST_SHELL_ROWS = 128
_SHELL_ROWS = 2048
_QUERY_BATCH_ROWS = 4096
_WAVE_GROWTH_FACTOR = 8
_CALIBRATION_TRIALS = 4096
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class _SearchConfig:
    k: int
    projections: int
    miss: float
    seed: int
    verified: Accumulator | None


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    projections: int = 128,
    miss: float = 0.05,
    shard_values: int = 1 << 24,
    seed: int = 0,
    verified: Accumulator | None = None,
) -> DataFrame:
    """Find each query's top ``k`` embeddings by inner product, excluding the one with its own id.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and the exact ``score`` in double
    precision. Ties are broken by the smaller id, and a query with fewer than ``k`` candidates
    returns all of them. A true neighbour is missed with probability at most ``miss``.

    Every embedding is indexed, in shards of about ``shard_values`` components and projections. A
    task builds a shard's index once and streams the queries through it; shards are replicated only
    to use otherwise idle cores. Unless shards are pruned by norm, collision counting takes
    O(queries * rows) time. The number of inner products computed is added to ``verified``.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or that contain a
    null or non-finite component. Vectors of different dimensions are not compared. Rows are
    deduplicated by id. Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1 or not 0 < miss < 1:
        raise ValueError(
            "k must be at least 1, and the chance of a miss between 0 and 1"
        )
    config = _SearchConfig(k, projections, miss, seed, verified)
    index_df, queries_df = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (embeddings, queries)
    )
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    index_df, shards_df = _shard_by_norm(index_df, projections, shard_values, n_cores)
    n_shard_ranks = shards_df.selectExpr("nvl(max(turn), 0) + 1").first()[0]
    n_queries = queries_df.count()

    rank_expr = f"row_number() {over(['query_id'], 'score DESC, id')} AS rank"
    top_k_df = queries_df.selectExpr(
        "id AS query_id", "0 AS rank", "id", "0D AS score"
    ).limit(0)
    start = 0
    while start < n_shard_ranks:
        end = min(start * _WAVE_GROWTH_FACTOR + 1, n_shard_ranks)
        wave_df = shards_df.where(F.col("turn").between(start, end - 1))
        n_replicas = max(min(n_cores // (end - start), n_queries // _SHELL_ROWS), 1)
        thresholds_df = top_k_df.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS to_beat"
        )
        candidates_df = _search_wave(
            index_df,
            queries_df.join(thresholds_df, "id", "left"),
            wave_df,
            n_replicas,
            config,
        )
        ranked_df = (
            top_k_df.drop("rank")
            .union(candidates_df)
            .selectExpr("query_id", rank_expr, "id", "score")
        )
        top_k_df = materialise(ranked_df.where(F.col("rank") <= k), "neighbours")
        start = end
    return top_k_df.withColumnRenamed("id", id_column)


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    norm_expr = "aggregate(vector, 0D, (total, x) -> hypot(total, x)) AS length"
    valid_df = deduplicate_by_id(rows, id_column, vector=vector_column).where(
        IS_VALID_VECTOR
    )
    return materialise(
        valid_df.selectExpr("*", "size(vector) AS dimension", norm_expr), "vectors"
    )


def _shard_by_norm(
    rows: DataFrame, projections: int, shard_values: int, n_cores: int
) -> tuple[DataFrame, DataFrame]:
    """Range-partition the vectors by dimension and descending norm.

    Returns the rows with their partition id (``part``), and a table with each shard's rank within
    its dimension (``turn``) and maximum norm (``longest``).
    """
    n_rows, n_values = rows.selectExpr(
        "count(*)", f"nvl(sum(dimension + {projections}), 0)"
    ).first()
    n_partitions = max(
        -(-n_values // shard_values), min(n_rows // (2 * _SHELL_ROWS), n_cores + 1), 1
    )
    partitioned_df = rows.repartitionByRange(
        n_partitions, "dimension", F.desc("length"), "id"
    )
    rows = materialise(
        partitioned_df.withColumn("part", F.spark_partition_id()), "index"
    )
    shards_df = rows.groupBy("dimension", "part").agg(F.max("length").alias("longest"))
    shard_rank_expr = f"row_number() {over(['dimension'], 'part')} - 1 AS turn"
    return rows, materialise(shards_df.selectExpr("*", shard_rank_expr), "shards")


def _search_wave(
    index_df: DataFrame,
    queries_df: DataFrame,
    shards_df: DataFrame,
    n_replicas: int,
    config: _SearchConfig,
) -> DataFrame:
    """Search the given shards, hash-partitioning the queries over ``n_replicas`` copies of each."""
    shard_rows_df = lookup_join(index_df, shards_df, ["dimension", "part"], "inner")
    can_reach_threshold = (
        f"to_beat IS NULL OR length * longest * {_ROUNDING_MARGIN}D >= to_beat"
    )
    shard_queries_df = lookup_join(queries_df, shards_df, ["dimension"], "inner").where(
        can_reach_threshold
    )
    keyed_dfs = (
        df.selectExpr("*", f"{replica_expr} AS lane").selectExpr(
            "id", "vector", extra_col, "xxhash64(dimension, part, lane) AS shard"
        )
        for df, replica_expr, extra_col in (
            (shard_rows_df, f"explode(sequence(0L, {n_replicas - 1}L))", "turn"),
            (shard_queries_df, f"pmod(xxhash64(id), {n_replicas})", "to_beat"),
        )
    )
    return sweep(
        *keyed_dfs, partial(_ShardIndex, config), "query_id long, id long, score double"
    )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Vectors":
        values = as_matrix(rows["vector"])
        scaled, exponents = rescale_rows(values)
        norms = np.ldexp(np.linalg.norm(scaled, axis=1), exponents)
        return cls(rows["id"].to_numpy(), values, norms)

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def parts(self, first: int, max_size: int) -> Iterator["_Vectors"]:
        start = 0
        while start < len(self.ids):
            size = min(max(start, first), max_size)
            yield self[start : start + size]
            start += size


class _TopKResults:
    """The top ``k`` vectors verified so far for each query in a batch."""

    def __init__(
        self, rows: pa.RecordBatch, projection_matrix: np.ndarray, config: _SearchConfig
    ):
        self._queries = queries = _Vectors.of(rows)
        self._search = config
        self._needed = _estimate_collision_threshold(
            *projection_matrix.shape, config.miss, config.seed
        )
        self._centres = (
            queries.values / queries.lengths[:, None] @ projection_matrix[:-1]
        )
        self._to_beat = rows["to_beat"].fill_null(-np.inf).to_numpy().copy()
        self._best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def search(self, shell: _Vectors, index: SortedProjections) -> None:
        """Widen each query's windows until no vector outside them could enter its top k."""
        verified = shell.ids == self._queries.ids[:, None]
        # Queries that already have k results start at the required radius; the rest expand to it.
        radius = np.where(
            self._to_beat > -np.inf, self._radius_needed(shell), _INITIAL_RADIUS
        )
        score_upper_bound = (
            self._queries.lengths * shell.lengths.max() * _ROUNDING_MARGIN
        )
        active = np.flatnonzero(score_upper_bound >= self._to_beat)
        while len(active):
            half_width = np.where(
                radius < _UNIT_SPHERE_DIAMETER, _WINDOW_FACTOR * radius, np.inf
            )[active]
            is_candidate = index.colliding(
                self._centres[active], half_width, self._needed
            )
            query_idx, vector_idx = np.nonzero(is_candidate & ~verified[active])
            query_idx = active[query_idx]
            verified[query_idx, vector_idx] = True
            scores = inner_products(
                self._queries.values, shell.values, query_idx, vector_idx
            )
            if self._search.verified is not None:
                self._search.verified.add(len(scores))
            self._admit(query_idx, shell.ids[vector_idx], scores)
            required_radius = self._radius_needed(shell)
            active = active[radius[active] < required_radius[active]]
            radius = np.minimum(radius * _RADIUS_GROWTH_FACTOR, required_radius)

    def _radius_needed(self, shell: _Vectors) -> np.ndarray:
        cosine = self._to_beat / self._queries.lengths / shell.lengths.max()
        return np.sqrt(np.clip(2 - 2 * cosine, 1e-12, _UNIT_SPHERE_DIAMETER**2))

    def _admit(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self._to_beat[query]
        query, ids, scores = (
            np.concatenate([current, new[meets_threshold]])
            for current, new in zip(self._best, (query, ids, scores))
        )
        order = np.lexsort((ids, -scores, query))
        ranks = _positions_within_runs(query[order])
        kth = order[ranks == self._search.k - 1]
        top_k = order[ranks < self._search.k]
        self._to_beat[query[kth]] = scores[kth]
        self._best = query[top_k], ids[top_k], scores[top_k]

    def found(self) -> pa.RecordBatch:
        query_idx, ids, scores = self._best
        return pa.record_batch(
            [self._queries.ids[query_idx], ids, scores], schema=_CANDIDATE_SCHEMA
        )


@lru_cache(maxsize=8)
def _estimate_collision_threshold(
    dimension: int, projections: int, miss: float, seed: int
) -> int:
    """Estimate the ``miss`` quantile of the collision count for points at the search radius.

    Orthogonal projections give counts with lower variance than the binomial model predicts, so the
    threshold is calibrated by Monte Carlo simulation over random directions. The binomial model is
    the fallback when ``miss`` is too small to estimate this way.
    """
    if miss * _CALIBRATION_TRIALS < 20:
        return compute_collision_threshold(projections, _WINDOW_FACTOR, miss)
    offsets = np.random.default_rng(seed).standard_normal(
        (_CALIBRATION_TRIALS, dimension)
    )
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    counts = (
        np.abs(offsets @ directions(dimension, projections, seed)) <= _WINDOW_FACTOR
    ).sum(axis=1)
    return int(np.quantile(counts, miss, method="lower"))


def _positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)


def _prune_duplicate_vectors(vectors: _Vectors, k: int) -> _Vectors:
    """Keep the ``k + 1`` smallest ids among identical vectors, then sort by descending norm.

    Any further duplicates always lose the tie-break, so they can never reach the top k.
    """
    _, group_ids = np.unique(vectors.values, axis=0, return_inverse=True)
    order = np.lexsort((vectors.ids, group_ids))
    vectors = vectors[order[_positions_within_runs(group_ids[order]) <= k]]
    return vectors[np.lexsort((vectors.ids, -vectors.lengths))]


class _ShardIndex:
    """Index of one shard, split into shells (vectors of similar norm) with sorted projections."""

    def __init__(self, config: _SearchConfig, rows: pa.Table):
        self._search, self._shells = config, []
        vectors = _prune_duplicate_vectors(_Vectors.of(rows), config.k)
        self._lines = directions(
            vectors.values.shape[1] + 1, config.projections, config.seed
        )
        first_shell_rows = _SHELL_ROWS if rows["turn"][0].as_py() else _FIRST_SHELL_ROWS
        for shell in vectors.parts(first_shell_rows, _SHELL_ROWS):
            max_norm = shell.lengths.max()
            extra_coordinate = np.sqrt(1 - (shell.lengths / max_norm) ** 2)
            unit_vectors = np.column_stack([shell.values / max_norm, extra_coordinate])
            self._shells.append((shell, SortedProjections(unit_vectors @ self._lines)))

    def __call__(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), _QUERY_BATCH_ROWS):
            results = _TopKResults(
                queries[start : start + _QUERY_BATCH_ROWS], self._lines, self._search
            )
            for shell, index in self._shells:
                results.search(shell, index)
            yield results.found()
