"""Near-duplicate detection for embeddings, using collision counting on sorted projections.

Unit vectors at the cosine threshold are a known distance apart. On a random projection, one falls
within a window around the other with a known probability, so the collision count over many
projections separates near pairs from the rest. Only pairs reaching a calibrated count are verified.

Collisions are counted in tiles of bounded size. To avoid a quadratic number of tiles, a large group
is first hashed into LSH buckets (``cell``) by the signs of additional projections, using as many
hash tables (``deal``) as the allowed miss probability requires. Tiles receive only ids and one-byte
projections. A full vector is joined only to the tiles in which it has a candidate pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.calibration import min_trials_for_success
from tallyhouse.llm.components import (
    replicate_to_tiles,
    find_local_roots,
    connected_components,
)
from tallyhouse.llm.tasks import map_batches, map_groups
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
from tallyhouse.operators.joins import lookup_join, approx_filter_by_keys
from tallyhouse.sources.folders import materialise

# Collision window radius, as a multiple of the distance between a pair at the threshold.
_WINDOW_FACTOR = 1.75
_MAX_SIGN_BITS = 30
_QUERY_BATCH_ROWS = 256

# Projections are quantised to this step size. Rounding and clipping never lose a collision.
_QUANTISATION_STEP = 1 / 32

_TILE_KEYS = ("scope", "deal", "cell", "low", "high")


@dataclass(frozen=True)
class _SearchConfig:
    threshold: float
    projections: int
    needed: int
    seed: int

    @property
    def reach(self) -> int:
        return (
            math.floor(
                _WINDOW_FACTOR * math.sqrt(2 - 2 * self.threshold) / _QUANTISATION_STEP
            )
            + 1
        )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    projections: int = 64,
    miss: float = 1e-4,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors linked by a double-precision cosine similarity of at least ``threshold``.

    Returns per id: ``n_links``, the number of other vectors directly linked to it;
    ``component_id``, the smallest id in its connected component; and ``kept``, whether it is that
    smallest id. Pairs below the threshold are never linked. A pair exactly at the threshold is
    missed with probability at most ``miss``, regardless of input size, and closer pairs far less
    often. If ``within`` is set, only rows with equal, non-null values in that column are compared.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked, nor are vectors of different dimensions. Exact duplicates are searched once, but all
    count towards ``n_links``. Rows are deduplicated by id. A null id is never linked and is kept,
    with a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_collisions = compute_collision_threshold(projections, _WINDOW_FACTOR, miss / 2)
    search = _SearchConfig(threshold, projections, min_collisions, seed)
    rows = embeddings.select(id_column, vector_column, within or F.lit(0))
    rows = deduplicate_by_id(
        rows.toDF("id", "vector", "scope"), "id", vector="vector", scope="scope"
    )
    content_hash = "struct(xxhash64(1, scope, vector), xxhash64(2, scope, vector))"
    content_hash = (
        f"if({IS_VALID_VECTOR} AND scope IS NOT NULL, {content_hash}, NULL) AS content"
    )
    rows = materialise(rows.selectExpr("*", content_hash), "vectors")
    distinct = (
        rows.where("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("count"),
            F.first("vector").alias("vector"),
            F.first(F.struct("scope", F.size("vector"))).alias("scope"),
        )
    )
    distinct = materialise(distinct, "distinct-vectors")

    layout = _layout(F.count("*"), threshold, miss / 2, block_rows)
    tiles = _build_tiles(_build_sketches(distinct, layout, search), block_rows)
    candidates = map_groups(
        tiles,
        _TILE_KEYS,
        partial(_filter_rows_with_candidates, search),
        tiles.schema.toDDL(),
    )
    candidates = materialise(candidates, "candidates")
    vectors = approx_filter_by_keys(
        distinct.select("id", "count", "vector"), F.col("id"), candidates.select("id")
    )
    candidate_vectors = candidates.join(vectors, "id")
    link_tile = partial(_link_tile, search)
    tile_links = map_groups(
        candidate_vectors, _TILE_KEYS, link_tile, "id long, links long, root long"
    )
    tile_links = materialise(tile_links, "vector-links")

    degrees = tile_links.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = (
        distinct.join(degrees, "id", "left")
        .where("count > 1 OR links > 0")
        .join(
            connected_components(tile_links.selectExpr("id AS a", "root AS b")),
            "id",
            "left",
        )
        .selectExpr(
            "content",
            "count - 1 + nvl(links, 0) AS n_links",
            "nvl(component_id, id) AS smallest",
        )
    )
    clusters = materialise(clusters, "vector-groups")
    return lookup_join(
        rows.select("id", "content"), clusters, ["content"], counts=distinct
    ).select(
        F.col("id").alias(id_column),
        F.expr("nvl(n_links, 0) AS n_links"),
        F.expr("nvl(smallest, id) AS component_id"),
        F.expr("nvl(smallest = id, true) AS kept"),
    )


def _layout(
    rows: Column, threshold: float, miss_probability: float, block_rows: int
) -> Column:
    """Choose the LSH parameters that minimise row replication for a group of ``rows`` rows.

    ``signs`` is the number of sign bits per bucket and ``deals`` is the number of hash tables.
    """
    same_sign_probability = 1 - math.acos(threshold) / math.pi
    choices = []
    for sign_bits in range(_MAX_SIGN_BITS + 1):
        num_tables = F.lit(
            min_trials_for_success(same_sign_probability**sign_bits, miss_probability)
        ).cast("long")
        copies = num_tables * F.ceil(rows / (block_rows << sign_bits))
        choices.append(
            F.struct(
                copies.alias("copies"),
                F.lit(sign_bits).alias("signs"),
                num_tables.alias("deals"),
            )
        )
    return F.least(*choices)


def _build_sketches(
    vectors: DataFrame, layout: Column, search: _SearchConfig
) -> DataFrame:
    """Return each ``id`` with a numeric ``scope``, its ``projections`` and its LSH buckets."""
    layouts = vectors.groupBy("scope").agg(
        layout.alias("layout"), F.count("*").alias("count")
    )
    layouts = layouts.where("count > 1").withColumn(
        "number", F.monotonically_increasing_id()
    )
    layouts = materialise(layouts, "layouts")
    with_plan = lookup_join(
        vectors, layouts.drop("count"), ["scope"], "inner", counts=layouts
    ).selectExpr(
        "id",
        "number AS scope",
        "vector",
        "array(size(vector), layout.signs, layout.deals) AS plan",
    )
    schema = "id long, scope long, projections array<byte>, cells array<int>"
    return materialise(
        map_batches(with_plan, partial(_sketch_batches, search), schema), "sketches"
    )


def _sketch_batches(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        plans, plan_indices = np.unique(
            as_matrix(batch["plan"]).astype(int), axis=0, return_inverse=True
        )
        for plan_index, (dimension, sign_bits, num_tables) in enumerate(plans.tolist()):
            rows = batch.filter(plan_indices == plan_index)
            vectors, _ = rescale_rows(as_matrix(rows["vector"]))
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            projected = unit_vectors @ directions(
                dimension, search.projections, search.seed
            )
            quantised = (
                np.floor(projected / _QUANTISATION_STEP).clip(-128, 127).astype(np.int8)
            )
            buckets = np.zeros((len(rows), num_tables), np.int32)
            if sign_bits:
                is_positive = (
                    unit_vectors
                    @ directions(dimension, sign_bits * num_tables, search.seed + 1)
                    > 0
                )
                buckets = is_positive.reshape(-1, num_tables, sign_bits) @ (
                    1 << np.arange(sign_bits, dtype=np.int32)
                )
            list_columns = {
                "projections": _matrix_to_list_array(quantised),
                "cells": _matrix_to_list_array(buckets),
            }
            yield pa.record_batch(
                {"id": rows["id"], "scope": rows["scope"], **list_columns}
            )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _build_tiles(sketches: DataFrame, block_rows: int) -> DataFrame:
    """Split each bucket into blocks, so a bucket skewed by near-duplicates spreads across tasks."""
    bucket_keys = ["scope", "deal", "cell"]
    members = sketches.selectExpr("*", "posexplode(cells) AS (deal, cell)")
    members = members.selectExpr(
        "* EXCEPT (cells)", "slice(cells, 1, deal) AS earlier_cells"
    )
    bucket_sizes = materialise(
        members.groupBy(*bucket_keys).count().where("count > 1"), "cell-sizes"
    )
    block_counts = bucket_sizes.selectExpr(
        *bucket_keys, f"ceil(count / {block_rows}) AS blocks"
    )
    members = lookup_join(
        members, block_counts, bucket_keys, "inner", counts=bucket_sizes
    )
    return replicate_to_tiles(members, "pmod(xxhash64(id), blocks)", "blocks").drop(
        "blocks"
    )


def _iter_candidate_pairs(
    search: _SearchConfig, tile: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs between a tile's blocks that reach the collision threshold.

    Each pair is emitted once: in one direction, and for the first hash table where it shares a
    bucket.
    """
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    projected = as_matrix(tile["projections"]).astype(np.int16)
    earlier_buckets = as_matrix(tile["earlier_cells"]).T
    queries = np.flatnonzero(block == low)
    points = np.flatnonzero(block == high)
    index = SortedProjections(projected[points])
    is_candidate = index.colliding(projected[queries], search.reach, search.needed)
    for start in range(0, len(queries), _QUERY_BATCH_ROWS):
        a, b = np.nonzero(is_candidate[start : start + _QUERY_BATCH_ROWS])
        pairs = np.stack([queries[start + a], points[b]])
        pairs = pairs[:, (pairs[0] < pairs[1]) | (low != high)]
        for buckets in earlier_buckets:
            pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
        yield pairs[0], pairs[1]


def _filter_rows_with_candidates(search: _SearchConfig, tile: pa.Table) -> pa.Table:
    has_candidate = np.zeros(len(tile), bool)
    for a, b in _iter_candidate_pairs(search, tile):
        has_candidate[a] = has_candidate[b] = True
    return tile.filter(has_candidate)


def _link_tile(search: _SearchConfig, tile: pa.Table) -> pa.Table:
    """Verify, count and contract a tile's links. Pairs are recomputed to avoid shuffling them."""
    ids = tile["id"].to_numpy()
    copy_counts = tile["count"].to_numpy()
    vectors, _ = rescale_rows(as_matrix(tile["vector"]))
    squared_norms = (vectors * vectors).sum(axis=1)
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for a, b in _iter_candidate_pairs(search, tile):
        cosines = inner_products(vectors, vectors, a, b) / np.sqrt(
            squared_norms[a] * squared_norms[b]
        )
        a = a[cosines >= search.threshold]
        b = b[cosines >= search.threshold]
        np.add.at(degrees, a, copy_counts[b])
        np.add.at(degrees, b, copy_counts[a])
        roots = find_local_roots(len(ids), roots[a], roots[b])[roots]
    return pa.table({"id": ids, "links": degrees, "root": ids[roots]}).filter(
        degrees > 0
    )
