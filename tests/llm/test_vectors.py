import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import embedding_dedup, neighbours
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.queries import duplicate_embeddings, embedding_neighbours
from tallyhouse.llm.shards import sweep
from tallyhouse.llm.tasks import map_groups
from tallyhouse.llm.vectors import SortedProjections
from tests.llm.corpus import find_connected_components

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_groups(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("projections", [1, 16, 21])
def test_collisions_are_counted_in_query_centred_windows(projections):
    points, centres = np.random.default_rng(0).standard_normal((2, 300, projections))
    counts = (abs(centres[:, None] - points) <= 1.1).sum(axis=2)
    for min_collisions in range(projections + 1):
        actual = SortedProjections(points).colliding(centres, 1.1, min_collisions)
        assert np.array_equal(actual, counts >= min_collisions)


@pytest.mark.parametrize("block_rows", [12, 2048])
def test_duplicate_groups_match_brute_force(frame_of, as_if_huge, block_rows):
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((250, 24)))
    vectors += [
        3 * make_vector_at_cosine(vectors[n], (0.925, 0.935)[n % 2], rng)
        for n in range(100)
    ]
    vectors += [make_vector_at_cosine(vectors[120], 0.97, rng) for _ in range(40)] + [
        vectors[1]
    ] * 150
    for _ in range(25):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.94, rng))
    vectors = rng.permutation(np.array(vectors, np.float32))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result = find_embedding_duplicates(
        frame_of(embeddings=rows), within="label", block_rows=block_rows
    )
    assert sorted(result.collect()) == brute_force_groups(vectors, labels, 0.93)


def test_multi_block_group_fetches_only_candidate_vectors(frame_of, monkeypatch):
    rng, row_counts = np.random.default_rng(4), {}
    vectors = list(rng.standard_normal((3000, 64)))
    vectors = np.array(
        vectors + [make_vector_at_cosine(vectors[n], 0.931, rng) for n in range(200)],
        "f4",
    )

    def map_groups_spy(df, *args):
        row_counts["vector" in df.columns] = df.count()
        return map_groups(df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    embeddings_df = frame_of(embeddings=list(enumerate(vectors.tolist())))
    result = find_embedding_duplicates(embeddings_df, block_rows=128)
    assert sorted(result.collect()) == brute_force_groups(vectors, np.zeros(3200), 0.93)
    assert row_counts[True] == 400 and row_counts[False] > 10 * 3200


def test_edge_case_vectors_have_no_duplicates(spark, source_of):
    singletons = [(vector, 1) for vector in INVALID_VECTORS * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0, 0.0], 1), ([1.0, 2.0], 2), ([-1.0, -2.0], 1)]
    rows = [(n, *row) for n, row in enumerate(singletons)]
    rows += [
        (-5, [1.0, 2.0], 1),
        (-5, [1.0, 2.0], 1),
        (-7, [1e30, 2e30], 1),
        (None, [1.0, 2.0], 1),
    ]
    result = duplicate_embeddings(spark, source_of(embeddings=rows)).collect()
    expected = {(-5, 1, -7, False), (-7, 1, -7, True), (None, 0, None, True)}
    expected |= {(n, 0, n, True) for n in range(len(singletons))}
    assert len(result) == len(expected) and set(result) == expected


def compute_recall(result, ids, vectors, k):
    """Return recall@k against exact search, and assert that the scores and their order are correct."""
    vectors = dict(zip(ids, np.asarray(vectors, float)))
    neighbours_by_query = defaultdict(list)
    for row in sorted(result):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
    assert neighbours_by_query.keys() == {id_ for id_ in ids if id_ % 20 == 0}
    hits, matrix = 0, np.array(list(vectors.values()))
    for query_id, retrieved in neighbours_by_query.items():
        assert len(retrieved) == k and retrieved == sorted(retrieved)
        scored = zip(-(matrix * vectors[query_id]).sum(axis=1), ids)
        exact_top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        hits += len({id_ for _, id_ in exact_top_k} & {id_ for _, id_ in retrieved})
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample(spark, tables):
    table = pq.read_table(tables / "sf0.1" / "embeddings.parquet").to_pydict()
    result = embedding_neighbours(spark, str(tables / "sf0.1")).collect()
    assert compute_recall(result, table["vec_id"], table["embedding"], 20) >= 0.95


@pytest.mark.parametrize("dimension, shard_rows", [(2, 200), (40, 10_000)])
def test_recall_with_varying_norms_and_many_duplicates(frame_of, dimension, shard_rows):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((4500, dimension)) * rng.lognormal(0, 0.7, (4500, 1))
    vectors[rng.random(4500) < 0.33] = 4 * vectors[7]
    vectors = vectors.astype(np.float32)
    embeddings_df = frame_of(embeddings=list(enumerate(vectors.tolist())))
    shard_values = shard_rows * (dimension + 128)
    result = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 20 = 0"),
        10,
        shard_values=shard_values,
    )
    assert compute_recall(result.collect(), range(4500), vectors, 10) >= 0.95


@pytest.mark.parametrize("spread, visits, products", [(0, 1, 0.25), (1, 0.3, 0.1)])
def test_shards_are_indexed_once_and_pruned_using_earlier_scores(
    spark, frame_of, monkeypatch, spread, visits, products
):
    rng, row_counts = np.random.default_rng(6), []
    vectors = rng.standard_normal((6000, 16))
    vectors *= (
        rng.lognormal(0, spread, (6000, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    vectors = vectors.astype(np.float32)

    def sweep_spy(vectors_df, queries_df, *args):
        row_counts.append((vectors_df.count(), queries_df.count()))
        return sweep(vectors_df, queries_df, *args)

    monkeypatch.setattr(neighbours, "sweep", sweep_spy)
    embeddings_df = frame_of(embeddings=list(enumerate(vectors.tolist())))
    options = {
        "shard_values": 500 * (16 + 128),
        "verified": spark.sparkContext.accumulator(0),
    }
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), 10, **options
    )
    assert compute_recall(result.collect(), range(6000), vectors, 10) >= 0.95
    indexed_count, query_count = map(sum, zip(*row_counts))
    assert indexed_count == 6000 and query_count <= visits * 300 * 12
    assert options["verified"].value < products * 300 * 6000


def test_returns_all_candidates_when_fewer_than_k_with_ties_broken_by_id(
    spark, source_of
):
    rows = [
        (-20, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [(4, [9.0, 9.0, 9.0]), (None, [9.0, 9.0])]
    rows += [
        (20 * n + offset, vector)
        for n, vector in enumerate(INVALID_VECTORS)
        for offset in (0, 5)
    ]
    result = embedding_neighbours(spark, source_of(embeddings=rows)).collect()
    assert sorted(result) == [(-20, 1, 2, 2.0), (-20, 2, 3, 2.0), (-20, 3, 1, -1.0)]


@pytest.mark.parametrize("query", [duplicate_embeddings, embedding_neighbours])
def test_empty_input_returns_no_rows(spark, source_of, query):
    assert query(spark, source_of(embeddings=[])).collect() == []
