import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.calibration import binomial_lower_bound, min_trials_for_success
from tallyhouse.llm.components import find_local_roots, connected_components
from tallyhouse.llm.words import INT_LIST_TYPE, WordCache, Words
from tests.llm.corpus import EDGE_CASE_TEXTS, find_connected_components, split_words


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_root_is_min_node_of_component(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(find_local_roots(30, src, dst))) == find_connected_components(
        range(30), edges
    )


@pytest.mark.parametrize("task_links", [250, 100_000])
def test_merges_chain_and_star_components_across_tasks(spark, task_links):
    chain_edges = [(node, node + 1) for node in range(-200, 200)]
    star_edges = [(5000, leaf) for leaf in range(1000, 1300)]
    edges = [*chain_edges, *star_edges, (7000, 7001), (7001, 7000)]
    random.Random(0).shuffle(edges)
    edges_df = spark.createDataFrame([*edges, (9, 9), (None, 3)], "a long, b long")
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(connected_components(edges_df, task_links).collect()) == sorted(
        expected.items()
    )


def test_splits_words_on_ascii_whitespace_only():
    words = Words.split(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    decoded = words.distinct.take(words.codes).to_pylist()
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [split_words(text) for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("max_bytes, computed", [(1000, "a bb ccc"), (0, "a a bb ccc")])
def test_word_cache_computes_each_word_once_until_full(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], INT_LIST_TYPE)

    cache = WordCache(max_bytes)
    assert cache.lists(pa.array(["a"]), compute_lengths).to_pylist() == [[1]]
    assert cache.lists(pa.array(["ccc", "a", "bb"]), compute_lengths).to_pylist() == [
        [3],
        [1],
        [2],
    ]
    assert sorted(cache_misses) == computed.split()


def test_thresholds_are_derived_from_miss_probability():
    # For X ~ Binomial(10, 0.5), P(X = 0) = 1/1024 and P(X <= 1) = 11/1024.
    assert [
        binomial_lower_bound(10, 0.5, miss_prob) for miss_prob in (0.0009, 0.001, 0.011)
    ] == [0, 1, 2]
    assert binomial_lower_bound(10, 1.0, 1e-9) == 10
    assert [
        min_trials_for_success(success_prob, 0.001) for success_prob in (0.5, 1.0)
    ] == [10, 1]
