import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import circles, text_dedup
from tallyhouse.llm.queries import duplicate_documents
from tallyhouse.llm.shingles import (
    min_max_signatures,
    pairwise_intersection_sizes,
    parity_sketches,
)
from tallyhouse.llm.tasks import map_groups
from tallyhouse.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_text_duplicates,
)
from tests.comparison import measure_shuffle_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    find_connected_components,
    split_words,
)


def deduplicate_by_brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    components = find_connected_components(
        shingles, (pair for pair in combinations(shingles, 2) if is_similar(*pair))
    )
    return sorted(
        (id_, len(shingles[id_]), components[id_], components[id_] == id_)
        for id_ in shingles
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.random()}"
    return " ".join(words)


@pytest.fixture
def task_sizes(monkeypatch):
    """Record how many texts each task compares at once, with one list per exact verification pass."""
    sizes_by_pass = []

    def map_groups_spy(df, keys, func, schema):
        if isinstance(func.args[0], text_dedup._ExactComparator):
            sizes_by_pass.append(
                [row["count"] for row in df.groupBy(*keys).count().collect()]
            )
        return map_groups(df, keys, func, schema)

    monkeypatch.setattr(circles, "map_groups", map_groups_spy)
    return sizes_by_pass


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(1500):
        values = rng.integers(1 << 63, size=4, dtype=np.uint64)
        first, second = min_max_signatures([values[:3], values[1:]], 16, seed=0)
        estimates.append(np.mean(first == second))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.85 * 0.25 / 32


def test_intersection_sizes_are_exact_for_rare_and_common_shingles():
    rng = np.random.default_rng(1)
    shingle_sets = [
        np.unique(rng.geometric(0.0003, 6000)).astype(np.uint64) for _ in range(40)
    ]
    expected = [
        [len(np.intersect1d(a, b, assume_unique=True)) for b in shingle_sets]
        for a in shingle_sets
    ]
    assert np.array_equal(
        pairwise_intersection_sizes(shingle_sets), np.triu(expected, 1)
    )


def test_parity_sketches_never_overestimate_symmetric_difference():
    values = np.random.default_rng(2).integers(1 << 63, size=3000, dtype=np.uint64)
    for distance in (0, 2, 60, 1000):
        first, second = parity_sketches(
            [values[distance // 2 :], values[: 3000 - distance // 2]], 2048
        )
        assert 0.55 * distance <= np.bitwise_count(first ^ second).sum() <= distance


def test_matches_brute_force_on_sample(spark, tables):
    table = pq.read_table(tables / "sf0.01" / "documents.parquet").to_pydict()
    result = sorted(duplicate_documents(spark, str(tables / "sf0.01")).collect())
    assert result == deduplicate_by_brute_force(zip(table["doc_id"], table["text"]), 4)


def test_edge_case_texts_and_pairs_at_threshold(spark, source_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "go " * 50,
        "go " * 4,
    ]
    texts += [generate_text(120_000, 1), generate_text(110_000, 1)]
    for pair_id in range(60):
        words = [f"{pair_id}-{position}" for position in range(3 + 5 * (pair_id + 1))]
        prefix_length = len(words) - (pair_id + 1) - pair_id % 2
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    rows = [(50 - n, text) for n, text in enumerate(texts)]
    result = duplicate_documents(spark, source_of(documents=rows))
    assert sorted(result.collect()) == deduplicate_by_brute_force(rows, 4)


def test_oversized_candidate_groups_do_not_miss_duplicates(frame_of, as_if_huge):
    rng = random.Random(2)
    base = generate_text(150, 0)
    boilerplate = generate_text(80, 1)
    variants = [apply_random_edits(base, rng.randint(1, 6), rng) for _ in range(120)]
    texts = (
        variants
        + [apply_random_edits(variant, 2, rng) for variant in variants[:60]]
        + [base] * 150
    )
    texts += [
        f"{boilerplate} {generate_text(rng.randint(5, 30), n)}" for n in range(2, 70)
    ]
    texts.append(generate_text(100, 99))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    config = SimilarityConfig(block_outlines=24, block_texts=16)
    result = find_text_duplicates(frame_of(documents=rows), config)
    assert sorted(result.collect()) == deduplicate_by_brute_force(rows, 5)


def test_shared_template_avoids_all_pairs_comparison(frame_of, task_sizes):
    template = generate_text(104, 0)
    texts = [f"{template} {generate_text(16 + n % 9, n)}" for n in range(1, 600)]
    texts += [f"{text} and more" for text in texts[:10]]
    # One pair (120 and 150 shingles) is exactly at the threshold; the other (120 and 151) is just below it.
    texts += [
        f"{texts[3]} {generate_text(30, 700)}",
        f"{texts[12]} {generate_text(31, 701)}",
    ]
    rows = list(enumerate(texts))
    # Disable parity sketches so these short texts reach the same stages as very long texts would.
    result = find_text_duplicates(
        frame_of(documents=rows), SimilarityConfig(block_texts=8, parity_bits=0)
    )
    assert sorted(result.collect()) == deduplicate_by_brute_force(rows, 5)
    block_text_count, tile_text_count = map(sum, task_sizes)
    assert tile_text_count < 2 * block_text_count


def test_shared_passages_shuffle_only_likely_duplicates_once(frame_of, task_sizes):
    rng = random.Random(3)
    passages = [generate_text(12, n) for n in range(1, 61)]
    texts = [
        " ".join([generate_text(100, 0), *rng.sample(passages, 5)]) for _ in range(1500)
    ]
    rows = list(
        enumerate(texts + [apply_random_edits(text, 2, rng) for text in texts[:50]])
    )
    result = find_text_duplicates(
        frame_of(documents=rows), SimilarityConfig(block_outlines=256)
    )
    assert sorted(result.collect()) == deduplicate_by_brute_force(rows, 5)
    assert 100 <= sum(map(sum, task_sizes)) < 150


def test_long_revision_chain_is_verified_in_small_candidate_groups(
    frame_of, task_sizes
):
    words = generate_text(8000, 0).split()
    rows = [(n, " ".join(words[8 * n : 8 * n + 104])) for n in range(900)]
    result = find_text_duplicates(
        frame_of(documents=rows), SimilarityConfig(block_texts=32)
    )
    assert {row.component_id for row in result.collect()} == {0}
    (block_sizes,) = task_sizes
    assert sum(block_sizes) < 8 * len(rows)


def test_duplicate_id_merges_components_of_all_its_texts(frame_of):
    rows = [
        (3, generate_text(50, 0)),
        (5, generate_text(50, 0)),
        (5, generate_text(50, 1)),
        (5, None),
        (9, generate_text(50, 1)),
    ]
    result = find_text_duplicates(
        frame_of(documents=[*rows, (7, None), (7, None)])
    ).drop("n_shingles")
    assert sorted(result.collect()) == [
        *((3, 3, True), *[(5, 3, False)] * 3),
        *(*[(7, 7, True)] * 2, (9, 3, False)),
    ]


def test_drop_near_duplicates_does_not_shuffle_texts(frame_of, as_if_huge):
    rows = [(n, generate_text(300, n % 150)) for n in range(200)]
    deduplicated_df = drop_near_duplicates(frame_of(documents=rows))
    assert measure_shuffle_bytes(deduplicated_df) < 3 * len(rows[0][1])
    assert sorted(row[:2] for row in deduplicated_df.collect()) == rows[:150]


def test_hot_id_does_not_cause_task_skew(frame_of, task_sizes):
    text = generate_text(100, 0)
    rows = [(5, text)] * 400 + [(5, generate_text(100, n)) for n in range(1, 400)]
    rows += [
        (3, f"{text} more"),
        (9, f"{generate_text(100, 7)} more"),
        (8, generate_text(100, 500)),
    ]
    counts = Counter(
        row[::2] for row in find_text_duplicates(frame_of(documents=rows)).collect()
    )
    assert counts == {(5, 3): 799, (3, 3): 1, (9, 3): 1, (8, 8): 1}
    assert task_sizes == [[2, 2]]


def test_keeps_one_row_per_duplicate_group(frame_of):
    text = generate_text(100, 0)
    other_text = generate_text(100, 1)
    rows = [(2, text), (2, text), (3, f"{text} more"), (4, None), (5, None)]
    docs = frame_of(
        documents=[*rows, (None, other_text), (None, other_text), (None, "alone")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, text), (4, None), (5, None), (None, other_text), (None, "alone")]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_null_ids_never_match_and_duplicate_ids_keep_their_rows(frame_of):
    result = find_text_duplicates(
        frame_of(documents=[(None, "a"), (2, "a"), (2, "a"), (1, "A")])
    )
    expected = [
        (None, 1, None, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
        (1, 1, 1, True),
    ]
    assert Counter(result.collect()) == Counter(expected)


def test_rejects_lsh_bands_that_would_miss_duplicates():
    with pytest.raises(ValueError, match="missed"):
        SimilarityConfig(threshold=0.5)


def test_empty_input_returns_no_rows(spark, source_of):
    assert duplicate_documents(spark, source_of(documents=[])).collect() == []
