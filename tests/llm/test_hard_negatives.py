import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.hard_negatives import mine_hard_negatives
from tallyhouse.llm.shards import assign_shards
from tests.comparison import get_physical_plan


def mine_by_brute_force(rows, every, positives=5, negatives=5, window=(80, 100)):
    valid_rows = {
        id_: ([math.floor(256 * float(np.float32(x))) for x in vector], label)
        for id_, vector, label in rows
        if None not in (id_, vector, label, *(vector or ()))
        and all(map(math.isfinite, vector))
    }
    triplets = []
    for anchor, (vector, label) in valid_rows.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(vector, other)), id_, other_label == label)
            for id_, (other, other_label) in valid_rows.items()
            if anchor % every == 0 and id_ != anchor and len(other) == len(vector)
        )
        for positive_sort_key, positive, _ in [row for row in ranked if row[2]][
            :positives
        ]:
            low, high = (-positive_sort_key * percent for percent in window)
            in_window = [
                row for row in ranked if not row[2] and low <= -100 * row[0] <= high
            ]
            for rank, (negative_sort_key, negative, _) in enumerate(
                in_window[:negatives], start=1
            ):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        -positive_sort_key,
                        -negative_sort_key,
                    )
                )
    return sorted(triplets)


def collect_mined_rows(embeddings, every, **options):
    mined_df = mine_hard_negatives(embeddings, F.col("vec_id") % every == 0, **options)
    return sorted(map(tuple, mined_df.collect()))


def generate_embedding_rows(count, dimension, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.choice(4, count, p=[0.6, 0.3, 0.09, 0.01]).tolist()
    return list(
        zip(range(-20, count), rng.normal(size=(count, dimension)).tolist(), labels)
    )


@pytest.mark.parametrize("shard_values", [200, 1 << 22])
def test_matches_brute_force_for_any_shard_size(frame_of, as_if_huge, shard_values):
    rows = generate_embedding_rows(400, 6)
    expected = mine_by_brute_force(rows, 10)
    assert len(expected) > 300
    assert (
        collect_mined_rows(frame_of(embeddings=rows), 10, shard_values=shard_values)
        == expected
    )


def test_breaks_ties_by_smallest_id_with_custom_window(frame_of, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (id_, np.round(vector).tolist(), label)
        for id_, vector, label in generate_embedding_rows(300, 2)
    ]
    options = {"positives": 9, "negatives": 3}
    actual = collect_mined_rows(
        frame_of(embeddings=rows), 5, window=(0.35, 0.95), shard_values=150, **options
    )
    assert actual == mine_by_brute_force(rows, 5, window=(35, 95), **options)


def test_window_bounds_are_inclusive(frame_of):
    scores = {
        1: (100, 0),
        2: (101, 1),
        3: (100, 1),
        4: (80, 1),
        5: (79, 1),
        6: (90, 0),
        7: (-9, 0),
    }
    rows = [
        (0, [1 / 256], 0),
        *((id_, [s / 256], label) for id_, (s, label) in scores.items()),
    ]
    assert collect_mined_rows(
        frame_of(embeddings=[*rows, (8, [-8 / 256], 1)]), 100
    ) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
        (0, 6, 1, 4, 90, 80),
        (0, 6, 2, 5, 90, 79),
    ]


def test_skips_invalid_rows_and_compares_only_equal_dimensions(frame_of):
    rows = [
        *generate_embedding_rows(60, 3),
        *((100 + n, [0.0] * 3, n % 2) for n in range(4)),
        *((110 + n, [], n % 2) for n in range(4)),
        *((120 + n, [3e6 - n, 1e6 + 3 * n], n % 2) for n in range(6)),
        (None, [1.0] * 3, 0),
        (130, None, 0),
        (132, [1.0] * 3, None),
        (134, [1.0, None, 1.0], 1),
        (136, [1.0, math.nan, 1.0], 1),
        (138, [1.0, -math.inf, 1.0], 1),
        (140, [1.0] * 3, 9),
    ]
    embeddings = frame_of(embeddings=[*rows, *rows[:9], (142, [1e30] * 3, 1)])
    assert collect_mined_rows(embeddings, 2) == mine_by_brute_force(rows, 2)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_returns_no_rows_without_positives_or_negatives(frame_of, rows):
    assert collect_mined_rows(frame_of(embeddings=rows), 1) == []


def test_shards_skewed_label_and_replicates_only_queries(spark):
    rows = spark.range(3000).selectExpr(
        "id", "9 AS dimension", "least(id % 3, 1) AS label"
    )
    sharded_df, replicated_df = assign_shards(
        rows, rows.where("id < 2"), ["label"], shard_values=1000
    )
    sizes = [row["count"] for row in sharded_df.groupBy("shard").count().collect()]
    assert (len(sizes), sum(sizes), replicated_df.count()) == (30, 3000, 30) and max(
        sizes
    ) < 150
    assert not any(
        join in get_physical_plan(replicated_df) for join in ("Cartesian", "NestedLoop")
    )
