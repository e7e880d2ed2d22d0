import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.mixing import fixed_weights, plan_mix
from tallyhouse.llm.queries import source_mix, plan_training_mix
from tests.comparison import collect_as_dict, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words

SOURCES = ["Z", "a", "b", "src10", "src2", "é", None]


def corpus():
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [1, 30, 3, 2, 8, 1, 4], k=300)
    rows = [
        (n, generate_text(rng.randint(1, 90), n), None, source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (400 + n, text, None, "b") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *edge_case_rows,
        (500, generate_text(9000, 0), None, "a"),
        (501, None, None, "c"),
    ]


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_each_source_meets_its_redistributed_target(spark, source_of, as_if_huge):
    rows = corpus()
    result = {
        row.doc_id: row
        for row in source_mix(spark, source_of(documents=rows)).collect()
    }
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, _, source in rows:
        assert result[doc_id].size == len(split_words(text))
        assert 0 <= result[doc_id].taken <= 2 * result[doc_id].size
        sizes[source] += result[doc_id].size
        sampled_words[source] += result[doc_id].taken
    targets = compute_redistributed_targets(sizes)
    assert len(result) == len(rows)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    for row in result.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])


def test_blocks_have_equal_size_and_every_prefix_matches_target_proportions(frame_of):
    rows = [(n, generate_text(5 + n % 40, n), None, "abc"[n % 3]) for n in range(600)]
    weights = fixed_weights({"a": 5, "b": 3, "c": 2})
    mix = plan_mix(frame_of(documents=rows), weights, max_epochs=2, block_words=16)
    slots = defaultdict(list)
    piece_sizes = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "slot_offset").collect():
        assert piece.slot_offset == sum(
            previous.n_words for previous in slots[piece.slot]
        )
        assert piece.first_word == sum(piece_sizes[piece.document, piece.epoch])
        slots[piece.slot].append(piece)
        piece_sizes[piece.document, piece.epoch].append(piece.n_words)

    assert (
        sum(sum(piece.n_words for piece in block) != 16 for block in slots.values())
        <= 3
    )
    block_counts = Counter()
    for num_blocks, block in enumerate(slots.values(), start=1):
        (source,) = {piece.source for piece in block}
        block_counts[source] += 1
        for name, proportion in {"a": 0.5, "b": 0.3, "c": 0.2}.items():
            assert abs(block_counts[name] - proportion * num_blocks) < 4


def test_mix_is_invariant_to_partitioning_and_duplicates_and_uses_no_python_udfs(
    frame_of,
):
    docs = frame_of(documents=[*corpus(), (None, "no id", None, "a")])
    usage = plan_training_mix(docs).usage()
    assert Counter(usage.collect()) == Counter(
        plan_training_mix(docs.union(docs).repartition(5)).usage().collect()
    )
    plan = usage._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_apply_upsamples_and_drops_whole_rows(frame_of):
    rows = [(n, generate_text(10, n), "x", "abc"[n % 3]) for n in range(90)]
    docs = frame_of(documents=rows)
    mix = plan_mix(docs, fixed_weights({"a": 2, "b": 1}), max_epochs=2, block_words=10)
    mixed_df = mix.apply(docs.union(docs))
    assert mixed_df.columns == [*docs.columns, "position", "epoch"]
    result = mixed_df.orderBy("position").collect()
    assert Counter(row.doc_id for row in result) == Counter(
        {n: 2 - n % 3 for n in range(90)}
    )
    assert {row[:4] for row in result} <= set(rows)
    assert 4 <= sum(row.source == "b" for row in result[:15]) <= 6


def test_written_rows_sorted_by_position_follow_van_der_corput_sequence(
    spark, frame_of, tmp_path
):
    docs = frame_of(
        documents=[(n, generate_text(10, n), "x", "abc"[n % 3]) for n in range(120)]
    )
    docs = docs.selectExpr("*", "'extra' AS position", "'extra' AS epoch")
    mix = plan_mix(
        docs, fixed_weights({"a": 6, "b": 4, "c": 2}), max_epochs=2, block_words=10
    )
    mix.apply(docs).repartition(7).write.parquet(str(tmp_path / "mix"))
    written_rows = sorted(
        spark.read.parquet(str(tmp_path / "mix")).collect(), key=lambda r: r.position
    )

    blocks = "a" * 60 + "b" * 40 + "c" * 20
    source_counts = Counter()
    schedule = []
    for slot in range(128):
        point = sum((slot >> bit & 1) / 2 ** (bit + 1) for bit in range(7))
        source = blocks[int(point * len(blocks))]
        if source_counts[source] < blocks.count(source):
            schedule.append((10 * slot, source, source_counts[source] // 40))
        source_counts[source] += 1
    assert [(row.position, row.source, row.epoch) for row in written_rows] == schedule
    first_slots = {row.doc_id: row.position // 10 for row in reversed(written_rows)}
    assert (
        collect_as_dict(mix.usage().select("doc_id", "first_slot").dropna())
        == first_slots
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_empty_mix(spark, source_of, rows):
    result = source_mix(spark, source_of(documents=rows)).collect()
    assert [row[:5] for row in result] == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark, frame_of):
    rows = [(n, generate_text(30, n), None, "web") for n in range(40)]
    distinct_df = frame_of(documents=rows)
    skewed_df = frame_of(documents=rows + rows[:1] * 20)
    mix = plan_mix(distinct_df, fixed_weights({"web": 1}))
    baseline_df = mix.apply(distinct_df)
    deduplicated_df = mix.apply(skewed_df)
    assert "partial_first" in get_physical_plan(
        deduplicated_df
    ) and "first(" not in get_physical_plan(baseline_df)
    assert sorted(deduplicated_df.collect()) == sorted(baseline_df.collect())
