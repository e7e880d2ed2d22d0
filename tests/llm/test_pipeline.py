from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import PIPELINE_STAGES, keep_known_languages, run
from tallyhouse.llm.queries import PIECE_MODEL, get_tokenizer_path
from tallyhouse.sources.folders import StorageDirectory, materialise, work_area
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def test_each_stage_produces_expected_output(spark, frame_of):
    languages = ["north", "south"]
    clean_rows = [
        (n, generate_text(100, n, languages[n % 2]), languages[n % 2], "ab"[n % 2])
        for n in range(60)
    ]
    rejected_rows = [
        (100, None),
        (101, ""),
        (102, "12 34"),
        (103, generate_text(100, 0, "east")),
    ]
    duplicate_rows = [clean_rows[0], (110, clean_rows[1][1] + " an", "south", "b")]
    # The email address is synthetic test data.
    pii_row = (120, generate_text(99, 120) + " ann@mail.example", None, "a")
    null_id_row = (None, generate_text(100, 121), "north", "a")
    docs = frame_of(
        documents=[*clean_rows, *rejected_rows, *duplicate_rows, pii_row, null_id_row]
    )

    results, columns = [], docs.columns
    for name, stage in PIPELINE_STAGES:
        assert docs.columns == columns + ["position", "epoch"] * (
            name == "sentencepiece"
        )
        docs = materialise(stage(spark, docs, "unused"), name)
        results.append(docs.collect())
    identified, deduplicated, redacted, mixed, encoded = results

    expected_ids = Counter([*range(60), 120, None])
    assert Counter(row.doc_id for row in identified) == expected_ids + Counter([0, 110])
    assert {row.lang for row in identified} == set(languages)
    assert Counter(row.doc_id for row in deduplicated) == expected_ids
    expected_texts = {row[0]: row[1] for row in [*clean_rows, null_id_row]} | {
        120: generate_text(99, 120) + " <EMAIL>"
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    # Of the 9,300 words, source "a" supplies two epochs of 3,200 and source "b" supplies the rest.
    assert Counter(row.source for row in mixed) == {"a": 64, "b": 29}
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    schedule = {row.position: (row.doc_id, row.epoch, row.text) for row in mixed}
    assert len(schedule) == len(mixed) == len(encoded)
    for row in encoded:
        assert schedule.pop(row.position) == (
            row.doc_id,
            row.epoch,
            reference_tokenizer.decode(row.piece_ids),
        )


@pytest.mark.parametrize(
    "stage, rows_by_id",
    [
        ("language_id", [0, 0, 0, 2, 1, 1]),
        ("near_dedup", [1, 1, 1, 1, 1, 1]),
        ("personal_data", [1, 1, 1, 2, 1, 1]),
        ("source_mix", [0, 0, 0, 2, 1, 2]),
        ("sentencepiece", [1, 1, 1, 2, 1, 1]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, frame_of, stage, rows_by_id):
    """Cover null, empty and blank texts, a duplicate row, a very long text, and a null ID."""
    duplicate_row = (3, generate_text(30, 3), "north", "a", 0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        duplicate_row,
        duplicate_row,
        (4, generate_text(150_000, 4), "north"),
    ]
    docs = frame_of(documents=[*rows, (None, generate_text(30, 5), None, "a")])
    counts = Counter(
        row.doc_id
        for row in dict(PIPELINE_STAGES)[stage](spark, docs, "unused").collect()
    )
    assert [counts[doc_id] for doc_id in (0, 1, 2, 3, 4, None)] == rows_by_id


def test_unlabelled_corpus_only_drops_texts_without_letters(spark, frame_of):
    docs = frame_of(documents=[(1, "words"), (2, "123"), (3, None)])
    assert [
        row.doc_id for row in keep_known_languages(spark, docs, "unused").collect()
    ] == [1]


def test_empty_corpus_writes_empty_result_and_one_work_directory(
    spark, source_of, caplog
):
    with work_area(spark, "test") as base_dir:
        assert run(spark, source_of(documents=[])).collect() == []
    work_dir, result_dir = sorted(StorageDirectory(spark, base_dir).names())
    assert f"{base_dir}/{work_dir}" in caplog.text and result_dir.startswith(
        "sentencepiece"
    )
