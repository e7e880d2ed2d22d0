import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.quality import (
    COUNT_METRICS,
    QualityRule,
    assess_quality,
    drop_low_quality,
    rules_from_table,
)
from tallyhouse.llm.queries import document_quality
from tallyhouse.llm.words import WORD_PATTERN
from tests.comparison import collect_as_dict, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def clean(num_words, seed=0):
    """Generate synthetic text in which every fifth word is a stop word."""
    return " ".join(
        word if n % 5 else "the"
        for n, word in enumerate(generate_text(num_words, seed).split())
    )


def test_counts_match_reference_implementation(spark, source_of):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é",
        " ",
        " ",
        "\n",
        "\r\n",
        "#",
        " ",
        "🙂",
        "a b a b a b a b ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(300)),
        *("x " * count for count in (7, 8, 9, 20)),
        "ab c d e f g h i a bc d e f g h i",
        "line\nline\r\nline \n\n\n \n \nline",
    ]
    actual = collect_as_dict(
        document_quality(spark, source_of(documents=list(enumerate(texts))))
    )
    assert {n: row[:6] for n, row in actual.items()} == dict(
        enumerate(map(plain_counts, texts))
    )
    assert not any(
        base_failed and is_kept for *_, base_failed, is_kept in actual.values()
    )


def test_each_rule_flags_only_its_target_defect(frame_of):
    # Each synthetic text violates only the rule it is keyed by.
    words = clean(100).split()
    lines = [" ".join(words[start : start + 5]) for start in range(0, 100, 5)]
    texts_by_rule = {
        "too_short": clean(19),
        "repeated_passages": " ".join(words + words[:20]),
        "odd_word_length": " ".join(w if w == "the" else w * 4 for w in words),
        "many_symbols": " ".join(words) + "#" * 11,
        "few_stop_words": " ".join(f"{word}q" for word in words),
        "few_letters": " ".join(words + [str(1000 + n) for n in range(26)]),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\nmore\n".join(lines),
        "only_bullets": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
        None: "\n".join(lines),
    }
    assessed_df = assess_quality(
        frame_of(documents=list(enumerate(texts_by_rule.values())))
    )
    assert collect_as_dict(assessed_df.select("doc_id", "failed_rules", "kept")) == {
        n: ([name] if name else [], name is None)
        for n, name in enumerate(texts_by_rule)
    }


def test_thresholds_are_inclusive(spark, source_of):
    words = clean(200).split()
    texts = [
        clean(20),
        " ".join(words[:85] + words[:15]),
        " ".join(words[:84] + words[:15]),
    ]
    result = document_quality(spark, source_of(documents=list(enumerate(texts))))
    assert collect_as_dict(result.select("doc_id", "n_repeat_words", "kept")) == {
        0: (0, True),
        1: (30, True),
        2: (30, False),
    }


def test_rules_table_supports_per_source_thresholds(spark, frame_of):
    rules_df = spark.createDataFrame(
        [
            ("short", "n_words", 2.0, None, None),
            ("long", "n_words", None, 3.0, "source = 'chat'"),
        ],
        "name string, metric string, least double, most double, `where` string",
    )
    rows = [
        (1, "a", None, "chat"),
        (2, "a b c d", None, "chat"),
        (3, "a b c d"),
        (None, "a b"),
    ]
    docs = frame_of(documents=[*rows, rows[2]])
    filtered_df = drop_low_quality(docs, rules_from_table(rules_df))
    assert filtered_df.columns == docs.columns
    assert Counter((row.doc_id, row.kept) for row in filtered_df.collect()) == {
        (3, "extra"): 2,
        (None, "extra"): 1,
    }
    assert drop_low_quality(docs, []).count() == 5
    with pytest.raises(ValueError, match="max_rules"):
        rules_from_table(rules_df, max_rules=1)


@pytest.mark.parametrize("rule", [("colour", 1, 2), ("n_words",), ("n_words", 2, 1)])
def test_rejects_invalid_rule(rule):
    with pytest.raises(ValueError):
        QualityRule("odd", *rule)


def test_very_long_texts_are_fully_counted_with_downstream_filter(frame_of):
    texts = [clean(300_000) + " " + clean(50), "x " * 200_000, "y" * 2_000_000]
    texts.append("\n".join(str(n % 150_000) for n in range(200_000)))
    assessed_df = assess_quality(frame_of(documents=list(enumerate(texts)))).where(
        "n_words >= 0"
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert collect_as_dict(assessed_df.select(*columns)) == {
        n: plain_counts(text)[:5] for n, text in enumerate(texts)
    }


def test_plan_is_map_only_and_splits_each_text_once(spark, source_of, frame_of):
    plan = get_physical_plan(document_quality(spark, source_of(documents=[])))
    assert plan.count(f"{WORD_PATTERN}, 0)") == plan.count("split(") == 1
    assert not any(
        node in plan for node in ("Exchange", "Python", "Arrow", "Generate", "Join")
    )
    empty_df = assess_quality(frame_of(documents=[]))
    assert set(COUNT_METRICS) < set(empty_df.columns) and empty_df.collect() == []


def test_extended_rules_separate_high_and_low_quality_on_labelled_sample(spark, tables):
    labels = pq.read_table(tables / "sf0.1" / "labels.parquet").to_pydict()
    results_by_id = collect_as_dict(document_quality(spark, str(tables / "sf0.1")))
    kept_by_label = {0: [], 1: []}
    for doc_id, quality in zip(labels["doc_id"], labels["quality"]):
        *_, base_failed, is_kept = results_by_id[doc_id]
        kept_by_label[quality] += [is_kept] * (not base_failed)
    assert sum(kept_by_label[1]) > 0.9 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) < 0.5 * len(kept_by_label[0])
