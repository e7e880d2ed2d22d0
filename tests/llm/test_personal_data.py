"""Tests for PII detection and redaction. All names, addresses and numbers are fictional."""

import pickle
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import personal_data
from tallyhouse.llm.personal_data import (
    find_personal_data,
    fit_annotated,
    personal_spans,
    redact_personal_data,
)
from tallyhouse.llm.personal_examples import planted_example
from tallyhouse.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from tallyhouse.llm.queries import document_personal_data
from tallyhouse.llm.skip_chain import SkipChainCRF, FeatureGraph
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    measure_peak_memory_mb,
    generate_text,
    summarize_spans,
)
from tests.llm.personal_sentences import HELD_OUT_SENTENCES, TUNING_SENTENCES

FILLER_TEXT = f" {generate_text(300, 1).lower().replace('.', '')} "


def plain_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in value if digit.isdigit()]

    def passes_luhn(number):
        reversed_digits = enumerate(extract_digits(number)[::-1])
        values = (d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in reversed_digits)
        return sum(values) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 13 <= len(extract_digits(card)) <= 19 and passes_luhn(card),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 9 <= len(extract_digits(phone)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_pii_examples(seeds):
    return [
        planted_example(generate_text(150, seed), random.Random(seed)) for seed in seeds
    ]


@pytest.fixture(scope="module")
def field():
    return fit_annotated(generate_pii_examples(range(300)))


def get_added_spans(text, crf):
    ((_, spans),) = personal_spans(pa.array([text]), crf)
    return [(kind, text[start:end]) for kind, start, end in spans]


@given(
    st.lists(
        st.sampled_from([*"@.+- (_aé0", "1.2", "255.", "256", "a@b.c", "4" + "1" * 15])
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == plain_spans("".join(parts))


def test_patterns_scan_long_runs_in_linear_time():
    text = f"{'a' * 300_000} {'7' * 300_000} {'0' * 9000}1.2.3.4 a@b.c"
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "ip"]


@pytest.mark.parametrize(
    "skips, error", [([[0], [4]], 1e-9), ([[0, 1, 2], [4, 5, 3]], 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_with_loops(skips, error):
    weights, chain, skip = np.split(
        np.random.default_rng(2).normal(0, 0.6, (3, 13)), [7, 10], 1
    )
    nodes = np.arange(6, dtype=np.uint64)
    chain_edges = np.array([[0, 1, 3, 4], [1, 2, 4, 5]])
    graph = FeatureGraph(
        nodes[None], np.empty((0, 6), np.uint64), chain_edges, np.array(skips)
    )
    exact = np.zeros((3, 6))
    for labels in map(np.array, product(range(3), repeat=6)):
        edge_score = (
            chain[*labels[graph.chain]].sum() + skip[*labels[graph.skips]].sum()
        )
        exact[labels, nodes] += np.exp(weights[labels, nodes].sum() + edge_score)
    actual = SkipChainCRF(nodes, weights, chain, skip).marginals(graph)
    assert actual == pytest.approx(exact / exact.sum(axis=0), abs=error)


def test_cue_propagates_to_distant_mentions_only_within_document(field):
    without_cue = f"and Quillon{FILLER_TEXT}then Quillon went"
    assert get_added_spans(without_cue, field) == []
    with_cue = f"{without_cue}{FILLER_TEXT}met Dr. Ysolde Quillon, who"
    assert get_added_spans(with_cue, field) == [("name", "Quillon")] * 2 + [
        ("name", "Ysolde Quillon")
    ]
    assert personal_spans(pa.array([with_cue, without_cue]), field)[1] == ([], [])


def test_repetition_does_not_amplify_weak_cue():
    weights = np.array([[0, 0], [0.2, 0]])
    edge_weights = np.array([[0.0, -4], [-4, 0]])
    crf = SkipChainCRF(np.ones(1, np.uint64), weights, edge_weights, edge_weights)

    def compute_marginals(num_mentions):
        cues = np.ones((1, num_mentions), np.uint64)
        skips = np.stack([np.zeros(num_mentions - 1, int), np.arange(1, num_mentions)])
        return crf.marginals(FeatureGraph(cues, cues[:0], skips[:, :0], skips))[1]

    assert compute_marginals(500) == pytest.approx(compute_marginals(2)[0])
    assert compute_marginals(500).max() < 0.6


@pytest.mark.parametrize("again", ["then Quillon went", "met Dr. Quillon there"])
def test_detects_every_mention_of_frequent_name(field, again):
    assert (
        get_added_spans("met Dr. Quillon" + f" and {again}" * 200, field)
        == [("name", "Quillon")] * 201
    )


def test_pattern_match_propagates_to_similar_tokens(field):
    text = f"🙂 +1 (988) 555-2485{FILLER_TEXT}or 555-2485{FILLER_TEXT}but 555-9911"
    text += f" ann@x.example{FILLER_TEXT}ann(at)x.example."
    assert get_added_spans(text, field) == [
        ("phone", "555-2485"),
        ("email", "ann(at)x.example"),
    ]


def test_held_out_accuracy_depends_on_skip_edges(field):
    held_out = generate_pii_examples(range(1000, 1100))

    def get_char_positions(spans):
        return {
            (n, pos)
            for n, doc_spans in enumerate(spans)
            for _, start, end in doc_spans
            for pos in range(start, end)
        }

    def compute_precision_recall(model):
        results = personal_spans(pa.array([text for text, _ in held_out]), model)
        pattern_matched, predicted = map(get_char_positions, zip(*results))
        expected = get_char_positions(spans for _, spans in held_out) - pattern_matched
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    precision, recall = compute_precision_recall(field)
    assert precision > 0.97 and recall > 0.85
    assert (
        min(compute_precision_recall(replace(field, skips=0 * field.skips)))
        < recall - 0.2
    )


@pytest.mark.parametrize(
    "sentences", [TUNING_SENTENCES, HELD_OUT_SENTENCES], ids=["tuning", "held out"]
)
def test_precision_and_recall_on_handwritten_sentences(field, sentences):
    expected, predicted = set(), set()
    for n, annotated in enumerate(sentences.strip().splitlines()):
        expected |= {
            (n, word)
            for span in re.findall("{(.*?)}", annotated)
            for word in span.split()
        }
        spans = get_added_spans(re.sub("[{}]", "", annotated), field)
        predicted |= {(n, word) for _, span in spans for word in span.split()}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "text, spans",
    [
        *(
            (f"see {cue} Quillon", [("name", "Quillon")])
            for cue in ("Dr", "dr.", "MR", "(Mrs.")
        ),
        *(
            (f"{cue} 555-1234", [("phone", "555-1234")])
            for cue in ("Call", "Telephone:", "TEL.")
        ),
        ("Regards,\nAnna Quillon\nHead Gardener", [("name", "Anna Quillon")]),
        ("Dear Sir", []),
        ("The product name is Widget Pro", []),
        ("so give us a call. Quillon is a town", []),
    ],
)
def test_cues_match_spelling_variants_but_not_across_sentences(field, text, spans):
    assert get_added_spans(text, field) == spans


def test_results_are_independent_of_chunking_and_batching(field):
    texts = [text for text, _ in generate_pii_examples(range(2000, 2020))]
    texts = pa.array([*texts, None, " ".join(texts), "Dr. " + "Quillon " * 200])
    unbatched = [personal_spans(texts[n : n + 1], field)[0] for n in range(len(texts))]
    assert (
        personal_spans(texts, field)
        == personal_spans(texts, field, portion_nodes=50)
        == unbatched
    )


def test_belief_propagation_runs_until_convergence():
    """A cue on the first node propagates through 20 adjacent node pairs linked by skip edges."""
    edge_weights = np.array([[0.0, -9], [-9, 0]])
    crf = SkipChainCRF(
        np.ones(1, np.uint64), np.array([[0, 0], [5.0, 0]]), edge_weights, edge_weights
    )
    cues = np.eye(1, 40, dtype=np.uint64)
    edges = np.arange(39) + np.array([[0], [1]])
    graph = FeatureGraph(cues, cues[:0], edges[:, ::2], edges[:, 1::2])
    assert crf.marginals(graph)[1].min() > 0.98
    assert replace(crf, max_sweeps=6).marginals(graph)[1, -1] == pytest.approx(0.5)


def test_peak_memory_is_bounded_for_10mb_numeric_text(field, tmp_path):
    (tmp_path / "field").write_bytes(pickle.dumps(field))
    numbers = np.random.default_rng(0).integers(1000, 9000, 2_000_000)
    (tmp_path / "text").write_text(
        f"555-9876 and {' '.join(map(str, numbers))} so tel 555-9876"
    )
    peak_mb = measure_peak_memory_mb(
        "import pandas, pathlib, pickle, pyarrow",
        "from tallyhouse.llm.personal_data import personal_spans",
        f"field = pickle.loads(pathlib.Path('{tmp_path}/field').read_bytes())",
        f"texts = pyarrow.array([pathlib.Path('{tmp_path}/text').read_text()])",
        "((_, added),) = personal_spans(texts, field)",
        "assert added == [('phone', 0, 8), ('phone', 10_000_020, 10_000_028)], added[:9]",
    )
    assert peak_mb < 500


def test_fit_samples_training_passages_from_long_documents(frame_of, monkeypatch):
    monkeypatch.setattr(personal_data, "planted_example", lambda text, _: text)
    monkeypatch.setattr(personal_data, "fit_annotated", set)
    texts = [generate_text(2000, n) for n in range(9)]
    docs = frame_of(documents=list(enumerate(texts + texts[:1] * 500)))
    passages = personal_data.fit_crf_on_corpus(docs, sample_texts=6)
    assert [len(passage) for passage in passages] == [3000] * 6
    assert all(max(text.find(passage) for text in texts) > 0 for passage in passages)


def test_sample_data_keeps_pattern_spans_with_few_false_positives(spark, tables):
    table = pq.read_table(tables / "sf0.01" / "documents.parquet").to_pydict()
    reference_spans = dict(zip(table["doc_id"], map(plain_spans, table["text"])))
    result = document_personal_data(spark, str(tables / "sf0.01")).collect()
    assert {row.doc_id: row[1:6] for row in result} == {
        doc_id: summarize_spans(spans, PATTERN_KINDS)
        for doc_id, spans in reference_spans.items()
    }
    for row in result:
        assert {
            ":".join(map(str, span)) for span in reference_spans[row.doc_id]
        } <= set(row.spans.split(","))
    assert (
        sum(bool(row.spans) for row in result if not reference_spans[row.doc_id]) <= 2
    )


def test_redacts_spans_and_preserves_edge_case_rows(frame_of, field):
    long_text = generate_text(400_000, 3).lower()
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        f"{long_text} 10.0.0.1": f"{long_text} <IP>",
        "Dear Quillon, pay 4111 1111 1111 1111!": "Dear <NAME>, pay <CARD>!",
        "write to 1.2.3.4@mail.example.": "write to <EMAIL>.",
    }
    docs = frame_of(documents=[(None, text, text) for text in expected] * 2)
    redacted_df = redact_personal_data(docs, field)
    assert redacted_df.columns == docs.columns
    rows = redacted_df.collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.lang: row.text for row in rows} == expected
    )
    for row in find_personal_data(docs, field).collect():
        assert bool(row.personal_data) == (expected[row.text] != row.text)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_text_has_no_personal_data(spark, source_of, rows):
    result = document_personal_data(spark, source_of(documents=rows)).collect()
    assert result == [(1, *summarize_spans([], PATTERN_KINDS), "")] * len(rows)
