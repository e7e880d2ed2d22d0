import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.language_id import identify_languages, fit_language_filters
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import SYLLABLES, generate_text

LANGUAGES = list(SYLLABLES)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def generate_labelled_docs(count=120):
    return [
        (n, generate_text(60, n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(count)
    ]


def test_held_out_accuracy_on_sample_data(spark, tables):
    table = pq.read_table(tables / "sf0.01" / "documents.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["lang"]))
    result = document_languages(spark, str(tables / "sf0.01")).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in result
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def extract_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[end - n : end]
        for word in padded_words
        for n in range(1, 6)
        for end in range(n, len(word) + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_filter_predictions_match_exact_ngram_sets(frame_of):
    counts = defaultdict(Counter)
    for _, text, language in generate_labelled_docs():
        counts[language].update(extract_ngrams(text))
    totals = {
        language: ngram_counts.total() for language, ngram_counts in counts.items()
    }

    def is_typical(ngram, language):
        rates = {
            other: ngram_counts[ngram] / totals[other]
            for other, ngram_counts in counts.items()
        }
        return rates[language] >= max(0.5 * max(rates.values()), 2e-6)

    mixed = [
        f"{generate_text(n, n, 'north')} {generate_text(40 - n, n, 'south')} qq"
        for n in range(0, 41, 3)
    ]
    texts = [*mixed, generate_text(30, 999, "east")]
    predictions = (
        fit_language_filters(frame_of(documents=generate_labelled_docs()))
        .identify(pa.array(texts))
        .to_pylist()
    )
    for text, prediction in zip(texts, predictions):
        ngrams = extract_ngrams(text)
        hit_rates = {
            name: sum(is_typical(n, name) for n in ngrams) / len(ngrams)
            for name in counts
        }
        assert prediction["lang_pred"] == max(hit_rates, key=hit_rates.get)
        assert prediction["score"] == pytest.approx(max(hit_rates.values()), abs=0.003)


def test_held_out_labels_do_not_leak_into_training(spark, source_of):
    rows = [
        (n, text, "leak" if is_held_out(n) else lang)
        for n, text, lang in generate_labelled_docs()
    ]
    result = document_languages(spark, source_of(documents=rows)).collect()
    assert {row.doc_id: row.lang_pred for row in result} == {
        n: lang for n, _, lang in generate_labelled_docs()
    }


def test_handles_edge_cases_and_scores_full_text(frame_of):
    mostly_south = (
        generate_text(2000, 1, "north") + " " + generate_text(400_000, 2, "south")
    )
    texts = [None, "", " 12 -- 3.4 🙂", mostly_south, "THINGER", "THINGER", "漢字"]
    docs = frame_of(
        documents=[
            *generate_labelled_docs(121),
            (7, None, "void"),
            *((None, t) for t in texts),
        ]
    )
    result = identify_languages(
        docs.where("doc_id IS NULL"), fit_language_filters(docs)
    )
    assert result.columns == docs.columns
    rows = result.collect()
    actual = {row.text: (row.lang_pred, row.score > 0.5) for row in rows}
    expected = [("und", False)] * 3 + [
        ("south", True),
        *[("north", True)] * 2,
        ("north", False),
    ]
    assert len(rows) == len(texts) and [actual[text] for text in texts] == expected


def test_scores_are_corrected_for_false_positives(frame_of):
    rows = [(n, generate_text(300, n, "south"), "rich") for n in range(30)] + [
        (99, "thing wher", "poor")
    ]
    filters = fit_language_filters(frame_of(documents=rows), filter_bits=1024)
    assert filters.false_positives[0] > 0.6 > 0.01 > filters.false_positives[1]
    # About half of this text is in "poor", but the saturated "rich" filter has a higher raw hit rate.
    text = "thing wher " * 330 + generate_text(600, 0, "east")
    assert filters.identify(pa.array([text]))[0]["lang_pred"].as_py() == "poor"


def test_supports_more_than_eight_languages_up_to_limit(frame_of):
    rows = [
        (n, f"{letter * 3} {letter}", letter) for n, letter in enumerate("abcdefghijk")
    ]
    docs = frame_of(documents=rows)
    result = identify_languages(docs, fit_language_filters(docs)).collect()
    assert all(row.lang_pred == row.lang for row in result)
    with pytest.raises(ValueError, match="more than 10 values"):
        fit_language_filters(docs, max_languages=10)


@pytest.mark.parametrize("rows", [[], [(1, "no label")], [(1, "123", "digits")]])
def test_predicts_undetermined_without_training_data(spark, source_of, rows):
    result = document_languages(spark, source_of(documents=rows)).collect()
    assert [(row.lang_pred, row.score) for row in result] == [("und", 0.0)] * len(rows)
