from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.pieces import Lattice, PieceModel, decode_pieces, encode_pieces
from tallyhouse.llm.queries import PIECE_MODEL, document_pieces, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, measure_peak_memory_mb, generate_text

# Appending these bytes to a serialised model protobuf overrides its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def serialised():
    return Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(serialised):
    return SentencePieceProcessor(model_proto=serialised)


@pytest.fixture(scope="module")
def model(serialised):
    return PieceModel(serialised)


def best_segmentation_score(word, scores):
    prefix_ends = [end for end in range(1, len(word) + 1) if word[:end] in scores]
    return max(
        (
            scores[word[:end]] + best_segmentation_score(word[end:], scores)
            for end in prefix_ends
        ),
        default=0,
    )


@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=8)),
)
def test_lattice_finds_optimal_segmentation_for_each_word(scores, words):
    scores = {"a": -5, "b": -6} | scores
    for word, pieces in zip(
        words, Lattice(scores, merges=False).segment(words), strict=True
    ):
        assert "".join(pieces) == word
        assert sum(scores[piece] for piece in pieces) == best_segmentation_score(
            word, scores
        )


def test_each_trie_node_is_scored_once(monkeypatch):
    lattice = Lattice({"a": -1.0, "b": -1.0, "ab": -1.5}, merges=False)
    original_advance, visited = lattice._advance, []
    monkeypatch.setattr(
        lattice,
        "_advance",
        lambda *args: visited.append(args[1]) or original_advance(*args),
    )
    segmentations = list(lattice.segment(["aba", "abab", "abb", "ac"]))
    assert segmentations == [["ab", "a"], ["ab", "ab"], ["ab", "b"], ["a", "c"]]
    assert "".join(visited) == "ababbc"


@settings(deadline=None)
@given(st.lists(st.text() | st.text("  \n\tatehn.=-▁é"), max_size=5))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) or "" for token_ids in ids.to_pylist()
    ]


def test_unigram_encoding_matches_sentencepiece(serialised):
    processor = SentencePieceProcessor(
        model_proto=serialised + UNIGRAM_MODEL_TYPE_BYTES
    )
    words = generate_text(300, 4).split()
    ids = (
        PieceModel(serialised + UNIGRAM_MODEL_TYPE_BYTES)
        .encode(pa.array(words))
        .to_pylist()
    )
    assert ids == processor.encode(words)
    assert ids != PieceModel(serialised).encode(pa.array(words)).to_pylist()


def test_sample_data_encoding_matches_sentencepiece(spark, tables, library):
    table = pq.read_table(tables / "sf0.01" / "documents.parquet").to_pydict()
    result = document_pieces(spark, str(tables / "sf0.01")).toArrow().to_pydict()
    assert dict(zip(result["doc_id"], result["piece_ids"])) == dict(
        zip(table["doc_id"], library.encode(table["text"]))
    )
    assert all(result["round_trip"])


def test_edge_case_rows_round_trip(frame_of, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        generate_text(400_000, 1),
        "ab" * 20_000,
        " " * 99,
        "a▁b",
    ]
    docs = frame_of(documents=[(None, text) for text in texts])
    model_file = get_tokenizer_path(PIECE_MODEL)
    rows = decode_pieces(
        encode_pieces(docs, model_file, verify=True), model_file
    ).toArrow()
    assert len(rows) == len(texts)
    for row in rows.to_pylist():
        assert row["piece_ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )
        assert (
            row["round_trip"]
            == (row["decoded"] == row["text"])
            == (row["text"] != "a▁b")
        )
        assert row["size"] == "extra"


def test_peak_memory_is_bounded_for_10mb_text_without_spaces(tmp_path, library):
    # No piece spans a digit, so the expected ids for the full text can be derived from one chunk.
    chunk = generate_text(2000, 5).replace(" ", "")[:9999] + "7"
    one_chunk_ids = library.encode(chunk)
    two_chunk_ids = library.encode(chunk * 2)
    (tmp_path / "text").write_text(chunk * 1000)
    peak_mb = measure_peak_memory_mb(
        "import pandas, pathlib, pyarrow",
        "from tallyhouse.llm.pieces import PieceModel",
        f"model = PieceModel(pathlib.Path({get_tokenizer_path(PIECE_MODEL)!r}).read_bytes())",
        f"texts = pyarrow.array([pathlib.Path('{tmp_path}/text').read_text()])",
        "ids = model.encode(texts)",
        "assert model.decode(ids) == texts",
        f"ids.flatten().to_numpy().tofile('{tmp_path}/ids')",
    )
    assert (
        np.fromfile(tmp_path / "ids", np.int32).tolist()
        == one_chunk_ids + two_chunk_ids[len(one_chunk_ids) :] * 999
    )
    assert peak_mb < 500


def test_duplicate_texts_are_encoded_once(model, monkeypatch):
    calls = []
    original_marked_words = model._marked_words
    monkeypatch.setattr(
        model, "_marked_words", lambda t: calls.append(t) or original_marked_words(t)
    )
    first, second, third = model.encode(
        pa.array(["twice", "twice", "once"])
    ).to_pylist()
    assert first == second != third and calls[0].to_pylist() == ["twice", "once"]


def test_decode_handles_control_and_invalid_ids(model, library):
    ids = pa.array([[1, *library.encode("hi"), 2], [None, -1, 10**6], [3 + 0xFF], []])
    assert model.decode(ids).to_pylist() == ["hi", library.decode([0, 0, 0]), "�", ""]


def test_empty_table_returns_no_rows(spark, source_of):
    assert document_pieces(spark, source_of(documents=[])).collect() == []
