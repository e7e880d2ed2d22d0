import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.encoders import Encoder
from tallyhouse.llm.queries import WORD_TOKENIZER, document_tokens, get_tokenizer_path
from tallyhouse.llm.seekable import FrameReader, FrameWriter
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

BYTE_TOKENIZER = "byte_bpe_50k.json"


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain():
    return load_reference_encoder(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_tokenizer_path(WORD_TOKENIZER), by_word=True)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(st.characters(codec="latin-1")) | st.text(" \n\x1f'sΣé́ 1.")
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(plain, texts)
    )


def test_encoding_matches_reference_tokenizer_on_sample(encoder, plain, tables):
    texts = pq.read_table(tables / "sf0.01" / "documents.parquet")[
        "text"
    ].combine_chunks()
    assert encoder.encode(texts).to_pylist() == list(map(plain, texts.to_pylist()))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(get_tokenizer_path(BYTE_TOKENIZER), by_word=True)


def test_documents_round_trip_in_id_order(spark, source_of, plain):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 0),
        *(generate_text(n, n, "south") for n in range(90)),
    ]
    rows = [(n * 37 % 101 - 50, text) for n, text in enumerate(texts)]
    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        token_ids = np.array([*plain(text), 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(document_tokens(spark, source_of(documents=rows)).collect()) == expected
    )


def test_shards_decompress_to_token_stream_and_support_random_access(
    spark, frame_of, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (0, "twice"),
        (0, "twice"),
        *((n, generate_text(40, n)) for n in range(1, 60)),
    ]
    encoder = Encoder(get_tokenizer_path(BYTE_TOKENIZER))
    reference_encode = load_reference_encoder(BYTE_TOKENIZER)
    docs = frame_of(documents=rows[::-1])
    manifest_df = write_token_files(
        docs, str(tmp_path), encoder, 70_000, shard_bytes=1500
    )
    shards = sorted((tmp_path / "shards").iterdir())
    assert len(shards) == manifest_df.count() > 3

    concatenated = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    token_stream = np.frombuffer(decompressed, "<u4").tolist()
    assert token_stream == [
        token_id for _, text in rows for token_id in [*reference_encode(text), 70_000]
    ]
    assert read_token_files(spark, str(tmp_path)).count() == len(rows)

    # A deliberately corrupted shard must not affect lookups that do not read from it.
    shards[-1].write_bytes(b"ruined")
    result = sorted(read_token_files(spark, str(tmp_path), [17, 0, -4]).collect())
    assert [row.doc_id for row in result] == [0, 0, 17]
    for doc_id, offset, token_ids in result:
        assert (
            token_ids
            == [*reference_encode(dict(rows)[doc_id]), 70_000]
            == token_stream[offset : offset + len(token_ids)]
        )


def test_corruption_is_detected_in_affected_frame():
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    for content in (b"first", b"second", b"third"):
        writer.add(content)
    writer.finish(b"remark")
    data = stream.getvalue()
    assert data.endswith(b"\x04\x00\x00\x00\x80\xb1\xea\x92\x8f")

    # The files below are deliberately corrupted.
    reader = FrameReader(pa.BufferReader(data.replace(b"second", b"sec0nd")))
    assert (reader.read(2), reader.read(0), reader.note) == (
        b"third",
        b"first",
        b"remark",
    )
    with pytest.raises(ValueError, match="frame 1"):
        reader.read(1)
    for corrupted in (b"", data[:-1], data[1:], data.replace(b"remark", b"remake")):
        with pytest.raises(ValueError):
            FrameReader(pa.BufferReader(corrupted))


def test_empty_input_returns_no_rows(spark, source_of):
    assert document_tokens(spark, source_of(documents=[])).collect() == []
