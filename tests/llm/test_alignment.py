import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.alignment import align_tokens
from tallyhouse.llm.fragments import Fragment, interleave_tokens
from tallyhouse.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    token_alignment,
    get_tokenizer_path,
)
from tallyhouse.llm.vocabularies import (
    ByteLevelVocabulary,
    PieceVocabulary,
    WordSplitter,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def vocabularies():
    byte_vocab = ByteLevelVocabulary(get_tokenizer_path(BYTE_TOKENIZER))
    return byte_vocab, PieceVocabulary(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def cutter(vocabularies):
    return WordSplitter(vocabularies)


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that runs tokenizers and SentencePiece on the unchunked text."""
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))

    def id_to_bytes(id_):
        piece = tokenizer_b.id_to_piece(id_)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(id_to_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ends = {
            end: n
            for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
        }
        b_ends = accumulate((len(id_to_bytes(id_)) for id_ in b_ids), initial=0)
        boundaries = [(a_ends[end], n) for n, end in enumerate(b_ends) if end in a_ends]
        a_ids = encoded.ids
        return [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(boundaries)]

    return align


def build_reference_report(rows, align_fn):
    aligned = [(id_, align_fn(text)) for id_, text in rows]
    pair_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b), count in pair_counts.items():
        max_counts[b] = max(max_counts[b], count)
    report = Counter()
    for id_, groups in aligned:
        links = [(pair_counts[a[-1], b[-1]], b[-1]) for a, b in groups]
        text = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        row = (
            id_,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(count == max_counts[b] for count, b in links),
            sum(count for count, _ in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )
        report[row] += 1
    return report


def fragment_to_lists(fragment):
    return [
        codes.tolist() for codes in (fragment.prefix, fragment.closed, fragment.suffix)
    ]


END_OFFSETS_STRATEGY = st.sets(st.integers(1, 19)).map(
    lambda ends: np.array(sorted(ends | {20}))
)


@given(
    END_OFFSETS_STRATEGY,
    END_OFFSETS_STRATEGY,
    st.lists(st.integers(0, 20), min_size=4, max_size=4).map(sorted),
)
def test_fragment_merge_is_associative_with_identity(a_ends, b_ends, offsets):
    groups = interleave_tokens(
        np.diff(a_ends, prepend=0), a_ends, np.diff(b_ends, prepend=0), b_ends
    )
    x, y, z = (Fragment.cut(groups, groups >> 1, *span) for span in pairwise(offsets))
    expected = fragment_to_lists(
        Fragment.cut(groups, groups >> 1, offsets[0], offsets[-1])
    )
    assert fragment_to_lists((x + y) + z) == fragment_to_lists(x + (y + z)) == expected
    assert (
        fragment_to_lists(Fragment() + y)
        == fragment_to_lists(y + Fragment())
        == fragment_to_lists(y)
    )
    assert not (x + Fragment(faithful=False) + z).faithful


def test_fragment_cut_mid_group_has_prefix_and_suffix():
    a_ends = np.array([2, 4, 5, 6, 9])
    b_ends = np.array([1, 3, 4, 5, 7, 9])
    groups = interleave_tokens(np.arange(5), a_ends, np.arange(6), b_ends)
    assert groups.tolist() == [0, 2, 1, 3, 5, 4, 7, 6, 8, 9, 11]
    sizes = np.array([2, 2, 1, 2, 1, 1, 1, 1, 3, 2, 2])
    assert fragment_to_lists(Fragment.cut(groups, sizes, 2, 8)) == [
        [2, 3, 5],
        [4, 7],
        [6, 9],
    ]


@pytest.mark.parametrize("chunk_bytes, fan_in", [(1 << 16, 16), (11, 3)])
def test_edge_case_alignment_matches_reference(
    frame_of, vocabularies, plain_groups, chunk_bytes, fan_in
):
    rng = random.Random(0)
    spaces = [*"   \n\n\t\r\x85\x1f  　", "\r\n"]
    parts = [*spaces, *"abqZ1.;)'’éの漢🙂", "'s", "re", "ll", "the", "ка"]
    parts += ["<|endoftext|>", "</s>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)),
        *(generate_text(40, 1, language) for language in ("north", "south", "east")),
        f"{generate_text(20, 2)} a▁b {generate_text(20, 3)}",
        f"before {'unbroken' * 30} after",
    ]
    rows = [
        *enumerate(texts),
        (1, texts[-1]),
        (1, texts[-1]),
        (None, texts[-3]),
        (None, texts[-4]),
    ]
    docs = frame_of(documents=rows)
    alignment = align_tokens(
        docs, *vocabularies, chunk_bytes=chunk_bytes, fan_in=fan_in
    )
    assert Counter(map(tuple, alignment.report().collect())) == build_reference_report(
        rows, plain_groups
    )
    actual = [
        (id_, list(map(tuple, groups))) for id_, groups in alignment.groups().collect()
    ]
    assert sorted(map(str, actual)) == sorted(
        str((id_, plain_groups(text))) for id_, text in rows
    )


@settings(max_examples=500, deadline=None)
@given(st.text(min_size=1) | st.text("  \n\r\xa0\u2003''stl1.,é漢", min_size=1))
def test_per_word_encoding_matches_full_text_encoding(vocabularies, cutter, text):
    data = f" {text}".replace("▁", "_").encode()
    boundaries = np.flatnonzero(cutter.starts(np.frombuffer(data, np.uint8)))
    words = [data[start:end].decode() for start, end in pairwise(boundaries)]
    for vocabulary in vocabularies:
        assert (
            vocabulary.encode(words).values == vocabulary.encode([data.decode()]).values
        )


@pytest.mark.parametrize(
    "part", ["漢字文本没有空格", '{"key":[1,2]}', "aGVsbG8gd29ybGQ9"]
)
def test_splits_text_without_whitespace(cutter, part):
    boundaries = np.flatnonzero(
        cutter.starts(np.frombuffer(part.encode() * 100, np.uint8))
    )
    assert np.diff(boundaries).max() < 16


def test_long_text_split_across_tasks_matches_reference(spark, source_of, plain_groups):
    rows = [(1, generate_text(250_000, 1, "south")), (2, "ab" * 50_000), (3, "short")]
    actual = token_alignment(spark, source_of(documents=rows)).collect()
    assert Counter(map(tuple, actual)) == build_reference_report(rows, plain_groups)


def test_sample_data_alignment_matches_reference(spark, tables, plain_groups):
    table = pq.read_table(tables / "sf0.01" / "documents.parquet").to_pydict()
    actual = token_alignment(spark, str(tables / "sf0.01")).collect()
    expected = build_reference_report(zip(table["doc_id"], table["text"]), plain_groups)
    assert Counter(map(tuple, actual)) == expected


def test_handles_empty_and_null_input_with_reused_vocabularies(frame_of, vocabularies):
    assert align_tokens(frame_of(documents=[]), *vocabularies).report().collect() == []
    null_alignment = align_tokens(frame_of(documents=[(1, None)]), *vocabularies)
    assert null_alignment.report().collect() == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert null_alignment.pairs.collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary(get_tokenizer_path(queries.WORD_TOKENIZER))
