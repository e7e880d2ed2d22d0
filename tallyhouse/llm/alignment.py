"""Align the output of two tokenizers on the same texts and count the aligned token id pairs.

Each text is split into byte ranges. Each range yields a ``Fragment``: an open prefix, closed groups
and an open suffix. Most texts fit in one range and are aligned without a shuffle. The ranges of a
long text are distributed across tasks, and their fragments are merged with a tree reduction.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.fragments import CODE_DTYPE, Fragment, interleave_tokens
from tallyhouse.llm.tasks import (
    map_batches,
    map_groups,
    quoted,
    slice_by_bytes,
    with_derived_columns,
)
from tallyhouse.llm.vocabularies import Vocabulary, WordSplitter
from tallyhouse.llm.words import WordCache, Words, lengths_to_offsets
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.shaping import union_by_name

# ``text_no`` identifies the text, ``part`` is the chunk index and ``parts`` is the chunk count.
_POSITION_SCHEMA = "id long, text_no long, part int, parts int"
_CHUNK_SCHEMA = f"{_POSITION_SCHEMA}, words binary, start int, end int"
_FRAGMENT_SCHEMA = (
    f"{_POSITION_SCHEMA}, prefix binary, closed binary, suffix binary, faithful boolean"
)
_CODE_COLUMNS = ("prefix", "closed", "suffix")

_REPORT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string"
)


@dataclass(frozen=True)
class Alignment:
    """Token alignment result. ``packed`` holds each row's id and serialized groups (``codes``).

    A *link* is a group's last A token and last B token, which end at the same byte offset.
    """

    packed: DataFrame
    vocabulary_size: int

    def groups(self) -> DataFrame:
        """Return each row's id and ordered ``groups``, each with token id lists ``a`` and ``b``."""
        schema = "groups array<struct<a array<int>, b array<int>>>"
        return with_derived_columns(
            self.packed, F.col("codes"), _unpack_groups, schema
        ).drop("codes")

    @cached_property
    def pairs(self) -> DataFrame:
        """The ``count`` per linked ``a_id`` and ``b_id``; ``is_best`` marks each B id's top pairs.

        If two tokens end at the same offset, one is a suffix of the other. The table is therefore
        bounded at about one row per byte of the vocabularies, regardless of corpus size.
        """
        counts = map_batches(
            self.packed.select("codes"), _count_links, "link long, count long"
        )
        pairs = (
            counts.groupBy("link")
            .agg(F.sum("count").alias("count"))
            .selectExpr(
                "int(link >> 32) AS a_id", f"int(link % {1 << 32}) AS b_id", "count"
            )
        )
        is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        return materialise(pairs.withColumn("is_best", is_best), "token-pairs")

    def report(self) -> DataFrame:
        """Return each row's id, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and link statistics.

        ``n_best`` counts links whose pair ``is_best``, and ``count_sum`` sums the pair counts.
        ``groups_sha256`` hashes the groups serialized as ``a1,a2|b1;a3|b2``, or is '' if none.
        """
        link = F.expr("shiftleft(bigint(a_id), 32) + b_id AS link")
        pairs = self.pairs.select(link, "count", "is_best").toArrow()
        broadcast_pairs = self.packed.sparkSession.sparkContext.broadcast(pairs)
        report_fn = partial(_build_report, broadcast_pairs, self.vocabulary_size)
        return with_derived_columns(
            self.packed, F.col("codes"), report_fn, _REPORT_SCHEMA
        ).drop("codes")


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 1 << 16,
    fan_in: int = 16,
) -> Alignment:
    """Encode each space-prefixed text with both tokenizers and split at shared token boundaries.

    Texts longer than ``chunk_bytes`` are distributed across tasks, and each level of the tree
    reduction merges ``fan_in`` fragments. Neither setting affects the result. Only a run in which
    every adjacent character pair could be one token, like ``abab...``, is never split across tasks.

    A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    bytes. Special token strings are treated as plain text. Every row gets a result and contributes
    to the pair counts, including duplicates and rows with a null id; tied pairs are all marked
    best. Other columns are ignored, and empty input returns no rows.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "a chunk needs a byte, and a level must add up at least two fragments"
        )
    cutter = WordSplitter([a, b])
    aligner = docs.sparkSession.sparkContext.broadcast(_ChunkAligner(a, b, cutter))
    align_fn = partial(_align_chunks, aligner)
    texts = docs.select(
        F.col(quoted(id_column)).cast("long").alias("id"),
        F.concat(F.lit(" "), F.nullif(quoted(text_column), F.lit(""))).alias("words"),
    ).selectExpr("id", "binary(nvl(words, '')) AS words")

    short_texts = texts.where(F.length("words") <= chunk_bytes).selectExpr(
        "id",
        "0L AS text_no",
        "0 AS part",
        "1 AS parts",
        "words",
        "0 AS start",
        "len(words) AS end",
    )
    roots = [_stored(map_batches(short_texts, align_fn, _FRAGMENT_SCHEMA))]

    long_texts = texts.where(F.length("words") > chunk_bytes)
    long_texts = long_texts.withColumn("text_no", F.monotonically_increasing_id())
    # Materialise before the shuffle so that ``text_no`` stays stable across task retries.
    chunk_fn = partial(_chunk_texts, cutter, chunk_bytes)
    chunks = materialise(map_batches(long_texts, chunk_fn, _CHUNK_SCHEMA), "chunks")
    if max_parts := chunks.agg(F.max("parts")).first()[0]:
        rebalanced = chunks.hint("rebalance", "text_no", "part")
        level = _stored(map_batches(rebalanced, align_fn, _FRAGMENT_SCHEMA))
        roots.append(level.where("parts = 1"))
        while max_parts > 1:
            level = _stored(_merge_fragment_level(level, fan_in))
            max_parts = -(-max_parts // fan_in)
            roots.append(level.where("parts = 1"))

    # Both tokenizations span the full text, so the prefix is closed and the suffix is empty.
    packed = union_by_name(*roots).select("id", F.concat("prefix", "closed"))
    return Alignment(
        packed.toDF(id_column, "codes"), max(len(a.surfaces), len(b.surfaces))
    )


def _stored(fragments: DataFrame) -> DataFrame:
    return materialise(fragments, "fragments", compression="zstd")


def _merge_fragment_level(fragments: DataFrame, fan_in: int) -> DataFrame:
    parent_exprs = {
        "part": f"int(part div {fan_in})",
        "parts": f"int(ceil(parts / {fan_in}))",
    }
    children = fragments.where("parts > 1").withColumn("turn", F.col("part"))
    children = children.withColumns(
        {name: F.expr(expr) for name, expr in parent_exprs.items()}
    )
    return map_groups(children, ["text_no", "part"], _merge_fragments, _FRAGMENT_SCHEMA)


def _merge_fragments(children: pa.Table) -> pa.Table:
    fragments = (
        Fragment(
            *(np.frombuffer(row[name], CODE_DTYPE) for name in _CODE_COLUMNS),
            row["faithful"],
        )
        for row in children.sort_by("turn").to_pylist()
    )
    return pa.table(_build_fragment_columns(children[:1], [sum(fragments, Fragment())]))


def _build_fragment_columns(
    positions: pa.Table | pa.RecordBatch, fragments: list[Fragment]
) -> dict:
    columns = {name: positions[name] for name in ("id", "text_no", "part", "parts")}
    for name in _CODE_COLUMNS:
        columns[name] = pa.array(
            [getattr(frag, name).tobytes() for frag in fragments], pa.binary()
        )
    return columns | {"faithful": [frag.faithful for frag in fragments]}


def _chunk_texts(
    cutter: WordSplitter, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts every ``chunk_bytes`` bytes, except inside words longer than ``chunk_bytes``.

    Each chunk includes the complete ``words`` its range overlaps, since tokenization needs them.
    """
    for batch in batches:
        for row_idx in range(len(batch)):
            text = batch["words"][row_idx].as_py()
            word_starts = np.flatnonzero(cutter.starts(np.frombuffer(text, np.uint8)))
            splits = np.append(np.arange(0, len(text), chunk_bytes), len(text))
            lower = word_starts[word_starts.searchsorted(splits, "right") - 1]
            upper = word_starts[word_starts.searchsorted(splits)]
            splits, lower, upper = np.stack([splits, lower, upper])[
                :, upper - lower <= chunk_bytes
            ]
            num_parts = len(splits) - 1
            columns = {
                **{
                    name: pa.repeat(batch[name][row_idx], num_parts)
                    for name in ("id", "text_no")
                },
                "part": np.arange(num_parts, dtype=np.int32),
                "parts": np.full(num_parts, num_parts, np.int32),
                "words": [text[start:end] for start, end in zip(lower[:-1], upper[1:])],
                "start": (splits[:-1] - lower[:-1]).astype(np.int32),
                "end": (splits[1:] - lower[:-1]).astype(np.int32),
            }
            yield pa.record_batch(columns)


def _align_chunks(
    aligner: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in (
        batch[span] for batch in batches for span in slice_by_bytes(batch["words"])
    ):
        ranges = zip(chunks["start"].to_pylist(), chunks["end"].to_pylist())
        fragments = aligner.value.fragments(chunks["words"].to_pylist(), ranges)
        yield pa.record_batch(_build_fragment_columns(chunks, list(fragments)))


class _ChunkAligner:
    """Converts chunks to fragments. Each distinct word is encoded and aligned once per worker."""

    def __init__(self, a: Vocabulary, b: Vocabulary, cutter: WordSplitter):
        self._vocabularies = a, b
        self._cutter = cutter
        self._memo = WordCache()

    def fragments(
        self, chunks: list[bytes], ranges: Iterable[tuple[int, int]]
    ) -> Iterator[Fragment]:
        data = np.frombuffer(b"".join(chunks), np.uint8)
        chunk_offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        is_start = self._cutter.starts(data)
        is_start[chunk_offsets] = True
        word_offsets = np.flatnonzero(is_start).astype(np.int32)
        flat_words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = Words.of(flat_words, word_offsets.searchsorted(chunk_offsets))
        aligned = words.joined(self._memo.lists(words.distinct, self._align_words))

        codes = aligned.values.to_numpy()
        sizes = self._sizes[codes]
        spans = (slice(*span) for span in pairwise(aligned.offsets.to_pylist()))
        for chunk, span, (start, end) in zip(chunks, spans, ranges):
            if sizes[span].sum() == 2 * len(chunk):
                yield Fragment.cut(codes[span], sizes[span], start, end)
            else:
                yield Fragment(faithful=False)

    def _align_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token groups; empty if either tokenizer fails to round-trip it."""
        encoded = [
            vocabulary.encode(words.to_pylist()) for vocabulary in self._vocabularies
        ]
        is_lossless = np.ones(len(words), bool)
        for vocabulary, ids in zip(self._vocabularies, encoded):
            surfaces = pa.ListArray.from_arrays(
                ids.offsets, vocabulary.surfaces.take(ids.values)
            )
            round_trips = pc.equal(
                pc.binary_join(surfaces, b""), words.cast(pa.binary())
            )
            is_lossless &= round_trips.to_numpy(zero_copy_only=False)
        a, b = (ids.filter(is_lossless).flatten().to_numpy() for ids in encoded)
        a_ends = np.cumsum(self._sizes[2 * a])
        b_ends = np.cumsum(self._sizes[2 * b + 1])
        lengths = sum(ids.value_lengths().to_numpy() for ids in encoded) * is_lossless
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), interleave_tokens(a, a_ends, b, b_ends)
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by code."""
        lengths = [
            pc.binary_length(vocab.surfaces).to_numpy() for vocab in self._vocabularies
        ]
        sizes = np.zeros((max(map(len, lengths)), 2), np.int32)
        for side, token_lengths in enumerate(lengths):
            sizes[: len(token_lengths), side] = token_lengths
        return sizes.ravel()


class _TokenGroups:
    """Token groups for a batch of texts, concatenated into flat arrays."""

    def __init__(self, packed: pa.Array):
        self.codes = np.frombuffer(b"".join(packed.to_pylist()), CODE_DTYPE)
        self.bounds = (
            lengths_to_offsets(pc.binary_length(packed).to_numpy())
            // CODE_DTYPE.itemsize
        )
        is_b = (self.codes & 1).astype(bool)
        self.is_last = is_b != np.append(is_b[1:], False)[: len(is_b)]
        # Indices of each group's last A token and last B token.
        self.last_a, self.last_b = np.flatnonzero(self.is_last).reshape(-1, 2).T
        self.group_bounds = self.last_b.searchsorted(self.bounds)

    def links(self) -> np.ndarray:
        a, b = (
            self.codes[idx].astype(np.int64) >> 1 for idx in (self.last_a, self.last_b)
        )
        return a << 32 | b

    def sums(self, group_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(group_values)[self.group_bounds])


def _unpack_groups(packed: pa.Array) -> pa.StructArray:
    groups = _TokenGroups(packed)
    b_offsets = lengths_to_offsets(groups.last_b - groups.last_a)
    a_offsets = np.append(0, groups.last_b + 1) - b_offsets
    id_lists = [
        pa.ListArray.from_arrays(offsets, groups.codes[groups.codes & 1 == side] >> 1)
        for side, offsets in enumerate([a_offsets, b_offsets])
    ]
    group_structs = pa.StructArray.from_arrays(id_lists, ["a", "b"])
    groups_per_text = pa.ListArray.from_arrays(groups.group_bounds, group_structs)
    return pa.StructArray.from_arrays([groups_per_text], ["groups"])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pc.value_counts(_TokenGroups(batch["codes"]).links())
        yield pa.record_batch(counts.flatten(), ["link", "count"])


def _build_report(
    pairs: Broadcast, vocabulary_size: int, packed: pa.Array
) -> pa.StructArray:
    groups = _TokenGroups(packed)
    pair_idx = pc.index_in(groups.links(), pairs.value["link"]).to_numpy()
    n_b = groups.sums(groups.last_b - groups.last_a)
    n_groups = np.diff(groups.group_bounds)
    fields = {
        "n_a": np.diff(groups.bounds) - n_b,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_groups,
        "n_best": groups.sums(pairs.value["is_best"].to_numpy()[pair_idx]),
        "count_sum": groups.sums(pairs.value["count"].to_numpy()[pair_idx]),
        "groups_sha256": _compute_digests(
            groups, _build_token_strings(vocabulary_size)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@lru_cache(maxsize=1)
def _build_token_strings(vocabulary_size: int) -> pa.Array:
    """Serialize each id with each of its four trailing separators: A, last A, B and last B."""
    return pa.array(
        [f"{id_}{sep}".encode() for id_ in range(vocabulary_size) for sep in ",|,;"]
    )


def _compute_digests(groups: _TokenGroups, token_strings: pa.Array) -> list[str]:
    tokens = token_strings.take(2 * groups.codes + groups.is_last)
    texts = pc.binary_join(pa.ListArray.from_arrays(groups.bounds, tokens), b"")
    return [
        hashlib.sha256(text[:-1]).hexdigest() if text else ""
        for text in texts.to_pylist()
    ]
