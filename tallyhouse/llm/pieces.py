"""SentencePiece encoding with a Viterbi search that reuses work across common word prefixes.

Each task sorts the distinct normalised words of its texts. Sorted order is a depth-first traversal
of their trie, so one stack of forward scores, one per character, serves every word below a node.

For a unigram model, the best path is the encoding. For a BPE model, transitions are also restricted
to pairs of pieces that the merges would leave adjacent. This leaves exactly one path through each
word, which is the one that BPE merging produces (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). The ids therefore match what a model trained with the vocabulary expects.
"""

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.tasks import with_derived_columns
from tallyhouse.llm.words import WordCache, Words, lengths_to_offsets

SPACE_MARKER = "▁"

# As in SentencePiece, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 17

# Placeholder id for the predecessor of a word's first piece.
_START_SENTINEL = -(1 << 31)


class Lattice:
    """Viterbi segmentation of words into pieces. With ``merges``, the scores are BPE ranks.

    The search keeps three flat arrays with one entry per prefix of the current word: its forward
    score, the last piece of its best path, and its longest suffix that is a prefix of some piece.
    This takes 16 bytes per character, regardless of word length.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        merges: bool,
        ids: Mapping[str, int] | None = None,
    ):
        self._scores = scores
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart) if merges else None
        )
        ids = ids or {piece: id_ for id_, piece in enumerate(scores)}
        self._pieces = {id_: piece for piece, id_ in ids.items()} | {
            _START_SENTINEL: ""
        }
        # Map every piece prefix to the pieces that are suffixes of it, longest first.
        edges = {
            piece: (ids[piece], len(piece), score) for piece, score in scores.items()
        }
        self._beginnings = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        self._endings = {
            prefix: (
                state,
                tuple(
                    edges[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in edges
                ),
            )
            for state, prefix in enumerate(self._beginnings)
        }

    def paths(self, words: Iterable[str]) -> Iterator[array]:
        """Yield the piece ids of each word. Sorted input maximises prefix reuse.

        An out-of-vocabulary character gets a negative id: the bitwise complement of its code point.
        """
        stacks = forward_scores, last_ids, states = (
            array("d", [0]),
            array("i", [_START_SENTINEL]),
            array("i", [0]),
        )
        previous = ""
        for word in words:
            prefix_len = min(len(word), len(previous))
            if not word.startswith(previous[:prefix_len]):
                prefix_len = next(
                    (i for i in range(prefix_len) if word[i] != previous[i]), prefix_len
                )
            del (
                forward_scores[prefix_len + 1 :],
                last_ids[prefix_len + 1 :],
                states[prefix_len + 1 :],
            )
            self._advance(stacks, word[prefix_len:])
            previous = word

            path, end = array("i"), len(word)
            while end:
                path.append(id_ := last_ids[end])
                end -= len(self._pieces[id_]) if id_ >= 0 else 1
            path.reverse()
            yield path

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word as strings."""
        return (list(map(self._spelt, path)) for path in self.paths(words))

    def _advance(self, stacks: tuple[array, array, array], characters: str) -> None:
        forward_scores, last_ids, states = stacks
        prefix_index = self._endings
        scores = self._scores
        may_follow = self._may_follow
        suffix = self._beginnings[states[-1]]
        for character in characters:
            suffix += character
            while (entry := prefix_index.get(suffix)) is None:
                suffix = suffix[1:]
            state, edges = entry
            if character not in scores:
                edges += ((~ord(character), 1, self._unknown),)
            best_score, best_id = -math.inf, edges[-1][0]
            for id_, length, score in edges:
                if may_follow is None:
                    if (path_score := forward_scores[-length] + score) > best_score:
                        best_score, best_id = path_score, id_
                elif may_follow(last_ids[-length], id_):
                    best_score = forward_scores[-length] + score
                    best_id = id_
                    break
            forward_scores.append(best_score)
            last_ids.append(best_id)
            states.append(state)

    def _spelt(self, id_: int) -> str:
        return self._pieces[id_] if id_ in self._pieces else chr(~id_)

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        return _stay_apart(self._scores, self._spelt(left_id), self._spelt(right_id))


def _stay_apart(ranks: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces."""
    parts = list(left + right)
    while len(parts) > 1:
        scores = [ranks.get(a + b, -math.inf) for a, b in pairwise(parts)]
        if (best_score := max(scores)) == -math.inf:
            break
        merge_idx = scores.index(best_score)
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    return parts == ([left, right] if left else [right])


class PieceModel:
    """A SentencePiece model that uses the library's vocabulary and normaliser but its own search."""

    def __init__(self, model_proto: bytes):
        self._serialised = model_proto
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, preserving nulls. Duplicate texts are encoded only once."""
        dict_encoded = texts.dictionary_encode()
        words = self._marked_words(dict_encoded.dictionary)
        ids_by_word = self._memo.lists(words.distinct, self._encode_sorted).take(
            words.codes
        )
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.bounds), ids_by_word.values
        )
        return ids_by_text.take(dict_encoded.indices)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, preserving nulls."""
        unk_id = self._model.unk_id()
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unk_id
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids))
        dummy_prefix = (
            SPACE_MARKER if self._model.normalize("a").startswith(SPACE_MARKER) else ""
        )
        marked_texts = (
            raw.decode(errors="replace")
            for raw in pc.binary_join(surfaces, b"").to_pylist()
        )
        texts = [
            text.removeprefix(dummy_prefix).replace(SPACE_MARKER, " ")
            for text in marked_texts
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _marked_words(self, texts: pa.Array) -> Words:
        """Normalise texts and split before runs of space markers and around byte-fallback newlines."""
        normalised = [self._model.normalize(text or "") for text in texts.to_pylist()]
        utf8_texts = [text.replace(SPACE_MARKER, " ").encode() for text in normalised]
        text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        if self._cuts_at_line_ends:
            line_ends = np.flatnonzero(data == ord("\n"))
            is_boundary[line_ends] = is_boundary[line_ends + 1] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return Words.of(words, word_offsets.searchsorted(text_offsets))

    def _encode_sorted(self, words: pa.Array) -> pa.ListArray:
        marked_words = pc.replace_substring(words, " ", SPACE_MARKER).to_pylist()
        ids, lengths = array("i"), []
        for path in self._lattice.paths(marked_words):
            ids += (
                word_ids := (
                    self._with_known_ids(path) if min(path, default=0) < 0 else path
                )
            )
            lengths.append(len(word_ids))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.frombuffer(ids, np.int32)
        )

    def _with_known_ids(self, path: array) -> array:
        ids = array("i")
        for id_ in path:
            if id_ >= 0:
                ids.append(id_)
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in chr(~id_).encode())
            elif not ids or ids[-1] != self._model.unk_id():
                ids.append(self._model.unk_id())
        return ids

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    @cached_property
    def _ids(self) -> dict[str, int]:
        model = self._model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        )
        return {model.id_to_piece(id_): id_ for id_ in regular_ids}

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if self._model.is_byte(ids[0]) else []

    @cached_property
    def _cuts_at_line_ends(self) -> bool:
        return bool(self._byte_ids) and not any("\n" in piece for piece in self._ids)

    @cached_property
    def _lattice(self) -> Lattice:
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids):
            raise ValueError("the model has pieces that reach across words")
        # The library does not expose the model type, but only unigram models support n-best encoding.
        try:
            is_bpe = not self._model.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            is_bpe = True
        scores = {piece: self._model.get_score(id_) for piece, id_ in self._ids.items()}
        return Lattice(scores, is_bpe, self._ids)

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [b""] * len(self._model)
        surfaces[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        for piece, id_ in self._ids.items():
            surfaces[id_] = piece.encode()
        for byte, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([byte])
        return pa.array(surfaces, pa.binary())


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_file).read_bytes())
    )


def encode_pieces(
    docs: DataFrame, model_file: str, *, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add a ``piece_ids`` column with each text encoded by a BPE or unigram model.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text.
    It is false when the normaliser changes the text or the text itself contains U+2581. The model
    file only needs to exist on the driver. User-defined symbols get no precedence.

    A null text yields null and an empty text an empty array. All rows, including duplicates, keep
    their other columns; existing columns with the output names are replaced. Ties between paths go
    to the one with the longest last piece. Empty input yields no rows. Texts are never truncated; a
    10 MB text without whitespace needs less than 500 MB of worker memory.
    """
    model = _broadcast_model(docs, model_file)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        fields = {"piece_ids": model.value.encode(texts)}
        if verify:
            decoded = model.value.decode(fields["piece_ids"])
            fields["round_trip"] = pc.equal(decoded, texts).fill_null(True)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "piece_ids array<int>" + ", round_trip boolean" * verify
    return with_derived_columns(docs, F.col(text_column), encode_batch, schema)


def decode_pieces(
    df: DataFrame, model_file: str, *, ids_column: str = "piece_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each list of ids.

    A null list yields null. Control ids are skipped, null and out-of-vocabulary ids decode to the
    unknown token, and invalid UTF-8 bytes become U+FFFD. Other columns are preserved.
    """
    model = _broadcast_model(df, model_file)
    return with_derived_columns(
        df,
        F.col(ids_column),
        lambda ids: pa.StructArray.from_arrays([model.value.decode(ids)], ["decoded"]),
        "decoded string",
    )
