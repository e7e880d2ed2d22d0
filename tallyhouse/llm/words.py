"""Dictionary-encode the words in a batch of texts so each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

INT_LIST_TYPE = pa.list_(pa.int32())

_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` consists of the words ``distinct[codes[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat, ordered array of words, with ``offsets`` delimiting texts."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls.of(word_lists.flatten(), lengths_to_offsets(lengths))

    def sums(self, counts_per_word: np.ndarray) -> np.ndarray:
        """Sum the counts of each text's words, given one count per distinct word."""
        return np.diff(lengths_to_offsets(counts_per_word[self.codes])[self.bounds])

    def joined(self, lists_per_word: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of each text's words, given one list per distinct word."""
        offsets = lists_per_word.offsets.to_numpy()
        lengths = np.diff(offsets)[self.codes]
        output_offsets = lengths_to_offsets(lengths)
        indices = np.repeat(
            offsets[self.codes] - output_offsets[:-1], lengths
        ) + np.arange(output_offsets[-1])
        return pa.ListArray.from_arrays(
            output_offsets[self.bounds], lists_per_word.values.to_numpy()[indices]
        )


class WordCache:
    """Cache a list of integers per word across batches.

    When full, the cache evicts the newer half of its entries, since frequent words tend to be seen
    first.
    """

    def __init__(self, max_bytes: int = 48 << 20):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._lists = pa.array([], INT_LIST_TYPE)
        # Lookup index: word hashes in ascending order, and each word's position in the cache.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def lists(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the list for each of ``words``, which must be distinct.

        Cache misses are sorted and passed to ``compute`` in batches.
        """
        if self._words.nbytes + self._lists.nbytes > self._max_bytes:
            self._keep_first(len(self._words) // 2)
        hashes = hash_words(words)
        hash_order = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[hash_order] = self._hashes.searchsorted(hashes[hash_order])
        positions = np.zeros(len(words), np.int32)
        is_cached = np.zeros(len(words), bool)
        if len(self._words):
            positions = self._places.take(slots, mode="clip")
            is_cached = pc.equal(self._words.take(positions), words).to_numpy(
                zero_copy_only=False
            )

        if len(misses := hash_order[~is_cached[hash_order]]):
            misses_by_word = misses[pc.sort_indices(words.take(misses)).to_numpy()]
            positions[misses_by_word] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses_by_word)
            batches = (
                new_words[start : start + _WORD_BATCH_SIZE]
                for start in range(0, len(new_words), _WORD_BATCH_SIZE)
            )
            self._lists = pa.concat_arrays([self._lists, *map(compute, batches)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], positions[misses])
        return self._lists.take(positions)

    def _keep_first(self, count: int) -> None:
        self._words, self._lists = self._words[:count], self._lists[:count]
        keep_mask = self._places < count
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def extend_hash(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit sequence hashes after appending one value to each sequence."""
    # The constants come from the SplitMix64 generator.
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + np.asarray(values, np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
