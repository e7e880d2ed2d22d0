"""Word shingle sets, min-max hash signatures and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import Words, lengths_to_offsets, extend_hash, hash_words

# Shingles that occur in more sets than this are counted by matrix product instead of pairwise.
_RARE_SHINGLE_THRESHOLD = 12
_MATRIX_COLUMNS = 4096


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ASCII-lowercased word n-grams as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = hash_words(words.distinct)[words.codes]
    ngram_hashes = [word_hashes]
    for offset in range(1, shingle_size):
        ngram_hashes.append(extend_hash(ngram_hashes[-1][:-1], word_hashes[offset:]))
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        offset = max(min(end - start, shingle_size) - 1, 0)
        hashes = np.sort(ngram_hashes[offset][start : end - offset])
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def min_max_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Return each set's minima under the permutations, then its maxima. Sets must be non-empty.

    Two signatures match at any position with probability equal to the sets' Jaccard similarity.
    Each hash evaluation yields two samples, drawn without replacement, so the variance is slightly
    lower than with two minima (Ji et al., "Min-max hash for Jaccard similarity", 2013).
    """
    signatures = np.empty((2, n_permutations, len(shingle_sets)), np.uint32)
    if shingle_sets:
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        hash_params = np.random.default_rng(seed).integers(
            1 << 32, size=(n_permutations, 2), dtype="u4"
        )
        permuted = np.empty_like(values)
        for i, (mask, multiplier) in enumerate(hash_params):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted), multiplier | 1, out=permuted
            )
            signatures[0, i] = np.minimum.reduceat(permuted, starts)
            signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(shingle_sets)).T


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` consecutive signature values to an LSH bucket key."""
    n_bands = signatures.shape[1] // band_size
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in range(band_size):
        keys = extend_hash(keys, signatures[:, row : n_bands * band_size : band_size])
    return keys.view(np.int64)


def parity_sketches(shingle_sets: list[np.ndarray], n_bits: int) -> np.ndarray:
    """Return a packed bitmap per set, with a bit set if an odd number of shingles hash to it.

    Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound on
    the size of the sets' symmetric difference (Sandes et al., "Bitmap filter", 2020).
    """
    counts = np.zeros((len(shingle_sets), n_bits), np.uint8)
    if counts.size:
        bit_indices = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
            np.int64
        ) % n_bits
        bit_indices += np.repeat(
            np.arange(len(shingle_sets)) * n_bits,
            [len(shingles) for shingles in shingle_sets],
        )
        np.add.at(counts.ravel(), bit_indices, np.uint8(1))
    return np.packbits(counts & 1, axis=1)


def pairwise_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix with the intersection size of sets ``i < j`` at ``[i, j]``, zero elsewhere."""
    n_sets = len(shingle_sets)
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(n_sets), [len(members) for members in shingle_sets])[
        order
    ]
    _, frequencies = np.unique(shingles[order], return_counts=True)
    shingle_ids = np.repeat(np.arange(len(frequencies)), frequencies)
    is_common = frequencies > _RARE_SHINGLE_THRESHOLD

    intersections = np.zeros((n_sets, n_sets), np.int64)
    n_remaining = np.cumsum(frequencies)[shingle_ids] - np.arange(len(shingle_ids)) - 1
    rare_idx = np.flatnonzero(~is_common[shingle_ids])
    offset = 1
    while len(rare_idx := rare_idx[n_remaining[rare_idx] >= offset]):
        np.add.at(
            intersections.ravel(),
            set_ids[rare_idx] * n_sets + set_ids[rare_idx + offset],
            1,
        )
        offset += 1

    common_idx = np.flatnonzero(is_common[shingle_ids])
    rows = set_ids[common_idx]
    columns = (np.cumsum(is_common) - 1)[shingle_ids[common_idx]]
    for block_start in range(0, int(is_common.sum()), _MATRIX_COLUMNS):
        block = slice(
            *columns.searchsorted([block_start, block_start + _MATRIX_COLUMNS])
        )
        incidence = np.zeros((n_sets, columns[block][-1] - block_start + 1), np.float32)
        incidence[rows[block], columns[block] - block_start] = 1
        intersections += np.triu(incidence @ incidence.T, 1).astype(np.int64)
    return intersections
