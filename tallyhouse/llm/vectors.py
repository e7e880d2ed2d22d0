"""Shared vector search utilities: vector validation and collision counting on sorted projections."""

import math
from collections.abc import Iterable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.calibration import binomial_lower_bound

# Spark orders NaN above infinity, so the upper bound also rejects NaN.
IS_VALID_VECTOR = """(
    size(array_compact(vector)) = size(vector)
    AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')
    AND (array_min(vector) <> 0 OR array_max(vector) <> 0)
) IS TRUE AND id IS NOT NULL"""

_PRODUCT_BATCH_VALUES = 1 << 16


def deduplicate_by_id(df: DataFrame, id_column: str, **columns: str) -> DataFrame:
    """Select ``id`` and the aliased columns, keeping the row with the greatest values per id."""
    values = F.struct(*(F.col(column).alias(name) for name, column in columns.items()))
    ids = F.col(id_column).cast("long").alias("id")
    return df.groupBy(ids).agg(F.max(values).alias("row")).select("id", "row.*")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one vector per row."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), -1)


def rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each row by a power of two so that its largest magnitude is close to 1.

    The scaling is exact and avoids overflow and underflow when squaring. Returns the scaled matrix
    and the exponents needed to restore it.
    """
    _, exponents = np.frexp(np.abs(matrix).max(axis=1))
    return np.ldexp(matrix, -exponents[:, None]), exponents


def inner_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute dot products of ``left[i]`` and ``right[j]``. Equal rows give identical results."""
    products = np.empty(len(i))
    batch_size = max(_PRODUCT_BATCH_VALUES // left.shape[1], 1)
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(i[batch], 0), right.take(j[batch], 0)
        )
    return products


@lru_cache(maxsize=8)
def directions(dimension: int, count: int, seed: int) -> np.ndarray:
    """Generate a random projection matrix with ``count`` standard normal columns.

    Columns are orthogonal within each block, which reduces the variance of collision counts.
    """
    rng = np.random.default_rng([seed, dimension])
    block_size = min(dimension, count)
    orthogonal_blocks = [
        np.linalg.qr(rng.standard_normal((dimension, block_size))).Q
        for _ in range(0, count, block_size)
    ]
    return np.hstack(orthogonal_blocks)[:, :count] * np.sqrt(
        rng.chisquare(dimension, count)
    )


def compute_collision_threshold(
    num_projections: int, half_width: float, miss_probability: float
) -> int:
    """Return the collision count two points reach with probability at least ``1 - miss_probability``.

    ``half_width`` is the window's half-width, as a multiple of the distance between the points.
    """
    return binomial_lower_bound(
        num_projections, math.erf(half_width / math.sqrt(2)), miss_probability
    )


class SortedProjections:
    """Index over a block of points, sorted along each one-dimensional projection."""

    def __init__(self, projected: np.ndarray):
        self._size = len(projected)
        self._order = np.argsort(projected.T, axis=1).astype(
            np.min_scalar_type(self._size)
        )
        self._sorted = np.take_along_axis(projected.T, self._order, axis=1)

    def colliding(
        self, centres: np.ndarray, radius: np.ndarray | float, min_collisions: int
    ) -> np.ndarray:
        """Return a query-by-point mask of points in at least ``min_collisions`` query windows.

        ``centres`` holds the queries' projections. Each window extends ``radius`` to either side.
        """
        windows = (
            self._window(projection_index, centre, radius)
            for projection_index, centre in enumerate(centres.T)
        )
        packed_mask = _bits_set_at_least(
            min_collisions, windows, len(self._sorted)
        ).view(np.uint8)
        return np.unpackbits(
            packed_mask, axis=1, count=self._size, bitorder="little"
        ).view(bool)

    def _window(
        self, projection_index: int, centres: np.ndarray, radius: np.ndarray | float
    ) -> np.ndarray:
        """Return each window's points as a bit set, by XORing the prefix sets at its two ends."""
        point_indices = self._order[projection_index]
        values = self._sorted[projection_index]
        prefix_bits = np.zeros((self._size + 1, -(-self._size // 64)), np.uint64)
        prefix_bits.view(np.uint8)[np.arange(1, self._size + 1), point_indices >> 3] = (
            1 << (point_indices & 7)
        )
        np.bitwise_or.accumulate(prefix_bits, out=prefix_bits)
        window_bits = prefix_bits.take(
            values.searchsorted(centres + radius, "right"), 0
        )
        window_bits ^= prefix_bits.take(
            values.searchsorted(centres - radius, "left"), 0
        )
        return window_bits


def _bits_set_at_least(
    threshold: int, bit_sets: Iterable[np.ndarray], count: int
) -> np.ndarray:
    """Return the bits set in at least ``threshold`` of ``count`` bit sets, using carry-save addition.

    Each bit's counter is biased to ``threshold`` below a power of two, so the final carry is the
    result.
    """
    bit_planes: list[list[np.ndarray]] = [[] for _ in range(count.bit_length() + 1)]

    def add(bits: np.ndarray, position: int) -> None:
        bit_planes[position].append(bits)
        if len(bit_planes[position]) == 3:
            a, b, c = bit_planes[position]
            partial_sum = a ^ b
            bit_planes[position] = [partial_sum ^ c]
            add(a & b | partial_sum & c, position + 1)

    for bits in bit_sets:
        add(bits, 0)
    zeros = np.zeros_like(bits)
    for position in range(count.bit_length()):
        add(~zeros if -threshold >> position & 1 else zeros, position)
        if len(bit_planes[position]) == 2:
            add(zeros, position)
    return reduce(np.bitwise_or, bit_planes[-1], zeros) if threshold else ~zeros
