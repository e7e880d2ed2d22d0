"""Hard negative mining for contrastive training, using slot-decomposed selection.

Each positive of an anchor defines a score window, and these windows overlap. Their upper bounds
partition the scores into disjoint slots, so each row falls into at most one slot. Each task keeps
the top k rows per slot, as does the merge of the task results. A window starts at its own slot and
extends down through the later ones, so its result is the top k of that suffix of slots.

The search is exact. It costs O(anchors * rows), computed as matrix products over bounded shards.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import over
from tallyhouse.llm.shards import first_n_per_key_mask, assign_shards, sweep
from tallyhouse.llm.tasks import quoted
from tallyhouse.sources.folders import materialise

_CANDIDATE_SCHEMA = "anchor_id long, slot int, id long, score long"

_MAX_SCORES_PER_BATCH = 1 << 21
_SENTINEL_SCORE = np.iinfo(np.int64).min


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    scale: float = 256,
    shard_values: int = 1 << 22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor-positive pair, find the top rows of other labels scoring near the positive.

    Each component ``x`` is quantised to ``floor(scale * x)``, so a row's score, its inner product
    with the anchor, is an exact integer. Rows are ranked by descending score, then ascending id. An
    anchor's ``positives`` are the top other rows with the same label. A positive's ``negatives``
    are the top rows with a different label whose scores fall within ``window``, given as inclusive
    fractions of the positive's score. A score below zero has an empty window. Returns
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A row is excluded if its id, label or vector is null, if a component is null or non-finite, or
    if its score with itself exceeds 2^62. Zero vectors are included. Only vectors of the same
    dimension are compared. Valid rows are deduplicated by id, keeping the greatest vector and
    label. Other columns are ignored, and empty input returns no rows.
    """
    if positives < 1 or negatives < 1 or not 0 <= window[0] < window[1] <= 1:
        raise ValueError(
            "ask for a positive and a negative, in a rising window between 0 and 1"
        )
    columns = (F.col(quoted(name)) for name in (id_column, vector_column, label_column))
    rows = materialise(
        _quantise_vectors(embeddings.select(*columns, is_anchor), scale), "quantised"
    )
    rows, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    same_label = assign_shards(rows, anchors, ["dimension", "label"], shard_values)
    candidates = sweep(
        *same_label,
        lambda shard: partial(_ShardCombiner(shard).positives, positives),
        _CANDIDATE_SCHEMA,
    )
    windows = materialise(
        _build_score_windows(_top_k_per_slot(candidates, positives), window),
        "score-windows",
    )

    bounds = windows.selectExpr(
        "anchor_id AS id",
        "windows.upper AS uppers",
        "array_min(windows.lower) AS lowest",
    )
    any_label = assign_shards(
        rows, anchors.join(bounds, "id"), ["dimension"], shard_values
    )
    candidates = sweep(
        *any_label,
        lambda shard: partial(_ShardCombiner(shard).negatives, negatives),
        _CANDIDATE_SCHEMA,
    )
    return _merge_suffixes(
        windows.join(_top_k_per_slot(candidates, negatives), "anchor_id"), negatives
    )


def _quantise_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """Quantise valid rows, one per id. Null or non-finite components fail the norm check."""
    scaled = f"double(x) * {float(scale)}D"
    squared_norm = f"aggregate(vector, 0D, (total, x) -> total + pow({scaled}, 2))"
    return (
        rows.toDF("id", "vector", "label", "is_anchor")
        .where(f"id IS NOT NULL AND label IS NOT NULL AND {squared_norm} <= pow(2, 62)")
        .groupBy(F.col("id").cast("long"))
        .agg(F.expr("max(struct(vector, label, is_anchor)) AS row"))
        .selectExpr(
            "id",
            f"transform(row.vector, x -> floor({scaled})) AS vector",
            "string(row.label) AS label",
            "size(row.vector) AS dimension",
            "row.is_anchor",
        )
    )


def _top_k_per_slot(candidates: DataFrame, k: int) -> DataFrame:
    """Collect each anchor's top ``k`` rows per slot into ``best``, sorted by descending score."""
    rank_expr = f"row_number() {over(['anchor_id', 'slot'], 'score DESC, id')} AS place"
    best_expr = (
        "sort_array(collect_list(struct(-score AS turn, id, score, slot))) AS best"
    )
    top_k = candidates.selectExpr("*", rank_expr).where(f"place <= {k}")
    return top_k.groupBy("anchor_id").agg(F.expr(best_expr))


def _build_score_windows(
    positives: DataFrame, window: tuple[float, float]
) -> DataFrame:
    """Build the non-empty score ``windows`` of each anchor's positives. Window n starts at slot n."""

    def floor_score_expr(ratio: Fraction) -> str:
        product = f"CAST(p.score AS decimal(20, 0)) * {ratio.numerator}"
        return f"(({product} - pmod({product}, {ratio.denominator})) div {ratio.denominator})"

    lower, upper = (Fraction(ratio).limit_denominator(10_000) for ratio in window)
    bounds = f"-{floor_score_expr(-lower)} AS lower, {floor_score_expr(upper)} AS upper"
    windows = f"transform(best, p -> struct(p.id AS id, p.score AS score, {bounds}))"
    non_empty_windows = f"filter({windows}, w -> w.lower <= w.upper) AS windows"
    return positives.selectExpr("anchor_id", non_empty_windows).where(
        "size(windows) > 0"
    )


def _merge_suffixes(anchors: DataFrame, k: int) -> DataFrame:
    suffix = "filter(best, n -> n.slot >= first_slot AND n.score >= positive.lower)"
    return (
        anchors.selectExpr("*", "posexplode(windows) AS (first_slot, positive)")
        .selectExpr("*", f"posexplode(slice({suffix}, 1, {k})) AS (place, negative)")
        .selectExpr(
            "anchor_id",
            "positive.id AS positive_id",
            "place + 1 AS rank",
            "negative.id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), len(vectors[0]))
        .astype(np.float64)
    )


class _ShardCombiner:
    """Selects the top-k candidates within one shard, whose rows are kept sorted by id."""

    def __init__(self, rows: pa.Table):
        rows = rows.select(["id", "vector", "label"]).sort_by("id")
        self._ids = rows["id"].to_numpy()
        self._labels = rows["label"].combine_chunks().dictionary_encode()
        self._vectors = _to_matrix(rows["vector"].combine_chunks())
        self._longest = np.linalg.norm(self._vectors, axis=1).max()

    def positives(self, k: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each anchor's top ``k`` other rows in one slot. Shard and anchors share a label."""
        for anchors, scores in self._scored(batch):
            is_self = anchors["id"].to_numpy()[:, None] == self._ids
            scores[is_self] = _SENTINEL_SCORE
            cutoff_idx = max(len(self._ids) - k, 0)
            cutoff_scores = np.partition(scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
            anchor_idx, row_idx = np.nonzero((scores >= cutoff_scores) & ~is_self)
            yield self._best(
                anchors, scores, anchor_idx, row_idx, np.zeros_like(row_idx), k
            )

    def negatives(self, k: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each anchor's top ``k`` rows with a different label, for each of its slots."""
        for anchors, scores in self._scored(batch):
            upper_bounds = _pad_limits(anchors["uppers"])
            anchor_label_idx = pc.index_in(
                anchors["label"], self._labels.dictionary
            ).fill_null(-1)
            anchor_idx, row_idx = np.nonzero(
                (scores >= anchors["lowest"].to_numpy()[:, None])
                & (scores <= upper_bounds[:, :1])
                & (
                    anchor_label_idx.to_numpy()[:, None]
                    != self._labels.indices.to_numpy()
                )
            )
            pair_scores = scores[anchor_idx, row_idx]
            slots = (
                sum(bounds[anchor_idx] >= pair_scores for bounds in upper_bounds.T) - 1
            )
            yield self._best(anchors, scores, anchor_idx, row_idx, slots, k)

    def _scored(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        chunk_size = max(_MAX_SCORES_PER_BATCH // len(self._ids), 1)
        for start in range(0, len(batch), chunk_size):
            anchors = batch[start : start + chunk_size]
            vectors = _to_matrix(anchors["vector"])
            # float64 matmul is much faster, and exact as long as all partial sums stay below 2^53.
            if np.linalg.norm(vectors, axis=1).max() * self._longest < 2**52:
                yield anchors, (vectors @ self._vectors.T).astype(np.int64)
            else:
                yield anchors, vectors.astype(np.int64) @ self._vectors.astype(
                    np.int64
                ).T

    def _best(
        self,
        anchors: pa.RecordBatch,
        scores: np.ndarray,
        anchor_idx: np.ndarray,
        row_idx: np.ndarray,
        slots: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        pair_scores = scores[anchor_idx, row_idx]
        group_keys = anchor_idx << 32 | slots
        order = np.lexsort((-pair_scores, group_keys))
        top_k_idx = order[first_n_per_key_mask(group_keys[order], k)]
        columns = {
            "anchor_id": anchors["id"].take(anchor_idx[top_k_idx]),
            "slot": slots[top_k_idx].astype(np.int32),
            "id": self._ids[row_idx[top_k_idx]],
            "score": pair_scores[top_k_idx],
        }
        return pa.record_batch(columns)


def _pad_limits(bounds: pa.ListArray) -> np.ndarray:
    """Convert lists of bounds to matrix rows, padded with a sentinel lower than any score."""
    lengths = bounds.value_lengths().to_numpy()
    matrix = np.full((len(bounds), lengths.max()), _SENTINEL_SCORE)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = bounds.flatten().to_numpy()
    return matrix
