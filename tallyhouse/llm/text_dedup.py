"""Near-duplicate text detection using min-max hash LSH and exact Jaccard verification.

1. Sketch every text in one pass. Texts with identical shingle sets are searched only once.
2. Bucket texts by signature band. Near duplicates share at least a calibrated number of bands, k,
   so each text can skip its k - 1 largest buckets.
3. Pick the most representative text in each bucket as its leader. Buckets with the same leader
   form a candidate group.
4. Filter the pairs in each group using small, fixed-size sketches (the ``outline`` column), and
   cluster the pairs that pass. No text has been shuffled up to this point.
5. Shuffle each cluster's texts together once and verify pairs against their full shingle sets.
   Large, sparse clusters, such as long revision chains, are verified per candidate group instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import UNBOUNDED_FRAME, Sql, over
from tallyhouse.llm.calibration import binomial_lower_bound
from tallyhouse.llm.circles import Comparison, link_candidate_groups
from tallyhouse.llm.components import find_local_roots, connected_components
from tallyhouse.llm.shingles import (
    band_keys,
    min_max_signatures,
    pairwise_intersection_sizes,
    parity_sketches,
    build_shingle_sets,
)
from tallyhouse.llm.tasks import map_batches, slice_by_bytes, with_derived_columns
from tallyhouse.llm.words import lengths_to_offsets
from tallyhouse.operators.joins import (
    filter_by_keys,
    lookup_join,
    approx_filter_by_keys,
)
from tallyhouse.sources.folders import materialise

# Surrogate key for a text, since several texts may share the same id.
_MEMBER_KEY = "xxhash64(id, text)"

# Up to this many blocks of unconnected members, pairwise comparison beats counting shingles.
_SMALL_BLOCK_COUNT = 4
_SCREENING_BATCH_SIZE = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. The false negative probability for a pair exactly at the
    threshold is at most ``miss``. A comparison block holds about ``block_outlines`` sketches or,
    during exact verification, ``block_texts`` texts or ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 96
    band_size: int = 4
    miss: float = 1e-5
    parity_bits: int = 2048
    block_outlines: int = 2048
    block_texts: int = 512
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0, at most 1"
            )
        if not self.bands_needed:
            raise ValueError(
                "too many links would be missed; use smaller bands or more of them"
            )

    @cached_property
    def least(self) -> Fraction:
        """The threshold as a fraction, so float rounding cannot exclude a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def bands_needed(self) -> int:
        """Probabilistic lower bound on the number of bands that near duplicates share."""
        num_bands = 2 * self.permutations // self.band_size
        return binomial_lower_bound(
            num_bands, self.threshold**self.band_size, self.miss / 2
        )

    @cached_property
    def values_needed(self) -> int:
        """Probabilistic lower bound on the number of min/max hashes that near duplicates share."""
        return binomial_lower_bound(
            2 * self.permutations, self.threshold, self.miss / 2
        )

    def is_reached(self, total_size: np.ndarray, diff_size: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold given summed set sizes and symmetric difference sizes."""
        return (total_size - diff_size) * self.least.denominator >= (
            total_size + diff_size
        ) * self.least.numerator


def find_text_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate texts into connected components.

    Returns one row per input row with its id, ``n_shingles`` (the size of its shingle set),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether it has that id).
    Shingles are compared by their 64-bit hashes, and texts are never truncated.

    Null and blank texts have empty shingle sets and match nothing. Rows with a null id also match
    nothing and are kept with a null component. Rows sharing an id count as one document with the
    matches of all its texts, and each appears in the output. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = docs.select(F.col(id_column).cast("long"), text_column).toDF("id", "text")
    texts = texts.withColumn("member", F.expr(_MEMBER_KEY))
    schema = "id long, member long, size long, digest binary, bands array<long>, outline binary"
    sketches = materialise(
        map_batches(texts, partial(_sketch_batches, similarity), schema), "sketches"
    )
    distinct_sets = (
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.min_by("member", "id").alias("member"),
            F.count("*").alias("count"),
            *(F.first(name).alias(name) for name in ("size", "bands", "outline")),
        )
    )
    distinct_sets = materialise(distinct_sets, "distinct-sets")

    candidate_groups = _build_candidate_groups(distinct_sets, similarity)
    exact_comparator = _ExactComparator(similarity)
    member_sketches = distinct_sets.selectExpr(
        "member", "member AS id", "outline AS content"
    )
    clusters = connected_components(
        link_candidate_groups(
            candidate_groups, member_sketches, _SketchComparator(similarity)
        )
    )
    member_texts = texts.selectExpr("member", "id", "binary(text) AS content")
    edges = link_candidate_groups(
        _regroup_by_cluster(candidate_groups, clusters, exact_comparator),
        member_texts,
        exact_comparator,
    )
    return _add_component_labels(
        sketches.select("id", "size", "digest"), distinct_sets, edges
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.expr("nvl(smallest, id) AS component_id"),
        F.expr("nvl(smallest = id, true) AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Among rows sharing an id, the one whose text sorts first is kept. Rows with a null id use the
    hash of their text as the id. Null and blank texts never match. Rows are filtered map-side;
    normally only those with duplicate ids are shuffled.
    """
    ids = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    rows = docs.select(ids, text_column, F.struct("*")).toDF("id", "text", "row")
    id_status = (
        find_text_duplicates(rows, similarity, id_column="id")
        .groupBy("id", "kept")
        .count()
    )
    id_status, is_unique_kept = materialise(id_status, "verdicts"), F.expr(
        "kept AND count = 1"
    )
    unique_kept_ids, other_ids = (
        id_status.where(condition).select("id")
        for condition in (is_unique_kept, ~is_unique_kept)
    )
    kept_rows = filter_by_keys(
        rows.drop("text"), F.col("id"), unique_kept_ids, other_ids
    )

    duplicate_ids = id_status.where("kept AND count > 1").select("id")
    if not duplicate_ids.isEmpty():
        first_row = F.min_by("row", F.struct(F.isnull("text"), "text")).alias("row")
        deduplicated = (
            approx_filter_by_keys(rows, F.col("id"), duplicate_ids)
            .groupBy("id")
            .agg(first_row)
        )
        kept_rows = kept_rows.union(deduplicated.join(duplicate_ids, "id", "left_semi"))
    return kept_rows.select("row.*")


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        shingle_sets = build_shingle_sets(rows["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        valid_mask = (sizes > 0) & rows["id"].is_valid().to_numpy(zero_copy_only=False)
        valid_sets = [
            shingles for shingles, is_valid in zip(shingle_sets, valid_mask) if is_valid
        ]
        signatures = min_max_signatures(
            valid_sets, similarity.permutations, similarity.seed
        )
        keys = band_keys(signatures, similarity.band_size)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        sketches = np.hstack(
            [
                signatures.astype("u1"),
                parity_sketches(valid_sets, similarity.parity_bits),
            ]
        )
        sketches = pa.array([sketch.tobytes() for sketch in sketches], pa.binary())
        columns = {
            "id": rows["id"],
            "member": rows["member"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary(), mask=~valid_mask),
            "bands": pa.ListArray.from_arrays(
                lengths_to_offsets(valid_mask * keys.shape[1]), keys.ravel()
            ),
            "outline": sketches.take(
                pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
            ),
        }
        yield pa.record_batch(columns)


def _build_candidate_groups(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each candidate ``member`` with the ``leader`` of every bucket it retains after pruning.

    Two near duplicates both retain the smallest bucket they share. ``turn`` is the zero-based index
    of a group among the member's candidate groups.
    """
    bucket_entries = distinct_sets.selectExpr(
        "member", "size", "explode(bands) AS bucket"
    )
    bucket_counts = materialise(
        bucket_entries.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    partition_by = ["member"]
    order_by = "count DESC, bucket"
    # Prefer the text with the largest buckets as leader: it best represents a group of variants.
    priority_expr = f"struct(-sum(count) {over(partition_by, order_by, UNBOUNDED_FRAME)} AS peers, member) AS claim"
    candidates = (
        lookup_join(
            bucket_entries, bucket_counts, ["bucket"], "inner", counts=bucket_counts
        )
        .selectExpr(
            "bucket",
            "size",
            priority_expr,
            f"row_number() {over(partition_by, order_by)} AS rank",
        )
        .where(f"rank >= {similarity.bands_needed}")
    )
    candidates = materialise(candidates.drop("rank"), "candidates")
    leaders = candidates.groupBy("bucket").agg(
        F.expr("min(claim).member AS leader"), F.count("*").alias("count")
    )
    leaders = leaders.where("count > 1")
    members = lookup_join(candidates, leaders, ["bucket"], "inner", counts=leaders)
    members = members.groupBy("claim", "size").agg(
        F.collect_set("leader").alias("leaders")
    )
    explode_leaders = "posexplode(leaders) AS (turn, leader)"
    return materialise(
        members.selectExpr("claim", "claim.member", "size", explode_leaders), "circles"
    )


def _regroup_by_cluster(
    candidate_groups: DataFrame, clusters: DataFrame, comparator: Comparison
) -> DataFrame:
    """Make each cluster one group, or split it by candidate group if that replicates fewer rows."""
    clustered = materialise(
        candidate_groups.join(clusters.toDF("member", "cluster"), "member"), "clusters"
    )
    subgroups = clustered.groupBy("cluster", "leader").agg(
        F.min("claim").alias("claim"),
        F.count("*").alias("count"),
        F.expr(f"count(*) * {comparator.blocks_where('true')} AS copies"),
        F.expr("count_if(turn = 0) AS texts"),
        F.expr("sum(if(turn = 0, size, 0)) AS shingles"),
    )
    subgroups = materialise(subgroups, "cluster-parts")
    should_merge = f"sum(texts) * {comparator.blocks('sum(texts)', 'sum(shingles)')} <= sum(copies)"
    cluster_leaders = subgroups.groupBy("cluster").agg(
        F.expr(f"if({should_merge}, min(claim).member, NULL) AS head")
    )
    leader_mapping = (
        lookup_join(subgroups, cluster_leaders, ["cluster"], "inner")
        .where("head IS NOT NULL OR count > 1")
        .selectExpr("cluster", "leader", "nvl(head, claim.member) AS head")
    )
    regrouped = lookup_join(
        clustered, leader_mapping, ["cluster", "leader"], "inner", counts=subgroups
    )
    return materialise(
        regrouped.selectExpr("head AS leader", "member", "size").distinct(), "circles"
    )


def _add_component_labels(
    rows: DataFrame, distinct_sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``smallest``, the minimum id in each row's component. Null means the row's own id."""
    duplicate_ids = rows.groupBy("id").count().where("count > 1 AND id IS NOT NULL")
    duplicate_ids = materialise(duplicate_ids, "repeated-ids")
    if has_duplicate_ids := not duplicate_ids.isEmpty():
        # Each set is represented by its smallest id, but a duplicate id can connect several sets.
        id_to_set = lookup_join(
            rows.select("id", "digest").distinct(), duplicate_ids, ["id"], "left_semi"
        )
        id_to_set = lookup_join(
            id_to_set,
            distinct_sets.selectExpr("digest", "id AS b"),
            ["digest"],
            "inner",
        )
        edges = edges.union(materialise(id_to_set.selectExpr("id AS a", "b"), "links"))

    components = connected_components(edges)
    digest_labels = (
        distinct_sets.join(components, "id", "left")
        .where("count > 1 OR component_id < id")
        .selectExpr("digest", "nvl(component_id, id) AS smallest")
    )
    labelled = lookup_join(
        rows,
        materialise(digest_labels, "text-groups"),
        ["digest"],
        counts=distinct_sets,
    )
    if not has_duplicate_ids:
        return labelled
    labelled_by_id = lookup_join(
        labelled, components.join(duplicate_ids, "id", "left_semi"), ["id"], census=rows
    )
    return labelled_by_id.withColumn("smallest", F.coalesce("smallest", "component_id"))


@dataclass(frozen=True)
class _SketchComparator(Comparison):
    """Compares sketches made of one byte per min/max hash plus the shingle set's parity bits.

    A pair passes if it has the calibrated numbers of matching bands and hash values, unless its
    parity bits prove that the symmetric difference is too large.
    """

    similarity: SimilarityConfig

    def blocks(self, rows: Sql, size: Sql) -> Sql:
        return f"ceil({rows} / {self.similarity.block_outlines})"

    def roots(self, contents: pa.Array, sizes: np.ndarray, split: int) -> np.ndarray:
        similarity, num_rows = self.similarity, len(sizes)
        sketches = np.frombuffer(b"".join(contents.to_pylist()), np.uint8).reshape(
            num_rows, -1
        )
        signatures, parity = np.hsplit(sketches, [2 * similarity.permutations])
        bands = band_keys(signatures, similarity.band_size).T.astype(
            np.uint16, order="C"
        )
        roots = np.arange(num_rows)
        for start in range(0, split, _SCREENING_BATCH_SIZE):
            left = slice(start, min(start + _SCREENING_BATCH_SIZE, split))
            right = slice(split if split < num_rows else start + 1, num_rows)
            shared_bands = (bands[:, left, None] == bands[:, None, right]).sum(
                axis=0, dtype=np.uint16
            )
            is_candidate = (shared_bands >= similarity.bands_needed) & (
                roots[left, None] != roots[right]
            )
            a, b = np.nonzero(is_candidate) + np.array([[left.start], [right.start]])
            passes = (signatures[a] == signatures[b]).sum(
                axis=1
            ) >= similarity.values_needed
            a, b = a[passes], b[passes]
            hamming_distance = np.bitwise_count(parity[a] ^ parity[b]).sum(
                axis=1, dtype=np.int64
            )
            passes = similarity.is_reached(sizes[a] + sizes[b], hamming_distance)
            roots = find_local_roots(num_rows, roots[a[passes]], roots[b[passes]])[
                roots
            ]
        return roots


@dataclass(frozen=True)
class _ExactComparator(Comparison):
    """Compares texts by the exact Jaccard similarity of their shingle sets."""

    similarity: SimilarityConfig

    def blocks(self, rows: Sql, size: Sql) -> Sql:
        texts_per_block = self.similarity.block_texts
        shingles_per_block = self.similarity.block_shingles
        return (
            f"ceil(greatest({rows} / {texts_per_block}, {size} / {shingles_per_block}))"
        )

    def roots(self, contents: pa.Array, sizes: np.ndarray, split: int) -> np.ndarray:
        texts = contents.view(pa.string())
        width = self.similarity.shingle_words
        overlap = pairwise_intersection_sizes(
            [
                shingles
                for row_slice in slice_by_bytes(texts)
                for shingles in build_shingle_sets(texts[row_slice], width)
            ]
        )
        a, b = np.nonzero(overlap)
        total_size = sizes[a] + sizes[b]
        is_match = self.similarity.is_reached(
            total_size, total_size - 2 * overlap[a, b]
        )
        return find_local_roots(len(sizes), a[is_match], b[is_match])

    def possible(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match within their group, if the group is large enough to benefit.

        A shingle unique to one member is in no intersection. A member's best possible match thus
        contains all its non-unique shingles, and is only as large as those or the group's smallest
        set, whichever is larger. This gives an upper bound on its Jaccard similarity.
        """
        large_groups = members.groupBy("leader").agg(
            F.expr(self.blocks_where("NOT is_led")).alias("loose"),
            F.min("size").alias("smallest"),
        )
        large_groups = materialise(
            large_groups.where(f"loose > {_SMALL_BLOCK_COUNT}").drop("loose"),
            "costly-circles",
        )
        if large_groups.isEmpty():
            return members

        members = lookup_join(members, large_groups, ["leader"])
        build_shingles = partial(_build_shingle_lists, self.similarity.shingle_words)
        large_group_members = members.where("smallest IS NOT NULL")
        unique_shingle_counts = (
            with_derived_columns(
                large_group_members,
                F.col("content").cast("string"),
                build_shingles,
                "shingles array<long>",
            )
            .selectExpr("leader", "member", "explode(shingles) AS shingle")
            .groupBy("leader", "shingle")
            .agg(F.min("member").alias("member"), F.count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("leader", "member")
            .agg(F.count("*").alias("alone"))
        )
        max_jaccard = "(size - alone) / greatest(size, smallest + alone)"
        candidates = members.join(
            unique_shingle_counts.hint("shuffle_hash"), ["leader", "member"], "left"
        )
        candidates = candidates.where(
            f"alone IS NULL OR {max_jaccard} >= {float(self.similarity.least)}D"
        )
        return materialise(candidates.drop("smallest", "alone"), "possible-members")


def _build_shingle_lists(width: int, texts: pa.Array) -> pa.StructArray:
    shingle_sets = build_shingle_sets(texts, width)
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    shingle_lists = pa.ListArray.from_arrays(
        offsets, np.concatenate(shingle_sets).view(np.int64)
    )
    return pa.StructArray.from_arrays([shingle_lists], ["shingles"])
