"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source is reshuffled for every epoch and split into fixed-size blocks. The mix is a sequence of
slots. Each slot is assigned to a source by looking up its van der Corput point in the cumulative
weights, and a source's n-th slot receives its n-th block. As a result, any contiguous range of the
mix approximates the target proportions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import CUMULATIVE_FRAME, over
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import materialise

# Structs compare equal even when their fields are null, which makes these join keys null-safe.
_DOCUMENT_KEY = "struct(doc_id, xxhash64(source, text) AS content)"
_SOURCE_KEY = "struct(source)"


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. It contains no text; ``document`` is the join key between its tables.

    - ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    - ``documents``: ``document``, ``size`` and the columns of its source.
    - ``pieces``: the schedule. Each row places ``n_words`` words of ``document`` for one ``epoch``,
      starting at ``first_word``, into ``slot`` at ``slot_offset``. ``position`` is the global word
      offset, which includes all preceding slots.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's words ``taken``, including repeats, and its ``first_slot``."""
        usage_df = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(usage_df, "document", "left").selectExpr(
            *(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                "nvl(taken, 0) AS taken",
            ),
            *("source", "first_slot"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per scheduled ``epoch``, with its ``position``.

        ``position`` is the offset of the row's first word in the mix. It is unique, so sorting by
        it reproduces the schedule regardless of storage order. The output is not sorted: each text
        is shuffled only once, and its repeats are adjacent.

        Texts are never truncated: the document at a source's cutoff is included if at least half
        of it is scheduled. Duplicate rows of a document are removed, with map-side deduplication
        before the shuffle. Existing ``position`` and ``epoch`` columns are overwritten.
        """
        schedule_df = (
            self.pieces.repartition("document")
            .groupBy("document", "epoch", "size")
            .agg(F.min("position").alias("position"), F.sum("n_words").alias("taken"))
            .where("2 * taken >= size")
            .groupBy("document")
            .agg(F.expr("sort_array(collect_list(struct(position, epoch))) AS turns"))
        )
        # Match the key types exactly so that deduplication and the join share one shuffle.
        document_key = F.expr(_DOCUMENT_KEY).cast(
            schedule_df.schema["document"].dataType
        )
        keyed_df = docs.select(
            document_key.alias("document"), F.struct("*").alias("row")
        )
        if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
            keyed_df = keyed_df.dropDuplicates(["document"])
        exploded_df = keyed_df.join(
            schedule_df.hint("shuffle_hash"), "document"
        ).select("row", F.inline("turns"))
        row = exploded_df.row.withField("position", exploded_df.position).withField(
            "epoch", exploded_df.epoch
        )
        return exploded_df.select(row.alias("row")).select("row.*")


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a weight column looked up by source name. Unlisted sources are excluded."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0))


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``docs``.

    ``docs`` must have ``doc_id``, ``source`` and ``text`` columns, and ``weight`` is an expression
    over ``source`` and ``source_size``. Each source is read at most ``max_epochs`` times, and any
    shortfall is redistributed to the other sources by weight. Every source meets its target to the
    nearest word, regardless of input partitioning. No task holds an entire source; only the source
    list, with one row per source, is sorted in a single task.

    A null source is treated as a separate source, and a null id as a regular id. Null or blank
    texts have size 0 and are never scheduled, nor are sources with a null or non-positive weight.
    Rows are deduplicated on id, source and text. A long document spans multiple blocks. Other
    columns are ignored, and empty input produces an empty mix.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must be at least 0, and max_epochs and block_words at least 1"
        )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("long")
    keys = F.expr(f"{_DOCUMENT_KEY} AS document"), F.expr(f"{_SOURCE_KEY} AS origin")
    sizes_df = materialise(
        docs.select(*keys, word_count.alias("size")).distinct(), "sizes"
    )
    sources_df = materialise(
        _compute_quotas(
            _allocate_targets(sizes_df, weight, budget, max_epochs), block_words
        ),
        "sources",
    )
    documents_df = lookup_join(sizes_df, sources_df, ["origin"], "inner")
    blocks_df = _build_shuffled_blocks(documents_df, block_words, seed)
    pieces_df = blocks_df.join(
        _rank_slots(sources_df), ["source_no", "block"]
    ).selectExpr(
        *(
            "slot",
            "slot_offset",
            "source",
            "document",
            "size",
            "epoch",
            "first_word",
            "n_words",
        ),
        f"slot * {block_words} + slot_offset AS position",
    )
    source_cols = ["source", "source_size", "weight", "target"]
    return MixPlan(
        sources_df.select(*source_cols),
        documents_df.select("document", "size", *source_cols),
        pieces_df,
    )


def _allocate_targets(
    sizes_df: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget to the sources by weighted water-filling.

    Each source gets its weight times a common ``level``, capped at its capacity (``brim``). Each
    source yields a candidate level from the remaining budget, assuming that exactly the sources
    before it are saturated. The true level is the maximum of these candidates.
    """
    running_window = (
        "OVER (ORDER BY try_divide(brim, weight), origin ROWS UNBOUNDED PRECEDING)"
    )
    remaining_words = f"{float(budget)}D * sum(source_size) OVER () - sum(brim) {running_window} + brim"
    remaining_weight = f"sum(weight) OVER () - sum(weight) {running_window} + weight"
    return (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
        .withColumn("source", F.col("origin.source"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .selectExpr("*", f"if(weight > 0, {max_epochs} * source_size, 0) AS brim")
        .selectExpr(
            "*",
            f"if(weight > 0, try_divide({remaining_words}, {remaining_weight}), 0) AS level",
        )
        .selectExpr(
            "* EXCEPT (brim, level)",
            "least(brim, weight * max(level) OVER ()) AS target",
        )
    )


def _compute_quotas(targets_df: DataFrame, block_words: int) -> DataFrame:
    return (
        targets_df.selectExpr("*", "bigint(round(target)) AS quota")
        .selectExpr("*", f"(quota + {block_words - 1}) div {block_words} AS blocks")
        .selectExpr(
            "*",
            f"row_number() {over([], 'origin')} AS source_no",
            f"sum(blocks) {over([], 'origin', CUMULATIVE_FRAME)} - blocks AS blocks_before",
        )
    )


def _add_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add a per-group exclusive prefix sum of ``value_expr`` without one task holding the group.

    ``df`` must have a bucket column, ``stretch``, that is non-decreasing in ``order_by``. One
    window runs within each bucket and another over the bucket totals, so each processes roughly
    the square root of the group's row count.
    """
    bucket_cols = [*group_cols, "stretch"]
    totals_df = df.groupBy(*bucket_cols).agg(F.expr(f"sum({value_expr}) AS total"))
    offset_expr = (
        f"sum(total) {over(group_cols, 'stretch', CUMULATIVE_FRAME)} - total AS base"
    )
    offsets_df = totals_df.selectExpr(*bucket_cols, offset_expr)
    local_sum = f"sum({value_expr}) {over(bucket_cols, order_by, CUMULATIVE_FRAME)} - {value_expr}"
    joined_df = df.join(offsets_df.hint("shuffle_hash"), bucket_cols)
    return joined_df.selectExpr(
        "* EXCEPT (stretch, base)", f"base + {local_sum} AS {output_col}"
    )


def _build_shuffled_blocks(
    documents_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split them into blocks."""
    doc_epochs_df = (
        documents_df.where("size > 0 AND quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
        )
        .selectExpr(
            "*", f"shiftrightunsigned(xxhash64({seed}, epoch, document), 1) AS draw"
        )
        .selectExpr(
            "*", f"draw div ({2**63 - 1} div ceil(sqrt(n_documents))) AS stretch"
        )
    )
    block_range = f"sequence(head div {block_words}, (tail - 1) div {block_words})"
    piece_start = f"greatest(head, block * {block_words})"
    return (
        _add_prefix_sum(
            doc_epochs_df,
            ["source_no", "epoch"],
            "draw, document",
            "size",
            "words_before",
        )
        .selectExpr("*", "epoch * source_size + words_before AS head")
        .where("head < quota")
        .selectExpr("*", "least(head + size, quota) AS tail")
        .selectExpr("*", f"explode({block_range}) AS block")
        .selectExpr(
            "*",
            f"{piece_start} - block * {block_words} AS slot_offset",
            f"{piece_start} - head AS first_word",
            f"least(tail, (block + 1) * {block_words}) - {piece_start} AS n_words",
        )
    )


def _rank_slots(sources_df: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and, as ``block``, its rank within that source.

    The first 2^n van der Corput points are evenly spaced, so every source gets enough slots as long
    as there are at least as many slots as blocks. Surplus slots, all near the end, stay empty.
    """
    total_blocks, n_sources = sources_df.selectExpr(
        "nvl(sum(blocks), 0)", "count(*)"
    ).first()
    n_bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed_id = (
        f"CAST(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10) AS decimal(18, 0))"
    )
    slots_df = sources_df.sparkSession.range(1 << n_bits).selectExpr(
        "id AS slot", f"{bit_reversed_id} * {total_blocks} div {1 << n_bits} AS share"
    )
    # Bin into equal-width cells to turn the range join into an equi-join.
    cell_width = max(math.ceil(total_blocks / max(n_sources, 1024)), 1)
    cell_range = f"sequence(blocks_before div {cell_width}, (blocks_before + blocks - 1) div {cell_width})"
    intervals_df = sources_df.where("blocks > 0").selectExpr(
        "source_no", "blocks_before", "blocks", f"explode({cell_range}) AS cell"
    )
    assigned_df = (
        lookup_join(
            slots_df.selectExpr("*", f"share div {cell_width} AS cell"),
            intervals_df,
            ["cell"],
            "inner",
        )
        .where("share >= blocks_before AND share < blocks_before + blocks")
        .selectExpr("slot", "source_no", f"shiftright(slot, {n_bits // 2}) AS stretch")
    )
    return _add_prefix_sum(assigned_df, ["source_no"], "slot", "1", "block")
