"""Link the members of overlapping candidate groups without materialising all candidate pairs.

Each task compares the members of one group and emits only their connected components. A group too
large for one task is partitioned into blocks, with the group's leader replicated to every block.
Members connected to the leader need not be compared with each other. The remaining members are
then compared with all members, one tile (pair of blocks) at a time.
"""

from abc import ABC, abstractmethod
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import Sql
from tallyhouse.llm.components import replicate_to_tiles
from tallyhouse.llm.tasks import map_groups
from tallyhouse.operators.joins import lookup_join, approx_filter_by_keys
from tallyhouse.sources.folders import materialise

_CONNECTED_SCHEMA = "leader long, member long, id long, size long, root long, is_led boolean, content binary"


class Comparison(ABC):
    """Strategy that defines how members are compared and how many fit in one task."""

    @abstractmethod
    def roots(self, contents: pa.Array, sizes: np.ndarray, split: int) -> np.ndarray:
        """Return, for each member, the index of the first member in its connected component.

        If there are members on both sides of ``split``, only edges that cross it need to be found.
        """

    @abstractmethod
    def blocks(self, rows: Sql, size: Sql) -> Sql:
        """Return the number of blocks needed for ``rows`` members with the given total ``size``."""

    def blocks_where(self, condition: Sql) -> Sql:
        """Return an aggregate for the number of blocks needed by members matching ``condition``."""
        return self.blocks(f"count_if({condition})", f"sum(if({condition}, size, 0))")

    def possible(self, members: DataFrame) -> DataFrame:
        """Filter members of oversized groups to those that may still match, before tiling."""
        return members


def link_candidate_groups(
    candidates: DataFrame, contents: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return id edges (``a``, ``b``) with the same connected components as all in-group matches.

    ``candidates`` has ``leader``, ``member`` and the member's ``size``. ``contents`` has
    ``member``, ``id`` and the ``content`` to compare, and is prefiltered before the shuffle.
    """
    num_blocks = F.expr(comparison.blocks_where("true")).alias("blocks")
    oversized = materialise(
        candidates.groupBy("leader").agg(num_blocks).where("blocks > 1"), "crowds"
    )
    block_ids = (
        "if(member = leader, sequence(0L, blocks - 1), array(pmod(member, blocks)))"
    )
    members = (
        lookup_join(
            candidates.select("leader", "member", "size"), oversized, ["leader"]
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "* EXCEPT (blocks)",
            "blocks > 1 AS is_crowded",
            f"explode({block_ids}) AS block",
        )
    )
    prefiltered = approx_filter_by_keys(
        contents, F.col("member"), candidates.select("member")
    ).dropDuplicates(["member"])
    members = prefiltered.join(members.hint("shuffle_hash"), "member")
    compare_fn = partial(_compare_members, comparison)
    first_pass = materialise(
        map_groups(members, ["leader", "block"], compare_fn, _CONNECTED_SCHEMA), "links"
    )
    edges = first_pass.selectExpr("id AS a", "root AS b")
    if oversized.isEmpty():
        return edges

    non_leaders = comparison.possible(
        first_pass.where("content IS NOT NULL AND member <> leader")
    )
    tiles = _build_remaining_tiles(non_leaders, comparison)
    second_pass = map_groups(
        tiles, ["leader", "low", "high"], compare_fn, _CONNECTED_SCHEMA
    )
    second_pass = second_pass.where("id <> root").selectExpr("id AS a", "root AS b")
    return edges.union(materialise(second_pass, "links"))


def _build_remaining_tiles(members: DataFrame, comparison: Comparison) -> DataFrame:
    """Build tiles that pair members not connected to their leader with the rest of their group."""
    block_counts = members.groupBy("leader").agg(
        F.expr(comparison.blocks_where("NOT is_led")).alias("loose"),
        F.expr(comparison.blocks_where("is_led")).alias("led"),
    )
    block_counts = materialise(block_counts.where("loose > 0"), "loose-blocks")
    tiles = replicate_to_tiles(
        lookup_join(members, block_counts, ["leader"], "inner"),
        block="if(is_led, loose + pmod(member, led), pmod(member, loose))",
        partners="if(is_led, loose, loose + led)",
    )
    return tiles.selectExpr(
        "* EXCEPT (root, is_led, loose, led)", "false AS is_crowded"
    )


def _compare_members(comparison: Comparison, members: pa.Table) -> pa.Table:
    members = members.sort_by("block")
    ids, sizes, block_ids = (
        members[name].to_numpy() for name in ("id", "size", "block")
    )
    contents = members["content"].combine_chunks()
    roots = comparison.roots(
        contents, sizes, np.count_nonzero(block_ids == block_ids[0])
    )
    is_leader = pc.equal(members["member"], members["leader"]).to_numpy()
    columns = {
        **{name: members[name] for name in ("leader", "member", "id", "size")},
        "root": ids[roots],
        "is_led": np.isin(roots, roots[is_leader]),
        "content": pc.if_else(members["is_crowded"], contents, None),
    }
    return pa.table(columns)
