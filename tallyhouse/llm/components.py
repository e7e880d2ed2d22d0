"""Connected components for clustering duplicates, each labelled with its smallest id.

Each task contracts bounded chunks of the edge list in memory. A node that appears in several chunks
connects their roots, which yields a much smaller graph for the next level. Every level is
materialised to shared storage, so losing an executor costs at most one level.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_batches
from tallyhouse.llm.words import extend_hash
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import materialise


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each of ``0 .. num_nodes - 1`` by edges ``(a, b)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def replicate_to_tiles(df: DataFrame, block: str, partners: str) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with blocks ``0 .. partners - 1``.

    Both arguments are SQL expressions. Adds the columns ``block``, ``low`` and ``high``, the last
    two being the tile's blocks. This spreads the search of an arbitrarily large group over many
    tasks, each holding at most two blocks.
    """
    partner_expr = f"explode(sequence(0L, {partners} - 1)) AS partner"
    return df.selectExpr("*", f"{block} AS block", partner_expr).selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )


def connected_components(edges: DataFrame, task_links: int = 500_000) -> DataFrame:
    """Return each connected ``id`` and its ``component_id``, given edges from ``a`` to ``b``.

    Each task holds about ``task_links`` edges in memory at a time.
    """
    edges = edges.where("a <> b").selectExpr("a", "b", "least(a, b) AS least")
    levels = []
    while num_edges := edges.count():
        coalesced_edges = edges.coalesce(-(-num_edges // task_links))
        contract = partial(_contract_edges, task_links=task_links, seed=len(levels))
        local_roots = map_batches(
            coalesced_edges, contract, "id long, root long, least long"
        )
        nodes = local_roots.groupBy("id").agg(
            F.min("root").alias("root"),
            F.min("least").alias("least"),
            F.collect_set(F.struct("root", "least")).alias("views"),
        )
        levels.append(materialise(nodes, "components"))
        conflicting_nodes = levels[-1].where("size(views) > 1")
        if conflicting_nodes.isEmpty():
            break
        edges = materialise(_build_root_edges(conflicting_nodes), "links")

    labels = edges.selectExpr("a AS id", "a AS component_id").limit(0)
    for depth, level in enumerate(reversed(levels)):
        root_labels = (materialise(labels, "labels") if depth else labels).toDF(
            "root", "component_id"
        )
        labels = lookup_join(level.drop("views"), root_labels, ["root"])
        labels = labels.selectExpr(
            "id", "coalesce(component_id, least) AS component_id"
        )
    return labels


def _build_root_edges(nodes: DataFrame) -> DataFrame:
    """Build edges between the roots assigned to each node, sorted to co-locate each root's edges.

    When chunks agree on the root but not on the minimum id, a self-loop propagates that id.
    """
    other_roots = "array_except(views.root, array(root))"
    target_expr = (
        f"explode(if(size({other_roots}) > 0, {other_roots}, array(root))) AS b"
    )
    edges = nodes.selectExpr("root AS a", target_expr, "least")
    return edges.groupBy("a", "b").agg(F.min("least").alias("least")).orderBy("a", "b")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], task_links: int, seed: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= task_links:
            yield _contract_edge_batch(pa.Table.from_batches(buffered), seed)
            buffered = []
    if buffered:
        yield _contract_edge_batch(pa.Table.from_batches(buffered), seed)


def _contract_edge_batch(edges: pa.Table, seed: int) -> pa.RecordBatch:
    a, b, edge_min_ids = (column.to_numpy() for column in edges.columns)
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    # Pick roots with a new hash per level, so no id ordering can stall convergence on a long chain.
    order = np.argsort(extend_hash(ids.view(np.uint64), seed))
    ids, (a, b) = ids[order], np.argsort(order)[endpoints].reshape(2, -1)
    roots = find_local_roots(len(ids), a, b)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots[a], edge_min_ids)
    return pa.record_batch({"id": ids, "root": ids[roots], "least": min_ids[roots]})
