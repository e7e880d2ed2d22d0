"""Subtree totals and connected components, in a number of iterations logarithmic in the depth.

Each iteration is checkpointed to the shared folder, so losing an executor costs at most that
iteration.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.sql import alias_expressions, when
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.sources.folders import materialise
from tallyhouse.sources.shaping import union_by_name


def _checkpoint_iteration(
    rows: DataFrame, is_active: Column, name: str
) -> tuple[DataFrame, int]:
    """Materialise the rows and return them with the number that are still active."""
    observation = Observation()
    checkpoint_df = materialise(
        rows.observe(observation, F.count_if(is_active).alias("rows")), name
    )
    return checkpoint_df, observation.get["rows"]


def compute_subtree_totals(nodes_df: DataFrame) -> DataFrame:
    """Compute ``root``, ``depth`` and ``total`` from each ``node``, ``parent`` and ``amount``.

    ``parent`` is another node, or null for a root. ``total`` sums the amounts of the node and all
    its descendants. Nodes in a cycle, or leading into one, get nulls.

    Uses pointer jumping: every node points to an ancestor and holds the total of as many levels as
    that ancestor is away. Each iteration propagates the total to the ancestor and adopts the
    ancestor's pointer, which doubles both distances. The state stays at one row per node, whereas
    a closure table would grow quadratically with the depth.
    """
    is_active = F.col("is_climbing")
    has_parent = F.isnotnull("parent")
    initial_df = nodes_df.select(
        "node",
        "amount",
        F.coalesce("parent", "node").alias("ancestor"),
        has_parent.cast("bigint").alias("depth"),
        has_parent.alias("is_climbing"),
        F.col("amount").alias("total"),
    )
    state_df, active_count = _checkpoint_iteration(initial_df, is_active, "tree")
    # The count decreases in every iteration as long as any active node can reach a root.
    previous_count = None
    while active_count not in (0, previous_count):
        previous_count = active_count
        state_df, active_count = _checkpoint_iteration(
            _pointer_jump(state_df), is_active, "tree"
        )
    output_cols = {"root": "ancestor", "depth": "depth", "total": "total"}
    output_exprs = {
        name: when("NOT is_climbing", column) for name, column in output_cols.items()
    }
    return state_df.selectExpr("node", "amount", *alias_expressions(output_exprs))


def _pointer_jump(state_df: DataFrame) -> DataFrame:
    ancestors_df = state_df.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, is_climbing) AS onward"
    )
    advanced_df = lookup_join(state_df, ancestors_df, ["ancestor"]).selectExpr(
        "node",
        "amount",
        "onward.ancestor",
        "depth + onward.depth AS depth",
        "onward.is_climbing",
        "total",
    )
    propagated_df = state_df.where("is_climbing").selectExpr(
        "ancestor AS node", "total"
    )
    node_aggs = [
        F.max(name).alias(name)
        for name in ("amount", "ancestor", "depth", "is_climbing")
    ]
    return (
        union_by_name(advanced_df, propagated_df)
        .groupBy("node")
        .agg(*node_aggs, F.sum("total").alias("total"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` connected by an edge between ``a`` and ``b``.

    Each iteration maps every node to its leader, the lowest-ranked node among itself and its
    neighbours, and contracts the edges onto the leaders. Ranking by a hash shrinks any graph by a
    constant fraction per iteration (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each hash seed is used twice in a row, which contracts a star graph of any
    size in two iterations.
    """
    links, _ = _checkpoint_edges(links)
    leader_dfs = []
    while True:
        leader_dfs.append(_assign_leaders(links, seed=len(leader_dfs) // 2))
        links, edge_count = _checkpoint_edges(_contract_edges(links, leader_dfs[-1]))
        if not edge_count:
            break

    labels_df = leader_dfs.pop()
    for leaders_df in reversed(leader_dfs):
        joined_df = salted_join(
            leaders_df, labels_df.toDF("component", "final"), ["component"]
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _checkpoint_edges(links: DataFrame) -> tuple[DataFrame, int]:
    canonical_df = links.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return _checkpoint_iteration(canonical_df.distinct(), F.lit(True), "links")


def _contract_edges(links: DataFrame, leaders_df: DataFrame) -> DataFrame:
    joined_df = links
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            joined_df,
            leaders_df.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            "inner",
            census=links,
        )
    return joined_df.selectExpr("a_leader AS a", "b_leader AS b")


def _assign_leaders(links: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        links.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )
