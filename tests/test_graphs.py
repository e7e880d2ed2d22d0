"""Test graph operators against in-memory references on long chains, high-degree nodes and cycles."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tallyhouse.operators import graphs
from tests.comparison import collect_as_dict


@pytest.fixture
def passes(monkeypatch):
    """Spy on `graphs.materialise` and return a list that gains one entry per call."""
    calls = []
    original_materialise = graphs.materialise

    def materialise_spy(df, purpose):
        calls.append(purpose)
        return original_materialise(df, purpose)

    monkeypatch.setattr(graphs, "materialise", materialise_spy)
    return calls


def test_subtree_totals(spark, passes):
    rng = random.Random(3)
    parents = {0: None} | {node: node - 1 for node in range(1, 200)}
    parents |= {node: rng.choice([5, rng.randrange(node)]) for node in range(200, 600)}
    parents |= {600: None, 601: 602, 602: 603, 603: 601, 604: 603, 605: 604}
    amounts = {node: rng.choice([None, -3, 10]) for node in parents}

    expected = {node: [amounts[node], None, None, None] for node in parents}
    for node in parents:
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        if parents[path[-1]] is None:
            expected[node][1:3] = path[-1], len(path) - 1
            for ancestor in path if amounts[node] is not None else []:
                expected[ancestor][3] = (expected[ancestor][3] or 0) + amounts[node]

    columns = {
        "node": parents.keys(),
        "parent": parents.values(),
        "amount": amounts.values(),
    }
    nodes_df = spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )
    assert collect_as_dict(graphs.compute_subtree_totals(nodes_df)) == {
        n: tuple(row) for n, row in expected.items()
    }
    assert len(passes) <= 10


def test_connected_components(spark, passes):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(1000)]
    edges += [(node, 2500) for node in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    edges += [(b, a) for a, b in edges[::7]]

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    result = defaultdict(set)
    for node, component in collect_as_dict(
        graphs.connected_components(edges_df)
    ).items():
        result[component].add(node)
    expected = {
        frozenset(members) for members in component_by_node.values() if len(members) > 1
    }
    assert set(map(frozenset, result.values())) == expected
    assert len(passes) <= 14
