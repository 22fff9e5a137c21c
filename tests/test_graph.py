"""Test spanning forests and connected components on graphs that exceed the per-task edge limit."""

import itertools
import random

from tests.support import frame, rows
from ticklab.operators import graph

EDGE_SCHEMA = "sec1 string, sec2 string, correlation double"


def test_spanning_forest_matches_kruskal_with_tied_weights(spark):
    rng = random.Random(5)
    pairs = itertools.combinations([f"S{n:02d}" for n in range(24)], 2)
    edges = [(*pair, rng.randint(-3, 3) / 4) for pair in pairs if rng.random() < 0.3]
    edges.append(("X", "Y", -1.0))

    component_by_symbol = {symbol: {symbol} for edge in edges for symbol in edge[:2]}
    expected = []
    for sec1, sec2, correlation in sorted(edges, key=lambda edge: (-edge[2], *edge)):
        if sec2 not in component_by_symbol[sec1]:
            merged = component_by_symbol[sec1] | component_by_symbol[sec2]
            component_by_symbol.update(dict.fromkeys(merged, merged))
            expected.append((sec1, sec2, correlation))
    forest = graph.spanning_forest(frame(spark, edges, EDGE_SCHEMA), task_edges=30)
    assert rows(forest.edges) == sorted(expected)


def test_long_path_forms_one_connected_component(spark):
    path_nodes = [f"C{n:02d}" for n in range(30)]
    random.Random(6).shuffle(path_nodes)
    edges = [
        (*sorted(pair), 0.9) for pair in [*itertools.pairwise(path_nodes), ("b", "a")]
    ]
    symbols_df = frame(
        spark,
        [(symbol,) for symbol in [*path_nodes, "a", "b", "lone"]],
        "symbol string",
    )
    assert rows(
        graph.connected_components(
            symbols_df, frame(spark, edges, EDGE_SCHEMA), task_edges=16
        )
    ) == [
        *((symbol, "C00", 30) for symbol in sorted(path_nodes)),
        ("a", "a", 2),
        ("b", "a", 2),
        ("lone", "lone", 1),
    ]
