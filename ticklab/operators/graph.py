"""Spanning forests and connected components of a graph of symbols.

Edges are rows of ``sec1``, ``sec2`` and ``correlation``. Two distributed reductions alternate until
the remaining graph fits in one task:

* *filtering* keeps the spanning forest of each edge partition, since an edge that closes a cycle of
  stronger ones is in no maximum forest (Lattanzi, Moseley, Suri and Vassilvitskii, 2011);
* *contraction* merges vertices along their strongest edges, which are always in the maximum forest
  (Boruvka).
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.functions.hashing import hash_bernoulli, hash_bucket
from ticklab.operators import correlation
from ticklab.operators.skew import balanced_join, hash_repartition
from ticklab.storage.scratch import Sized, stage

TASK_EDGES = 200_000

_MIN_PARTITIONS = 8
_EDGE_COLUMNS = ("sec1", "sec2", "correlation")
# ``a`` and ``b`` are the contracted vertices that currently contain the edge's two symbols.
_FOREST_SCHEMA = "sec1 string, sec2 string, correlation double, cost double, a string, b string, tree string"


@dataclass(frozen=True)
class Forest:
    """A spanning forest's ``edges`` and the ``tree`` label of each ``symbol`` that has an edge."""

    edges: DataFrame
    trees: DataFrame


def _kruskal(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([(name, "ascending") for name in ("cost", "sec1", "sec2")])
    parent: dict[str, str] = {}

    def find_root(vertex: str) -> str:
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    forest_mask = []
    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        a, b = find_root(a), find_root(b)
        forest_mask.append(a != b)
        parent[a] = b
    forest = edges.filter(forest_mask).drop_columns("share")
    return forest.append_column(
        "tree", pa.array(map(find_root, forest["a"].to_pylist()), pa.string())
    )


def _prune_edges(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    partition_key = hash_bucket(n_partitions, "sec1", "sec2", F.lit(seed)).alias(
        "share"
    )
    partitioned = hash_repartition(
        edges.select(*_EDGE_COLUMNS, "cost", "a", "b", partition_key), "share"
    )
    return partitioned.groupBy("share").applyInArrow(_kruskal, _FOREST_SCHEMA)


def _find_contractions(edges: DataFrame, seed: int) -> Sized:
    """Select vertices to merge into their strongest neighbour, ``onto``.

    A seeded hash splits vertices into sources and targets, so a target never moves in that round.
    """
    return stage(
        edges.selectExpr("*", "stack(2, a, b, b, a) AS (vertex, onto)")
        .groupBy("vertex")
        .agg(F.min(F.struct("cost", *_EDGE_COLUMNS, "onto")).alias("best"))
        .select("vertex", "best.*")
        .where(
            hash_bernoulli("vertex", F.lit(seed)) & ~hash_bernoulli("onto", F.lit(seed))
        )
    )


def _relabel_vertices(df: DataFrame, column: str, vertex_mapping: Sized) -> DataFrame:
    """Replace each vertex in ``column`` with its target in ``vertex_mapping``, if it has one."""
    targets = vertex_mapping.narrowed(
        vertex_mapping.frame.select(F.col("vertex").alias(column), "onto")
    )
    joined = balanced_join(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("onto", column)).drop("onto")


def spanning_forest(input_edges: DataFrame, task_edges: int = TASK_EDGES) -> Forest:
    """Compute the maximum spanning forest by rounded correlation; ties go to the lower pair key."""
    cost = (0.0 - correlation.rounded_correlation()).alias("cost")
    edges = stage(
        input_edges.select(*_EDGE_COLUMNS, cost).selectExpr(
            "*", "sec1 AS a", "sec2 AS b"
        )
    )
    symbols = edges.frame.selectExpr("explode(array(sec1, sec2)) AS symbol").distinct()
    trees = symbols.selectExpr("symbol", "symbol AS tree")
    forest_parts: list[DataFrame] = []
    while True:
        n_partitions = max(_MIN_PARTITIONS, math.ceil(edges.rows / task_edges))
        edges = stage(_prune_edges(edges.frame, n_partitions, len(forest_parts)))
        if edges.rows <= task_edges:
            break
        contractions = _find_contractions(edges.frame, len(forest_parts))
        forest_parts.append(contractions.frame)
        trees = stage(_relabel_vertices(trees, "tree", contractions)).frame
        contracted = _relabel_vertices(
            _relabel_vertices(edges.frame, "a", contractions), "b", contractions
        )
        edges = edges.narrowed(contracted.where("a <> b"))

    remaining_edges = _prune_edges(edges.frame, 1, 0)
    roots = remaining_edges.selectExpr(
        "explode(array(a, b)) AS vertex", "tree AS onto"
    ).distinct()
    return Forest(
        reduce(
            DataFrame.unionByName,
            (part.select(*_EDGE_COLUMNS) for part in [*forest_parts, remaining_edges]),
        ),
        _relabel_vertices(trees, "tree", edges.repeated(roots, 2)),
    )


def connected_components(
    symbols: DataFrame, edges: DataFrame, task_edges: int = TASK_EDGES
) -> DataFrame:
    """Label each symbol with the minimum symbol and the size of its connected component."""
    joined = symbols.join(spanning_forest(edges, task_edges).trees, "symbol", "left")
    labelled = stage(joined.withColumn("tree", F.coalesce("tree", "symbol")))
    components = labelled.frame.groupBy("tree").agg(
        F.min("symbol").alias("cluster_symbol"), F.count("*").alias("cluster_size")
    )
    return balanced_join(labelled.frame, labelled.narrowed(components), ["tree"]).drop(
        "tree"
    )
