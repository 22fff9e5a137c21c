"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019).

Each iteration is an aggregation and two joins, so no component is ever collected on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.llm.frames import materialize
from ticklab.operators.skew import balanced_join
from ticklab.storage.scratch import Staged


def _canonicalize_edges(edges: DataFrame) -> Staged:
    """Drop self-loops, orient edges from the larger vertex to the smaller, and deduplicate them.

    The materialized result's ``moved`` fact is true if any edge moved.
    """
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    deduplicated = (
        edges.where("a <> b").groupBy(*endpoints).agg(F.bool_or("moved").alias("moved"))
    )
    return materialize(deduplicated, moved=F.bool_or("moved"))


def connected_components(edges: DataFrame) -> Staged:
    """Map each ``node`` to the smallest vertex in its component, as ``root``.

    ``edges`` has endpoint columns ``a`` and ``b``. Roots do not get a row of their own.
    """
    current = _canonicalize_edges(edges.selectExpr("a", "b", "true AS moved"))
    while current.facts["moved"]:
        parents = current.narrowed(
            current.frame.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_parents = parents.select("node AS root", "parent AS above")
        joined = balanced_join(current.frame, parents, ["node"])
        joined = balanced_join(joined, root_parents, ["root"], "left")
        # Shortcut a node's parent edge to its grandparent; any other edge hooks the two parents.
        updated_edges = joined.selectExpr(
            "if(root = parent, node, parent) AS a",
            "coalesce(above, root) AS b",
            "root <> parent OR above IS NOT NULL AS moved",
        )
        current, previous = _canonicalize_edges(updated_edges), current
        previous.discard()
    return current
