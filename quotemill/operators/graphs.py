"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
The algorithms run until convergence, with no depth limit. The root of a giant component is a hot
key in every join, so all joins go through `LookupTable`.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.lookup import LookupTable
from quotemill.workspace import materialize_with_metrics


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve each chain of ``node -> target`` edges to its terminal node, which has no successor.

    The input has one row per node. The result has the final ``target``, the number of ``steps`` and
    the product of ``factor`` along the path (1 if the column is absent). Nodes that lead into a
    cycle are dropped. Pointer jumping doubles the distance covered in each iteration.
    """
    return _find_terminal_nodes(successors).table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``a, b`` with the minimum node of its ``component``.

    The minimum nodes themselves are omitted. Each iteration links every node to its smallest
    neighbour below itself and contracts the resulting trees into their roots, until no edge
    connects two trees.
    """
    root_mappings = []
    while True:
        edges = edges.filter(F.col("a") != F.col("b"))
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            edges.distinct(), "edges", edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        terminals = _find_terminal_nodes(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("target"))
        )
        roots = LookupTable(
            terminals.table.select("node", F.col("target").alias("component")),
            terminals.measures,
        )
        root_mappings.append(roots)
        edges = _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)

    if not root_mappings:
        return edges.toDF("node", "component")
    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        relabelled = _replace_with_roots(roots.table, "component", components)
        components = LookupTable.store(
            relabelled.unionByName(components.table), "components"
        )
    return components.table


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each node pair in ``a`` and ``b`` using task-local union-find.

    ``roots`` maps each node to the minimum node of its component and is updated in place.
    """
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _find_terminal_nodes(successors: DataFrame) -> LookupTable:
    factor = F.col("factor") if "factor" in successors.columns else F.lit(1.0)
    paths = successors.select(
        "node",
        "target",
        F.lit(1).cast("long").alias("steps"),
        factor.alias("factor"),
        F.lit(True).alias("open"),
    )
    previous_open_count = None
    while True:
        chains = LookupTable.store(paths, "chains", open=F.count_if("open"))
        resolved = chains.table.filter(~F.col("open"))
        # Chains exist at every length up to the maximum, so if an iteration resolves none, all
        # remaining chains lead into cycles.
        if chains.measures["open"] in (0, previous_open_count):
            return LookupTable(resolved.drop("open"), chains.measures)
        previous_open_count = chains.measures["open"]
        next_hops = chains.renamed(
            "target", "far", "far_steps", "far_factor", "far_open"
        )
        has_next_hop = F.col("far_steps").isNotNull()
        extended = next_hops.join(
            chains.table.filter("open"), ["target"], "left"
        ).select(
            "node",
            F.when(has_next_hop, F.col("far"))
            .otherwise(F.col("target"))
            .alias("target"),
            (F.col("steps") + F.coalesce("far_steps", F.lit(0))).alias("steps"),
            (
                F.col("factor") * F.when(has_next_hop, F.col("far_factor")).otherwise(1)
            ).alias("factor"),
            (has_next_hop & F.col("far_open")).alias("open"),
        )
        paths = resolved.unionByName(extended)


def _replace_with_roots(df: DataFrame, node_col: str, roots: LookupTable) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    joined = roots.renamed(node_col, "root").join(df, [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("root", node_col)).select(df.columns)
