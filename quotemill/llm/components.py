"""Group distinct items into connected components and pick a representative for each."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import stored
from quotemill.operators.graphs import connected_components, union_components
from quotemill.operators.lookup import LookupTable

EDGE_SCHEMA = "a bigint, b bigint"

_BATCHES_PER_CHUNK = 100


def with_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``representative`` column: the minimum ``first`` in each node's connected component.

    ``nodes`` needs a unique integer ``node`` and an orderable ``first``; ``edges`` has node ids ``a, b``.
    """
    contracted_edges = edges.hint("rebalance", "a").mapInArrow(
        _contract_edges, EDGE_SCHEMA
    )
    members = nodes.join(connected_components(contracted_edges), "node", "left")
    members = stored(
        members.withColumn("component", F.coalesce("component", "node")), "members"
    )
    representative = F.min("first").alias("least")
    size = F.count("*").alias("n")
    components = members.groupBy("component").agg(representative, size)
    components = LookupTable.store(components.filter("n > 1").drop("n"), "groups")
    return components.join(members, ["component"], "left").select(
        *nodes.columns, F.coalesce("least", "first").alias("representative")
    )


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the minimum that preserves connectivity."""
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs to reduce iterations over the full graph."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_components(roots, *np.split(node_indices, 2))
        yield star_edges(nodes, roots)
