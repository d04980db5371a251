"""Near-duplicate detection for embeddings, using the leaves of a random-projection forest.

Candidate pairs are verified within a task and never emitted. A task outputs only each vector's link
count and a spanning forest of the links, and a pair is counted only in the first leaf that both
vectors share. Trees are processed sequentially, so executor disks hold one tree's shuffle at a time.

No split can separate duplicates, so three optimizations limit the cost of the resulting skew.
Identical vectors are deduplicated into one weighted vector. Vectors within half the threshold angle
of an oversized leaf's pivot form a ball, whose members are all linked by the triangle inequality
and are counted without being compared. The rest of an oversized leaf is compared in tiles of
bounded size.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import corpus
from quotemill.llm.batches import build_list_array, list_parent_indices
from quotemill.llm.components import with_representatives
from quotemill.llm.projection_forest import ProjectionForest
from quotemill.operators.graphs import union_components
from quotemill.operators.lookup import LookupTable

_NO_BALL = -1
_MAX_BALLS = 1024
_LEAF_KEYS = ["length", "leaf"]


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 0.001,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``vec_id, embedding`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives, and a pair exactly at the threshold is missed with a probability of about
    ``miss_rate``. ``component_id`` is the minimum id in the connected component, and rows with that
    id are kept.

    Null, empty and zero vectors, and vectors containing null or non-finite values, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other. Rows with a
    null id are linked as usual but kept only if every id in their component is null. Extra columns
    are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(salt), is_valid, vector).alias(f"hash{salt}")
            for salt in (1, 2)
        )
    )
    rows = embeddings.select(
        "vec_id", vector, is_valid.alias("usable"), content_hash.alias("content")
    )

    forest = ProjectionForest.sized(embeddings.count(), threshold, leaf_rows, miss_rate)
    distinct_vectors = _deduplicate_vectors(rows.filter("usable"), forest)
    tile_rows = 4 * leaf_rows
    vectors = _assign_balls(distinct_vectors, threshold, tile_rows)
    tile_links = _compare_tiles(_assign_tiles(vectors, tile_rows), forest, threshold)

    ball_members = vectors.filter(F.col("ball") != _NO_BALL)
    edges = (
        tile_links.select("node", "root")
        .union(ball_members.select("node", "ball"))
        .toDF("a", "b")
    )
    nodes = with_representatives(
        _count_links(vectors, tile_links).filter("n_links > 0"), edges
    )
    linked_vectors = LookupTable.store(
        nodes.select("content", "n_links", "representative"), "linked-vectors"
    )
    component_id = F.coalesce("representative", "vec_id")
    return linked_vectors.join(
        rows.select("vec_id", "content"), ["content"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component at a cosine similarity threshold of 0.95."""
    return group_similar_vectors(corpus.read_table(spark, data_dir, "embeddings"))


def _deduplicate_vectors(rows: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Return distinct vectors with a ``node`` id, count (``copies``), minimum id (``first``) and ``leaves``."""

    @F.arrow_udf("array<bigint>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        assignments = [
            (indices, *forest.place(unit_vectors))
            for indices, unit_vectors in _normalize_by_dimension(vectors)
        ]
        row_indices = np.concatenate(
            [indices[positions] for indices, positions, _ in assignments]
        )
        leaf_ids = np.concatenate([leaf_ids for _, _, leaf_ids in assignments])
        return build_list_array(
            leaf_ids[np.argsort(row_indices)], np.bincount(row_indices)
        )

    distinct_vectors = rows.groupBy("content", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    # Node ids only need to be unique, and they are stable once materialized.
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "leaves": assign_leaves("embedding"),
    }
    return corpus.stored(distinct_vectors.withColumns(node_columns), "vectors")


def _assign_balls(vectors: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Add a ``ball`` column: the node id of the first pivot within half the threshold angle, if any.

    Balls only save comparisons, so taking pivots from just the largest leaves does not reduce recall.
    """
    leaf_sizes = (
        _members(vectors)
        .groupBy(*_LEAF_KEYS)
        .agg(
            F.count("*").alias("size"), F.min_by("node", "content.hash1").alias("node")
        )
    )
    pivot_candidates = (
        leaf_sizes.filter(F.col("size") > tile_rows).groupBy("node").max("size")
    )
    leaf_size_by_pivot = dict(
        pivot_candidates.orderBy(F.desc("max(size)")).limit(_MAX_BALLS).collect()
    )
    if not leaf_size_by_pivot:
        return vectors.withColumn("ball", F.lit(_NO_BALL).cast("long"))
    pivots = (
        vectors.filter(F.col("node").isin(*leaf_size_by_pivot))
        .select("node", "embedding")
        .toArrow()
    )
    pivots = pivots.take(
        np.argsort([-leaf_size_by_pivot[node] for node in pivots["node"].to_pylist()])
    )
    pivot_ids = pivots["node"].to_numpy()
    pivot_groups = _normalize_by_dimension(pivots["embedding"].combine_chunks())
    cos_half_angle = math.sqrt((1 + threshold) / 2) + 1e-12

    @F.arrow_udf("bigint")
    def find_ball(embeddings: pa.Array) -> pa.Array:
        ball_ids = np.full(len(embeddings), _NO_BALL)
        for row_indices, unit_vectors in _normalize_by_dimension(embeddings):
            for pivot_indices, unit_pivots in pivot_groups:
                if unit_pivots.shape[1] == unit_vectors.shape[1]:
                    in_ball = unit_vectors @ unit_pivots.T >= cos_half_angle
                    ball_ids[row_indices] = np.where(
                        in_ball.any(1),
                        pivot_ids[pivot_indices][in_ball.argmax(1)],
                        _NO_BALL,
                    )
        return pa.array(ball_ids)

    return corpus.stored(vectors.withColumn("ball", find_ball("embedding")), "balls")


def _members(vectors: DataFrame) -> DataFrame:
    return vectors.withColumns(
        {"length": F.size("embedding"), "leaf": F.explode("leaves")}
    )


def _assign_tiles(vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector to every tile it is compared in. Only oversized leaves have multiple tiles."""
    members = _members(vectors)
    ball_blocks = F.struct("ball", F.ceil(F.col("count") / tile_rows).alias("blocks"))
    leaf_layouts = (
        members.groupBy(*_LEAF_KEYS, "ball")
        .count()
        .groupBy(*_LEAF_KEYS)
        .agg(F.sum("count").alias("size"), F.collect_list(ball_blocks).alias("layout"))
    )
    oversized_leaves = LookupTable.store(
        leaf_layouts.filter(F.col("size") > tile_rows).drop("size"), "crowded-leaves"
    )

    def make_block(ball: Column, block_index: Column) -> Column:
        return F.struct(
            ball.cast("long").alias("ball"), block_index.cast("long").alias("number")
        )

    def list_blocks(group: Column) -> Column:
        block_indices = F.sequence(F.lit(0), group["blocks"] - 1)
        return F.transform(
            block_indices, lambda block_index: make_block(group["ball"], block_index)
        )

    ball = F.col("ball")
    default_block = make_block(F.lit(_NO_BALL), F.lit(0))
    assigned_block = make_block(
        ball, F.pmod("content.hash1", F.map_from_entries("layout")[ball])
    )
    candidate_groups = F.filter(
        "layout", lambda group: (group["ball"] != ball) | (ball == _NO_BALL)
    )
    candidate_blocks = F.coalesce(
        F.flatten(F.transform(candidate_groups, list_blocks)), F.array(default_block)
    )
    block_pairs = oversized_leaves.join(members, _LEAF_KEYS, "left").select(
        "*",
        F.when(F.col("layout").isNull(), default_block)
        .otherwise(assigned_block)
        .alias("own"),
        F.explode(candidate_blocks).alias("partner"),
    )
    return block_pairs.select(
        *_LEAF_KEYS,
        F.least("own", "partner").alias("left_block"),
        F.greatest("own", "partner").alias("right_block"),
        (F.col("own") <= F.col("partner")).alias("left"),
        (F.col("own") >= F.col("partner")).alias("right"),
        F.filter("leaves", lambda leaf: leaf < F.col("leaf")).alias("earlier"),
        *("node", "copies", "ball", "embedding"),
    )


def _compare_tiles(
    tiles: DataFrame, forest: ProjectionForest, threshold: float
) -> DataFrame:
    """Compare the vectors in each tile and return the linked ones as ``node, root, links``.

    Each tree's links are materialized and its shuffle files removed before the next tree starts.
    """
    link_tile = partial(_link_tile, threshold=threshold)

    def compute_tree_links(tree_index: int) -> DataFrame:
        tree_tiles = tiles.filter(F.shiftright("leaf", forest.depth) == tree_index)
        links = tree_tiles.groupBy(
            *_LEAF_KEYS, "left_block", "right_block"
        ).applyInArrow(
            lambda tile: link_tile(tile), "node bigint, root bigint, links bigint"
        )
        return corpus.stored(links, "links")

    return reduce(DataFrame.union, map(compute_tree_links, range(forest.trees)))


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    node_ids, weights, ball_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "ball")
    )
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    src, dst = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
    src, dst = left[src], right[dst]
    should_count = (ball_ids[src] != ball_ids[dst]) | (ball_ids[src] == _NO_BALL)
    if len(left) == len(right) == len(tile):
        should_count &= src < dst
    src, dst = src[should_count], dst[should_count]
    if len(src):
        is_first_shared_leaf = ~_share_a_leaf(
            tile["earlier"].combine_chunks(), src, dst
        )
        src = src[is_first_shared_leaf]
        dst = dst[is_first_shared_leaf]

    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    union_components(roots, src, dst)
    np.add.at(link_counts, src, weights[dst])
    np.add.at(link_counts, dst, weights[src])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": node_ids[has_links],
            "root": node_ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _share_a_leaf(leaves: pa.ListArray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    endpoints = np.union1d(src, dst)
    leaf_lists = leaves.take(endpoints)
    leaf_ids, leaf_indices = np.unique(
        leaf_lists.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(endpoints), len(leaf_ids)), np.float32)
    membership[list_parent_indices(leaf_lists), leaf_indices] = 1
    return (membership @ membership.T)[
        np.searchsorted(endpoints, src), np.searchsorted(endpoints, dst)
    ] > 0


def _count_links(vectors: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Compute each node's ``n_links``: its tile links plus the other rows in its ball or duplicate group."""
    ball_members = vectors.filter(F.col("ball") != _NO_BALL)
    ball_sizes = ball_members.groupBy("ball").agg(F.sum("copies").alias("held"))
    nodes = vectors.select("node", "first", "content", "copies", "ball")
    nodes = nodes.join(
        tile_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    total_links = F.coalesce("links", F.lit(0)) + F.coalesce("held", "copies") - 1
    # Safe to broadcast: there are at most _MAX_BALLS balls.
    nodes = nodes.join(F.broadcast(ball_sizes), "ball", "left")
    return nodes.select("node", "first", "content", total_links.alias("n_links"))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows, avoiding overflow and underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _normalize_by_dimension(
    vectors: pa.ListArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and return each group's row indices and L2-normalized vectors."""
    dimensions = vectors.value_lengths().to_numpy()
    groups = (
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    )
    return [
        (row_indices, _normalize_vectors(vectors.take(row_indices)))
        for row_indices in groups
    ]
