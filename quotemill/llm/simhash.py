"""Near-duplicate detection with SimHash and pigeonring search (Qin and Xiao, 2018).

The 64 bits are split into a ring of ``d + 1`` segments. If two fingerprints are within Hamming
distance ``d``, there is a starting segment from which every chain of ``n`` consecutive segments
differs in at most ``n * d / (d + 1)`` bits. That segment must therefore match exactly, so it serves
as a bucket key. Longer chains prune a bucket's candidates before the full distance is computed.

The search is exact. Fingerprints are deduplicated first, so each is processed only once.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotemill.llm import corpus
from quotemill.llm.batches import make_batch_udf
from quotemill.llm.components import EDGE_SCHEMA, star_edges, with_representatives
from quotemill.operators.graphs import union_components
from quotemill.operators.lookup import LookupTable

_SEED = 42
_BUCKET_KEYS = ["start", "mask", "value"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's hex ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected components, where two documents share an edge if their fingerprints differ
    in at most ``max_distance`` bits. A fingerprint bit is set if it is set in more than half of the
    XXH64 hashes of the full text's shingles, so ties give zero. ASCII letters are lowercased first.
    A text shorter than ``shingle_words`` is a single shingle. Null and empty texts have fingerprint
    zero and therefore form one group.

    Duplicate rows each get an output row. Rows with a null id are grouped like any other, and a
    group with only null ids has a null ``component_id``. Extra columns are ignored, and empty input
    returns an empty result.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` group.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by the other
    columns. Identical rows are deduplicated to one.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    to_drop = grouped.filter(F.col("key") != F.col("keeper")).select(
        "key", F.lit(True).alias("goes")
    )
    rows = corpus.join_results(corpus.to_keyed_rows(docs), to_drop.distinct())
    by_key = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    rows = rows.filter(F.col("goes").isNull()).withColumn(
        "number", F.row_number().over(by_key)
    )
    return rows.filter("number = 1").select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and group, using 3-word shingles and max distance 3."""
    return group_near_duplicates(corpus.read_table(spark, data_dir))


def link_fingerprints(
    nodes: DataFrame, max_distance: int, bucket_rows: int = 1024
) -> DataFrame:
    """Return edges ``a, b`` between the distinct fingerprints in the ``node`` column.

    The edges yield the same connected components as all pairs within ``max_distance`` would.

    Buckets larger than ``bucket_rows`` are split again on the bits that still vary among their
    members: if those bits are divided into ``max_distance + 1`` parts, a close pair must match on
    at least one. This bounds the bucket size a task sees, regardless of skew or corpus size.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    ring = _segment_masks(max_distance + 1)
    segments = [
        F.struct(F.lit(start).alias("start"), F.lit(mask).cast("long").alias("mask"))
        for start, mask in enumerate(ring.view(np.int64).tolist())
    ]
    members = nodes.select("node", F.inline(F.array(*segments)))
    finalized_dfs = []
    while True:
        members = members.withColumn("value", F.col("node").bitwiseAND(F.col("mask")))
        oversized = _find_oversized_buckets(
            members, max(bucket_rows, 2**max_distance), len(ring)
        )
        if oversized.is_empty:
            break
        joined = oversized.join(members, _BUCKET_KEYS, "left")
        finalized_dfs.append(joined.filter(F.col("parts").isNull()).drop("parts"))
        split_df = joined.select(
            "node", "start", "mask", F.explode("parts").alias("part")
        ).select("node", "start", F.col("mask").bitwiseOR(F.col("part")).alias("mask"))
        members = corpus.stored(split_df.distinct(), "finer-buckets")

    return (
        reduce(DataFrame.unionByName, finalized_dfs, members)
        .select(
            F.xxhash64(*_BUCKET_KEYS).alias("bucket"),
            F.col("start").cast("long"),
            "node",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_link_buckets, ring=ring, max_distance=max_distance), EDGE_SCHEMA
        )
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and representative's key (``keeper``)."""
    simhash_udf = make_batch_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint"
    )
    rows = docs.select(corpus.row_key(), simhash_udf(corpus.text_bytes()).alias("node"))
    rows = corpus.stored(rows, "fingerprints")

    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    nodes = rows.groupBy("node").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    nodes = corpus.stored(nodes, "distinct-fingerprints")
    nodes = with_representatives(nodes, link_fingerprints(nodes, max_distance))

    is_duplicate = (F.col("copies") > 1) | (F.col("representative") != F.col("first"))
    representatives = nodes.filter(is_duplicate).select(
        "node", F.col("representative.key").alias("keeper")
    )
    grouped = LookupTable.store(representatives, "keepers").join(rows, ["node"], "left")
    return grouped.withColumn("keeper", F.coalesce("keeper", "key"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _segment_masks(num_segments: int) -> np.ndarray:
    """Return the bit mask for each segment."""
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    return np.array(
        [segment.sum() for segment in np.array_split(bits, num_segments)], np.uint64
    )


def _find_oversized_buckets(
    members: DataFrame, max_rows: int, num_parts: int
) -> LookupTable:
    """Find buckets larger than ``max_rows`` and split their varying bits into masks (``parts``)."""
    varying_mask = F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying")
    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("size"), varying_mask
    )
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_mask(part: int) -> Column:
        part_bits = F.filter(varying_bits, lambda _, index: index % num_parts == part)
        return F.aggregate(
            part_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = F.array(*map(build_mask, range(num_parts))).alias("parts")
    return LookupTable.store(
        buckets.filter(F.col("size") > max_rows).select(*_BUCKET_KEYS, masks), "crowded"
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], ring: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition sorted by bucket. A bucket may span batch boundaries."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _link_close_pairs(*complete, ring, max_distance)
    yield _link_close_pairs(*pending, ring, max_distance)


def _link_close_pairs(
    buckets: np.ndarray,
    starts: np.ndarray,
    nodes: np.ndarray,
    ring: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    roots = np.arange(len(nodes))
    indices = np.arange(len(nodes))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return star_edges(nodes, roots)
        left = indices
        diff_bits = (nodes[indices] ^ nodes[indices + offset]).view(np.uint64)
        chain_masks = ring
        for length in range(2, len(ring)):
            chain_masks = chain_masks | np.roll(ring, 1 - length)
            threshold = length * max_distance // len(ring)
            is_candidate = (
                np.bitwise_count(diff_bits & chain_masks[starts[left]]) <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        union_components(roots, left, left + offset)
