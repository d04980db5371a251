"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using built-in functions.

Each row gets a pseudo-random key. Each round scans a narrow table of keys, counts the exact bytes
between probes, and refines the histogram wherever a splitter still misses its target. The documents
themselves are then shuffled once. The same counts give each task its starting offset within its
shard, so many tasks can number the rows of a large shard in parallel.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm import corpus
from quotemill.session import get_shuffle_partitions

ROW_OVERHEAD = 16

_KEY_BITS, _MEMBER_BITS, _PROBE_BITS = 62, 22, 7
_LOW, _HIGH, _BYTES, _ROWS, _LARGEST = range(5)


def row_size() -> Column:
    """Return a document's size within a shard: its UTF-8 byte length plus a fixed overhead."""
    return F.octet_length(corpus.text_bytes()).cast("long") + ROW_OVERHEAD


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Return ``docs`` with zero-based ``shard`` and ``slot``, partitioned and sorted by them.

    Each boundary is within ``tolerance`` times the target shard size of its ideal position, or as
    close as document boundaries allow, so a very long text may leave a shard empty. Identical texts
    are adjacent, and are split across shards only if their total size exceeds that of the largest
    document. Null texts are treated as empty. Rows with the same id and text, including null ids,
    get consecutive slots in one shard. Extra columns pass through, except those named ``shard`` or
    ``slot``, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = docs.drop("shard", "slot").select(
        _shard_key().alias("key"), row_size().alias("size"), F.struct("*").alias("row")
    )
    partitions_per_shard = math.ceil(
        get_shuffle_partitions(docs.sparkSession) / num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    keys = corpus.stored(keyed_docs.select("key", "size"), "shard-keys")
    splitters, row_offsets = find_splitters(
        keys, num_partitions, tolerance * partitions_per_shard
    )
    slot_offsets = row_offsets - np.repeat(
        row_offsets[::partitions_per_shard], partitions_per_shard
    )

    partition_id = F.col("part")
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(partition_id).orderBy("key", "row.text", tiebreaker)
    )
    return (
        keyed_docs.withColumn("part", _binary_search_floor(splitters, F.col("key")))
        .repartitionById(num_partitions, partition_id)
        .select(
            "row",
            (partition_id / partitions_per_shard).cast("int").alias("shard"),
            (_array_literal(slot_offsets)[partition_id] + row_number - 1).alias("slot"),
        )
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, as ``shard=N/`` in slot order."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_splitters(
    keys: DataFrame, num_partitions: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum key and row offset of each range partition, balanced by total ``size``.

    Each round collects at most 128 histogram bins per unresolved splitter.
    """
    bins = _refine_histogram(keys, np.array([[0, 2**_KEY_BITS - 1]]))
    target_size = bins[:, _BYTES].sum() / num_partitions
    targets = target_size * np.arange(num_partitions)
    nearest_edges = np.zeros(num_partitions, int)
    while len(bins):
        byte_offsets = np.cumulative_sum(bins[:, _BYTES], include_initial=True)
        target_bins = np.searchsorted(byte_offsets, targets, "right") - 1
        nearest_edges = target_bins + (
            byte_offsets[target_bins + 1] - targets
            < targets - byte_offsets[target_bins]
        )
        differing_bits = bins[:, _LOW] ^ bins[:, _HIGH]
        is_oversized = bins[:, _BYTES] > bins[:, _LARGEST].max()
        is_splittable = (differing_bits >> _MEMBER_BITS > 0) | (
            (differing_bits > 0) & is_oversized
        )
        exceeds_tolerance = (
            abs(byte_offsets[nearest_edges] - targets) > tolerance * target_size
        )
        to_refine = np.unique(
            target_bins[exceeds_tolerance & is_splittable[target_bins]]
        )
        if not len(to_refine):
            break
        bins = np.vstack(
            [
                np.delete(bins, to_refine, axis=0),
                _refine_histogram(keys, bins[to_refine]),
            ]
        )
        bins = bins[np.argsort(bins[:, _LOW])]
    row_offsets = np.cumulative_sum(bins[:, _ROWS], include_initial=True)
    return (
        np.append(bins[:, _LOW], 2**_KEY_BITS)[nearest_edges],
        row_offsets[nearest_edges],
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, size and checksum under size-balanced sharding.

    ``law`` names the balancing metric. ``grown_shard`` is null, as adding a shard may move any row.
    """
    return assign_shards(corpus.read_table(spark, data_dir), num_shards).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(corpus.text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _shard_key() -> Column:
    """Build a key from the text hash (high bits, to colocate duplicates) and id hash (low bits)."""
    text_hash = F.shiftrightunsigned(
        F.xxhash64(corpus.text_bytes()), 64 - _KEY_BITS + _MEMBER_BITS
    )
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MEMBER_BITS)
    return F.shiftleft(text_hash, _MEMBER_BITS) + id_hash


def _refine_histogram(keys: DataFrame, bins: np.ndarray) -> np.ndarray:
    """Build a finer histogram within the sorted ``bins``, splitting by text hash before id hash."""
    span_bits = np.array(
        [int(low ^ high).bit_length() for low, high in bins[:, [_LOW, _HIGH]]]
    )
    widths = 2 ** np.maximum(
        span_bits - _PROBE_BITS, np.where(span_bits > _MEMBER_BITS, _MEMBER_BITS, 0)
    )
    key, bin_index = F.col("key"), F.col("bin")
    histogram = (
        keys.withColumn("bin", _binary_search_floor(bins[:, _LOW], key))
        .filter(
            key.between(
                _array_literal(bins[:, _LOW])[bin_index],
                _array_literal(bins[:, _HIGH])[bin_index],
            )
        )
        .groupBy("bin", (key - key % _array_literal(widths)[bin_index]).alias("probe"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size"))
    )
    return np.array(sorted(histogram.drop("bin", "probe").collect()), np.int64).reshape(
        -1, 5
    )


def _binary_search_floor(bounds: np.ndarray, key: Column) -> Column:
    """Return the index of the last value <= ``key`` in the sorted ``bounds``, or 0 if none."""
    steps = [F.lit(2**power) for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(_array_literal(bounds), index + step) <= key, index + step
        ).otherwise(index)

    return F.aggregate(F.array(*steps), F.lit(0), advance)


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal with a single ``lit`` call, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(
        "array<bigint>"
    )
