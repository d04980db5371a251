"""Approximate nearest-neighbour search over the symbols' return series.

The search starts with passes that compare symbols only within fixed-size buckets of two kinds:
random-hyperplane locality-sensitive hashing (LSH) buckets and uniformly random buckets. Any two
symbols are equally likely to share a random bucket. The fraction of top matches from random buckets
that LSH or an earlier pass also found therefore estimates the recall, and the search stops as soon
as that reaches the target.

Each pass shuffles every series, so passes continue only while they halve the miss rate. When
neighbours are barely closer than arbitrary symbols they do not, and the search falls back to an
exact block nested-loop join: the series are materialized once in blocks, and each task compares two
blocks at a time and keeps only the top matches. Its compute and read costs are quadratic in the
number of symbols, but it does not replicate any series through a shuffle.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.daily import daily_returns
from quotemill.operators.segments import with_balanced_segments
from quotemill.operators.vectors import (
    ReturnSeries,
    build_return_series,
    chunk_batches,
    to_unit_vectors,
)
from quotemill.sources.tables import HISTORY
from quotemill.workspace import materialize, materialize_with_metrics

_BY_LOT, _BY_SIDES = range(2)
_NUM_HYPERPLANES = 40
_CHUNK_SIZE = 128
_BLOCK_VALUES = 2**19
_BLOCKS_PER_SHARD = 32
_MIN_SHARDS = 4
_MATCH_SCHEMA = "symbol string, neighbour string, similarity double, by_lot boolean"
_BLOCK_SCHEMA = (
    "block bigint, symbols array<string>, floors array<double>, units binary"
)


def find_nearest_neighbours(
    returns: DataFrame,
    count: int = 5,
    min_returns: int = 30,
    recall: float = 0.95,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each symbol's top ``count`` neighbours by cosine ``similarity``, ranked in ``place``.

    Similarities are exact. The fraction of true neighbours found is about ``recall`` or higher.
    """
    if bucket_size <= 2 * count or not 0 < recall < 1:
        raise ValueError(
            "buckets must exceed twice the count, and recall must lie between 0 and 1"
        )
    series = build_return_series(returns, min_returns)
    expected_count = series.symbols * min(count, series.symbols - 1)
    series_df = series.table.withColumn("floor", F.lit(-2.0))
    top_matches = None
    for seed in itertools.count():
        matches = _find_bucket_matches(
            series_df, _buckets(series, bucket_size, seed), series.calendar, count
        )
        top_matches, metrics = materialize_with_metrics(
            _merge_top_matches(matches, top_matches, count),
            "neighbours",
            good=F.count("*"),
            drawn=F.count_if("by_lot"),
            known=F.count_if(F.col("by_lot") & F.col("otherwise")),
        )
        if (
            metrics["good"] == expected_count
            and metrics["known"] >= recall * metrics["drawn"]
        ):
            break
        thresholds = top_matches.filter(F.col("place") == count).selectExpr(
            "symbol", "similarity AS floor"
        )
        series_df = series.table.join(thresholds, "symbol", "left").fillna(
            {"floor": -2.0}
        )
        expected_recall = 1 - 0.5 ** (seed + 1)
        if (
            expected_recall >= recall
            or metrics["known"] < expected_recall * metrics["drawn"]
        ):
            top_matches = materialize(
                _merge_top_matches(
                    _search_exhaustively(series_df, series, count), None, count
                ),
                "neighbours",
            )
            break
    return top_matches.select("symbol", "neighbour", "place", "similarity")


def _buckets(series: ReturnSeries, bucket_size: int, seed: int) -> DataFrame:
    """Assign symbols to random and LSH buckets for one pass, as ``symbol, kind, bucket`` rows."""
    calendar = series.calendar
    symbol_hash = F.xxhash64(F.lit(seed), "symbol")

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (len(calendar), _NUM_HYPERPLANES)
        )
        for batch in chunk_batches(batches, calendar):
            signature = (
                to_unit_vectors(batch, calendar) @ hyperplanes > 0
            ) @ 2 ** np.arange(_NUM_HYPERPLANES)
            yield pa.record_batch({"symbol": batch["symbol"], "code": signature})

    def assign_buckets(df: DataFrame, kind: int, bucket: Column) -> DataFrame:
        return df.select("symbol", F.lit(kind).alias("kind"), bucket.alias("bucket"))

    signatures = series.table.mapInArrow(
        compute_signatures, "symbol string, code bigint"
    )
    lsh_segments = with_balanced_segments(
        signatures, [], ["code", symbol_hash], bucket_size
    )
    random_buckets = assign_buckets(
        series.table, _BY_LOT, F.pmod(symbol_hash, series.symbols // bucket_size + 1)
    )
    return random_buckets.unionByName(
        assign_buckets(lsh_segments, _BY_SIDES, F.col("segment"))
    )


def _find_bucket_matches(
    series_df: DataFrame, buckets: DataFrame, calendar: np.ndarray, count: int
) -> DataFrame:
    """Return the top matches within each bucket, excluding those below their symbol's ``floor``."""
    return (
        buckets.select("symbol", "kind", F.xxhash64("kind", "bucket").alias("bucket"))
        .join(series_df, "symbol")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "symbol")
        .mapInArrow(
            partial(_match_buckets, calendar=calendar, count=count), _MATCH_SCHEMA
        )
    )


def _match_buckets(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    """Find matches in a partition sorted by bucket. A bucket may span several batches."""
    pending = []
    for batch in chunk_batches(batches, calendar):
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        pending = [rows[last_bucket_start:]]
        if last_bucket_start:
            yield _match_rows(rows[:last_bucket_start], calendar, count)
    yield from (_match_rows(rows, calendar, count) for rows in pending)


def _match_rows(
    rows: pa.RecordBatch, calendar: np.ndarray, count: int
) -> pa.RecordBatch:
    vectors = to_unit_vectors(rows, calendar)
    thresholds = rows["floor"].to_numpy()
    bucket_starts = np.unique(rows["bucket"].to_numpy(), return_index=True)[1]
    matches = []
    for start, end in itertools.pairwise([*bucket_starts, len(rows)]):
        query_idx, neighbour_idx, similarity = _top_k_cosine(
            vectors[start:end], None, thresholds[start:end], count
        )
        matches.append((start + query_idx, start + neighbour_idx, similarity))
    query_idx, neighbour_idx, similarity = map(np.concatenate, zip(*matches))
    is_random = rows["kind"].to_numpy()[query_idx] == _BY_LOT
    columns = [
        rows["symbol"].take(query_idx),
        rows["symbol"].take(neighbour_idx),
        similarity,
        is_random,
    ]
    return pa.record_batch(
        columns, names=["symbol", "neighbour", "similarity", "by_lot"]
    )


def _search_exhaustively(
    series_df: DataFrame, series: ReturnSeries, count: int
) -> DataFrame:
    """Split all series into a few shards and return each symbol's top matches in every shard."""
    calendar = series.calendar
    parallelism = series_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        parallelism, math.ceil(series.symbols * len(calendar) / _BLOCK_VALUES)
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("symbol")
        vector_bytes = to_unit_vectors(rows, calendar).tobytes()
        values = (
            rows["block"][0],
            rows["symbol"].to_pylist(),
            rows["floor"].to_numpy(),
            vector_bytes,
        )
        names = ["block", "symbols", "floors", "units"]
        return pa.table([[value] for value in values], names=names)

    keyed_df = series_df.withColumn("block", F.pmod(F.xxhash64("symbol"), num_blocks))
    blocks = (
        keyed_df.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, _BLOCK_SCHEMA)
    )
    blocks = materialize(blocks, "path-blocks")
    shards = blocks.coalesce(
        max(_MIN_SHARDS, math.ceil(num_blocks / _BLOCKS_PER_SHARD))
    )
    return (
        blocks.select(F.struct("*").alias("own"))
        # This hint makes each task read its blocks from storage, avoiding a shuffle or broadcast.
        .hint("shuffle_replicate_nl")
        .crossJoin(
            shards.select(F.struct("block", "symbols", "units").alias("visitor"))
        )
        .mapInArrow(
            partial(_match_blocks, days=len(calendar), count=count), _MATCH_SCHEMA
        )
    )


def _match_blocks(
    batches: Iterator[pa.RecordBatch], days: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches of each query block (``own``) over its consecutive candidate blocks."""

    def unpack_vectors(block: pa.StructScalar) -> np.ndarray:
        return np.frombuffer(block["units"].as_buffer()).reshape(-1, days)

    block_pairs = (
        pair for batch in batches for pair in zip(batch["own"], batch["visitor"])
    )
    for block_id, group in itertools.groupby(
        block_pairs, lambda pair: pair[0]["block"].as_py()
    ):
        matches = []
        for query_block, candidate_block in group:
            if not matches:
                symbols = query_block["symbols"].values
                thresholds = np.array(query_block["floors"].values)
            candidates = (
                None
                if candidate_block["block"].as_py() == block_id
                else unpack_vectors(candidate_block)
            )
            query_idx, neighbour_idx, similarity = _top_k_cosine(
                unpack_vectors(query_block), candidates, thresholds, count
            )
            neighbour = candidate_block["symbols"].values.take(neighbour_idx)
            matches.append(
                pa.record_batch(
                    dict(row=query_idx, neighbour=neighbour, similarity=similarity)
                )
            )
            ranked, ranks = _rank_matches(pa.concat_batches(matches))
            kth_matches = ranked.filter(ranks == count)
            thresholds[kth_matches["row"].to_numpy()] = kth_matches[
                "similarity"
            ].to_numpy()
            matches = [ranked.filter(ranks <= count)]
        top_matches = matches[0].set_column(
            0, "symbol", symbols.take(matches[0]["row"])
        )
        yield top_matches.append_column("by_lot", pa.repeat(False, len(top_matches)))


def _rank_matches(matches: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return matches sorted by ``row`` and descending similarity, with 1-based ranks per row."""
    sort_keys = [
        ("row", "ascending"),
        ("similarity", "descending"),
        ("neighbour", "ascending"),
    ]
    matches = matches.sort_by(sort_keys)
    rows = matches["row"].to_numpy()
    return matches, np.arange(len(rows)) - np.searchsorted(rows, rows) + 1


def _top_k_cosine(
    queries: np.ndarray,
    candidates: np.ndarray | None,
    thresholds: np.ndarray,
    count: int,
) -> tuple[np.ndarray, ...]:
    """Return indices and cosines of each query's top ``count`` candidates that meet its threshold.

    Vectors must be unit length. If ``candidates`` is None, queries are compared with each other.
    A float32 prefilter, with a margin for rounding error, first prunes candidates that are too far
    from every query in a chunk.
    """
    is_self_join = candidates is None
    candidates = queries if is_self_join else candidates
    queries_f32 = queries.astype(np.float32)
    candidates_f32 = candidates.astype(np.float32)
    margin = (queries.shape[1] + 4) * np.finfo(np.float32).eps
    thresholds_f32 = (thresholds - margin).astype(np.float32)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for rows in np.split(
        np.arange(len(queries)), range(_CHUNK_SIZE, len(queries), _CHUNK_SIZE)
    ):
        passes_prefilter = (
            queries_f32[rows] @ candidates_f32.T >= thresholds_f32[rows, None]
        )
        candidate_idx = np.flatnonzero(passes_prefilter.any(axis=0))
        cosines = queries[rows] @ candidates[candidate_idx].T
        if is_self_join:
            cosines[rows[:, None] == candidate_idx] = -np.inf
        for _ in range(min(count, len(candidate_idx))):
            best_idx = np.arange(len(rows)), cosines.argmax(axis=1)
            meets_threshold = cosines[best_idx] >= thresholds[rows] - 1e-12
            if not meets_threshold.any():
                break
            cosines[best_idx] = -np.inf
            query_idx = rows[meets_threshold]
            neighbour_idx = candidate_idx[best_idx[1][meets_threshold]]
            # Unlike a matrix product, this gives a pair the same value in every bucket or block.
            matches.append(
                (
                    query_idx,
                    neighbour_idx,
                    (queries[query_idx] * candidates[neighbour_idx]).sum(axis=1),
                )
            )
    return tuple(map(np.concatenate, zip(*matches)))


def _merge_top_matches(
    matches: DataFrame, previous: DataFrame | None, count: int
) -> DataFrame:
    """Deduplicate new and previous matches and keep the top ``count`` per symbol.

    ``by_lot`` flags matches found in this pass's random buckets. ``otherwise`` flags those found
    by any other method or in an earlier pass. Both can be true.
    """
    if previous is not None:
        matches = matches.union(
            previous.select("symbol", "neighbour", "similarity", F.lit(False))
        )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.desc("similarity"), "neighbour"
    )
    return (
        matches.repartition("symbol")
        .groupBy("symbol", "neighbour")
        .agg(
            F.max("similarity").alias("similarity"),
            F.bool_or("by_lot").alias("by_lot"),
            F.bool_or(~F.col("by_lot")).alias("otherwise"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
    )


def similar_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbours by daily returns; a few may be missed."""
    return find_nearest_neighbours(daily_returns(HISTORY.read(spark, data_dir)))
