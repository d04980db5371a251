"""Find pairs and connected groups of symbols with highly correlated daily returns.

Each correlation is computed over the dates its two symbols share, so it is not a distance between
two fixed vectors: one date present in only one series can mask an otherwise perfect match.
Locality-sensitive hashing would therefore miss pairs, so only lossless pruning is used:

- Identical series are deduplicated before comparison.
- Distinct series are sorted by dates, then by direction, and split into blocks of bounded size. A
  block pair is pruned if the blocks share too few days, or if all their series have the same dates
  and the angular distance between the blocks is too large.
- Each task prefilters a tile (a pair of blocks) using float32 matrix products, with a tolerance
  that covers all rounding error, and computes exact correlations only for the remaining candidates.

Tasks unpack their series in small chunks, so no intermediate result is as large as a block.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.operators.daily import daily_returns
from quotemill.operators.graphs import connected_components, union_components
from quotemill.operators.lookup import LookupTable
from quotemill.operators.segments import with_row_numbers
from quotemill.operators.vectors import ReturnSeries, to_matrix, build_return_series
from quotemill.sources.tables import HISTORY
from quotemill.workspace import materialize, materialize_with_metrics

_MAX_BLOCK_VALUES = 2**21
_MIN_BLOCK_SYMBOLS = 1024
_NUM_HYPERPLANES = 32
_CHUNK_SIZE = 128
_EXACT_BATCH_VALUES = 2**16

_PAIR_SCHEMA = pa.schema(
    dict(a="string", b="string", shared_days="int64", correlation="double")
)


@dataclass(frozen=True)
class _Chunk:
    """A slice of one block's series; ``start`` is its row offset within the tile."""

    start: int
    symbols: pa.Array
    returns: np.ndarray
    powers: np.ndarray


def find_correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.9,
    min_days: int = 30,
    block_size: int | None = None,
) -> DataFrame:
    """Return symbol pairs with correlation >= ``threshold`` over at least ``min_days`` shared days.

    ``threshold`` must be positive.
    """
    series, duplicates = _deduplicate_series(build_return_series(returns, min_days))
    calendar = series.calendar

    def find_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _unpack_tile(batches, calendar)
        for left, left_idx, right, right_idx in _find_candidate_pairs(
            blocks, threshold, min_days
        ):
            shared_days, correlation = _correlate(
                left.returns[left_idx], right.returns[right_idx]
            )
            symbols = left.symbols.take(left_idx), right.symbols.take(right_idx)
            pairs = pa.record_batch(
                [*symbols, shared_days, correlation], schema=_PAIR_SCHEMA
            )
            yield pairs.filter(correlation >= threshold)

    pairs = _group_into_tiles(series, threshold, min_days, block_size)
    pairs = pairs.applyInArrow(find_tile_pairs, from_arrow_schema(_PAIR_SCHEMA))
    if duplicates is not None:
        pairs = _expand_duplicates(pairs, duplicates)
    return pairs.select(
        F.least("a", "b").alias("symbol_a"),
        F.greatest("a", "b").alias("symbol_b"),
        "shared_days",
        "correlation",
    )


def find_correlation_groups(
    returns: DataFrame,
    threshold: float = 0.8,
    min_days: int = 30,
    block_size: int | None = None,
) -> DataFrame:
    """Assign each symbol to its connected component in the thresholded correlation graph.

    Components are labelled by their minimum symbol. Each task emits a spanning forest instead of
    all its pairs, so its edge count is linear rather than quadratic in the number of symbols.
    """
    all_series = build_return_series(returns, min_days, keep_flat=True)
    series, duplicates = _deduplicate_series(all_series)
    calendar = series.calendar

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = _unpack_tile(batches, calendar)
        chunks = sorted(sum(blocks, []), key=lambda chunk: chunk.start)
        symbols = pa.concat_arrays([chunk.symbols for chunk in chunks])
        roots = np.arange(len(symbols))
        for left, left_idx, right, right_idx in _find_candidate_pairs(
            blocks, threshold, min_days
        ):
            disconnected = (
                roots[left.start + left_idx] != roots[right.start + right_idx]
            )
            left_idx = left_idx[disconnected]
            right_idx = right_idx[disconnected]
            if len(left_idx):
                mask = (
                    _correlate(left.returns[left_idx], right.returns[right_idx])[1]
                    >= threshold
                )
                union_components(
                    roots, left.start + left_idx[mask], right.start + right_idx[mask]
                )
        children = np.flatnonzero(roots != np.arange(len(symbols)))
        yield pa.record_batch(
            {"a": symbols.take(roots[children]), "b": symbols.take(children)}
        )

    tiles = _group_into_tiles(series, threshold, min_days, block_size)
    edges = tiles.applyInArrow(build_spanning_forest, "a string, b string")
    if duplicates is not None:
        edges = edges.union(duplicates.select("original", "symbol"))
    components = connected_components(edges).toDF("symbol", "group_symbol")
    sizes = components.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = all_series.table.join(components, "symbol", "left").select(
        "symbol", F.coalesce("group_symbol", "symbol").alias("group_symbol")
    )
    with_sizes = LookupTable.store(sizes, "group-sizes").join(
        members, ["group_symbol"], "left"
    )
    return with_sizes.select("symbol", "group_symbol", "group_size").fillna(
        {"group_size": 1}
    )


def plan_block_pairs(
    series: ReturnSeries, threshold: float, min_days: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the series with a ``block`` column, and the ``(block, partner)`` pairs to compare.

    Each block pair is listed in both directions.
    """
    calendar = series.calendar
    num_blocks = math.ceil(series.symbols / block_size)

    def with_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(0).standard_normal(
            (len(calendar), _NUM_HYPERPLANES)
        )
        for rows, matrix in _iter_matrix_chunks(batches, calendar):
            bits = _standardise_rows(matrix) @ hyperplanes > 0
            yield rows.append_column(
                "sides", pa.array(bits @ 2 ** np.arange(_NUM_HYPERPLANES))
            )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day_counts = np.zeros(len(calendar), int)
        vectors = []
        for rows, matrix in _iter_matrix_chunks(batches, calendar):
            block_id = rows["block"][0]
            day_counts += (~np.isnan(matrix)).sum(axis=0)
            vectors.append(_standardise_rows(matrix))
        centre = _standardise_rows(
            sum(chunk.sum(axis=0, keepdims=True) for chunk in vectors)
        )[0]
        radius = np.arccos(
            np.concatenate([chunk @ centre for chunk in vectors]).clip(-1, 1)
        ).max()
        is_bounded = np.isin(
            day_counts, [0, sum(map(len, vectors))]
        ).all() and np.isfinite(radius)
        values = (
            block_id,
            calendar[day_counts > 0],
            centre,
            radius if is_bounded else np.pi,
        )
        names = ["block", "days", "centre", "radius"]
        yield pa.record_batch([[value] for value in values], names=names)

    hashed = series.table.mapInArrow(
        with_simhash, f"{series.table.schema.toDDL()}, sides bigint"
    )
    order = [
        F.array_min("days"),
        F.array_max("days"),
        F.xxhash64("days"),
        "sides",
        "symbol",
    ]
    block = ((F.col("number") - 1) / block_size).cast("int").alias("block")
    blocked = with_row_numbers(hashed, [], order, "number").select(
        *series.table.columns, block
    )
    blocked = materialize(blocked, "blocks")
    schema = "block int, days array<int>, centre array<double>, radius double"
    bounds = materialize(
        blocked.groupBy("block").applyInArrow(compute_bounds, schema), "outlines"
    )

    partner_bounds = bounds.toDF(
        "partner", "other_days", "other_centre", "other_radius"
    )
    products = F.zip_with("centre", "other_centre", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    max_angle = F.col("radius") + F.col("other_radius") + math.acos(threshold)
    exceeds_max_angle = (max_angle < math.pi) & (cosine < F.cos(max_angle) - 1e-6)
    can_prune = (F.col("days") == F.col("other_days")) & exceeds_max_angle
    block_pairs = (
        bounds.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .join(partner_bounds, "partner")
        .where(
            (F.size(F.array_intersect("days", "other_days")) >= min_days) & ~can_prune
        )
    )
    return blocked, block_pairs.select("block", "partner")


def _deduplicate_series(series: ReturnSeries) -> tuple[ReturnSeries, DataFrame | None]:
    """Drop constant series and deduplicate the rest, keeping the minimum symbol for each.

    Also return a mapping with ``symbol``, ``original`` and ``shared_days`` for every symbol whose
    series is duplicated (including the original), or None if there are no duplicates.
    """
    varying = series.table.where(F.array_min("returns") < F.array_max("returns"))
    groups = varying.groupBy("days", "returns").agg(
        F.min("symbol").alias("original"), F.count("*")
    )
    groups, metrics = materialize_with_metrics(
        groups.toDF("days", "returns", "original", "copies"),
        "distinct-series",
        size=F.count("*"),
        most=F.max("copies"),
    )
    table = groups.select(F.col("original").alias("symbol"), "days", "returns")
    distinct = ReturnSeries(table, metrics["size"], series.calendar)
    if (metrics["most"] or 0) < 2:
        return distinct, None
    duplicates = LookupTable.of(groups.where("copies > 1")).join(
        varying, ["days", "returns"]
    )
    return distinct, duplicates.select(
        "symbol", "original", F.size("days").alias("shared_days")
    )


def _expand_duplicates(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated series into pairs of all the symbols they represent."""
    originals = duplicates.where(F.col("symbol") == F.col("original"))
    pairs = pairs.union(
        originals.select("symbol", "original", "shared_days", F.lit(1.0))
    )
    pairs = pairs.withColumn("alike", F.col("a") == F.col("b"))
    for join_key in ("a", "b"):
        members = duplicates.select(F.col("original").alias(join_key), "symbol")
        # The join can fan out heavily; rebalance to spread the next fan-out across tasks.
        pairs = pairs.join(members, join_key, "left").hint("rebalance")
        pairs = pairs.withColumn(join_key, F.coalesce("symbol", join_key)).drop(
            "symbol"
        )
    return pairs.where(~F.col("alike") | (F.col("a") < F.col("b")))


def _group_into_tiles(
    series: ReturnSeries, threshold: float, min_days: int, block_size: int | None
) -> GroupedData:
    """Group the series into one tile per block pair that may contain correlated symbols."""
    if block_size is None:
        # Larger blocks reduce replication; smaller ones produce enough tiles to use every core.
        cores = series.table.sparkSession.sparkContext.defaultParallelism
        target_size = max(_MIN_BLOCK_SYMBOLS, series.symbols / math.sqrt(4 * cores))
        block_size = math.ceil(
            min(target_size, _MAX_BLOCK_VALUES / (len(series.calendar) + 1))
        )
    num_blocks = max(1, math.ceil(series.symbols / block_size))
    paired = series.table.withColumns({"block": F.lit(0), "partner": F.lit(0)})
    if num_blocks > 1:
        blocked, block_pairs = plan_block_pairs(series, threshold, min_days, block_size)
        paired = blocked.join(block_pairs, "block")
    return (
        paired.withColumn("tile", F.sort_array(F.array("block", "partner")))
        # Tiles are CPU-bound, so fix the partition count to stop AQE coalescing small partitions.
        .repartition(min(num_blocks * num_blocks, 64 * num_blocks), "tile").groupBy(
            "tile"
        )
    )


def _iter_matrix_chunks(
    batches: Iterable[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield cache-sized chunks of series with their dense matrices, using NaN for missing days."""
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_SIZE):
            rows = batch.slice(start, _CHUNK_SIZE)
            yield rows, to_matrix(rows, calendar, np.nan)


def _unpack_tile(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> list[list[_Chunk]]:
    """Unpack a tile into a list of chunks for each of its one or two blocks."""
    blocks, start = {}, 0
    for batch in batches:
        for block in pc.unique(batch["block"]).to_pylist():
            block_rows = batch.filter(pc.equal(batch["block"], block))
            for rows, matrix in _iter_matrix_chunks([block_rows], calendar):
                scaled = _standardise_rows(matrix)
                powers = np.stack(
                    [~np.isnan(matrix), scaled, scaled**2], dtype=np.float32
                )
                blocks.setdefault(block, []).append(
                    _Chunk(start, rows["symbol"], matrix, powers)
                )
                start += len(rows)
    return list(blocks.values())


def _find_candidate_pairs(
    blocks: list[list[_Chunk]], threshold: float, min_days: int
) -> Iterator[tuple[_Chunk, np.ndarray, _Chunk, np.ndarray]]:
    """Yield batches of pairs that may reach the threshold, as two chunks with their row indices."""
    is_self_join = len(blocks) == 1
    chunk_pairs = (
        combinations_with_replacement(blocks[0], 2)
        if is_self_join
        else product(*blocks)
    )
    for left, right in chunk_pairs:
        candidates = np.flatnonzero(
            _may_correlate(left.powers, right.powers, threshold, min_days)
        )
        left_idx, right_idx = np.divmod(candidates, len(right.symbols))
        if left is right:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        step = max(1, _EXACT_BATCH_VALUES // left.returns.shape[1])
        for start in range(0, len(left_idx), step):
            yield left, left_idx[start : start + step], right, right_idx[
                start : start + step
            ]


def _may_correlate(
    left: np.ndarray, right: np.ndarray, threshold: float, min_days: int
) -> np.ndarray:
    """Return a mask of row pairs that may meet ``threshold`` and ``min_days`` (no false negatives).

    Each input holds the 0th to 2nd powers of unit-norm rows, with zeros on missing days. All sums
    of squares and products are thus at most 1, and ``tolerance`` bounds their rounding errors.
    """
    (has_x, x, x_squared), (has_y, y, y_squared) = left, right.transpose(0, 2, 1)
    tolerance = 4 * (x.shape[1] + 2) * np.finfo(np.float32).eps
    shared_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    with np.errstate(invalid="ignore"):
        mean_x = sum_x / shared_days
        mean_y = sum_y / shared_days
    covariance = x @ y - sum_x * mean_y + tolerance
    variance_x = (x_squared @ has_y - sum_x * mean_x - tolerance).clip(min=0)
    variance_y = has_x @ y_squared - sum_y * mean_y - tolerance
    meets_threshold = (
        covariance * abs(covariance) >= threshold**2 * variance_x * variance_y
    )
    return meets_threshold & (shared_days >= min_days)


def _correlate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise shared day counts and Pearson correlations (NaN if a row is constant)."""
    missing = np.isnan(x) | np.isnan(y)
    x, y = (_standardise_rows(np.where(missing, np.nan, values)) for values in (x, y))
    return (~missing).sum(axis=1), (x * y).sum(axis=1).clip(max=1)


def _standardise_rows(matrix: np.ndarray) -> np.ndarray:
    """Centre and scale rows to unit norm; missing values become 0 and constant rows all NaN."""
    # Subtract the minimum first so that a constant row becomes exactly zero.
    shifted = matrix - np.nanmin(matrix, axis=1, keepdims=True)
    centred = np.where(
        np.isnan(matrix), 0, shifted - np.nanmean(shifted, axis=1, keepdims=True)
    )
    with np.errstate(invalid="ignore"):
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbol pairs whose returns correlate at 0.9 or more over at least 30 shared days."""
    return find_correlated_pairs(daily_returns(HISTORY.read(spark, data_dir)))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by correlations of 0.8 or more, which offer little diversification."""
    return find_correlation_groups(daily_returns(HISTORY.read(spark, data_dir)))
