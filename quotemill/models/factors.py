"""Extract common factors from daily returns using principal component analysis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.daily import daily_returns
from quotemill.operators.vectors import (
    ReturnSeries,
    to_list_array,
    build_return_series,
    chunk_batches,
    to_unit_vectors,
)
from quotemill.sources.tables import HISTORY

# Oversampling beyond the requested components makes the iteration converge in a few passes.
_OVERSAMPLING_DIRECTIONS = 29
_MAX_SUBSPACE_BLOCKS = 4
_TOLERANCE = 1e-12


def compute_factor_exposures(
    returns: DataFrame, num_factors: int = 3, min_returns: int = 30
) -> DataFrame:
    """Project each symbol's unit-length return series onto the leading principal components.

    The components are computed by subspace iteration, so no process ever holds more than a fixed
    number of values per date.
    """
    series = build_return_series(returns, min_returns)
    calendar = series.calendar
    variance_ratios, components = _compute_top_eigenpairs(series, num_factors)
    # An eigenvector's sign is arbitrary; normalise it so that runs are comparable.
    components = components * np.where((components**3).sum(axis=0) < 0, -1, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, calendar):
            exposures = to_list_array(to_unit_vectors(batch, calendar) @ components)
            yield pa.record_batch({"symbol": batch["symbol"], "exposures": exposures})

    return (
        series.table.mapInArrow(project, "symbol string, exposures array<double>")
        .select("symbol", F.posexplode("exposures").alias("index", "exposure"))
        .select(
            "symbol",
            (F.col("index") + 1).alias("factor_no"),
            F.get(F.lit(variance_ratios), F.col("index")).alias("explained_share"),
            "exposure",
        )
    )


def _compute_top_eigenpairs(
    series: ReturnSeries, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues and eigenvectors of the unit vectors' second-moment matrix.

    Each pass extends the subspace with the leading Ritz vectors' residuals and drops the trailing
    Ritz vectors.
    """
    num_dates = len(series.calendar)
    block_size = count + _OVERSAMPLING_DIRECTIONS
    basis = products = np.empty((num_dates, 0))
    eigenvalues = np.empty(0)
    new_block = np.random.default_rng(0).standard_normal((num_dates, block_size))
    while (
        new_block := np.linalg.qr(np.hstack([basis, new_block])).Q[:, basis.shape[1] :]
    ).size:
        basis = np.hstack([basis, new_block])
        products = np.hstack([products, _multiply_by_second_moment(series, new_block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigenvalues)[: _MAX_SUBSPACE_BLOCKS * block_size]
        eigenvalues = eigenvalues[top_idx]
        basis = basis @ rotation[:, top_idx]
        products = products @ rotation[:, top_idx]
        new_block = (products - basis * eigenvalues)[:, :block_size]
        if np.linalg.norm(new_block[:, :count]) < _TOLERANCE:
            break
    return eigenvalues[:count].clip(min=0), basis[:, :count]


def _multiply_by_second_moment(
    series: ReturnSeries, directions: np.ndarray
) -> np.ndarray:
    """Multiply the unit vectors' second-moment matrix by ``directions`` without forming it."""
    calendar = series.calendar

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape)
        for batch in chunk_batches(batches, calendar):
            vectors = to_unit_vectors(batch, calendar)
            total += vectors.T @ (vectors @ directions)
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_sums = series.table.mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return sums["total"].to_numpy().reshape(directions.shape) / series.symbols


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exposure to the three factors explaining the most return variance."""
    return compute_factor_exposures(daily_returns(HISTORY.read(spark, data_dir)))
