"""Collect daily returns into one row per symbol and convert them to matrices within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.workspace import materialize_with_metrics

_MAX_MATRIX_ELEMENTS = 2**21


@dataclass(frozen=True)
class ReturnSeries:
    """A materialized ``symbol, days, returns`` table, with its symbol count and distinct days."""

    table: DataFrame
    symbols: int
    calendar: np.ndarray


def build_return_series(
    returns: DataFrame, min_returns: int, keep_flat: bool = False
) -> ReturnSeries:
    """Build a return series for each symbol with at least ``min_returns`` observations.

    All-zero series are dropped unless ``keep_flat`` is set.
    """
    entry = F.struct(
        F.unix_date("close_date").alias("days"), F.col("log_return").alias("returns")
    )
    is_eligible = F.bool_or(F.col("log_return") != 0) | keep_flat
    series = (
        returns.groupBy("symbol")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            is_eligible.alias("moves"),
        )
        .filter((F.size("entries") >= min_returns) & F.col("moves"))
        .select("symbol", "entries.days", "entries.returns")
    )
    table, metrics = materialize_with_metrics(
        series, "return-series", symbols=F.count("*")
    )
    days = table.select(F.explode("days").alias("day")).distinct().toArrow()["day"]
    return ReturnSeries(table, metrics["symbols"], np.sort(days.to_numpy()))


def chunk_batches(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks to keep matrices small regardless of calendar length."""
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // (len(calendar) + 1))
    for batch in batches:
        yield from (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        )


def to_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray, fill_value: float
) -> np.ndarray:
    """Build a series-by-day matrix over ``calendar``, using ``fill_value`` for missing returns."""
    row_indices = pc.list_parent_indices(series["days"]).to_numpy()
    col_indices = np.searchsorted(calendar, pc.list_flatten(series["days"]).to_numpy())
    matrix = np.full((series.num_rows, len(calendar)), fill_value)
    matrix[row_indices, col_indices] = pc.list_flatten(series["returns"]).to_numpy()
    return matrix


def to_unit_vectors(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray
) -> np.ndarray:
    """Convert each series to an L2-normalized vector, filling missing returns with zero."""
    matrix = to_matrix(series, calendar, 0.0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
