"""Technical indicators over each symbol's daily closes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.daily import (
    symbol_date_window,
    get_daily_closes,
    get_latest_per_day,
)
from quotemill.operators.tickers import with_trend
from quotemill.sources.tables import HISTORY


def find_crossovers(closes: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Find the dates on which the ``short``- and ``long``-period simple moving averages cross.

    The averages are compared using exact decimal sums, so rounding cannot cause false crossovers.
    """

    def rolling_sum(periods: int) -> Column:
        return F.col("total") - F.lag("total", periods, 0).over(symbol_date_window())

    is_above = F.col("short_sum") * long > F.col("long_sum") * short
    cumulative = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        closes.withColumns(
            {
                "total": F.sum("close_price").over(cumulative),
                "seen": F.count("*").over(cumulative),
            }
        )
        .withColumns({"short_sum": rolling_sum(short), "long_sum": rolling_sum(long)})
        .withColumns(
            {"above": is_above, "was_above": F.lag(is_above).over(symbol_date_window())}
        )
        .filter((F.col("seen") > long) & (F.col("above") != F.col("was_above")))
        .select(
            "symbol",
            "close_date",
            F.when(F.col("above"), "up").otherwise("down").alias("direction"),
            (F.col("short_sum").cast("double") / short).alias("short_mean"),
            (F.col("long_sum").cast("double") / long).alias("long_mean"),
        )
    )


def find_streaks(history: DataFrame) -> DataFrame:
    """Find each symbol's runs of consecutive dates with the same trend."""
    # Gaps and islands: within a trend, date minus row number is constant until a day is skipped.
    row_number = F.row_number().over(
        Window.partitionBy("symbol", "trend").orderBy("close_date")
    )
    return (
        with_trend(get_latest_per_day(history, "price_change"))
        .withColumn("streak", F.date_sub("close_date", row_number))
        .groupBy("symbol", "trend", "streak")
        .agg(
            F.min("close_date").alias("start_date"),
            F.max("close_date").alias("end_date"),
            F.count("*").cast("int").alias("streak_days"),
        )
        .select("symbol", "start_date", "end_date", "trend", "streak_days")
    )


def compute_macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the closes, the MACD line and its signal line."""

    def compute_lines(prices: np.ndarray, position: np.ndarray) -> list[np.ndarray]:
        fast_ema, slow_ema = (
            _smooth_exponentially(prices, position, 2 / (span + 1))
            for span in (fast, slow)
        )
        macd = fast_ema - slow_ema
        return [
            fast_ema,
            slow_ema,
            macd,
            _smooth_exponentially(macd, position, 2 / (signal + 1)),
        ]

    output_cols = [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"]
    return _apply_per_symbol(closes, "close_price", compute_lines, output_cols).drop(
        "position"
    )


def compute_rsi(closes: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI, starting at each symbol's ``period``-th price change."""

    def rsi_from_changes(changes: np.ndarray, position: np.ndarray) -> list[np.ndarray]:
        # Weights of 1, 1/2, 1/3, ... seed the smoothing with a simple average.
        alpha = 1 / np.minimum(position + 1, period)
        avg_gain = _smooth_exponentially(np.maximum(changes, 0), position, alpha)
        avg_loss = _smooth_exponentially(np.maximum(-changes, 0), position, alpha)
        with np.errstate(invalid="ignore"):
            return [100 * (avg_gain / (avg_gain + avg_loss))]

    change = F.col("close_price") - F.lag("close_price").over(symbol_date_window())
    changes = closes.withColumn("change", change).filter(F.col("change").isNotNull())
    rsi = _apply_per_symbol(changes, "change", rsi_from_changes, ["rsi"])
    return rsi.filter(F.col("position") >= period - 1).drop("position")


def _apply_per_symbol(
    daily: DataFrame,
    value_col: str,
    indicator: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Evaluate a recursive indicator that cannot be expressed as a window function.

    Each symbol's series is collected into one row, whose size is bounded by the number of dates.
    ``indicator`` receives a batch of concatenated series and each value's ``position`` within its
    own series.
    """

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_idx = batch["series"].value_parent_indices().to_numpy()
            position = np.arange(len(parent_idx)) - np.searchsorted(
                parent_idx, parent_idx
            )
            dates, values = batch["series"].flatten().flatten()
            outputs = indicator(values.to_numpy(), position)
            results = [pa.array(output, mask=np.isnan(output)) for output in outputs]
            yield pa.record_batch(
                [batch["symbol"].take(parent_idx), dates, position, *results],
                names=["symbol", "close_date", "position", *output_cols],
            )

    series = F.sort_array(
        F.collect_list(F.struct("close_date", F.col(value_col).cast("double")))
    )
    schema = "symbol string, close_date date, position bigint"
    schema += "".join(f", {name} double" for name in output_cols)
    return (
        daily.groupBy("symbol").agg(series.alias("series")).mapInArrow(evaluate, schema)
    )


def _smooth_exponentially(
    values: np.ndarray, position: np.ndarray, alpha: float | np.ndarray
) -> np.ndarray:
    """Apply exponential smoothing, vectorised across series and reset where ``position`` is 0."""
    alphas = np.broadcast_to(alpha, values.shape)
    has_next = np.append(position[1:] > 0, False)
    smoothed = values.copy()
    idx = np.flatnonzero(position == 0)
    while len(idx := idx[has_next[idx]] + 1):
        previous = smoothed[idx - 1]
        smoothed[idx] = previous + alphas[idx] * (values[idx] - previous)
    return smoothed


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a symbol's 5- and 20-period moving averages crossed."""
    return find_crossovers(get_daily_closes(HISTORY.read(spark, data_dir)))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's streaks of consecutive rising or non-rising days."""
    return find_streaks(HISTORY.read(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12- and 26-period EMAs, MACD and signal line per symbol and day."""
    return compute_macd(get_daily_closes(HISTORY.read(spark, data_dir)))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-day relative strength index, which indicates overbought and oversold pairs."""
    return compute_rsi(get_daily_closes(HISTORY.read(spark, data_dir)))
