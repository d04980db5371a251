"""Detect tickers that are anomalous for their pair, such as pumps or feed errors.

Each ticker has four signals: price move, spread, turnover and trade count. Each is standardised
using the pair's median and interquartile range, which are robust to outliers. Signal correlations
are estimated across all pairs, so high turnover without trades scores higher than both rising
together. The score is the resulting Mahalanobis distance.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numeric import clip, ratio
from quotemill.functions.times import utc_date
from quotemill.operators.lookup import LookupTable
from quotemill.operators.segments import with_row_numbers
from quotemill.sources.tables import HISTORY
from quotemill.workspace import materialize_with_metrics

# Minimum scale per signal, so that a nearly constant signal does not amplify trivial changes.
_MIN_SCALES = {"move": 0.002, "spread": 0.25, "turnover": 0.1, "trades": 0.1}
_SIGNALS = tuple(_MIN_SCALES)

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

# Z-scores are clipped when estimating the correlations, which are then shrunk toward zero.
_MAX_INLIER_Z_SCORE = 3.0
_SHRINKAGE = 0.1


def score_tickers(history: DataFrame, min_tickers: int = 10) -> DataFrame:
    """Return z-scores (``move_z``, ...), score and main signal for each distinct dated ticker.

    A missing signal is null and does not contribute to the score. If a pair has fewer than
    ``min_tickers`` values of a signal, the market baseline is used, so new pairs are scored too.
    """
    quartiles = {name: _quartiles(name) for name in _SIGNALS}
    signals, market_quartiles = materialize_with_metrics(
        _compute_signals(history), "signals", **quartiles
    )
    baselines = signals.groupBy("symbol").agg(
        *(
            _norm(name, min_tickers, market_quartiles[name]).alias(f"{name}_norm")
            for name in _SIGNALS
        )
    )
    deviations = LookupTable.store(baselines, "norms").join(signals, ["symbol"])
    deviations = deviations.select(
        "symbol", "close_time", "last_price", *map(_robust_z_score, _SIGNALS)
    )
    z = [F.coalesce(f"{name}_z", F.lit(0.0)) for name in _SIGNALS]
    clipped_z = [clip(value, _MAX_INLIER_Z_SCORE) for value in z]
    moments = F.array(*(F.avg(z_i * z_j) for z_i in clipped_z for z_j in clipped_z))
    deviations, metrics = materialize_with_metrics(
        deviations, "deviations", moments=moments
    )

    precision = _precision_matrix(metrics["moments"])
    squared_distance = sum(
        precision[i][i] * value * value for i, value in enumerate(z)
    ) + sum(
        2 * precision[i][j] * z[i] * z[j] for i, j in combinations(range(len(z)), 2)
    )
    magnitudes = (
        F.struct(F.abs(value), F.lit(name).alias("name"))
        for name, value in zip(_SIGNALS, z)
    )
    return deviations.withColumns(
        {
            "score": F.sqrt(squared_distance),
            "main_signal": F.greatest(*magnitudes)["name"],
        }
    )


def build_review_queue(scored: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Return tickers scoring at least ``min_score``, with their daily rank in ``place``."""
    flagged = scored.filter(F.col("score") >= min_score)
    flagged = flagged.withColumn("close_date", utc_date("close_time"))
    sort_keys = [F.desc("score"), "symbol", "close_time", "last_price"]
    ranked = with_row_numbers(flagged, ["close_date"], sort_keys, "place")
    return ranked.select("close_date", "place", *scored.columns)


def _compute_signals(history: DataFrame) -> DataFrame:
    """Compute roughly log-scaled signals, keeping negative prices and crossed books detectable."""
    bid = F.col("bid_price").cast("double")
    ask = F.col("ask_price").cast("double")
    growth = ratio(F.col("last_price"), F.col("open_price"))
    return (
        history.filter(F.col("close_time").isNotNull())
        .select(
            "symbol",
            "close_time",
            "last_price",
            F.log(F.when(growth < 0.001, 0.001).otherwise(growth)).alias("move"),
            F.asinh(20000 * ratio(ask - bid, ask + bid)).alias("spread"),
            F.log("quote_volume").alias("turnover"),
            F.log("count").alias("trades"),
        )
        .distinct()
    )


def _quartiles(signal: str) -> Column:
    """Return an approximate quartile aggregate, whose state is small even for the busiest pair."""
    return F.percentile_approx(signal, [0.25, 0.5, 0.75], 1000)


def _norm(
    signal: str, min_tickers: int, market_quartiles: list[float] | None
) -> Column:
    pair_quartiles = F.when(F.count(signal) >= min_tickers, _quartiles(signal))
    return pair_quartiles.otherwise(F.lit(market_quartiles and list(market_quartiles)))


def _robust_z_score(signal: str) -> Column:
    q1, median, q3 = (F.col(f"{signal}_norm")[index] for index in range(3))
    scale = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SCALES[signal]))
    return ((F.col(signal) - median) / scale).alias(f"{signal}_z")


def _precision_matrix(moments: list[float | None]) -> list[list[float]]:
    """Compute the signals' inverse correlation matrix from their flattened second moments."""
    covariance = np.nan_to_num(np.array(moments, dtype=float)).reshape(
        len(_SIGNALS), -1
    )
    scales = np.sqrt(covariance.diagonal()).clip(min=1e-9)
    correlation = (1 - _SHRINKAGE) * covariance / np.outer(scales, scales)
    np.fill_diagonal(correlation, 1.0)
    return np.linalg.inv(correlation).tolist()


def ticker_anomaly_model(
    spark: SparkSession, data_dir: str, min_score: float = 4.0
) -> DataFrame:
    """Return all tickers that are anomalous for their pair, ranked within each day for review."""
    return build_review_queue(score_tickers(HISTORY.read(spark, data_dir)), min_score)
