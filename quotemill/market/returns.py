"""Per-symbol performance and risk metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import ratio
from quotemill.operators.daily import (
    symbol_date_window,
    get_daily_closes,
    daily_returns,
)
from quotemill.sources.tables import HISTORY

BENCHMARK = "ORUXVELD"


def with_trailing_returns(
    closes: DataFrame, lookbacks: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Add a return column per lookback, against the latest close at least that many days old."""

    def trailing_return(days: int) -> Column:
        lookback_window = symbol_date_window().rangeBetween(
            Window.unboundedPreceding, -days
        )
        base_price = F.last("close_price").over(lookback_window)
        return ratio(F.col("close_price") - base_price, base_price)

    return closes.withColumns(
        {f"return_{days}d": trailing_return(days) for days in lookbacks}
    )


def annualised_volatility(
    returns: DataFrame, days: int = 30, min_returns: int = 10
) -> DataFrame:
    """Compute the annualised standard deviation of each symbol's returns over the last ``days``."""
    rolling_window = symbol_date_window().rangeBetween(1 - days, 0)
    count = F.count("*").over(rolling_window)
    volatility = F.stddev_samp("log_return").over(rolling_window) * math.sqrt(365)
    return returns.select(
        "symbol",
        "close_date",
        count.alias("return_count"),
        F.when(count >= min_returns, volatility).alias("volatility"),
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    close, peak = F.col("close_price"), F.col("peak")
    desc_window = Window.partitionBy("symbol").orderBy(F.desc("close_date"))
    peak_sort_key = F.struct(close, -F.unix_date("close_date"))
    drawdown = F.struct(
        # Decimal division keeps equal drawdowns tied, so the earliest trough breaks the tie.
        (close / peak).alias("remaining"),
        F.col("close_date").alias("trough_date"),
        ratio(peak - close, peak).alias("drawdown"),
        "peak_date",
        "recovery_date",
    )
    return (
        closes.withColumns(
            {
                "peak": F.max(close).over(symbol_date_window()),
                "peak_date": F.max_by("close_date", peak_sort_key).over(
                    symbol_date_window()
                ),
            }
        )
        .withColumn(
            "recovery_date",
            F.min(F.when(close == peak, F.col("close_date"))).over(desc_window),
        )
        .groupBy("symbol")
        .agg(F.min(F.when(close < peak, drawdown)).alias("worst"))
        .select(
            "symbol",
            F.coalesce("worst.drawdown", F.lit(0.0)).alias("drawdown"),
            "worst.peak_date",
            "worst.trough_date",
            "worst.recovery_date",
        )
    )


def compute_betas(returns: DataFrame, benchmark: str, min_days: int = 20) -> DataFrame:
    """Compute each symbol's beta and correlation against ``benchmark`` over their shared dates."""
    asset = F.col("log_return")
    market = F.col("market_return")
    # Safe to broadcast: the benchmark has at most one row per date.
    market_returns = F.broadcast(
        returns.filter(F.col("symbol") == benchmark).select(
            "close_date", asset.alias("market_return")
        )
    )
    asset_varies = F.min(asset) < F.max(asset)
    market_varies = F.min(market) < F.max(market)
    covariance = F.covar_pop(asset, market)
    beta = F.when(asset_varies, F.try_divide(covariance, F.var_pop(market))).otherwise(
        0.0
    )
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop(asset) * F.var_pop(market)))
    return (
        returns.join(market_returns, "close_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("shared_days"),
            F.when(market_varies, beta).alias("beta"),
            F.when(market_varies & asset_varies, correlation).alias("correlation"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing 1-, 7- and 30-day returns for every day with a close."""
    return with_trailing_returns(get_daily_closes(HISTORY.read(spark, data_dir)))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annualised 30-day volatility for every day with a return."""
    return annualised_volatility(daily_returns(HISTORY.read(spark, data_dir)))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return compute_max_drawdowns(get_daily_closes(HISTORY.read(spark, data_dir)))


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute the beta of each symbol's daily returns against the benchmark pair."""
    return compute_betas(daily_returns(HISTORY.read(spark, data_dir)), benchmark)
