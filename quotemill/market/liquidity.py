"""Liquidity metrics: turnover, trade counts and bid-ask spreads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numeric import ratio, twice_median
from quotemill.functions.times import utc_date
from quotemill.operators.daily import (
    symbol_date_window,
    daily_turnovers,
    get_latest_per_day,
)
from quotemill.operators.segments import compute_order_statistics
from quotemill.schema import WIDE_AMOUNT_TYPE
from quotemill.sources.tables import HISTORY, PAIRS


def roll_up_turnover(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Roll up turnover by quote asset, then month, then base asset."""
    symbol_months = (
        get_latest_per_day(
            history.filter(F.col("quote_volume").isNotNull()), "quote_volume"
        )
        .groupBy("symbol", F.trunc("close_date", "month").alias("month_start"))
        .agg(
            F.sum(F.col("quote_volume").cast(WIDE_AMOUNT_TYPE)).alias("turnover"),
            F.count("*").alias("symbol_days"),
        )
    )
    levels = ["quote_asset", "month_start", "base_asset"]
    grain = (
        F.when(F.grouping("base_asset") == 0, "base")
        .when(F.grouping("month_start") == 0, "month")
        .otherwise("total")
    )
    return (
        symbol_months.join(pairs, "symbol")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            F.sum("turnover").alias("turnover"),
            F.sum("symbol_days").alias("symbol_days"),
            F.count_distinct("symbol").alias("symbols"),
        )
        .select("grain", *levels, "turnover", "symbol_days", "symbols")
    )


def count_new_trades(history: DataFrame) -> DataFrame:
    """Count trades since each symbol's previous date, using the running maximum trade ID."""
    previous_id = F.lag("highest_id").over(symbol_date_window())
    return (
        history.filter(F.col("close_time").isNotNull() & (F.col("last_id") >= 0))
        .groupBy("symbol", utc_date("close_time").alias("close_date"))
        .agg(F.max("last_id").alias("highest_id"))
        .withColumn("highest_id", F.max("highest_id").over(symbol_date_window()))
        .withColumns(
            {
                "previous_date": F.lag("close_date").over(symbol_date_window()),
                "new_trades": F.col("highest_id") - previous_id,
            }
        )
    )


def compute_monthly_spreads(history: DataFrame) -> DataFrame:
    """Compute exact, interpolated spread percentiles per symbol and month, in basis points."""
    bid, ask = F.col("bid_price"), F.col("ask_price")
    spreads = (
        history.filter(F.col("close_time").isNotNull() & (bid > 0) & (bid <= ask))
        .select("symbol", "close_time", bid, ask)
        .distinct()
        .select(
            "symbol",
            F.trunc(utc_date("close_time"), "month").alias("month_start"),
            (20000 * ratio(ask - bid, ask + bid)).alias("bps"),
        )
    )

    def fractional_rank(percentile: int, count: Column) -> Column:
        return (count - 1) * percentile / 100 + 1

    def interpolate(percentile: int) -> Column:
        lower = F.col(f"below_{percentile}")
        upper = F.col(f"above_{percentile}")
        return lower + (upper - lower) * (
            fractional_rank(percentile, F.col("value_count")) % 1
        )

    ranks = {
        "below_50": lambda count: F.floor(fractional_rank(50, count)),
        "above_50": lambda count: F.ceil(fractional_rank(50, count)),
        "below_95": lambda count: F.floor(fractional_rank(95, count)),
        "above_95": lambda count: F.ceil(fractional_rank(95, count)),
        "max_bps": lambda count: count,
    }
    return compute_order_statistics(
        spreads, ["symbol", "month_start"], "bps", ranks
    ).select(
        "symbol",
        "month_start",
        F.col("value_count").alias("quotes"),
        interpolate(50).alias("median_bps"),
        interpolate(95).alias("p95_bps"),
        "max_bps",
    )


def find_turnover_spikes(
    history: DataFrame, factor: int = 5, lookback_days: int = 30, min_days: int = 10
) -> DataFrame:
    """Find days with turnover of at least ``factor`` times the median over the preceding days."""
    trailing = F.collect_list("turnover").over(
        symbol_date_window().rangeBetween(-lookback_days, -1)
    )
    turnover = F.col("turnover")
    doubled_median = F.col("twice_usual")
    return (
        daily_turnovers(history)
        .withColumn("earlier", trailing)
        .filter(
            (F.size("earlier") >= min_days)
            & (turnover >= factor * F.array_min("earlier"))
        )
        .withColumn("twice_usual", twice_median(F.sort_array("earlier")))
        .filter(2 * turnover >= factor * doubled_median)
        .select(
            "symbol",
            "close_date",
            turnover,
            (doubled_median.cast("double") / 2).alias("usual_turnover"),
            ratio(2 * turnover, doubled_median).alias("ratio"),
        )
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover by quote asset, month and base asset, counting each pair once per day."""
    return roll_up_turnover(HISTORY.read(spark, data_dir), PAIRS.read(spark, data_dir))


def trades_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade counts that are additive, unlike the overlapping 24-hour counts."""
    return count_new_trades(HISTORY.read(spark, data_dir))


def spread_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 95th-percentile and maximum spread per pair and month."""
    return compute_monthly_spreads(HISTORY.read(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a pair's turnover was at least five times its trailing median."""
    return find_turnover_spikes(HISTORY.read(spark, data_dir))
