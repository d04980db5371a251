"""Daily market-wide metrics: breadth, top movers and price indices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import ratio
from quotemill.operators.daily import get_latest_per_day, previous_day_value
from quotemill.sources.tables import HISTORY, PAIRS


def advances_and_declines(history: DataFrame) -> DataFrame:
    """Count rising, falling, flat and unpriced symbols per day and add the advance-decline line."""
    change = F.col("price_change")
    daily_counts = (
        get_latest_per_day(history, "price_change")
        .groupBy("close_date")
        .agg(
            F.count_if(change > 0).alias("rising"),
            F.count_if(change < 0).alias("falling"),
            F.count_if(change == 0).alias("flat"),
            F.count_if(change.isNull()).alias("unpriced"),
            (F.count_if(change > 0) / F.count("*")).alias("rising_share"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    advance_decline = F.sum(F.col("rising") - F.col("falling")).over(
        Window.orderBy("close_date")
    )
    return daily_counts.withColumn("advance_decline", advance_decline)


def rank_movers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by percent change, breaking ties by ascending symbol.

    Spark pushes the limit on ``place`` down to each task before shuffling by date.
    """
    pct_change = F.col("price_change_percent")
    window = Window.partitionBy("close_date", "side").orderBy(
        F.abs(pct_change).desc(), "symbol"
    )
    return (
        get_latest_per_day(
            history.filter(pct_change.isNotNull()), "price_change_percent"
        )
        .filter(pct_change != 0)
        .withColumn("side", F.when(pct_change > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
        .select("close_date", "side", "place", "symbol", pct_change)
    )


def chained_index(
    history: DataFrame, pairs: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a daily chained price index per quote asset, weighted by previous-day turnover."""
    traded = history.filter((F.col("last_price") > 0) & (F.col("quote_volume") > 0))
    constituents = get_latest_per_day(traded, "last_price", "quote_volume").select(
        "symbol",
        "close_date",
        ratio(F.col("last_price"), previous_day_value("last_price")).alias(
            "price_ratio"
        ),
        previous_day_value("quote_volume").cast("double").alias("weight"),
    )
    growth = F.sum(F.col("price_ratio") * F.col("weight")) / F.sum("weight")
    cumulative_window = Window.partitionBy("quote_asset").orderBy("close_date")
    return (
        constituents.filter(F.col("weight").isNotNull())
        .join(pairs, "symbol")
        .groupBy("quote_asset", "close_date")
        .agg(F.count("*").alias("members"), growth.alias("growth"))
        .withColumn(
            "index_level", base_level * F.product("growth").over(cumulative_window)
        )
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of advancing and declining symbols, with the advance-decline line."""
    return advances_and_declines(HISTORY.read(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return rank_movers(HISTORY.read(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover-weighted price index (base 100) of each quote asset's pairs."""
    return chained_index(HISTORY.read(spark, data_dir), PAIRS.read(spark, data_dir))
