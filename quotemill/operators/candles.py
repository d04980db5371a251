"""OHLC candles as partial aggregates that can be merged across intervals or batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIMESTAMPED_PRICE_TYPE = "struct<close_time: timestamp, last_price: decimal(20,8)>"
PARTIAL_CANDLE_SCHEMA = (
    f"opening {_TIMESTAMPED_PRICE_TYPE}, closing {_TIMESTAMPED_PRICE_TYPE}, "
    "candle_high decimal(20,8), candle_low decimal(20,8), observations bigint"
)


def to_partial_candles(prices: DataFrame) -> DataFrame:
    """Add partial candle columns initialized from each row's ``close_time`` and ``last_price``."""
    timestamped_price = F.struct("close_time", "last_price")
    return prices.withColumns(
        {
            "opening": timestamped_price,
            "closing": timestamped_price,
            "candle_high": F.col("last_price"),
            "candle_low": F.col("last_price"),
            "observations": F.lit(1).cast("long"),
        }
    )


def combine_candles(
    candles: DataFrame, keys: Sequence[str], *others: Column
) -> DataFrame:
    """Merge partial candles into one per key, with any extra aggregates in ``others``.

    Prices with the same timestamp are ordered lowest first.
    """
    return candles.groupBy(*keys).agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("candle_high").alias("candle_high"),
        F.min("candle_low").alias("candle_low"),
        F.sum("observations").alias("observations"),
        *others,
    )


def finalize_candles(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys, OHLC prices and observation count from partial candles."""
    return candles.select(
        *keys,
        F.col("opening.last_price").alias("candle_open"),
        "candle_high",
        "candle_low",
        F.col("closing.last_price").alias("candle_close"),
        "observations",
    )
