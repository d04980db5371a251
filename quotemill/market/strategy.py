"""Backtest the trend flag as a trading rule.

The portfolio is rebalanced to equal weights daily, so each day's gain and fee are fixed fractions
of its opening value. These fractions depend only on two consecutive days and are computed in
parallel. Only their cumulative product, with one factor per date, is computed sequentially.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import ratio
from quotemill.functions.tickers import is_rising
from quotemill.operators.daily import symbol_date_window, get_latest_per_day
from quotemill.schema import COMMON_CURRENCY
from quotemill.sources.tables import HISTORY, PAIRS
from quotemill.workspace import materialize

_START_VALUE = 100.0


def simulate_trend_strategy(
    history: DataFrame, pairs: DataFrame, quote_asset: str, fee_rate: float
) -> DataFrame:
    """Return the daily number of ``holdings`` and portfolio value before and after that day's fee.

    At each daily close, the portfolio is rebalanced equally across the rising pairs quoted in
    ``quote_asset``, or moved to cash if there are none. A held pair without a new close is sold at
    its last close. The fee is ``fee_rate`` times the total value bought and sold.
    """
    if not 0 <= fee_rate < 0.5:
        raise ValueError("the fee rate must be at least 0 and below 0.5")
    eligible_pairs = pairs.filter(F.col("quote_asset") == quote_asset)
    closes = get_latest_per_day(
        history.filter(F.col("last_price") > 0), "last_price", "price_change"
    )
    rising = is_rising(F.col("price_change"))
    next_close = F.lead(
        F.struct("close_date", "last_price", rising.alias("held"))
    ).over(symbol_date_window())
    daily_signals = closes.join(eligible_pairs, "symbol", "semi").select(
        "close_date", "last_price", rising.alias("held"), next_close.alias("next")
    )
    daily_signals = materialize(daily_signals, "strategy-days")

    # From here on, every table that is globally sorted or broadcast has only one row per date.
    date_window = Window.orderBy("close_date")
    calendar = daily_signals.groupBy("close_date").agg(
        F.count_if("held").alias("holdings")
    )
    calendar = calendar.withColumn("bought_on", F.lag("close_date").over(date_window))
    has_quote = F.col("next.close_date").eqNullSafe(F.col("close_date"))
    growth = F.when(
        has_quote, ratio(F.col("next.last_price"), F.col("last_price"))
    ).otherwise(1)
    positions = (
        daily_signals.filter("held")
        .withColumnRenamed("close_date", "bought_on")
        .join(F.broadcast(calendar), "bought_on")
        .withColumns({"growth": growth, "stays": has_quote & F.col("next.held")})
    )
    totals = positions.groupBy("close_date").agg(F.sum("growth").alias("total"))
    weight = F.col("growth") / F.col("total")
    retained_weight = F.when(
        F.col("stays"), F.least(weight, F.try_divide(F.lit(1), "holdings"))
    )
    rebalances = (
        positions.join(F.broadcast(totals), "close_date")
        .groupBy("close_date")
        .agg(F.avg("growth").alias("growth"), F.sum(retained_weight).alias("untouched"))
    )

    # Turnover is a full sell plus a full buy, less the retained weight on both sides.
    gross_turnover = F.col("growth").isNotNull().cast("int") + (
        F.col("holdings") > 0
    ).cast("int")
    fee_factor = 1 - fee_rate * (gross_turnover - 2 * F.coalesce("untouched", F.lit(0)))
    net_growth = F.coalesce("growth", F.lit(1)) * fee_factor
    net_value = _START_VALUE * F.product(net_growth).over(date_window)
    return calendar.join(rebalances, "close_date", "left").select(
        "close_date",
        "holdings",
        (net_value / fee_factor).alias("gross_value"),
        net_value.alias("net_value"),
    )


def trend_strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    quote_asset: str = COMMON_CURRENCY,
    fee_rate: float = 0.001,
) -> DataFrame:
    """Backtest an equal-weight portfolio of each day's rising pairs, with fees, starting at 100."""
    history = HISTORY.read(spark, data_dir)
    pairs = PAIRS.read(spark, data_dir)
    return simulate_trend_strategy(history, pairs, quote_asset, fee_rate)
