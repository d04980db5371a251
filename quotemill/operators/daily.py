"""Aggregate history to one row per symbol and UTC date.

Most analyses start here. Partial aggregation runs before the shuffle, so a skewed symbol with a
third of all rows costs no more than any other. Each symbol then has at most one row per day, which
makes it safe to use windows partitioned by symbol.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numeric import ratio
from quotemill.functions.times import utc_date


def symbol_date_window() -> WindowSpec:
    """Return a per-symbol window ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("symbol").orderBy(F.unix_date("close_date"))


def previous_day_value(value: Column | str) -> Column:
    """Return the symbol's ``value`` on the previous calendar day, or null if it has no row."""
    previous_date = F.lag("close_date").over(symbol_date_window())
    return F.when(
        F.datediff("close_date", previous_date) == 1,
        F.lag(value).over(symbol_date_window()),
    )


def filter_valid_prices(history: DataFrame) -> DataFrame:
    """Select ``symbol, close_time, last_price`` from rows with a timestamp and a positive price."""
    is_valid = F.col("close_time").isNotNull() & (F.col("last_price") > 0)
    return history.filter(is_valid).select("symbol", "close_time", "last_price")


def get_latest_per_day(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest row for each symbol and ``close_date``.

    Rows with a null timestamp are ignored. Ties are broken by ``columns``, with nulls lowest.
    """
    order_cols = dict.fromkeys(["close_time", *columns])
    return (
        history.filter(F.col("close_time").isNotNull())
        .groupBy("symbol", utc_date("close_time").alias("close_date"))
        .agg(F.max(F.struct(*order_cols)).alias("latest"))
        .select("symbol", "close_date", *(f"latest.{name}" for name in columns))
    )


def get_daily_closes(history: DataFrame) -> DataFrame:
    """Return the latest positive price per symbol and date as ``close_price``."""
    closes = get_latest_per_day(filter_valid_prices(history), "last_price")
    return closes.withColumnRenamed("last_price", "close_price")


def daily_turnovers(history: DataFrame) -> DataFrame:
    """Return the latest positive 24-hour quote volume per symbol and date as ``turnover``.

    Tickers from the same day cover overlapping periods, so their volumes must not be summed.
    """
    latest = get_latest_per_day(
        history.filter(F.col("quote_volume") > 0), "quote_volume"
    )
    return latest.withColumnRenamed("quote_volume", "turnover")


def log_return() -> Column:
    """Compute the log return from the previous calendar day's close, or null if there is none."""
    return F.log(ratio(F.col("close_price"), previous_day_value("close_price")))


def daily_returns(history: DataFrame) -> DataFrame:
    """Compute each symbol's ``log_return`` for dates with a close that day and the day before."""
    returns = get_daily_closes(history).select(
        "symbol", "close_date", log_return().alias("log_return")
    )
    return returns.filter(F.col("log_return").isNotNull())
