"""Price datasets for quote boards and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.tickers import latest_ticker
from quotemill.functions.times import utc_date
from quotemill.operators.candles import (
    to_partial_candles,
    combine_candles,
    finalize_candles,
)
from quotemill.operators.daily import (
    symbol_date_window,
    get_daily_closes,
    get_latest_per_day,
    filter_valid_prices,
)
from quotemill.operators.graphs import resolve_chains
from quotemill.operators.tickers import with_trend
from quotemill.schema import HISTORY_COLUMNS
from quotemill.sources.parquet import write_new_table
from quotemill.sources.tables import HISTORY, PAIRS
from quotemill.workspace import new_scratch_path


def build_price_board(history: DataFrame) -> DataFrame:
    """Return the latest record for each symbol, with all columns and its trend."""
    latest = history.groupBy("symbol").agg(latest_ticker().alias("row"))
    return with_trend(latest.select("symbol", "row.*")).select(*HISTORY_COLUMNS)


def build_calendar_candles(history: DataFrame) -> DataFrame:
    """Build daily candles per symbol from deduplicated prices, plus weekly and monthly rollups."""
    observations = (
        filter_valid_prices(history)
        .distinct()
        .withColumn("day", utc_date("close_time"))
    )
    daily_candles = combine_candles(to_partial_candles(observations), ["symbol", "day"])
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = F.explode(
        F.map_from_arrays(F.lit(list(starts)), F.array(*starts.values()))
    )
    group_keys = ["symbol", "grain", "period_start"]
    exploded = daily_candles.select("*", periods.alias("grain", "period_start"))
    return finalize_candles(combine_candles(exploded, group_keys), group_keys)


def forward_fill_closes(closes: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Forward-fill gaps between daily closes for at most ``max_age_days``."""
    days_to_next = F.datediff(
        F.lead("close_date").over(symbol_date_window()), "close_date"
    )
    fill_days = F.least(F.coalesce(days_to_next - 1, F.lit(0)), F.lit(max_age_days))
    return (
        closes.withColumn("oldest", fill_days)
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            "symbol",
            F.date_add("close_date", "age_days").alias("grid_date"),
            F.col("close_price").alias("price"),
            "age_days",
        )
    )


def resolve_renamed_closes(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return daily closes keyed by the final symbol in each pair's rename chain.

    A symbol whose rename chain contains a cycle is left unchanged.
    """
    renames = pairs.select("symbol", "replaced_by").dropna().toDF("node", "target")
    symbol_mapping = resolve_chains(renames).withColumnRenamed("node", "symbol")
    close = F.struct(
        F.col("symbol").alias("traded_as"),
        F.coalesce("steps", F.lit(0)).cast("int").alias("renames"),
        F.col("last_price").alias("close_price"),
    )
    sort_key = F.struct(-F.unix_micros("close_time"), -F.col("last_price"), "symbol")
    return (
        get_latest_per_day(filter_valid_prices(history), "close_time", "last_price")
        .join(symbol_mapping, "symbol", "left")
        .groupBy(F.coalesce("target", "symbol").alias("current_symbol"), "close_date")
        .agg(F.min_by(close, sort_key).alias("close"))
        .select("current_symbol", "close_date", "close.*")
    )


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored ticker for each symbol."""
    return build_price_board(HISTORY.read(spark, data_dir))


def ohlc_candles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily, weekly and monthly candles to the new directory ``target`` and return them.

    The output is partitioned by grain.
    """
    candles = build_calendar_candles(HISTORY.read(spark, data_dir))
    return write_new_table(
        candles, target or new_scratch_path(spark, "candles"), "grain"
    )


def daily_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per symbol and calendar day, forward-filled for up to a week."""
    return forward_fill_closes(get_daily_closes(HISTORY.read(spark, data_dir)))


def renamed_symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one continuous daily price series per pair, across all its former symbols."""
    return resolve_renamed_closes(
        HISTORY.read(spark, data_dir), PAIRS.read(spark, data_dir)
    )
