"""Intermediate output of each pipeline stage, from raw response to history table.

Use these views to find the stage that produced a suspect value. Each applies the same operator
as the production jobs and keeps the offset or fetch id so that rows can be traced.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.tickers import object_key
from quotemill.operators import snapshots, tickers
from quotemill.schema import DECIMAL_FIELDS, INTEGER_FIELDS, TICKER_FIELDS
from quotemill.sources.history import parquet_history
from quotemill.sources.tables import FETCHES, HISTORY, MESSAGES
from quotemill.streaming.consumer import Consumer
from quotemill.streaming.recorder import TopicRecorder
from quotemill.streaming.replay import run_ordered_replay, run_unordered_stream
from quotemill.workspace import new_scratch_path


def snapshot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive object key of each fetch."""
    key = object_key(F.col("ds")).alias("object_key")
    return FETCHES.read(spark, data_dir).select("fetch_id", "feed_id", "ds", key)


def skip_empty_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches with a non-empty payload."""
    return snapshots.filter_non_empty_fetches(FETCHES.read(spark, data_dir))


def explode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fetched array into one row per element, with its position and JSON text."""
    fetches = FETCHES.spread(spark, data_dir).drop("fetched_at")
    return snapshots.split_snapshots(snapshots.filter_valid_fetches(fetches))


def encode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored ticker as a binary message payload."""
    return tickers.history_messages(HISTORY.spread(spark, data_dir))


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages as a subscriber receives them."""
    return run_unordered_stream(TopicRecorder, spark, data_dir)


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message to text; invalid UTF-8 becomes null."""
    return _read_decoded_messages(spark, data_dir).withColumn(
        "json", F.try_validate_utf8("json")
    )


def parse_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message with the fixed schema and return it as JSON, omitting null fields."""
    parsed = tickers.parse_tickers(_read_decoded_messages(spark, data_dir))
    return parsed.select("msg_offset", F.to_json("ticker").alias("ticker"))


def flatten_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the 21 fields of each message into columns."""
    return _read_ticker_fields(spark, data_dir, *TICKER_FIELDS)


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric fields to exact decimals and integers; null if malformed or out of range."""
    return _read_ticker_fields(spark, data_dir, *DECIMAL_FIELDS, *INTEGER_FIELDS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the 21 fields of each message to their snake_case column names."""
    return tickers.rename_fields(flatten_ticker(spark, data_dir))


def drop_open_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``open_time``, leaving the 20 fields stored in history."""
    return tickers.without_open_time(rename_columns(spark, data_dir))


def trend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's price change and the trend flag derived from it."""
    return tickers.with_trend(
        tickers.rename_fields(_read_ticker_fields(spark, data_dir, "priceChange"))
    )


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's close time as raw epoch milliseconds and as a timestamp."""
    times = _read_ticker_fields(spark, data_dir, "closeTime").withColumnRenamed(
        "closeTime", "close_ms"
    )
    return tickers.with_close_timestamp(
        times.withColumn("close_time", F.col("close_ms"))
    )


def require_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata and symbol of the messages that pass validation for history."""
    return tickers.accepted_tickers(MESSAGES.spread(spark, data_dir), ["symbol"])


def microbatch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages through the consumer in micro-batches and return the history."""
    return run_ordered_replay(partial(Consumer, on_error="fail"), spark, data_dir)


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tickers and their trend into a new 21-column history table and return it."""
    table = parquet_history(spark, new_scratch_path(spark, "history"))
    table.append(tickers.with_trend(HISTORY.spread(spark, data_dir)), "stored")
    return table.read()


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickers.decode_messages(MESSAGES.spread(spark, data_dir)).select(
        "msg_offset", "json"
    )


def _read_ticker_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    parsed = tickers.parse_tickers(_read_decoded_messages(spark, data_dir), fields)
    return tickers.flatten_tickers(parsed).drop("json")
