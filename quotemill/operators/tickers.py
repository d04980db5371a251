"""Convert between binary messages and typed history rows.

Every step is a projection, so the pipeline needs no shuffle and works for both batch and streaming.
Unrelated columns, such as the message offset, pass through unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quotemill.functions.parsing import (
    drop_corrupt_record_field,
    parse_with_fallback,
    parse_fast_path,
    has_standard_layout,
)
from quotemill.functions.tickers import is_rising, rejection_reason, ticker_json
from quotemill.functions.times import timestamp_from_millis
from quotemill.schema import (
    AMOUNT_TYPE,
    FIELD_TO_COLUMN,
    HISTORY_COLUMNS,
    TICKER_FIELDS,
    ticker_schema,
)
from quotemill.workspace import cached


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's binary ``value`` into a ``json`` string column."""
    return messages.withColumn("json", F.col("value").cast("string"))


def encode_messages(records: DataFrame) -> DataFrame:
    """Replace the ``json`` string column with a UTF-8 encoded binary ``value``."""
    return records.withColumn("value", F.col("json").cast("binary")).drop("json")


def history_messages(history: DataFrame) -> DataFrame:
    """Serialize each history row to a message ``value``."""
    return encode_messages(history.select(ticker_json().alias("json")))


def parse_tickers(
    records: DataFrame,
    fields: Sequence[str] = TICKER_FIELDS,
    amount: DataType = AMOUNT_TYPE,
) -> DataFrame:
    """Parse the given fields from the ``json`` column into a ``ticker`` struct.

    A missing or malformed field is null and does not affect the others. All fields are null unless
    the text is one complete JSON object.
    """
    fast_path, ticker = _build_parse_expressions(tuple(fields), amount)
    return (
        records.select("*", fast_path)
        .select("*", ticker)
        .select(
            *records.columns, drop_corrupt_record_field(F.col("parsed")).alias("ticker")
        )
    )


@cache
def _build_parse_expressions(
    fields: tuple[str, ...], amount: DataType
) -> tuple[Column, Column]:
    """Build the fast-path and fallback parse expressions, cached for reuse across micro-batches."""
    text = F.col("json")
    schema = ticker_schema(fields, amount)
    ticker = parse_with_fallback(text, F.col("first_try"), schema)
    # The generator blocks predicate pushdown, which would duplicate the parse in each filter.
    parsed = F.explode(F.array(ticker))
    return parse_fast_path(text, schema).alias("first_try"), parsed.alias("parsed")


def flatten_tickers(parsed: DataFrame) -> DataFrame:
    """Flatten the ``ticker`` struct into top-level columns."""
    return parsed.select("*", "ticker.*").drop("ticker")


def rename_fields(tickers: DataFrame) -> DataFrame:
    """Rename ticker fields to their snake_case column names."""
    return tickers.withColumnsRenamed(FIELD_TO_COLUMN)


def without_open_time(tickers: DataFrame) -> DataFrame:
    """Drop ``open_time``, which can be derived from ``close_time``."""
    return tickers.drop("open_time")


def with_close_timestamp(tickers: DataFrame) -> DataFrame:
    """Convert ``close_time`` from epoch milliseconds to a timestamp."""
    return tickers.withColumn("close_time", timestamp_from_millis(F.col("close_time")))


def with_trend(tickers: DataFrame) -> DataFrame:
    """Add a ``trend`` column indicating whether the price rose."""
    return tickers.withColumn("trend", is_rising(F.col("price_change")))


def parse_typed_tickers(
    records: DataFrame,
    columns: Sequence[str] = HISTORY_COLUMNS,
    amount: DataType = AMOUNT_TYPE,
) -> DataFrame:
    """Add ``symbol`` and the given history columns, parsed from the ``json`` column.

    Only the fields required for ``columns`` are converted, so reading a few columns is much faster.
    """
    required_cols = {"symbol", *columns} | (
        {"price_change"} if "trend" in columns else set()
    )
    fields = [
        field for field in TICKER_FIELDS if FIELD_TO_COLUMN[field] in required_cols
    ]
    tickers = rename_fields(flatten_tickers(parse_tickers(records, fields, amount)))
    if "close_time" in columns:
        tickers = with_close_timestamp(tickers)
    return with_trend(tickers) if "trend" in columns else tickers


def filter_accepted_tickers(tickers: DataFrame) -> DataFrame:
    """Return the typed records valid for history: those with a non-null symbol, even if empty."""
    return tickers.filter(F.col("symbol").isNotNull()).drop("json", "value")


def with_rejection_reason(tickers: DataFrame, require_time: bool = False) -> DataFrame:
    """Add a rejection ``reason`` to typed records, null for those that are valid for history.

    Set ``require_time`` for tables keyed by time to also reject tickers without a ``close_time``.
    """
    return tickers.withColumn("reason", _rejection_reason(require_time))


@cache
def _rejection_reason(require_time: bool) -> Column:
    reason = F.when(F.col("symbol").isNull(), rejection_reason(F.col("json")))
    return (
        reason.when(F.col("close_time").isNull(), "no_close_time")
        if require_time
        else reason
    )


@contextmanager
def sorted_out(
    messages: DataFrame, require_time: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted tickers and rejected messages, cached for the ``with`` block.

    Both come from a single read and parse, so every message appears in exactly one of them.
    """
    is_rejected = F.col("reason").isNotNull()
    validated = with_rejection_reason(
        parse_typed_tickers(decode_messages(messages)), require_time
    ).drop("json")
    with cached(
        validated.withColumn("value", F.when(is_rejected, F.col("value")))
    ) as validated:
        tickers = validated.filter(~is_rejected).drop("value", "reason")
        yield tickers, validated.filter(is_rejected).select(*messages.columns, "reason")


def accepted_tickers(
    messages: DataFrame,
    columns: Sequence[str] = HISTORY_COLUMNS,
    amount: DataType = AMOUNT_TYPE,
) -> DataFrame:
    """Return the envelope, symbol and given history columns of each message that has a symbol."""
    return filter_accepted_tickers(
        parse_typed_tickers(decode_messages(messages), columns, amount)
    )


def unfit_messages(messages: DataFrame, require_time: bool = False) -> DataFrame:
    """Return the rejected messages with their original columns and a rejection ``reason``.

    Messages in the standard layout are always valid, so only the others are parsed.
    """
    nonstandard = decode_messages(messages).filter(~has_standard_layout(F.col("json")))
    tickers = with_rejection_reason(
        parse_typed_tickers(nonstandard, ["close_time"]), require_time
    )
    return tickers.filter(F.col("reason").isNotNull()).select(
        *messages.columns, "reason"
    )
