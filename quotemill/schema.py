"""Ticker schemas for the wire format (JSON fields) and for storage (history columns)."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(20, 8)
WIDE_AMOUNT_TYPE = DecimalType(38, 8)

COMMON_CURRENCY = "VELD"

# The first logical date of the daily producer.
START_DATE = date(2025, 1, 27)

# The numeric fields of a 24-hour ticker, using the exchange's field names and order.
DECIMAL_FIELDS = (
    "priceChange",
    "priceChangePercent",
    "weightedAvgPrice",
    "prevClosePrice",
    "lastPrice",
    "lastQty",
    "bidPrice",
    "bidQty",
    "askPrice",
    "askQty",
    "openPrice",
    "highPrice",
    "lowPrice",
    "volume",
    "quoteVolume",
)
INTEGER_FIELDS = ("openTime", "closeTime", "firstId", "lastId", "count")
TICKER_FIELDS = ("symbol", *DECIMAL_FIELDS, *INTEGER_FIELDS)

FIELD_TO_COLUMN = {
    field: re.sub("([A-Z])", r"_\1", field).lower() for field in TICKER_FIELDS
}

# The ticker window always spans 24 hours, so the open time is not stored.
TICKER_COLUMNS = tuple(
    FIELD_TO_COLUMN[field] for field in TICKER_FIELDS if field != "openTime"
)
HISTORY_COLUMNS = (*TICKER_COLUMNS, "trend")

# Sort keys that put messages in arrival order.
ARRIVAL_ORDER = ("published_at", "msg_offset")


def ticker_schema(
    fields: Sequence[str] = TICKER_FIELDS, amount_type: DataType = AMOUNT_TYPE
) -> StructType:
    """Return the JSON schema of the given ticker fields, with decimals typed as ``amount_type``."""
    types = {
        "symbol": StringType(),
        **dict.fromkeys(DECIMAL_FIELDS, amount_type),
        **dict.fromkeys(INTEGER_FIELDS, LongType()),
    }
    return StructType([StructField(field, types[field]) for field in fields])


def history_schema(columns: Sequence[str] = HISTORY_COLUMNS) -> StructType:
    """Return the schema of the given history and provenance columns; only ``symbol`` is required."""
    types = {
        **{FIELD_TO_COLUMN[field.name]: field.dataType for field in ticker_schema()},
        "close_time": TimestampType(),
        "trend": BooleanType(),
        "msg_offset": LongType(),
        "feed_id": LongType(),
        "published_at": TimestampType(),
        "ds": DateType(),
        "pos": IntegerType(),
    }
    return StructType(
        [StructField(name, types[name], name != "symbol") for name in columns]
    )
