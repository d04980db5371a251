"""Rules that apply to a single ticker, message or snapshot."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.jsontext import json_kind
from quotemill.schema import (
    FIELD_TO_COLUMN,
    DECIMAL_FIELDS,
    TICKER_COLUMNS,
    TICKER_FIELDS,
)

_PRIMARY_SORT_COLUMNS = ("close_time", "last_id")
_SORT_COLUMNS = (
    *_PRIMARY_SORT_COLUMNS,
    *(
        name
        for name in TICKER_COLUMNS
        if name not in ("symbol", *_PRIMARY_SORT_COLUMNS)
    ),
)


def is_rising(price_change: Column) -> Column:
    """Return true for a positive price change, and false if it is zero, negative or null."""
    return F.coalesce(price_change > 0, F.lit(False))


def object_key(ds: Column) -> Column:
    """Return the snapshot file name for a logical date."""
    return F.concat(ds.cast("string"), F.lit(".json"))


def latest_ticker() -> Column:
    """Aggregate each group to its latest ticker, as a struct of all columns except the symbol.

    Rows are ranked by close time, then last trade id, then the remaining columns in table order,
    so the result is deterministic regardless of input order.
    """
    return F.max(F.struct(*_SORT_COLUMNS))


def latest_first_order() -> list[Column]:
    """Return the sort order that puts the row selected by `latest_ticker` first."""
    return [F.desc_nulls_last(name) for name in _SORT_COLUMNS]


def ticker_json() -> Column:
    """Serialize the current history row losslessly as a ticker JSON object."""
    values = {field: F.col(FIELD_TO_COLUMN[field]) for field in TICKER_FIELDS}
    # Quote decimals so no JSON parser loses precision. Unlike cast, try_cast writes no exponent.
    values |= {field: values[field].try_cast("string") for field in DECIMAL_FIELDS}
    values |= {
        "openTime": F.lit(None).cast("long"),
        "closeTime": F.unix_millis("close_time"),
    }
    ticker = F.struct(*(value.alias(field) for field, value in values.items()))
    return F.to_json(ticker, {"ignoreNullFields": "false"})


def rejection_reason(text: Column) -> Column:
    """Return the rejection reason for a text from which no symbol could be parsed."""
    reason_by_kind = F.create_map(
        *map(F.lit, ("invalid", "not_json", "object", "no_symbol"))
    )
    reason = F.coalesce(
        F.try_element_at(reason_by_kind, json_kind(text)), F.lit("not_object")
    )
    return F.when(F.octet_length(text) > 0, reason).otherwise("empty")
