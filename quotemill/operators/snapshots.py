"""Deduplicate raw responses to one snapshot per feed and date, and explode them into records."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.jsontext import has_elements, is_json, items
from quotemill.functions.parsing import parse_each
from quotemill.schema import ticker_schema


def filter_non_empty_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches with a non-empty payload."""
    return fetches.filter(F.octet_length("payload") > 0)


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Keep fetches whose payload is one complete JSON value, including error objects and ``[]``."""
    # Use explode because a plain filter would be pushed below the repartition that is meant to
    # parallelize this validation.
    explode_if_valid = F.explode(
        F.when(is_json(F.col("payload")), F.array(F.lit(True)))
    )
    return fetches.withColumn("valid", explode_if_valid).drop("valid")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each feed and logical date.

    This aggregates instead of ranking over a window, so retry storms are reduced before the shuffle.
    """
    value_cols = [name for name in fetches.columns if name not in ("feed_id", "ds")]
    latest = F.max_by(F.struct(*value_cols), F.struct("fetched_at", "fetch_id"))
    return (
        fetches.groupBy("feed_id", "ds")
        .agg(latest.alias("last"))
        .select("feed_id", "ds", "last.*")
    )


def extract_latest_tickers(fetches: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the feed, date, symbol and JSON ``fields`` of the tickers that would be archived.

    Payloads are pruned to those fields first, so deduplicating reruns shuffles little data.
    """
    tickers = parse_each(_payload_elements(), ticker_schema(["symbol", *fields]))
    pruned = (
        filter_valid_fetches(fetches).withColumn("tickers", tickers).drop("payload")
    )
    return (
        get_latest_fetches(pruned)
        .select("feed_id", "ds", F.inline("tickers"))
        .filter(F.col("symbol").isNotNull())
        .select("feed_id", "ds", "symbol", *fields)
    )


def split_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode each valid ``payload`` into one row per array element, with ``pos`` and ``json``.

    Duplicate and null elements are preserved. Non-array payloads produce no rows.
    """
    return snapshots.select(
        "*", F.posexplode(_payload_elements()).alias("pos", "json")
    ).drop("payload")


def extract_elements_at_positions(snapshots: DataFrame) -> DataFrame:
    """Like `split_snapshots`, but emit only the elements indexed by each row's ``positions``."""
    selected_elements = F.transform(
        "positions",
        lambda pos: F.struct(pos.alias("pos"), F.get("elements", pos).alias("json")),
    )
    exploded = snapshots.withColumn("elements", _payload_elements()).select(
        "*", F.inline(selected_elements)
    )
    return exploded.drop("payload", "elements", "positions")


@cache
def _payload_elements() -> Column:
    payload = F.col("payload")
    return F.when(has_elements(payload), items(payload))
