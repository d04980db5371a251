"""Snapshot quality checks: lost tickers, rerun diffs, mislabelled dates and listing changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.jsontext import json_kind
from quotemill.functions.times import timestamp_from_millis, utc_date
from quotemill.operators.segments import with_balanced_segments, with_preceding_max
from quotemill.operators.snapshots import (
    extract_latest_tickers,
    split_snapshots,
    filter_valid_fetches,
)
from quotemill.operators.tickers import (
    filter_accepted_tickers,
    accepted_tickers,
    parse_typed_tickers,
)
from quotemill.sources.tables import FETCHES, MESSAGES
from quotemill.workspace import materialize


def _extract_accepted_tickers(
    snapshots: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Explode and parse valid payloads, keeping the tickers that pass validation."""
    return filter_accepted_tickers(
        parse_typed_tickers(split_snapshots(snapshots), columns)
    )


def reconcile_tickers(fetches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the tickers whose fetched and published counts differ.

    Both sides go through one aggregation, which avoids a join and treats null times as equal.
    """
    ticker_keys = ["feed_id", "symbol", "close_time"]
    fetched_tickers = _extract_accepted_tickers(
        filter_valid_fetches(fetches), ["close_time"]
    )
    published_tickers = accepted_tickers(messages, ["close_time"])
    fetched_count = F.col("fetched")
    published_count = F.col("published")
    status = (
        F.when(published_count == 0, "lost")
        .when(fetched_count == 0, "unknown")
        .when(published_count < fetched_count, "short")
        .otherwise("repeated")
    )
    return (
        fetched_tickers.select(
            *ticker_keys, F.lit(1).alias("fetched"), F.lit(0).alias("published")
        )
        .union(published_tickers.select(*ticker_keys, F.lit(0), F.lit(1)))
        .groupBy(ticker_keys)
        .agg(
            F.sum(fetched_count).alias("fetched"),
            F.sum(published_count).alias("published"),
        )
        .filter(fetched_count != published_count)
        .withColumn("status", status)
    )


def diff_reruns(fetches: DataFrame) -> DataFrame:
    """Return the symbols each rerun added, removed or repriced versus the previous fetched array.

    Reruns are first paired by id, so that only their payloads are exploded and parsed.
    """
    snapshot_keys = ["feed_id", "ds"]
    order_by = ["fetched_at", "fetch_id"]
    is_array = json_kind(F.col("payload")) == "array"
    attempts = materialize(
        fetches.select(*snapshot_keys, *order_by, is_array.alias("is_array")),
        "attempts",
    )
    array_fetches = materialize(
        with_balanced_segments(attempts.filter("is_array"), snapshot_keys, order_by),
        "arrays",
    )
    rerun_pairs = (
        with_preceding_max(
            array_fetches, snapshot_keys, order_by, F.struct(*order_by), "previous"
        )
        .filter(F.col("previous").isNotNull())
        .select(
            F.col("fetch_id").alias("rerun_id"),
            F.explode(F.array("previous.fetch_id", "fetch_id")).alias("fetch_id"),
        )
    )
    is_newer = F.col("fetch_id") == F.col("rerun_id")
    element = F.struct("pos", "last_price")
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["last_price"].eqNullSafe(new["last_price"]), "repriced")
    )
    return (
        _extract_accepted_tickers(
            fetches.join(materialize(rerun_pairs, "reruns"), "fetch_id"), ["last_price"]
        )
        .groupBy("rerun_id", "symbol", *snapshot_keys)
        .agg(
            F.max(F.when(~is_newer, element)).alias("old"),
            F.max(F.when(is_newer, element)).alias("new"),
        )
        .select(
            F.col("rerun_id").alias("fetch_id"),
            "symbol",
            *snapshot_keys,
            change_kind.alias("change_kind"),
            old["last_price"].alias("old_price"),
            new["last_price"].alias("new_price"),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def infer_snapshot_dates(fetches: DataFrame) -> DataFrame:
    """Infer each snapshot's date from its most common close date, and flag mismatches.

    A run is expected on its logical date or the day after; anything else is ``mislabelled``.
    """
    most_common_date = F.max_by("data_date", F.struct("count", "data_date"))
    return (
        extract_latest_tickers(fetches, ["closeTime"])
        .withColumn("data_date", utc_date(timestamp_from_millis(F.col("closeTime"))))
        .filter(F.col("data_date").isNotNull())
        .groupBy("feed_id", "ds", "data_date")
        .count()
        .groupBy("feed_id", "ds")
        .agg(F.sum("count").alias("tickers"), most_common_date.alias("data_date"))
        .withColumn("days_after", F.datediff("data_date", "ds"))
        .withColumn("mislabelled", ~F.col("days_after").between(0, 1))
    )


def detect_listing_changes(fetches: DataFrame) -> DataFrame:
    """Return the symbols listed or delisted between a feed's consecutive snapshots with tickers."""
    listed = materialize(extract_latest_tickers(fetches), "listed")
    feed_window = Window.partitionBy("feed_id").orderBy("ds")
    snapshot_dates = (
        listed.select("feed_id", "ds")
        .distinct()
        .withColumns(
            {
                "before": F.lag("ds").over(feed_window),
                "after": F.lead("ds").over(feed_window),
            }
        )
    )
    # Emit each symbol twice, for comparison with the previous snapshot and with the next.
    comparisons = F.stack(
        F.lit(2), "before", "ds", F.lit("listed"), "ds", "after", F.lit("delisted")
    )
    return (
        listed.join(snapshot_dates, ["feed_id", "ds"])
        .select("feed_id", "symbol", comparisons.alias("previous_ds", "ds", "side"))
        .dropna()
        .groupBy("feed_id", "ds", "symbol", "previous_ds")
        .agg(F.min("side").alias("change_kind"), F.max("side").alias("other_side"))
        .filter(F.col("change_kind") == F.col("other_side"))
        .drop("other_side")
    )


def fetch_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that were lost or duplicated between the fetch and the topic."""
    return reconcile_tickers(
        FETCHES.spread(spark, data_dir), MESSAGES.spread(spark, data_dir)
    )


def refetch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each recorded rerun against the snapshot that it overwrote."""
    return diff_reruns(FETCHES.spread(spark, data_dir))


def mislabelled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archived snapshot's actual date to detect backfills that stored newer prices."""
    return infer_snapshot_dates(FETCHES.spread(spark, data_dir))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings and delistings detected in the archived snapshots."""
    return detect_listing_changes(FETCHES.spread(spark, data_dir))
