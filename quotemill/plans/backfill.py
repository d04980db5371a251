"""Backfill history directly from the archive and report the dates that cannot be backfilled."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.jsontext import has_elements, json_kind
from quotemill.functions.times import dates_between
from quotemill.operators.snapshots import split_snapshots
from quotemill.operators.tickers import parse_typed_tickers, with_rejection_reason
from quotemill.plans.capture import archive_recorded_fetches
from quotemill.schema import HISTORY_COLUMNS, START_DATE, history_schema
from quotemill.sources.archive import Archive
from quotemill.sources.parquet import PartitionedTable
from quotemill.sources.tables import FETCHES
from quotemill.workspace import new_scratch_path

log = logging.getLogger(__name__)


class Backfill:
    """Rebuilds a history table and its quarantined records under ``folder``, by logical date.

    Both are partitions of one table, so each payload is read, exploded and parsed once, and a
    date's accepted and rejected records are overwritten together.
    """

    _ORIGIN = ["feed_id", "ds", "pos"]

    def __init__(self, spark: SparkSession, folder: str):
        schema = history_schema([*self._ORIGIN, *HISTORY_COLUMNS])
        schema = (
            schema.add("reason", "string").add("json", "string").add("part", "string")
        )
        self._table = PartitionedTable(
            spark, f"{folder}/elements", schema, "ds", "part"
        )

    def history(self) -> DataFrame:
        """Return the backfilled rows, prefixed with their source feed, date and array position."""
        tickers = self._table.read().filter(F.col("part") == "history")
        return tickers.select(*self._ORIGIN, *HISTORY_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return the records without a symbol, with their rejection ``reason`` and raw ``json``."""
        rejected_df = self._table.read().filter(F.col("part") == "rejected")
        return rejected_df.select(*self._ORIGIN, "reason", "json")

    def run(self, archive: Archive, first: date, last: date) -> list[date]:
        """Backfill archived dates from ``first`` through ``last`` and return the missing dates.

        All dates are overwritten in one job without a shuffle. Runs are idempotent and may overlap.
        """
        records = split_snapshots(
            archive.read(first, last).select("feed_id", "ds", "payload")
        )
        is_rejected = F.col("reason").isNotNull()
        partition = F.when(is_rejected, "rejected").otherwise("history")
        validated = with_rejection_reason(parse_typed_tickers(records))
        validated = validated.withColumns(
            {"json": F.when(is_rejected, F.col("json")), "part": partition}
        )
        self._table.replace(validated, archive.dates(first, last))

        if missing_dates := archive.missing_dates(first, last):
            log.warning(
                "no feed has a snapshot for %s", ", ".join(map(str, missing_dates))
            )
        return missing_dates


def find_unfillable_dates(fetches: DataFrame, first: date) -> DataFrame:
    """Find the feeds and dates from ``first`` onward whose snapshot is missing or has no elements.

    ``recoverable`` is true if an earlier, overwritten attempt returned tickers.
    """
    kind, has_records = F.col("kind"), F.col("filled")
    attempts = fetches.withColumn("kind", json_kind(F.col("payload"))).withColumn(
        "filled", (kind == "array") & has_elements(F.col("payload"))
    )
    latest_valid_fetch = F.max(
        F.when(kind != "invalid", F.struct("fetched_at", "fetch_id", kind, has_records))
    )
    outcomes = attempts.groupBy("feed_id", "ds").agg(
        F.count("*").alias("attempts"),
        F.max(has_records).alias("recoverable"),
        latest_valid_fetch.alias("archived"),
    )
    expected_dates = (
        fetches.select("feed_id")
        .distinct()
        .withColumn("last", fetches.agg(F.max("ds")).scalar())
        .select(
            "feed_id", F.explode(dates_between(F.lit(first), F.col("last"))).alias("ds")
        )
    )
    reason = (
        F.when(F.col("attempts").isNull(), "not_fetched")
        .when(F.col("archived").isNull(), "no_valid_response")
        .when(F.col("archived.kind") != "array", "not_array")
        .when(~F.col("archived.filled"), "empty_array")
    )
    return (
        expected_dates.join(outcomes, ["feed_id", "ds"], "left")
        .select("feed_id", "ds", reason.alias("reason"), "attempts", "recoverable")
        .filter(F.col("reason").isNotNull())
        .fillna({"attempts": 0, "recoverable": False})
    )


def find_outages(unfillable_dates: DataFrame) -> DataFrame:
    """Group each feed's consecutive unfillable dates into outages (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy("feed_id").orderBy("ds"))
    return (
        unfillable_dates.withColumn("outage", F.date_sub("ds", row_number))
        .groupBy("feed_id", "outage")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").alias("days"),
            F.sum("attempts").alias("attempts"),
            F.count_if("recoverable").alias("recoverable_days"),
        )
        .drop("outage")
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = START_DATE,
    last: date | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Archive the recorded fetches and backfill history, by default to the latest archived date.

    Each row is prefixed with its source feed, logical date and array position.
    """
    archive = archive_recorded_fetches(spark, data_dir, archive_path)
    job = Backfill(spark, new_scratch_path(spark, "backfill"))
    job.run(archive, first, last or max(archive.dates(), default=first))
    return job.history()


def backfill_missing_dates(
    spark: SparkSession, data_dir: str, first: date = START_DATE
) -> DataFrame:
    """Return the feeds and dates that cannot be backfilled from recorded fetches, with reasons."""
    return find_unfillable_dates(FETCHES.spread(spark, data_dir), first)


def feed_outages(
    spark: SparkSession, data_dir: str, first: date = START_DATE
) -> DataFrame:
    """Return the contiguous date ranges for which a feed has no archived tickers."""
    return find_outages(backfill_missing_dates(spark, data_dir, first))
