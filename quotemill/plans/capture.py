"""Ingest raw responses into the archive, then read and export them."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.jsontext import items, json_kind
from quotemill.schema import START_DATE
from quotemill.sources.archive import Archive
from quotemill.sources.object_store import ObjectStore
from quotemill.sources.response_files import sync_response_files, with_size_and_checksum
from quotemill.sources.tables import FETCHES
from quotemill.workspace import new_scratch_path


def archive_recorded_fetches(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> Archive:
    """Load all recorded fetches into the archive at ``path`` (default: a new scratch path)."""
    archive = Archive(spark, path or new_scratch_path(spark, "archive"))
    archive.land(FETCHES.spread(spark, data_dir))
    return archive


def describe_responses(responses: DataFrame) -> DataFrame:
    """Return the size, JSON type and element count (arrays only) of each saved response."""
    element_count = F.when(F.col("kind") == "array", F.size(items(F.col("payload"))))
    return responses.withColumn("kind", json_kind(F.col("payload"))).select(
        "feed_id",
        "ds",
        "object_key",
        F.octet_length("payload").cast("long").alias("size_bytes"),
        "kind",
        element_count.cast("long").alias("elements"),
    )


def archive_snapshots(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Archive and return the latest valid response per feed and logical date."""
    archive = archive_recorded_fetches(spark, data_dir, archive_path)
    return archive.read().select("feed_id", "ds", "object_key", "fetch_id", "payload")


def snapshot_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses and return the archive's feed counts and total bytes per date."""
    return (
        archive_recorded_fetches(spark, data_dir)
        .read()
        .groupBy("ds", "object_key")
        .agg(
            F.count("*").alias("feeds"),
            F.count_if("has_elements").alias("publishable"),
            F.sum(F.octet_length("payload")).alias("size_bytes"),
        )
    )


def snapshot_read(
    spark: SparkSession, data_dir: str, ds: date = START_DATE
) -> DataFrame:
    """Archive the responses and read back the snapshots for logical date ``ds``."""
    snapshots = archive_recorded_fetches(spark, data_dir).read(ds, ds)
    return snapshots.select("feed_id", "ds", "object_key", "payload")


def archive_export_sync(
    spark: SparkSession,
    data_dir: str,
    first_export: datetime = datetime(2025, 2, 12, 8, tzinfo=UTC),
    archive_path: str | None = None,
    store_location: str | None = None,
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
) -> DataFrame:
    """Sync the archive to an object store as of ``first_export`` and again after the last fetch.

    Returns each object's size and checksum, read back from the store, and the second sync's action.
    """
    archive = Archive(spark, archive_path or new_scratch_path(spark, "archive"))
    location = store_location or new_scratch_path(spark, "store")
    store = ObjectStore.at(spark, location, endpoint, access_key, secret_key)
    before_first_export = F.col("fetched_at") < first_export
    for period_filter in (before_first_export, ~before_first_export):
        archive.land(FETCHES.spread(spark, data_dir).filter(period_filter))
        exported = sync_response_files(archive.read(), store)
    return with_size_and_checksum(exported, store).select(
        "feed_id", "ds", "object_path", "size_bytes", "checksum", "action"
    )
