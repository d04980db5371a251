"""Read and write raw responses as plain files at ``<folder>/<feed_id>/<yyyy-MM-dd>.json``."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.tickers import object_key
from quotemill.operators.lookup import LookupTable
from quotemill.sources import files
from quotemill.sources.object_store import ObjectStore

_FEED_PATH_PATTERN = r"/(-?\d+)/[^/]+\z"
_DATE_FILENAME_PATTERN = r"\A(\d{4}-\d\d-\d\d)\.json\z"


def read_response_files(
    spark: SparkSession, folder: str, feed_id: int | None = None
) -> DataFrame:
    """Read each file as one unvalidated fetch, with the file name as ``object_key``.

    The feed and date are parsed from the path, and files missing either are skipped. Pass
    ``feed_id`` for a flat folder of one feed's files. ``fetch_id`` and ``fetched_at`` are derived
    from the file's modification time.
    """
    raw_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    file_name = F.col("_metadata.file_name")
    modified_at = F.col("_metadata.file_modification_time")
    path_feed_id = F.regexp_extract("_metadata.file_path", _FEED_PATH_PATTERN, 1)
    return raw_df.select(
        F.unix_millis(modified_at).alias("fetch_id"),
        (path_feed_id if feed_id is None else F.lit(feed_id))
        .try_cast("long")
        .alias("feed_id"),
        F.regexp_extract(file_name, _DATE_FILENAME_PATTERN, 1)
        .try_cast("date")
        .alias("ds"),
        modified_at.alias("fetched_at"),
        F.col("value").alias("payload"),
        file_name.alias("object_key"),
    ).dropna(subset=["feed_id", "ds"])


def write_response_files(snapshots: DataFrame, folder: str) -> None:
    """Write each ``payload`` to its own file. Expects one row per feed and date."""
    files.make_folder(snapshots.sparkSession, folder)
    _upload_snapshots(snapshots, ObjectStore.at(snapshots.sparkSession, folder))


def sync_response_files(snapshots: DataFrame, store: ObjectStore) -> DataFrame:
    """Upload only the snapshots that are missing from ``store`` or whose checksum differs.

    Returns each snapshot's ``object_path`` and ``action`` (created, replaced or kept). The plan
    is materialized before any upload, so task retries cannot change the reported actions.
    """
    stored_checksum = F.col("stored.checksum")
    action = (
        F.when(stored_checksum.isNull(), "created")
        .when(stored_checksum != F.col("checksum"), "replaced")
        .otherwise("kept")
    )
    join_keys = ["feed_id", "ds"]
    source_df = snapshots.select(
        *join_keys, _object_path(), F.sha2("payload", 256).alias("checksum")
    )
    plan = source_df.withColumn("stored", _object_stats(store))
    plan = LookupTable.store(
        plan.select(*join_keys, "object_path", action.alias("action")), "export-plan"
    )
    changes = LookupTable(
        plan.table.filter(F.col("action") != "kept").select(join_keys), plan.measures
    )
    _upload_snapshots(
        changes.join(snapshots.select(*join_keys, "payload"), join_keys), store
    )
    return plan.table


def with_size_and_checksum(objects: DataFrame, store: ObjectStore) -> DataFrame:
    """Read each ``object_path`` from ``store`` and add ``size_bytes`` and SHA-256 ``checksum``."""
    return objects.withColumn("stored", _object_stats(store)).select(
        *objects.columns, "stored.*"
    )


def _object_path() -> Column:
    return F.concat_ws("/", "feed_id", object_key(F.col("ds"))).alias("object_path")


def _object_stats(store: ObjectStore) -> Column:
    stats_type = pa.struct({"size_bytes": pa.int64(), "checksum": pa.string()})

    def compute_stats(content: bytes | None) -> tuple[int, str] | None:
        return None if content is None else (len(content), sha256(content).hexdigest())

    @F.arrow_udf("size_bytes bigint, checksum string")
    def compute_stats_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        connection = store.connect()
        for paths in batches:
            yield pa.array(
                [compute_stats(connection.get(path)) for path in paths.to_pylist()],
                stats_type,
            )

    return compute_stats_udf("object_path")


def _upload_snapshots(snapshots: DataFrame, store: ObjectStore) -> None:
    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = store.connect()
        for batch in batches:
            for path, payload in zip(*batch.columns):
                connection.put(path.as_py(), payload.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    uploads = snapshots.select(_object_path(), "payload")
    uploads.mapInArrow(upload_partition, "files long").write.format("noop").mode(
        "append"
    ).save()
