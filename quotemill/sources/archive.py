"""The archive of raw responses: one JSON document per feed and logical date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.jsontext import has_elements
from quotemill.functions.tickers import object_key
from quotemill.operators.snapshots import get_latest_fetches, filter_valid_fetches
from quotemill.sources import files
from quotemill.sources.parquet import PartitionedTable

_SCHEMA = (
    "feed_id bigint, ds date, bucket bigint, fetch_id bigint, fetched_at timestamp, "
    "has_elements boolean, payload string"
)
_CORES_PER_BUCKET = 8


class Archive:
    """A Parquet table of raw payloads, partitioned by logical date and feed hash bucket.

    The number of ``buckets`` is fixed on the first write. The default scales with cluster size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self._wanted_buckets = buckets
        self._table = PartitionedTable(spark, path, _SCHEMA, "ds", "bucket")

    def land(self, fetches: DataFrame, validated: bool = False) -> None:
        """Upsert valid responses, keeping the latest one per feed and date.

        Only the affected partitions are rewritten, and other feeds in them are preserved. Runs are
        idempotent and order-independent. Invalid JSON never overwrites a stored response; pass
        ``validated`` if it has already been filtered out.
        """
        valid_df = (
            fetches if validated else filter_valid_fetches(fetches)
        ).withColumns(
            {
                "bucket": F.pmod(F.xxhash64("feed_id"), F.lit(self._buckets())),
                "has_elements": has_elements(F.col("payload")),
            }
        )
        self._table.merge(
            valid_df.select(self._table.schema.names),
            lambda existing, updates: get_latest_fetches(updates.unionByName(existing)),
        )

    def dates(self, start: date | None = None, end: date | None = None) -> list[date]:
        """Return the sorted logical dates with data, from ``start`` to ``end`` inclusive."""
        archived_dates = map(date.fromisoformat, self._table.partitions())
        return sorted(
            day for day in archived_dates if (start or day) <= day <= (end or day)
        )

    def missing_dates(self, start: date, end: date) -> list[date]:
        """Return the sorted logical dates with no data, from ``start`` to ``end`` inclusive."""
        expected_dates = {
            start + timedelta(days) for days in range((end - start).days + 1)
        }
        return sorted(expected_dates.difference(self.dates()))

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read snapshots from ``start`` to ``end`` inclusive, without listing other partitions."""
        snapshots = self._table.read(self.dates(start, end) if start or end else None)
        return snapshots.drop("bucket").withColumn(
            "object_key", object_key(F.col("ds"))
        )

    def _buckets(self) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        num_buckets = self._wanted_buckets or max(1, cores // _CORES_PER_BUCKET)
        return int(
            files.write_if_absent(
                self.spark, f"{self._table.path}/_buckets", str(num_buckets)
            )
        )
