"""Download daily feed responses in parallel on the executors."""

import time
from collections.abc import Iterator
from datetime import UTC, date, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.functions.jsontext import is_json
from quotemill.workspace import materialize

_RESPONSE_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.binary(),
        "error_text": pa.string(),
    }
)


def download_responses(
    feeds: DataFrame,
    ds: date,
    attempts: int = 3,
    timeout: float = 30,
    pause: float = 10,
) -> DataFrame:
    """Request the ``url`` of each ``feed_id`` and return one fetch per feed for the date ``ds``.

    Each request is tried up to ``attempts`` times, ``pause`` seconds apart. A failed request or
    non-JSON response sets ``error_text``; it neither stops other feeds nor overwrites an archived
    snapshot. The result is materialized because recomputing it would download different prices.
    """

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feed in batch.to_pylist():
                result = request_with_retries(feed["url"], attempts, timeout, pause)
                response = {**feed, **result, "fetched_at": datetime.now(UTC)}
                yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)

    num_partitions = 4 * feeds.sparkSession.sparkContext.defaultParallelism
    payload = F.col("body").cast("string")
    json_error = F.when(~is_json(payload), "a response that is not JSON")
    fetches = (
        feeds.select("feed_id", "url")
        .repartition(num_partitions, "feed_id")
        .mapInArrow(download_partition, from_arrow_schema(_RESPONSE_SCHEMA))
        .select(
            F.xxhash64("feed_id", "fetched_at").alias("fetch_id"),
            "feed_id",
            F.lit(ds).alias("ds"),
            "fetched_at",
            payload.alias("payload"),
            F.coalesce("error_text", json_error).alias("error_text"),
        )
    )
    return materialize(fetches, "downloads")


def request_with_retries(
    url: str, attempts: int, timeout: float, pause: float
) -> dict[str, bytes | str]:
    """Request ``url`` and return the response ``body`` or the last attempt's ``error_text``."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return {"body": response.read()}
    except (OSError, HTTPException, ValueError) as error:
        if attempts <= 1 or not _is_retryable(error):
            return {"error_text": f"{type(error).__name__}: {error}"}
    time.sleep(pause)
    return request_with_retries(url, attempts - 1, timeout, pause)


def _is_retryable(error: Exception) -> bool:
    """Return whether the error may be transient, so that a retry could succeed."""
    if isinstance(error, HTTPError):
        return error.code >= 500 or error.code == HTTPStatus.TOO_MANY_REQUESTS
    return not isinstance(error, ValueError)
