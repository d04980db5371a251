"""Persist topic messages beyond the retention period, for audits and replays."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.parquet import BatchTable
from quotemill.sources.tables import MESSAGES
from quotemill.streaming.job import MicroBatch, StreamJob


class TopicRecorder(StreamJob):
    """Writes a topic's raw messages to the recorded messages table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._messages = BatchTable(spark, MESSAGES.path(folder), MESSAGES.schema)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Append the batch to the messages table."""
        self._messages.append(batch_df, batch.name)

    def result(self) -> DataFrame:
        """Return all recorded messages."""
        return self._messages.read()
