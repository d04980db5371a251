"""Building blocks for streaming jobs: directory layout, checkpoints and idempotent micro-batches."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quotemill.sources.parquet import to_nullable_schema, create_empty_dataframe
from quotemill.workspace import scratch_scope


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch identifier that is stable when the batch is reprocessed after a restart."""

    stream_id: str
    batch_id: int

    @property
    def name(self) -> str:
        """A name that is unique across checkpoints, each of which numbers its batches from 0."""
        return f"{self.stream_id}-{self.batch_id}"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and outputs under one ``folder``.

    Spark reprocesses the last micro-batch if the job stopped before committing it, so `process`
    must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Process and write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        stream_df: DataFrame,
        until_drained: bool = False,
        trigger_interval: str = "0 seconds",
    ) -> StreamingQuery:
        """Start or resume the job.

        Unless ``until_drained`` is set, the query runs until stopped, with at most one micro-batch
        per ``trigger_interval``. Longer intervals produce fewer, larger files.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(self.spark):
                self.process(batch_df, MicroBatch(stream_id, batch_id))

        trigger = (
            {"availableNow": True}
            if until_drained
            else {"processingTime": trigger_interval}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .queryName(f"{type(self).__name__} in {self.folder}")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, until_drained=True).awaitTermination()

    def is_stopping(self, batch: MicroBatch) -> bool:
        """Return whether a stop has been requested for the query running ``batch``."""
        queries = self.spark.streams.active
        return any(
            query.id == batch.stream_id and not query.isActive for query in queries
        )


class StateTable:
    """A table that persists state between micro-batches.

    Spark's per-key stateful operators process all rows for a key in one task. State stored as a
    table supports ordinary joins and aggregations, so hot keys need no special handling. Batches
    alternate between two slots, so a retried batch reads the same state as its first attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = to_nullable_schema(schema)

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the state saved by the previous batch."""
        if batch.batch_id == 0:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._slot(batch.batch_id - 1)
        )

    def save(self, state_df: DataFrame, batch: MicroBatch) -> None:
        """Save ``state_df`` as the state for the next batch."""
        state_df.select(self.schema.names).write.mode("overwrite").parquet(
            self._slot(batch.batch_id)
        )

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % 2}"
