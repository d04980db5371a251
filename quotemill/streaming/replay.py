"""Replay a recorded table through a streaming job, optionally in its original arrival order."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sources import files
from quotemill.sources.tables import MESSAGES, InputTable, get_target_batch_bytes
from quotemill.streaming.job import StreamJob
from quotemill.workspace import new_scratch_path


class Replay:
    """Partitions rows into numbered slices and feeds them to ``stream`` one slice at a time.

    A file stream does not guarantee ordering on its own. Releasing each slice only after the job
    has drained the previous one makes each slice exactly one micro-batch.
    """

    def __init__(self, rows: DataFrame, slice_index: Column):
        self._spark = rows.sparkSession
        base_path = new_scratch_path(self._spark, "replay")
        self._waiting = f"{base_path}/waiting"
        rows.withColumn("slice", slice_index).write.partitionBy("slice").parquet(
            self._waiting
        )
        self.slices = sorted(
            map(int, files.list_partition_values(self._spark, self._waiting, "slice"))
        )
        self._arrived = f"{base_path}/arrived"
        files.make_folder(self._spark, self._arrived)
        reader = self._spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._arrived)

    def arrivals(self) -> Iterator[int]:
        """Move each non-empty slice into the stream's source directory and yield its index."""
        for index in self.slices:
            staged_path = f"{self._waiting}/slice={index}"
            files.move(self._spark, staged_path, f"{self._arrived}/slice-{index}")
            yield index


def time_slice_index(time_col: Column, boundaries: Sequence[datetime | int]) -> Column:
    """Return each row's slice index: the number of ``boundaries`` at or before ``time_col``."""
    return (
        F.size(F.filter(F.lit(list(boundaries)), lambda boundary: time_col >= boundary))
        if boundaries
        else F.lit(0)
    )


def run_ordered_replay(
    job_factory: Callable[[SparkSession, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    """Run a new job over the recorded messages in publish order and return its result.

    The table is split into at least two equally sized micro-batches, with a restart after each.
    """
    num_slices = 2 + MESSAGES.size(spark, data_dir) // get_target_batch_bytes(spark)
    quantiles = [index / num_slices for index in range(1, num_slices)]
    published_micros = F.unix_micros("published_at")
    boundaries = (
        MESSAGES.read(spark, data_dir)
        .agg(F.percentile_approx(published_micros, quantiles))
        .first()[0]
    )
    replay = Replay(
        MESSAGES.spread(spark, data_dir),
        time_slice_index(published_micros, boundaries or ()),
    )
    job = job_factory(spark, new_scratch_path(spark, "stream"))
    for _ in replay.arrivals():
        job.drain(replay.stream)
    return job.result()


def run_unordered_stream(
    job_factory: Callable[[SparkSession, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    table: InputTable = MESSAGES,
) -> DataFrame:
    """Run a new order-independent job directly over a recorded table, without staging a copy."""
    job = job_factory(spark, new_scratch_path(spark, "stream"))
    job.drain(table.stream(spark, data_dir))
    return job.result()
