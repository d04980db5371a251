"""Incremental table for streaming jobs, stored as per-batch deltas with periodic compaction."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.sources import files
from quotemill.sources.parquet import to_nullable_schema, create_empty_dataframe
from quotemill.streaming.job import MicroBatch

# Session config key and default for the number of same-level runs compacted into a larger run.
FAN_IN_CONF_KEY = "spark.quotemill.compactionFanIn"
_DEFAULT_FAN_IN = 8
_MAX_LISTED_CLUSTERS = 1024


class DeltaTable:
    """Merge-on-read table: each micro-batch writes a delta, and reads merge them with ``combine``.

    Compaction is tiered. With the default fan-in, every 8th batch is merged with the previous 7,
    every 64th with the previous 63, and so on. Each row is rewritten only a logarithmic number of
    times, and the number of active runs stays small. A batch writes to an inactive directory and
    then commits by updating a pointer, so retries are idempotent and a crash leaves the table
    unchanged.

    Files are sorted by ``cluster``, an integer derived from the row's key, so looking up a few
    clusters reads only a few Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        cluster: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = to_nullable_schema(schema)
        self._combine = combine
        self._cluster = cluster
        fan_in = int(spark.conf.get(FAN_IN_CONF_KEY, None) or _DEFAULT_FAN_IN)
        self._state = files.AtomicPointer(
            spark, path, {"batches": 0, "fan_in": fan_in, "stream": None}
        )

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        """Write the delta for ``batch``. Must be called for every batch, even an empty one."""
        state = self._state.get()
        if state["stream"] not in (None, batch.stream_id):
            raise ValueError(f"{self._path} belongs to a stream with other progress")
        *retained_runs, target_run = self._runs(batch.batch_id + 1, state["fan_in"])
        runs_to_compact = [
            run
            for run in self._runs(batch.batch_id, state["fan_in"])
            if run not in retained_runs
        ]
        df = df.to(self._schema)
        if runs_to_compact:
            df = self._combine(
                df.unionByName(self._read(runs_to_compact).drop("cluster"))
            )
        if self._cluster is not None:
            df = df.withColumn("cluster", self._cluster.cast("long"))
            df = df.hint("rebalance", "cluster") if runs_to_compact else df
            df = df.sortWithinPartitions("cluster")
        df.write.mode("overwrite").parquet(target_run)
        self._state.set(
            {**state, "batches": batch.batch_id + 1, "stream": batch.stream_id}
        )

    def before(self, batch: MicroBatch, clusters_df: DataFrame) -> DataFrame:
        """Return unmerged rows written before ``batch`` for at least the requested clusters."""
        runs = self._runs(batch.batch_id, self._state.get()["fan_in"])
        clusters_df = clusters_df.toDF("cluster").distinct()
        cluster_rows = clusters_df.take(_MAX_LISTED_CLUSTERS + 1) if runs else []
        if not cluster_rows:
            return create_empty_dataframe(self._spark, self._schema)
        if len(cluster_rows) <= _MAX_LISTED_CLUSTERS:
            predicate = F.expr(
                f"cluster IN ({', '.join(str(row.cluster) for row in cluster_rows)})"
            )
        else:
            bounds = clusters_df.agg(F.min("cluster"), F.max("cluster")).first()
            predicate = F.col("cluster").between(*bounds)
        return self._read(runs).filter(predicate).drop("cluster")

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        state = self._state.get()
        runs = self._runs(state["batches"], state["fan_in"])
        return self._combine(self._read(runs).drop("cluster"))

    def _runs(self, num_batches: int, fan_in: int) -> list[str]:
        """Return the run directories holding the first ``num_batches`` batches, oldest first.

        Each digit of ``num_batches`` in base ``fan_in`` is the number of runs at that level.
        """
        runs, level = [], 0
        while num_batches:
            num_batches, num_runs = divmod(num_batches, fan_in)
            runs[:0] = [
                f"{self._path}/level-{level}-run-{run}" for run in range(num_runs)
            ]
            level += 1
        return runs

    def _read(self, runs: list[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add("cluster", "long")
        if not runs:
            return create_empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*runs)
