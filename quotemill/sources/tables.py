"""The five input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.schema import TICKER_COLUMNS, history_schema
from quotemill.sources import files
from quotemill.sources.parquet import to_nullable_schema

_SPLIT_BYTES = 128 * 2**20
_BATCH_BYTES_PER_CORE = 2 * _SPLIT_BYTES


@dataclass(frozen=True)
class InputTable:
    """A named table with a fixed schema."""

    name: str
    schema: StructType | str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the table's size on disk in bytes."""
        return files.get_disk_usage(spark, self.path(data_dir))[1]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, dropping any discovered partition columns that are not in its schema."""
        return self._files(spark, data_dir).to(to_nullable_schema(self.schema))

    def spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with enough parallelism for CPU-bound work, such as parsing JSON.

        The table is repartitioned only if it has fewer input splits than there are cores.
        """
        return self._on_all_cores(self._files(spark, data_dir), data_dir)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table's files in no particular order, repartitioning as in `spread`."""
        reader = spark.readStream.option(
            "maxBytesPerTrigger", get_target_batch_bytes(spark)
        )
        path = self.path(data_dir)
        if not files.is_folder(spark, path):
            # The file stream source only accepts a single file through a glob pattern.
            path = f"{data_dir}/{{{self.name}.parquet}}"
        return self._on_all_cores(reader.schema(self.schema).parquet(path), data_dir)

    def append(self, df: DataFrame, data_dir: str) -> None:
        """Conform ``df`` to the table's schema and append it as new files."""
        df.to(to_nullable_schema(self.schema)).write.mode("append").parquet(
            self.path(data_dir)
        )

    def _files(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def _on_all_cores(self, df: DataFrame, data_dir: str) -> DataFrame:
        cores = df.sparkSession.sparkContext.defaultParallelism
        file_count, size_bytes = files.get_disk_usage(
            df.sparkSession, self.path(data_dir)
        )
        if max(file_count, size_bytes // _SPLIT_BYTES) < cores:
            # Partitioning by row index avoids key skew and the sort that round-robin requires.
            df = df.repartition(cores, F.col("_metadata.row_index"))
        return df.to(to_nullable_schema(self.schema))


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size for this cluster, in bytes on disk."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


FETCHES = InputTable(
    "snapshot_fetches",
    "fetch_id bigint, feed_id bigint, ds date, fetched_at timestamp, payload string",
)
MESSAGES = InputTable(
    "ticker_messages",
    "msg_offset bigint, feed_id bigint, published_at timestamp, value binary",
)
HISTORY = InputTable("ticker_history", history_schema(TICKER_COLUMNS))
BATCH_LOG = InputTable(
    "batch_log",
    "run_id bigint, feed_id bigint, batch_id bigint, logged_at timestamp, status string, "
    "first_offset bigint, last_offset bigint, error_text string",
)
PAIRS = InputTable(
    "trading_pairs",
    "symbol string, base_asset string, quote_asset string, replaced_by string",
)
