"""Helpers for reading and writing the corpus and joining per-document results back to it."""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.session import session_settings
from quotemill.sources.tables import InputTable
from quotemill.workspace import new_scratch_path

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with enough partitions to use every core."""
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    return InputTable(name, schema).spread(spark, data_dir)


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key(*extra_columns: Column) -> Column:
    """Build a join ``key`` that distinguishes documents even if ids are null or duplicated.

    The key is deterministic and matches only for rows with the same id, text and ``extra_columns``.
    """
    # Match the stored key's type exactly so joins need no cast and preserve the partitioning.
    return (
        F.struct("doc_id", F.xxhash64(text_bytes(), *extra_columns))
        .cast(KEY_TYPE)
        .alias("key")
    )


def to_keyed_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Key each document by `row_key`, nesting its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(*extra_columns), F.struct("*").alias("row"))


def join_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``rows`` on ``key``. A shuffle hash join avoids sorting the texts."""
    return rows.join(results.hint("shuffle_hash"), "key", "left")


def restore_documents(rows: DataFrame, text: Column) -> DataFrame:
    """Reverse `to_keyed_rows`, updating the text and any ``n_chars`` column where ``text`` is not null."""
    has_n_chars = "n_chars" in rows.schema["row"].dataType.names
    rows = rows.select("row", text.cast("string").alias("text"))
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if has_n_chars:
        row = row.withField("n_chars", F.coalesce(F.length("text"), "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add each row's global ``position`` across the source files of ``df``, ordered by part number.

    This recovers the write order of a sorted table. The position is null if ``df`` is not file-backed.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("position", F.lit(None).cast("long"))
    rows = df.select(metadata["file_path"], metadata["row_index"], F.struct("*"))
    rows = rows.toDF("file", "index", "row")
    # Only one row per file, like the file listing that Spark already holds for the scan.
    row_counts = rows.groupBy("file").agg((F.max("index") + 1).alias("size"))
    # Part numbers are only padded to five digits, so sorting by file name is wrong for large tables.
    part_number = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    end_offset = F.sum("size").over(Window.orderBy(part_number, "file"))
    start_offsets = row_counts.select(
        "file", (end_offset - F.col("size")).alias("start")
    )
    indexed_row = F.col("row").withField("position", F.col("start") + F.col("index"))
    return (
        rows.join(F.broadcast(start_offsets), "file")
        .select(indexed_row.alias("row"))
        .select("row.*")
    )


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory to truncate lineage and avoid recomputation."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write and return a new Parquet table, using small Arrow batches and cleaning up shuffle files."""
    with session_settings(rows.sparkSession, _LOW_RESOURCE_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
