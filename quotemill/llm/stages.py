"""Run a corpus through a pipeline of checkpointed stages that can resume after an interruption.

Each stage attempt writes to its own directory, and a journal records the completed ones. Partial
output is therefore never read, and nothing has to be deleted or overwritten.
"""

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import corpus
from quotemill.sources import files
from quotemill.workspace import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_REPORT_SCHEMA = "number int, stage string, documents bigint, bytes bigint, seconds double, path string"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Apply the named ``stages`` to ``<data_dir>/documents.parquet`` and return the last result.

    Each result is stored under ``folder``, and the stage's scratch tables are then freed. A later
    call with that folder skips the leading stages that finished under the same names, provided the
    input still has the same path, number of files and size. Rename a stage to have it and those
    after it run again. A folder takes one run at a time.
    """
    source_path = f"{data_dir}/documents.parquet"
    signature = [
        files.absolute_uri(spark, source_path),
        *files.get_disk_usage(spark, source_path),
    ]
    journal = _open_journal(spark, output_dir)
    completed = [entry for entry in journal.get() if entry["origin"] == signature]

    docs = corpus.read_table(spark, data_dir)
    for i, (name, stage) in enumerate(stages):
        if i < len(completed) and completed[i]["stage"] == name:
            docs = spark.read.parquet(f"{output_dir}/{completed[i]['table']}")
            continue
        table = f"{files.validate_folder_name(name)}-{uuid.uuid4().hex}"
        start = time.monotonic()
        with scratch_scope(spark):
            docs = corpus.write_table(
                stage(spark, docs, data_dir), f"{output_dir}/{table}"
            )
        elapsed = round(time.monotonic() - start, 1)
        completed[i:] = [
            {"stage": name, "table": table, "origin": signature, "seconds": elapsed}
        ]
        journal.set(completed)
    return docs


def stage_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Report the row count, size, duration and path of each completed stage in ``output_dir``."""
    rows = []
    for stage_number, entry in enumerate(_open_journal(spark, output_dir).get(), 1):
        path = f"{output_dir}/{entry['table']}"
        output_stats = (
            spark.read.parquet(path).count(),
            files.get_disk_usage(spark, path)[1],
        )
        rows.append(
            (stage_number, entry["stage"], *output_stats, entry["seconds"], path)
        )
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def _open_journal(spark: SparkSession, output_dir: str) -> files.AtomicPointer:
    return files.AtomicPointer(spark, output_dir, initial=[])
