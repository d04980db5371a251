import pytest
from pyspark.sql import functions as F

from quotemill.llm import corpus
from quotemill.llm.stages import run_stages, stage_report
from quotemill.sources import files
from tests.llm.support import documents, make_documents
from tests.support import collect_sorted_tuples


@pytest.fixture
def data_dir(spark, tmp_path):
    documents(spark, make_documents("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def make_drop_stage(doc_id, calls):
    def stage(spark, docs, data_dir):
        calls.append(doc_id)
        return docs.filter(F.col("doc_id") != doc_id)

    return f"without-{doc_id}", stage


def crashing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("made to crash").cast("string"))


def test_run_resumes_after_last_completed_stage(spark, data_dir):
    calls, run_dir = [], f"{data_dir}/run"
    with pytest.raises(Exception, match="made to crash"):
        run_stages(
            spark,
            [make_drop_stage(0, calls), ("without-1", crashing)],
            data_dir,
            run_dir,
        )
    for _ in range(2):
        result_df = run_stages(
            spark,
            [make_drop_stage(0, calls), make_drop_stage(1, calls)],
            data_dir,
            run_dir,
        )
    assert (calls, collect_sorted_tuples(result_df, "doc_id")) == ([0, 1], [(2,), (3,)])
    report = collect_sorted_tuples(
        stage_report(spark, run_dir), "number", "stage", "documents"
    )
    assert report == [(1, "without-0", 3), (2, "without-1", 2)]


def test_changed_stage_or_input_invalidates_checkpoints(spark, data_dir):
    calls, run_dir = [], f"{data_dir}/run"
    run_stages(
        spark, [make_drop_stage(0, calls), make_drop_stage(1, calls)], data_dir, run_dir
    )
    changed_stages = [make_drop_stage(2, calls), make_drop_stage(1, calls)]
    assert collect_sorted_tuples(
        run_stages(spark, changed_stages, data_dir, run_dir), "doc_id"
    ) == [(0,), (3,)]
    documents(spark, make_documents("e", 4)).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert collect_sorted_tuples(
        run_stages(spark, changed_stages, data_dir, run_dir), "doc_id"
    ) == [(0,), (3,), (4,)]
    assert calls == [0, 1, 2, 1, 2, 1]


def test_scratch_tables_are_deleted_after_stage_output_is_written(spark, data_dir):
    scratch_files = []

    def stage(spark, docs, data_dir):
        materialized_df = corpus.stored(docs, "copy")
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    assert (
        run_stages(spark, [("copy", stage)], data_dir, f"{data_dir}/run").count() == 4
    )
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
