from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quotemill.llm.corpus import stored, tokenizer_file, with_file_position
from quotemill.llm.pieces import DEFAULT_MODEL
from tests.llm.support import (
    make_document,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples


def test_each_stage_changes_only_targeted_documents(spark):
    shared_passage = generate_text(900, 55)
    long_text = generate_text(901, 3000)
    clean_rows = [
        *make_documents(
            (generate_text(n, 80) for n in range(200, 260)), 200, "dominant"
        ),
        *make_documents((generate_text(n, 80) for n in range(260, 270)), 260, "b"),
        make_document(300, long_text),
    ]
    dirty_rows = make_documents(
        ["spam and eggs " * 30, clean_rows[0]["text"], f"{long_text} appendix"], 301
    )
    dirty_rows += make_documents(
        (f"{generate_text(n, 100)}\n{shared_passage}" for n in (304, 305)), 304
    )
    input_df = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows + make_edge_case_documents(5000))
    )

    stage_outputs, docs = [], input_df
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(spark, docs, "")
        if stage is corpus_pipeline.mix_sources:
            mix_order = collect_records(docs)
        docs = stored(docs, name)
        stage_outputs.append(collect_records(docs))
    *text_outputs, encoded = stage_outputs
    filtered, deduplicated, trimmed, mixed = (
        Counter((row["doc_id"], row["text"]) for row in rows) for rows in text_outputs
    )

    assert 301 not in {doc_id for doc_id, _ in filtered}
    assert sorted(doc_id for doc_id, _ in filtered - deduplicated) == [101, 302, 303]
    assert sorted(trimmed - deduplicated) == [
        (n, f"{generate_text(n, 100)}\n") for n in (304, 305)
    ]
    assert all(trimmed[row["doc_id"], row["text"]] == 1 for row in clean_rows)
    assert mixed < trimmed and all(200 <= doc_id < 260 for doc_id, _ in trimmed - mixed)
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(DEFAULT_MODEL))
    assert (
        Counter((row["doc_id"], tokenizer.decode(row["ids"])) for row in encoded)
        == mixed
    )
    encoded_order = sorted((row["position"], row["doc_id"]) for row in encoded)
    assert encoded_order == [
        (position, row["doc_id"]) for position, row in enumerate(mix_order)
    ]


def test_in_memory_rows_are_encoded_with_null_position(spark):
    df = documents(spark, [make_document(None, None, None)])
    encoded_df = corpus_pipeline.encode_pieces(spark, df, "")
    assert collect_sorted_tuples(encoded_df) == [(None, None, None, [], 0, True)]


def test_positions_follow_numeric_part_file_order(spark, tmp_path):
    parts = [7, 20_000, 99_999, 100_000]
    for part in parts:
        pq.write_table(
            pa.table({"doc_id": [part]}), tmp_path / f"part-{part:05}-c000.parquet"
        )
    indexed_df = with_file_position(spark.read.parquet(str(tmp_path)))
    assert collect_sorted_tuples(indexed_df, "position", "doc_id") == list(
        enumerate(parts)
    )


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_prints_output_path(spark, tiny_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("all", lambda spark, docs, sf_dir: docs)]
    )
    corpus_pipeline.main(["--tables", tiny_dir, "--folder", str(tmp_path)])
    [output_path] = tmp_path.glob("all-*")
    assert str(output_path) in capsys.readouterr().out
