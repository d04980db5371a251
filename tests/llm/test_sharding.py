import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quotemill.llm.sharding import assign_shards, shard_manifest, write_shards
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_records, collect_sorted_tuples


def size(row):
    return len((row["text"] or "").encode()) + 16


def assert_contiguous_slots(rows):
    counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def max_boundary_error(rows, num_shards):
    """Return the largest deviation, in bytes, of any shard boundary from an even split."""
    total_bytes = sum(map(size, rows))
    offsets = (
        sum(size(row) for row in rows if row["shard"] < shard)
        for shard in range(num_shards + 1)
    )
    return max(
        abs(offset - total_bytes * shard / num_shards)
        for shard, offset in enumerate(offsets)
    )


def test_sample_corpus_manifest_is_complete_and_balanced(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    manifest = collect_records(shard_manifest(spark, small_dir))
    rows = [{**row, "text": texts.pop(row["doc_id"])} for row in manifest]
    assert not texts
    assert all(row["size"] == size(row) for row in rows)
    assert all(row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in rows)
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}
    assert max_boundary_error(rows, 40) <= max(map(size, rows)) / 2
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_only_large_duplicate_groups_are_split_across_shards(spark, shards):
    texts = (
        ["the same text " * 3] * 2000
        + [generate_text(n, 8) for n in range(2000)] * 2
        + ["x" * 200]
    )
    rows = collect_records(
        assign_shards(documents(spark, make_documents(texts)), shards)
    )
    assert max_boundary_error(rows, shards) <= max(
        108, 0.001 * sum(map(size, rows)) / shards
    )
    assert_contiguous_slots(rows)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert all(
        len(shard_ids) == 1
        for text, shard_ids in shards_by_text.items()
        if text != texts[0]
    )


def test_edge_case_assignments_are_independent_of_input_partitioning(spark):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).withColumnsRenamed({"ids": "shard"})
    sharded_df = assign_shards(df, 5)
    assert sharded_df.columns == [*df.drop("shard").columns, "shard", "slot"]
    assert collect_sorted_tuples(
        sharded_df, "doc_id", "text", "key"
    ) == collect_sorted_tuples(df, "doc_id", "text", "key")
    assert_contiguous_slots(collect_records(sharded_df))
    assignment_columns = ("shard", "slot", "doc_id", "text")
    resharded_df = assign_shards(df.repartition(5, "text"), 5)
    assert collect_sorted_tuples(
        resharded_df, *assignment_columns
    ) == collect_sorted_tuples(sharded_df, *assignment_columns)


def test_documents_are_shuffled_once_and_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, make_documents(generate_text(n, 9) for n in range(300))), 3
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_empty_input(spark):
    assert collect_sorted_tuples(assign_shards(documents(spark, []), 40)) == []
