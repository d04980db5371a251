import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from quotemill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tests.llm.support import (
    ascii_lower,
    make_document,
    documents,
    reference_connected_components,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_rows, collect_sorted_tuples


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return reference_connected_components(fingerprints, edges)


def brute_force_groups(rows):
    fingerprints = [fingerprint(row["text"]) for row in rows]
    components = group_by_hamming_distance(list(set(fingerprints)), 3)
    min_doc_ids = {}
    for row, fp in zip(rows, fingerprints):
        if row["doc_id"] is not None:
            min_doc_ids[components[fp]] = min(
                row["doc_id"], min_doc_ids.get(components[fp], row["doc_id"])
            )
    return Counter(
        (row["doc_id"], f"{fp:016x}", min_doc_ids.get(components[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    expected = brute_force_groups(read_rows(tiny_dir, "documents"))
    assert Counter(collect_sorted_tuples(simhash_groups(spark, tiny_dir))) == expected


def test_edge_cases_match_brute_force(spark, no_broadcasts):
    rows = [
        *make_edge_case_documents(20_000),
        make_document(None, generate_text(100, 20_000) + " MORE"),
    ]
    actual = group_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert Counter(collect_sorted_tuples(actual)) == brute_force_groups(rows)


@pytest.mark.parametrize(
    "distance, bucket_rows", [(3, 1024), (3, 24), (1, 8), (6, 100)]
)
def test_pruning_and_bucket_splitting_preserve_connected_components(
    spark, tiny_batches, distance, bucket_rows
):
    rng, fingerprints = random.Random(distance), set()

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    for _ in range(300):
        fingerprints |= {
            (fp := rng.getrandbits(64)),
            flip_bits(fp, distance + rng.randrange(2)),
        }
    # These fingerprints share their upper 32 bits, which creates skewed buckets.
    for _ in range(150):
        fingerprints |= {
            (fp := rng.getrandbits(32)),
            flip_bits(fp, distance, range(32)),
        }
    nodes = [value - 2**63 for value in fingerprints]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node bigint")
    edges = collect_sorted_tuples(link_fingerprints(nodes_df, distance, bucket_rows))
    assert reference_connected_components(nodes, edges) == group_by_hamming_distance(
        nodes, distance
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    original = generate_text(1, 3000)
    rows = [
        make_document(None, original),
        make_document(7, original.upper()),
        make_document(5, f"{original} appendix"),
        *[make_document(8, generate_text(2, 40))] * 3,
        make_document(8, generate_text(3, 40)),
        *[make_document(None, generate_text(4, 40))] * 2,
        make_document(9, None),
        make_document(10, ""),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [rows[i] for i in (2, 3, 6, 7, 9)]
    assert Counter(collect_sorted_tuples(deduplicated_df, *rows[0])) == Counter(
        tuple(row.values()) for row in expected
    )


def test_empty_input(spark):
    assert collect_sorted_tuples(group_near_duplicates(documents(spark, []))) == []
