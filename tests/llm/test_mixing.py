from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm import pfair
from quotemill.llm.mixing import (
    mix_sources,
    mix_documents,
    compute_period_slots,
    source_mix,
    tempered_weights,
)
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples


def sources(spark, sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        (make_document(n, "x" * (n % 9 + 1), name) for n, name in enumerate(names)),
    )


def collect_by_position(mixed_df):
    return sorted(collect_records(mixed_df), key=lambda row: row["position"])


def assert_proportional_mix(schedule, weights):
    counts = Counter()
    for prefix_length, scheduled_source in enumerate(schedule, 1):
        counts[scheduled_source] += 1
        for source, weight in weights.items():
            assert (
                abs(
                    counts[source]
                    - Fraction(prefix_length * weight, sum(weights.values()))
                )
                < 1
            )


def assert_meets_deadlines(rows, weights):
    period, counts = sum(weights.values()), Counter()
    for slot, row in enumerate(rows):
        block = counts[row["source"]]
        weight = weights[row["source"]]
        release = block * period // weight
        deadline = -(-(block + 1) * period // weight)
        assert (row["position"], row["release"], row["deadline"]) == (
            slot,
            release,
            deadline,
        )
        assert release <= slot < deadline and row["weight"] == weight / period
        counts[row["source"]] += 1


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_sources_deviate_from_target_share_by_less_than_one_block(shares):
    slots = compute_period_slots(shares)
    schedule = sorted(
        (slot, source)
        for source, source_slots in enumerate(slots)
        for slot in source_slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(shares)))
    assert_proportional_mix([source for _, source in schedule], dict(enumerate(shares)))


@given(
    st.lists(
        st.builds(pfair.SourceGroup, st.integers(1, 30), st.integers(1, 4)),
        min_size=1,
        max_size=6,
    ),
    st.sets(st.integers(1, 199), max_size=30),
)
def test_arbitrarily_split_schedule_matches_earliest_deadline_first(groups, boundaries):
    shares = {
        (n, member): group.share
        for n, group in enumerate(groups)
        for member in range(group.size)
    }
    period = sum(shares.values())
    counts = Counter()
    expected = []
    for slot in range(200):
        released = [
            candidate
            for candidate in shares
            if counts[candidate] * period // shares[candidate] <= slot
        ]
        source = min(
            released,
            key=lambda candidate: -(
                -(counts[candidate] + 1) * period // shares[candidate]
            ),
        )
        expected.append((*source, counts[source]))
        counts[source] += 1
    group_counts, schedule = [0] * len(groups), []
    for start, end in pairwise([0, *sorted(boundaries), 200]):
        schedule += [
            assignment[:3]
            for assignment in pfair.turns(groups, list(group_counts), start, end)
        ]
        group_counts = pfair.resolve_end_state(
            groups, group_counts, pfair.estimate_end_state(groups, start, end), end
        )
    assert schedule == expected


def test_mix_matches_earliest_deadline_first_until_source_is_exhausted(spark):
    sizes = {"a": 300, "b": 40, "c": 50}
    weights = {"a": 7, "b": 3, "c": 1}
    df = sources(spark, {**sizes, "unwanted": 9, "weightless": 9})
    rows = collect_by_position(
        mix_sources(df, {**weights, "absent": 5, "weightless": 0})
    )
    counts, expected = Counter(), []
    while True:
        released = [
            source
            for source in weights
            if counts[source] * 11 // weights[source] <= len(expected)
        ]
        source = min(
            released,
            key=lambda candidate: -(
                -(counts[candidate] + 1) * 11 // weights[candidate]
            ),
        )
        if counts[source] == sizes[source]:
            break
        expected.append((len(expected), source, counts[source]))
        counts[source] += 1
    assert [(row["position"], row["source"], row["block"]) for row in rows] == expected
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert len({row["doc_id"] for row in rows}) == len(rows)


def test_long_mix_oversamples_small_sources_across_epochs(spark):
    df = sources(spark, {"a": 200, "b": 7})
    rows = collect_by_position(mix_sources(df, {"a": 0.7, "b": 0.3}, blocks=100))
    assert [row["position"] for row in rows] == list(range(100))
    assert_proportional_mix([row["source"] for row in rows], {"a": 7, "b": 3})
    small_source_rows = [
        (row["epoch"], row["doc_id"]) for row in rows if row["source"] == "b"
    ]
    assert small_source_rows == [
        (n // 7, small_source_rows[n % 7][1]) for n in range(30)
    ]


def test_supports_block_size_in_characters(spark):
    df = sources(spark, {"a": 400, "b": 400})
    rows = collect_by_position(
        mix_sources(df, {"a": 3, "b": 1}, block_size=50, size=F.col("n_chars"))
    )
    block_sizes = Counter()
    for row in rows:
        block_sizes[row["slot"], row["source"]] += row["n_chars"]
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    assert all(abs(size - 50) < 9 for size in block_sizes.values())
    assert_proportional_mix([source for _, source in block_sizes], {"a": 3, "b": 1})


def test_tempering_downsamples_dominant_source_and_keeps_tiny_sources_separate(spark):
    df = sources(spark, {"hot": 2700, "b": 200, "c": 98, "tiny": 1, None: 1})
    weights_df = tempered_weights(df)
    quotas = {"hot": 1273, "b": 200, "c": 98, "tiny": 1, None: 1}
    assert dict(weights_df.collect()) == quotas
    rows = collect_by_position(mix_sources(df, weights_df))
    # One full period, plus the five slots of the next period before "b" is scheduled.
    assert Counter(row["source"] for row in rows) == {**quotas, "hot": 1273 + 5}
    assert_meets_deadlines(rows, quotas)


def test_long_tail_sources_are_not_downsampled(spark):
    tail_sizes = {f"small{n}": 10 for n in range(2000)}
    df = sources(spark, {"hot": 10_000, **tail_sizes})
    rows = collect_by_position(mix_sources(df, tempered_weights(df)))
    # The mean source size is 14.99 rows, and "hot" gets the first slot of the next period.
    assert Counter(row["source"] for row in rows) == {"hot": 387 + 1, **tail_sizes}
    assert len({row["doc_id"] for row in rows}) == len(rows)
    assert_meets_deadlines(rows, {"hot": 387, **tail_sizes})


def test_weights_dataframe_excludes_unlisted_sources_and_rejects_invalid_weights(spark):
    def make_weights_df(*rows):
        return spark.createDataFrame(list(rows), "source string, weight double")

    df = sources(spark, {"": 4, None: 2, "unwanted": 3, "weightless": 3})
    weights_df = make_weights_df(
        ("", 2.0), (None, 1.0), ("weightless", 0.0), ("absent", 5.0)
    )
    rows = collect_by_position(mix_sources(df, weights_df, blocks=9))
    assert [row["source"] for row in rows] == ["", "", None] * 3
    for weight in (-1.0, 0.5, float("inf"), None):
        with pytest.raises(ValueError, match="weights"):
            mix_sources(df, make_weights_df(("", weight)))


@pytest.mark.parametrize("form", ["counts", "decimals", "table"])
def test_large_and_high_precision_weights_are_not_rounded(spark, form):
    sizes = {"a": 20_001, "b": 19_960, "c": 39}
    weights = {
        "counts": sizes,
        "decimals": {name: size / 40_000 for name, size in sizes.items()},
        "table": spark.createDataFrame(
            list(sizes.items()), "source string, weight long"
        ),
    }
    rows = collect_by_position(mix_sources(sources(spark, sizes), weights[form]))
    assert Counter(row["source"] for row in rows) == sizes
    assert_meets_deadlines(rows, sizes)


def test_supports_weight_ratios_exceeding_64_bits(spark):
    df = sources(spark, {"a": 9, "b": 5, "c": 5})
    rows = collect_by_position(mix_sources(df, {"a": 2, "b": 1, "c": 1e-30}))
    assert Counter(row["source"] for row in rows) == {"a": 9, "b": 4}
    assert_meets_deadlines(rows, {"a": 2 * 10**30, "b": 10**30, "c": 1})


def test_edge_case_rows_are_returned_in_mix_order_with_original_columns(spark):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).withColumnsRenamed({"ids": "position"})
    weights_df = tempered_weights(df)
    mixed_df = mix_documents(df, weights_df)
    assert mixed_df.dtypes == df.dtypes
    columns = ("doc_id", "text", "position")
    assert collect_sorted_tuples(mixed_df, *columns) == collect_sorted_tuples(
        df, *columns
    )
    scheduled_rows = collect_by_position(
        mix_sources(df.repartition(5, "text"), weights_df)
    )
    assert [row["text"] for row in collect_records(mixed_df)] == [
        row["text"] for row in scheduled_rows
    ]


def test_sample_corpus_is_mixed_evenly(spark, tiny_dir):
    rows = collect_by_position(source_mix(spark, tiny_dir))
    assert [row["position"] for row in rows] == list(range(200))
    assert_proportional_mix(
        [row["source"] for row in rows], {row["source"]: 1 for row in rows}
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    df = documents(spark, [])
    assert collect_sorted_tuples(mix_sources(df, tempered_weights(df))) == []
    with pytest.raises(ValueError, match="weights"):
        mix_sources(df, {"a": -1})
