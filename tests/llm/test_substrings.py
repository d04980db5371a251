from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.recompression import find_window_anchors
from quotemill.llm.substrings import (
    REPEATED_PASSAGE_DIGESTS_SQL,
    remove_repeats,
    repeated_passage_digests,
)
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def expected_retained_words(rows, window):
    tokenized_docs = [words(row["text"]) for row in rows]
    ngrams_by_doc = [
        list(zip(*(tokens[offset:] for offset in range(window))))
        for tokens in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for tokens, ngrams in zip(tokenized_docs, ngrams_by_doc):
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        yield [word for i, word in enumerate(tokens) if i not in repeated_positions]


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 60), st.sampled_from([1, 2, 3, 10, 1000]), st.integers(0, 2**32))
def test_identical_windows_share_anchors_regardless_of_context(
    window, vocab_size, seed
):
    rng = np.random.default_rng(seed)
    vocab = rng.integers(2**64, size=vocab_size, dtype=np.uint64)
    passages = [
        np.resize(rng.choice(vocab, rng.integers(1, 70)), window) for _ in range(5)
    ]
    padded_passages = (
        (passage, rng.choice(vocab, rng.integers(9))) for passage in passages * 6
    )
    parts = [part for pair in padded_passages for part in pair]
    tokens = np.concatenate(parts[:-1])
    anchors = find_window_anchors(tokens, window)[0]
    anchor_by_window = {}
    for i in range(len(tokens) - window + 1):
        assert (
            anchor_by_window.setdefault(tokens[i : i + window].tobytes(), anchors[i])
            == anchors[i]
        )


def test_anchors_are_sparse_and_rarely_collide():
    rng = np.random.default_rng(0)
    tokens = rng.choice(rng.integers(2**64, size=50, dtype=np.uint64), 100_000)
    anchors, occurrences = find_window_anchors(tokens, 35)
    num_transitions = np.count_nonzero(np.diff(occurrences))
    assert num_transitions < len(tokens) / 10
    assert len(set(anchors)) > 0.99 * num_transitions


def test_anchors_are_consistent_across_long_text():
    passage = np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    anchors = find_window_anchors(np.tile(passage, 300), 35)[0].reshape(300, 1000)
    assert (anchors[:-1] == anchors[0]).all()


def test_sample_corpus_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{tiny_dir}/documents.parquet'")
        expected = conn.sql(REPEATED_PASSAGE_DIGESTS_SQL).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(repeated_passage_digests(spark, tiny_dir), expected)


def test_digests_on_edge_cases_and_repeats_at_length_threshold(spark, tmp_path):
    passages = (generate_text(length, length) for length in (34, 34, 35, 35))
    texts = [
        f"{generate_text(n, 20)} {passage} {generate_text(n + 9, 5)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        "x " * 35,
        "y " * 36,
        f"{generate_text(7, 40)} between {generate_text(7, 40)}",
        "a b c " * 400,
    ]
    rows = make_edge_case_documents() + make_documents(texts, 200)
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = Counter()
    for row, retained_words in zip(rows, expected_retained_words(rows, 35)):
        word_count = len(words(row["text"]))
        digest = sha256(" ".join(retained_words).encode()).hexdigest()
        expected[
            row["doc_id"], word_count, word_count - len(retained_words), digest
        ] += 1
    assert (
        Counter(collect_sorted_tuples(repeated_passage_digests(spark, str(tmp_path))))
        == expected
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "bucket_rows"), [(14, 2, 4096), (9, 3, 2), (1, 9000, 3)]
)
def test_repeat_removal_matches_brute_force_on_random_text(
    spark, no_broadcasts, tiny_batches, window, vocabulary, bucket_rows
):
    rows = make_documents(generate_text(n, 3 * n, vocabulary) for n in range(1, 45))
    actual = collect_sorted_tuples(
        remove_repeats(documents(spark, rows), window, bucket_rows), "doc_id", "text"
    )
    expected = [
        (n, retained_words)
        for n, retained_words in enumerate(expected_retained_words(rows, window))
        if retained_words
    ]
    assert [(doc_id, words(text)) for doc_id, text in actual] == expected


def test_repeat_removal_preserves_whitespace_and_schema(spark):
    shared_passage = generate_text(1, 50)
    texts = [
        f" Café\tone\n{shared_passage}\n\nthe  end\n",
        shared_passage.replace(" ", "\n"),
    ]
    texts += [" clean \n", "", None]
    df = with_conflicting_columns(documents(spark, make_documents(texts)))
    cleaned_df = remove_repeats(df)
    assert cleaned_df.dtypes == df.dtypes
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars", "spans") == [
        (0, " Café\tone\nthe  end\n", 19, "spans"),
        (2, " clean \n", 8, "spans"),
        (3, "", 0, "spans"),
        (4, None, None, "spans"),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " "]], ids=["no rows", "no words"])
def test_empty_input(spark, texts):
    df = documents(spark, make_documents(texts))
    assert collect_sorted_tuples(remove_repeats(df)) == collect_sorted_tuples(df)
