import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import gru
from quotemill.llm.scoring import language_model_scores, score_documents, train_model
from tests.llm.support import (
    ascii_lower,
    documents,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_records,
    collect_sorted_tuples,
)

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def reference_unigram_scores(train_rows, rows):
    def tokenize(row):
        return [*words(ascii_lower(row["text"])), None]

    counts = Counter(token for row in train_rows for token in tokenize(row))
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)

    def score_row(row):
        token_counts = [counts[token] for token in tokenize(row)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return dict(
            zip(
                BASE_COLUMNS,
                (
                    row["doc_id"],
                    len(token_counts),
                    sum(map(bool, token_counts)),
                    total,
                    base_score,
                ),
            )
        )

    return pa.Table.from_pylist(list(map(score_row, rows)))


@pytest.fixture
def network():
    template = gru.Network.initial(np.ones((3, 4)), 5, seed=0)
    return template.viewing(
        np.random.default_rng(0).normal(0, 0.7, len(template.flat()))
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(12, size=(2, 6, 3))
    inputs[3, 1] = gru.START_TOKEN
    state = rng.normal(size=(3, 5))
    params = network.flat()

    def compute_loss(perturbed_params):
        forward_pass = gru.ForwardPass(
            network.viewing(perturbed_params), inputs, targets, state
        )
        return -forward_pass.log_likelihoods.mean()

    steps = 1e-6 * np.eye(len(params))
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in steps
    ]
    gradient = gru.ForwardPass(network, inputs, targets, state).gradient().flat()
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_next_token_probabilities_sum_to_one(network):
    prefix = [3, 7, 7]
    tokens = np.array(
        [
            *prefix,
            *(token for next_token in range(12) for token in (*prefix, next_token)),
        ]
    )
    prefix_prob, *extended_probs = np.exp(
        gru.log_likelihoods(network, tokens, np.array([3] + [4] * 12))
    )
    assert sum(extended_probs) == pytest.approx(prefix_prob)


def test_carrying_hidden_state_across_windows_matches_single_pass(network):
    lengths = np.array([1, 150, gru.BPTT_WINDOW, gru.BPTT_WINDOW + 1] + [3] * 300)
    tokens = np.random.default_rng(2).integers(12, size=lengths.sum())
    expected = [
        gru.ForwardPass(
            network,
            np.vstack([gru.START_TOKEN, sequence[:-1]]),
            sequence,
            network.empty_state(1),
        )
        for sequence in np.split(tokens[:, None], np.cumsum(lengths)[:-1])
    ]
    actual = gru.log_likelihoods(network, tokens, lengths)
    np.testing.assert_allclose(
        actual, [forward_pass.log_likelihoods.sum() for forward_pass in expected]
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    rows = read_rows(small_dir, "documents")
    train_rows = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 10]
    actual = language_model_scores(spark, small_dir).toArrow()
    assert_same_rows(
        actual.select(BASE_COLUMNS), reference_unigram_scores(train_rows, rows)
    )
    held_out = [row for row in collect_records(actual) if row["held_out"]]
    assert len(held_out) == len(rows) - len(train_rows)
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.9


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    cyclic_sequences = [
        [f"w{(start + n) % 17}" for n in range(60)] for start in range(600)
    ]
    model = train_model(
        documents(spark, make_documents(map(" ".join, cyclic_sequences)))
    )
    texts = [
        " ".join(cyclic_sequences[0]),
        " ".join(rng.sample(cyclic_sequences[0], 60)),
    ]
    scores_df = score_documents(documents(spark, make_documents(texts)), model)
    ordered, shuffled = collect_sorted_tuples(
        scores_df, "doc_id", "base_score", "score"
    )
    assert ordered[1] == pytest.approx(shuffled[1])
    assert ordered[2] > ordered[1] / 3 and shuffled[2] < shuffled[1]


def test_scores_edge_cases_with_most_words_joined_instead_of_broadcast(
    spark, tiny_batches
):
    rows = make_edge_case_documents(20_000)
    model = train_model(
        with_conflicting_columns(documents(spark, rows[::2])), frequent_words=300
    )
    actual = score_documents(
        with_conflicting_columns(documents(spark, rows)), model
    ).toArrow()
    assert_same_rows(
        actual.select(BASE_COLUMNS), reference_unigram_scores(rows[::2], rows)
    )
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_empty_training_and_scoring_inputs(spark):
    model = train_model(documents(spark, []))
    assert collect_sorted_tuples(score_documents(documents(spark, []), model)) == []
    (row,) = collect_records(
        score_documents(documents(spark, make_documents(["never seen"])), model)
    )
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == pytest.approx(0) and -math.inf < row["score"] < 0
