"""Verify that task failures and lost shuffle files do not change any operator's result."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import numpy as np
import pytest

from quotemill.llm import (
    chat,
    embeddings,
    mixing,
    pieces,
    quality,
    scoring,
    sharding,
    simhash,
)
from quotemill.llm.corpus import stored, tokenizer_file
from quotemill.llm.substrings import remove_repeats
from quotemill.llm.token_counts import count_tokens
from tests.llm.support import make_document, documents, generate_text
from tests.support import assert_same_rows, with_task_failures

# Spark aborts a stage after four failed attempts.
NUM_EXECUTOR_LOSSES = 3


def chats(docs):
    turns_df = docs.selectExpr(
        "doc_id % 7 AS conv_id", "doc_id AS turn", "source AS role", "text"
    )
    return chat.format_chats(turns_df).select("conv_id", "formatted")


def base_scores(docs):
    return scoring.score_documents(docs, scoring.train_model(docs, passes=1)).drop(
        "score"
    )


OPERATORS = {
    "chat": chats,
    "embeddings": embeddings.group_similar_vectors,
    "mixing": lambda docs: mixing.mix_sources(docs, {"a": 2, "b": 1}),
    "pieces": lambda docs: pieces.encode(docs, tokenizer_file(pieces.DEFAULT_MODEL)),
    "quality": quality.filter_documents,
    "scoring": base_scores,
    "sharding": lambda docs: sharding.assign_shards(docs, 3),
    "simhash": simhash.group_near_duplicates,
    "substrings": remove_repeats,
    "token_counts": lambda docs: count_tokens(
        docs, tokenizer_file("word_bpe_49k.json")
    ),
}


@pytest.fixture(scope="module")
def table(spark):
    """Build documents with embeddings; ten are duplicates and a third share a passage."""
    texts = [
        generate_text(n, 60) + f"\n{generate_text(99, 40)}" * (n % 3 == 0)
        for n in range(50)
    ]
    docs = documents(
        spark, (make_document(n, texts[n % 50], "aab"[n % 3]) for n in range(60))
    )
    unique_vectors = np.random.default_rng(0).normal(size=(50, 16)).tolist()
    vectors = [(n, n, unique_vectors[n % 50]) for n in range(60)]
    vectors = spark.createDataFrame(
        vectors, "doc_id long, vec_id long, embedding array<double>"
    )
    return stored(docs.join(vectors, "doc_id").repartition(2), "documents")


@contextmanager
def losing_the_machine(spark):
    """Simulate worker losses a few jobs apart, each of which invalidates all shuffle files."""
    jvm_context = spark.sparkContext._jsc.sc()
    scheduler = jvm_context.dagScheduler()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = Event()

    def inject_worker_losses():
        for _ in range(NUM_EXECUTOR_LOSSES):
            target_job_count = scheduler.numTotalJobs() + 4
            while scheduler.numTotalJobs() < target_job_count:
                if stop_event.wait(0.005):
                    return
            scheduler.workerRemoved("worker", host, "made to die")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_losses)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def test_worker_loss_triggers_shuffle_recomputation(spark):
    run_count = spark.sparkContext.accumulator(0)

    def count_runs(batches):
        run_count.add(1)
        yield from batches

    shuffled_df = (
        spark.range(0, 4, 1, 1).mapInArrow(count_runs, "id long").repartition(2, "id")
    )
    assert shuffled_df.collect() == shuffled_df.collect() and run_count.value == 1
    with losing_the_machine(spark):
        assert any(shuffled_df.collect() and run_count.value > 1 for _ in range(200))


@pytest.mark.parametrize("name", OPERATORS)
def test_result_matches_failure_free_run(spark, table, name):
    expected = OPERATORS[name](table).toArrow()
    with losing_the_machine(spark):
        actual = OPERATORS[name](with_task_failures(table)).toArrow()
    assert expected.num_rows
    assert_same_rows(actual, expected)
