import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from quotemill.llm.corpus import tokenizer_file
from quotemill.llm.piece_model import PieceModel
from quotemill.llm.pieces import (
    DEFAULT_MODEL,
    decode,
    encode,
    piece_encodings,
    segment_words,
)
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_records, collect_sorted_tuples


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, tiny_dir, library):
    expected = [
        (row["doc_id"], ids := library.encode(row["text"]), len(ids), True)
        for row in read_rows(tiny_dir, "documents")
    ]
    assert collect_sorted_tuples(piece_encodings(spark, tiny_dir)) == expected


def test_lattice_segmentation_matches_sentencepiece_on_ties_and_overlaps(
    spark, path, library
):
    model = PieceModel.load(path)
    rng = random.Random(0)
    pieces = list(model.ids)
    texts = {
        char * n + suffix
        for char in " a-=.*"
        for n in range(1, 50)
        for suffix in ("", "b", "\r")
    }
    texts |= {"".join(rng.choices(pieces, k=3)) for _ in range(4000)}
    texts |= {"".join(rng.choices("  ale\né\U00010348", k=12)) for _ in range(2000)}
    rows = [(f" {text}".encode(), 1) for text in texts]
    words_df = spark.createDataFrame(rows, "word binary, count int")
    actual = {
        row["word"].decode()[1:]: row["ids"]
        for row in collect_records(segment_words(words_df, model))
    }
    assert actual == {text: library.encode(text) for text in texts}


@pytest.mark.parametrize("frequent_words", [0, 12, 10**6])
def test_encodes_edge_cases_for_any_broadcast_size(
    spark, tiny_batches, path, library, frequent_words
):
    long_words = [
        "a" * 50_001,
        " " * 1000,
        "x " + "thereabouts" * 500 + " y",
        "marked▁space",
    ]
    rows = make_edge_case_documents() + make_documents(long_words, 200)
    actual = encode(
        with_conflicting_columns(documents(spark, rows)), path, frequent_words
    )
    actual = collect_records(actual.withColumn("text", decode("ids", path)))
    assert Counter(
        (row["doc_id"], tuple(row["ids"]), row["text"]) for row in actual
    ) == Counter(
        (
            row["doc_id"],
            tuple(library.encode(text := row["text"] or "")),
            text.replace("▁", " "),
        )
        for row in rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark, path, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [-1, None, 10**6, *word_ids],
        [lead_byte_id],
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    actual = [
        text for _, text in collect_sorted_tuples(df.select("n", decode("ids", path)))
    ]
    assert actual == [None, "", "word", "word", "\ufffd"]


def test_empty_input(spark, path):
    assert collect_sorted_tuples(encode(documents(spark, []), path)) == []
