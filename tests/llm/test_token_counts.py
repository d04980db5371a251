import json
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm.corpus import tokenizer_file
from quotemill.llm.merging import compute_merge_steps
from quotemill.llm.token_counts import (
    MergeRules,
    TokenCounter,
    count_tokens,
    document_token_counts,
)
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*" \n\t\u00a0\u0301'aAΣ1.<|", "  ", "'s", "'LL", "the", "<|endoftext|>"]


@cache
def both(name):
    path = tokenizer_file(name)
    return TokenCounter(MergeRules.load(path)), Tokenizer.from_file(path)


def reference_token_count(name, text):
    return len(both(name)[1].encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert compute_merge_steps("abc", {("a", "b"): 1, ("b", "c"): 0}) == [(0, 1, 2)]
    ranks = {("a", "a"): 0, ("aa", "aa"): 1}
    assert compute_merge_steps("aaaaa", ranks) == [(0, 0, 1), (0, 2, 3), (1, 0, 2)]
    assert compute_merge_steps("", ranks) == compute_merge_steps("a", ranks) == []


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_count_matches_reference_tokenizer_on_arbitrary_text(name, text):
    assert both(name)[0].count(text.encode()) == reference_token_count(name, text)


def test_sample_corpus_matches_reference_tokenizer(spark, tiny_dir):
    expected = []
    for row in read_rows(tiny_dir, "documents"):
        token_count = reference_token_count(TOKENIZER_FILES[0], row["text"])
        expected.append(
            (row["doc_id"], len(row["text"].encode()), token_count, token_count > 2048)
        )
    assert collect_sorted_tuples(document_token_counts(spark, tiny_dir)) == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_in_edge_cases_and_very_long_words(spark, name):
    rows = make_edge_case_documents() + make_documents(
        ["a" * 100_001, "thereabouts" * 5000], 200
    )
    actual = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file(name)
    )
    assert Counter(collect_sorted_tuples(actual)) == Counter(
        (
            row["doc_id"],
            len((row["text"] or "").encode()),
            reference_token_count(name, row["text"]),
        )
        for row in rows
    )


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(
            count_tokens(documents(spark, []), tokenizer_file(TOKENIZER_FILES[0]))
        )
        == []
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_file(TOKENIZER_FILES[0])).read_bytes())
    config["model"]["ignore_merges"] = True
    (path := tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        MergeRules.load(str(path))
