"""All conversations here are made up for the tests."""

import json
import random
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from quotemill.llm.chat import ChatTemplate, audit_chats, normalize_turns, format_chats
from quotemill.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import read_rows, collect_records, collect_sorted_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(conv_id, turns):
    serialized_turns = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    hashes = [
        sha256(text.encode()).hexdigest() for text in (serialized_turns, loss_text)
    ]
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def round_trip_jsonl(spark, directory, rows):
    lines = (
        json.dumps({"conv_id": conv_id, **row}) for conv_id, row in enumerate(rows)
    )
    (directory / "chats.json").write_text("\n".join(lines))
    return spark.read.json(str(directory))


def test_sample_conversations_round_trip_without_python_udfs(spark, small_dir):
    rows = sorted(
        read_rows(small_dir, "conversations"), key=itemgetter("conv_id", "turn")
    )
    expected = [
        expected_digests(conv_id, [(row["role"], row["text"]) for row in group])
        for conv_id, group in groupby(rows, itemgetter("conv_id"))
    ]
    audited_df = audit_chats(
        format_chats(read_table(spark, small_dir, "conversations"))
    )
    assert collect_sorted_tuples(audited_df, *DIGEST_COLUMNS) == expected
    assert "Python" not in audited_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ())]
)
def test_escapes_template_markers_in_text_and_roles(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing, "</s>", "[INST]"]
    fragments = [
        *markers,
        *"\\<[\n🙂$",
        "<\\",
        "|im_end|>",
        "/s>",
        "$1",
        "assistant",
        *EDGE_CASE_TEXTS[1:],
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(200)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(chats)
        for index, turn in enumerate(turns)
    ]
    formatted_df = format_chats(spark.createDataFrame(rows, TURN_SCHEMA), template)
    actual = audit_chats(formatted_df, template).toArrow()
    assert collect_sorted_tuples(actual, *DIGEST_COLUMNS) == [
        expected_digests(*chat) for chat in enumerate(chats)
    ]
    for row in collect_records(actual):
        assert all(
            row["formatted"].count(marker) == 4 * (marker in markers[:3])
            for marker in markers
        )
        assert row["formatted_chars"] == len(row["formatted"])


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 10, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        *[(1, 2, "assistant", "twice")] * 2,
        (None, 0, "assistant", None),
        (None, 1, "assistant", long_text),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    conflicting_columns = ["record", "turns", "messages", "system", "prompt"]
    df = df.withColumns(dict.fromkeys(conflicting_columns, F.lit("x")))
    tied_turns = [*[("assistant", "twice")] * 2, ("user", "a"), ("user", "b")]
    expected_turns = [*tied_turns, ("", ""), ("user", "last")]
    assert collect_sorted_tuples(audit_chats(format_chats(df)), *DIGEST_COLUMNS) == [
        expected_digests(None, [("assistant", ""), ("assistant", long_text)]),
        expected_digests(1, expected_turns),
    ]


def test_detects_layout_per_record(spark, tmp_path):
    records = [
        {"prompt": "q", "completion": "a", "meta": {"text": "ignored"}},
        {"prompt": "q", "response": "a"},
        {"instruction": "do", "input": "this", "output": "a", "system": "s"},
        {"instruction": "q", "input": "", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, None, {"role": "assistant"}]},
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        {"completion": "a"},
    ]
    turns = collect_sorted_tuples(
        normalize_turns(round_trip_jsonl(spark, tmp_path, records))
    )
    actual = [
        (key[1], [row[2:4] for row in group])
        for key, group in groupby(turns, itemgetter(0, 4))
    ]
    qa_turns = [("user", "q"), ("assistant", "a")]
    assert actual == [
        ("completion", qa_turns),
        ("response", qa_turns),
        ("instruction", [("system", "s"), ("user", "do\n\nthis"), ("assistant", "a")]),
        ("instruction", qa_turns),
        ("messages", [("user", "q"), ("assistant", "")]),
        ("speakers", qa_turns),
        ("completion", [("user", ""), ("assistant", "a")]),
    ]


def test_detects_multipart_content(spark, tmp_path):
    parts = [
        {"type": "text", "text": "look "},
        {"type": "image"},
        {"type": "text", "text": "here"},
    ]
    df = round_trip_jsonl(
        spark, tmp_path, [{"messages": [{"role": "user", "content": parts}]}]
    )
    assert collect_sorted_tuples(normalize_turns(df)) == [
        (0, 0, "user", "look here", "message_parts", None)
    ]


@pytest.mark.parametrize("absent", [[], ["conv_id"]])
def test_prompt_completion_pairs_without_id_are_not_merged(spark, absent):
    rows = [(None, "q", "a"), (None, "q", "a"), (None, "other", None)]
    df = spark.createDataFrame(rows, "conv_id bigint, prompt string, completion string")
    audited_df = audit_chats(format_chats(df.drop(*absent)))
    expected = [
        expected_digests(None, [("user", prompt), ("assistant", completion)])
        for _, prompt, completion in rows
    ]
    assert collect_sorted_tuples(audited_df, *DIGEST_COLUMNS) == sorted(expected)


def test_format_chats_uses_single_shuffle(spark, capsys):
    format_chats(spark.createDataFrame([(1, 0, "user", "q")], TURN_SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(
            audit_chats(format_chats(spark.createDataFrame([], TURN_SCHEMA)))
        )
        == []
    )


def test_rejects_unknown_layouts_and_ambiguous_templates(spark):
    with pytest.raises(ValueError, match="no layout"):
        normalize_turns(spark.range(1).toDF("conv_id"))
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(closing="###")
