"""Reading and writing JSON. All broken texts in this file are made up for the tests."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.functions.jsontext import json_kind
from quotemill.functions.parsing import has_standard_layout
from quotemill.operators.snapshots import split_snapshots, filter_valid_fetches
from quotemill.operators.tickers import (
    accepted_tickers,
    history_messages,
    unfit_messages,
)
from quotemill.plans import stages
from quotemill.plans.backfill import backfill
from quotemill.plans.publish import publish_snapshot, snapshot_to_history
from quotemill.schema import INTEGER_FIELDS, TICKER_COLUMNS, TICKER_FIELDS
from quotemill.sources.tables import HISTORY
from tests.support import (
    assert_same_rows,
    at,
    make_fetch,
    make_df,
    message,
    read_rows,
    collect_records,
    run_reference_sql,
    stored,
    collect_sorted_tuples,
    write_tables,
)

DECIMAL_CASES = {
    '"1.50"': "1.5",
    "1.5": "1.5",
    "7": "7",
    '"+.5"': "0.5",
    '"1E-8"': "0.00000001",
    '"0.000000004"': "0",
    '"0.000000005"': "0.00000001",
    '"-0.000000005"': "-0.00000001",
    '"1,234.5"': "1234.5",
    "123456789012.123456785": "123456789012.12345679",
    '"999999999999.99999999"': "999999999999.99999999",
    '"999999999999.999999995"': None,
    '"1000000000000.00"': None,
    '"1e99999999"': None,
    "1e99999999": None,
    '"1e-99999999"': "0",
    '"1e000002"': "100",
    '"0e99999999"': "0",
    "9" * 1001: None,
    "-0." + "3" * 5000: "-0.33333333",
    "25" + "0" * 2000 + "e-2001": "2.5",
    f'"0.{"0" * 2000}1,5E+2002"': "15",
    f'"0.000000004{"9" * 100}"': "0",
    f'"1e-{"9" * 400}"': "0",
    "[" * 3000 + "]" * 3000: None,
    f'"1", "{"n" * 50_001}": 2': "1",
    f'"x", "deep": {"[" * 999}{"]" * 999}': None,
    '"abc"': None,
    '"NaN"': None,
    '""': None,
    "null": None,
    "true": None,
    '{"priceChange": "1"}': None,
    '["1"]': None,
    '"1", "priceChange": "2"': "2",
    '"1", "priceChange": "x"': None,
    '"1", "priceChange": null': None,
    '"x", "price\\u0043hange": "2"': "2",
}

TIMESTAMP_CASES = {
    "1738022399999": datetime(2025, 1, 27, 23, 59, 59, tzinfo=UTC),
    "-1500": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    "-500": datetime(1970, 1, 1, tzinfo=UTC),
    "253402300799999": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    "253402300800000": None,
    "-62135596800999": datetime(1, 1, 1, tzinfo=UTC),
    "-62135596801000": None,
    "-9223372036854775808": None,
    "9223372036854775808": None,
    "1" * 1001: None,
    '"1738022399999"': None,
    "1738022399999.0": None,
}

SYMBOL_CASES = {
    b'{"symbol": ""}': "",
    b'{"symbol": " a "}': " a ",
    b'{"symbol": 7}': "7",
    b'{"symbol": 7.50}': "7.50",
    b'{"symbol": -0}': "-0",
    b'{"symbol": 1e400}': "1e400",
    b'{"symbol": "007"}': "007",
    b'{"symbol": true}': "true",
    b'{"symbol": [1.50]}': "[1.50]",
    b'{"symbol": "[1.50]"}': "[1.50]",
    b'{"symbol": {"a":1, "symbol": "\\n"}}': '{"a":1, "symbol": "\\n"}',
    b'{"symbol": "\\u5c9a"}': "岚",
    b'{"symbol": "1E99999"}': "1E99999",
    b' \n{"symbol": "A"}\r\n': "A",
    b'{"symbol": null, "symbol": "A"}': "A",
    b'{"book": {"symbol": "B"}, "symbol": "A", "note": "\\"},{\\"x\\":"}': "A",
    b'{"symbol": "A", "flaw": "only a name"}': "A",
}

REJECTION_CASES = {
    None: "empty",
    b"": "empty",
    b" ": "not_json",
    b"plain text": "not_json",
    b'{"symbol": "A", "count": 1': "not_json",
    b'{"symbol": "A"} trailing': "not_json",
    b'{"symbol": "A"}{"symbol": "B"}': "not_json",
    b'{"symbol": "A"}]': "not_json",
    b'{"symbol": "A",}': "not_json",
    b"{'symbol': 'A'}": "not_json",
    b'{"symbol": "A", "volume": NaN}': "not_json",
    b'{"symbol": "A", "volume": "1\\q, "count": 1}': "not_json",
    b'{"symbol": "A\tB"}': "not_json",
    b'{"symbol": "\xff"}': "not_json",
    b'\xef\xbb\xbf{"symbol": "A"}': "not_json",
    b"1, 2": "not_json",
    b'1, "a": 2': "not_json",
    b'1], "a": [2': "not_json",
    b"[" * 2000 + b"]" * 1999: "not_json",
    b"[" * 2000 + b"]" * 2000: "not_object",
    b'[{"symbol": "A"}]': "not_object",
    b'"code"': "not_object",
    b"null": "not_object",
    b"7": "not_object",
    b"{}": "no_symbol",
    b'{"Symbol": "A"}': "no_symbol",
    b'{"symbol": "A", "symbol": null}': "no_symbol",
    b'{"book": {"symbol": "A"}}': "no_symbol",
}

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\[]{},: \n岚'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text('a"]}'), inner, max_size=3),
    max_leaves=8,
)


def make_messages_df(spark, values):
    return make_df(
        spark, "ticker_messages", (message(*item) for item in enumerate(values))
    )


def make_messages_with_field(spark, name, tokens):
    texts = (f'{{"symbol": "A", "{name}": {token}, "firstId": 3}}' for token in tokens)
    return make_messages_df(spark, map(str.encode, texts))


def collect_by_offset(df):
    return sorted(collect_records(df), key=lambda row: row["msg_offset"])


def test_decimals_are_exact_and_invalid_values_do_not_affect_other_fields(spark):
    rows = collect_by_offset(
        accepted_tickers(make_messages_with_field(spark, "priceChange", DECIMAL_CASES))
    )
    for row, (token, text) in zip(rows, DECIMAL_CASES.items(), strict=True):
        expected = text and Decimal(text)
        assert (row["price_change"], row["first_id"]) == (expected, 3), token
        assert row["trend"] is (expected is not None and expected > 0), token


def test_close_time_is_truncated_toward_zero_and_null_when_out_of_range(spark):
    rows = collect_by_offset(
        accepted_tickers(make_messages_with_field(spark, "closeTime", TIMESTAMP_CASES))
    )
    assert [row["close_time"] for row in rows] == list(TIMESTAMP_CASES.values())


@pytest.mark.parametrize("columns", [["symbol"], TICKER_COLUMNS])
def test_every_message_is_accepted_or_rejected_with_reason(spark, columns):
    messages = make_messages_df(spark, [*SYMBOL_CASES, *REJECTION_CASES])
    symbols = [
        row["symbol"] for row in collect_by_offset(accepted_tickers(messages, columns))
    ]
    assert symbols == list(SYMBOL_CASES.values())
    assert (
        dict(collect_sorted_tuples(unfit_messages(messages), "value", "reason"))
        == REJECTION_CASES
    )


@pytest.mark.parametrize("require_time", [False, True])
def test_corrupted_standard_messages_are_either_accepted_or_rejected(
    spark, require_time
):
    ticker = dict.fromkeys(TICKER_FIELDS, "1.5") | dict.fromkeys(
        INTEGER_FIELDS, 10**14 - 1
    )
    payload = json.dumps(ticker | {"extra": True}).encode()
    rng = random.Random(4)
    suffixes = (
        b"",
        b', "symbol": null',
        b', "closeTime": "1"',
        b', "\\u0073ymbol": null',
        b"} {",
    )
    values = [payload[:-1] + suffix + b"}" for suffix in suffixes]
    for pos in range(len(payload)):
        for replacement in (
            b"",
            *rng.sample([b'"', b"\\", b"0", b"99", b",", b"\xff", b"\n"], 3),
        ):
            values.append(payload[:pos] + replacement + payload[pos + 1 :])
    messages = make_messages_df(spark, values)
    accepted = accepted_tickers(messages).dropna(
        subset="close_time" if require_time else "symbol"
    )
    rejected = unfit_messages(messages, require_time)
    offsets = collect_sorted_tuples(accepted, "msg_offset") + collect_sorted_tuples(
        rejected, "msg_offset"
    )
    assert sorted(offsets) == collect_sorted_tuples(messages, "msg_offset")
    assert (
        collect_sorted_tuples(
            messages.filter(has_standard_layout(F.col("value").cast("string")))
        )[0][0]
        == 0
    )


def test_json_kind_validates_entire_payload(spark):
    kinds = {
        " [1]\n": "array",
        "{}": "object",
        '"["': "scalar",
        "null": "scalar",
        "-1.5": "scalar",
    }
    kinds |= dict.fromkeys(
        [None, "", "[1]]", "[1],[2]", "[1,]", "nul", "1 2", "01"], "invalid"
    )
    fetches = make_df(
        spark, "snapshot_fetches", (make_fetch(*item) for item in enumerate(kinds))
    )
    assert (
        dict(
            collect_sorted_tuples(
                fetches.select("payload", json_kind(F.col("payload")))
            )
        )
        == kinds
    )


def test_array_elements_are_extracted_verbatim(spark):
    elements = [
        '{"a": 123456789012.123456785, "a": 5.0}',
        '"null"',
        "null",
        "1e400",
        '["]", {}]',
    ]
    fetches = make_df(
        spark,
        "snapshot_fetches",
        [make_fetch(1, "\n[ " + " ,\n".join(elements) + " ]")],
    )
    assert collect_sorted_tuples(split_snapshots(fetches), "pos", "json") == list(
        enumerate(elements)
    )


@pytest.mark.parametrize("depth", [9, 200, 5000])
def test_elements_are_parsed_independently_on_every_ingestion_path(
    spark, tmp_path, depth
):
    elements = [
        '{"symbol":"A","lastPrice":123456789012.12345678}',
        '{"symbol":7.50}',
        f'{{"symbol":"B","x":{"[" * depth}{"]" * depth},"lastPrice":1}}',
        f'{{"symbol":"C","{"n" * 60_000}":0,"lastPrice":{"9" * 1001}}}',
    ]
    data_dir = write_tables(
        tmp_path, snapshot_fetches=[make_fetch(1, f"[{','.join(elements)}]")]
    )
    assert collect_sorted_tuples(
        stages.explode_snapshot(spark, data_dir), "pos", "json"
    ) == [*enumerate(elements)]
    assert collect_sorted_tuples(
        publish_snapshot(spark, data_dir), "pos", "message"
    ) == [*enumerate(elements)]
    expected = [
        ("7.50", None),
        ("A", Decimal("123456789012.12345678")),
        ("B", 1),
        ("C", None),
    ]
    for job in (backfill, snapshot_to_history):
        assert (
            collect_sorted_tuples(job(spark, data_dir), "symbol", "last_price")
            == expected
        )


def test_splitting_preserves_deeply_nested_and_large_elements(spark):
    nested = "bottom"
    for _ in range(40):
        nested = {"down": [nested]}
    arrays = [
        [1, nested, '{"symbol": "A"}', "", None],
        [{"note": '\\"},{' * 50_000}] + [{}] * 20_000,
    ]
    fetches = make_df(
        spark, "snapshot_fetches", (make_fetch(*item) for item in enumerate(arrays))
    )
    rows = collect_sorted_tuples(
        split_snapshots(filter_valid_fetches(fetches)), "fetch_id", "pos", "json"
    )
    assert [json.loads(text) for _, _, text in rows] == arrays[0] + arrays[1]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(json_values, max_size=4), min_size=20, max_size=20))
def test_any_array_splits_into_its_elements(spark, arrays):
    fetches = make_df(
        spark, "snapshot_fetches", (make_fetch(*item) for item in enumerate(arrays))
    )
    rows = collect_sorted_tuples(
        split_snapshots(filter_valid_fetches(fetches)), "fetch_id", "pos", "json"
    )
    assert [json.loads(text) for _, _, text in rows] == sum(arrays, [])


def test_encoded_history_round_trips(spark, odd_dir):
    messages = stages.encode_message(spark, odd_dir)
    assert_same_rows(
        accepted_tickers(messages, TICKER_COLUMNS), HISTORY.read(spark, odd_dir)
    )


def test_encoded_tickers_have_all_fields_and_quoted_fixed_point_decimals(spark):
    row = stored("岚", at(), last_price="1E-8", volume=0, count=5)
    [(value,)] = collect_sorted_tuples(
        history_messages(make_df(spark, "ticker_history", [row]))
    )
    populated_fields = dict(
        symbol="岚", lastPrice="0.00000001", volume="0.00000000", count=5
    )
    expected = (
        dict.fromkeys(TICKER_FIELDS) | populated_fields | {"closeTime": 1737936000000}
    )
    assert list(json.loads(value).items()) == list(expected.items())


def test_parsed_view_contains_typed_fields(spark, odd_dir):
    json_by_offset = dict(collect_sorted_tuples(stages.parse_ticker(spark, odd_dir)))
    for row in collect_records(run_reference_sql("flatten_ticker", odd_dir)):
        ticker = json.loads(
            json_by_offset[row.pop("msg_offset")] or "{}", parse_float=Decimal
        )
        assert ticker == {
            field: value for field, value in row.items() if value is not None
        }


def test_exploded_view_contains_all_array_elements(spark, odd_dir):
    kinds = dict(
        collect_sorted_tuples(
            run_reference_sql("classified_fetches", odd_dir), "fetch_id", "kind"
        )
    )
    expected = [
        (row["fetch_id"], pos, element)
        for row in read_rows(odd_dir, "snapshot_fetches")
        if kinds[row["fetch_id"]] == "array"
        for pos, element in enumerate(json.loads(row["payload"]))
    ]
    rows = collect_sorted_tuples(
        stages.explode_snapshot(spark, odd_dir), "fetch_id", "pos", "json"
    )
    assert [
        (fetch_id, pos, json.loads(text)) for fetch_id, pos, text in rows
    ] == expected
