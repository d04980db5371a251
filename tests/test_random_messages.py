"""Fuzz the parser with synthetic, often malformed messages against a pure Python reference."""

import json
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quotemill.operators.snapshots import extract_latest_tickers
from quotemill.operators.tickers import accepted_tickers
from tests.support import make_fetch, make_df, message, collect_sorted_tuples

FIELD_NAMES = [
    "symbol",
    "volume",
    "count",
    "sym\\u0062ol",
    "Volume",
    "c\\u006Funt",
    "",
    'a\\"b',
    "flaw",
]
STRING_VALUES = [
    "A",
    "",
    " ",
    "岚",
    "\\n",
    "\\\\",
    "}",
    '\\",\\"count\\":',
    "NaN",
    "Infinity",
    "0x1",
    "1d",
]


class RawJsonNumber(str):
    """The original text of an unquoted JSON number."""


def random_number(rng):
    integer_part = rng.choice(
        [0, 7, 10**12 - 1, 10**12, 2**63 - 1, 2**63, rng.randrange(10**9)]
    )
    fraction = rng.choice(
        ["", "", ".0", ".50", ".000000005", ".999999995", ".123456784999"]
    )
    exponent = rng.choice([""] * 8 + ["e2", "E-9", "e+0", "e400", "e-400"])
    return f"{rng.choice(['', '', '-'])}{integer_part}{fraction}{exponent}"


def random_value(rng, name):
    number = random_number(rng)
    pos = rng.randrange(len(number) + 1)
    mutated = number[:pos] + rng.choice(",,, .+x") + number[pos:]
    scalars = [number, f'"{number}"', f'"{mutated}"', f'"{rng.choice(STRING_VALUES)}"']
    nested = ["[]", f'{{"symbol": {number}, "count": [{number}]}}']
    return rng.choice(
        scalars * 3 + ["null", "true"] + ([] if name[:3] == "sym" else nested)
    )


def random_text(rng):
    def whitespace():
        return rng.choice(["", "", " ", "\n\t"])

    names = rng.sample(FIELD_NAMES[:3], 3) + rng.choices(
        FIELD_NAMES, k=rng.randrange(3)
    )
    fields = (
        f'{whitespace()}"{name}"{whitespace()}:{whitespace()}{random_value(rng, name)}'
        for name in names
    )
    text = f"{whitespace()}{{{','.join(fields)}}}{whitespace()}"
    if rng.random() < 0.25:
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", *'"\\{}[],:0-'])
            + text[pos + rng.randrange(2) :]
        )
    return text


def fields_of(text):
    try:
        value = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_decimal(token):
    """Parse a decimal field and return ``(status, value)``."""
    text = token.replace(",", "") if isinstance(token, str) else ""
    if not re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", text):
        return "missing" if token is None else "unreadable", None
    if Decimal(text).copy_abs() >= Decimal("999999999999.999999995"):
        return "overflowed", None
    return "typed", Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP)


def parse_integer(token):
    """Parse an integer field and return ``(status, value)``."""
    if not (isinstance(token, RawJsonNumber) and re.fullmatch(r"-?\d+", token)):
        return "missing" if token is None else "unreadable", None
    return (
        ("typed", int(token))
        if -(2**63) <= int(token) < 2**63
        else ("overflowed", None)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [random_text(rng) for _ in range(20_000)]


@pytest.fixture(scope="module")
def messages(spark, texts):
    rows = (message(offset, text.encode()) for offset, text in enumerate(texts))
    return make_df(spark, "ticker_messages", rows)


@pytest.fixture(scope="module")
def tickers(texts):
    """Return the parsed fields of each message with a non-null symbol."""
    return [
        fields
        for fields in map(fields_of, texts)
        if (fields or {}).get("symbol") is not None
    ]


def test_message_and_snapshot_parsing_match_python_reference(
    spark, texts, messages, tickers
):
    expected = Counter(
        (
            "true" if fields["symbol"] is True else fields["symbol"],
            parse_decimal(fields.get("volume"))[1],
            parse_integer(fields.get("count"))[1],
        )
        for fields in tickers
    )
    assert (
        Counter(
            collect_sorted_tuples(
                accepted_tickers(messages), "symbol", "volume", "count"
            )
        )
        == expected
    )

    payload = f"[{','.join(filter(fields_of, texts))}]"
    fetches = make_df(spark, "snapshot_fetches", [make_fetch(1, payload)])
    snapshot_tickers = extract_latest_tickers(fetches, ["volume", "count"])
    assert (
        Counter(collect_sorted_tuples(snapshot_tickers, "symbol", "volume", "count"))
        == expected
    )
