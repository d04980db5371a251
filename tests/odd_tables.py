"""Small synthetic input tables that exercise edge cases.

Values are sampled from small discrete sets so that ties and boundary values are common. The data
is skewed toward one symbol and one feed. All malformed text is intentional.
"""

import json
import math
import random
from datetime import UTC, datetime

from quotemill.schema import TICKER_COLUMNS
from tests.support import (
    at,
    day,
    make_fetch,
    message,
    to_epoch_millis,
    make_pair,
    stored,
)

PAIRS = [
    make_pair("ORUX", "VELD"),
    make_pair("ORUX", "VELD", symbol="ORUX2VELD"),
    make_pair("VELD", "ORUX"),
    make_pair("VELD", "PRAV"),
    make_pair("A", "ORUX", replaced_by="BORUX"),
    make_pair("B", "ORUX", replaced_by="AVELD"),
    make_pair("A", "VELD", replaced_by="UNLISTED"),
    make_pair("A", "PRAV"),
    make_pair("岚", "PRAV", replaced_by="岚PRAV"),
    make_pair("C", "岚", replaced_by="CD"),
    make_pair("C", "D", replaced_by="ED"),
    make_pair("E", "D", replaced_by="CD"),
    make_pair("E", "E"),
    make_pair("X", "Y", symbol=""),
    make_pair("NEVER", "VELD"),
]
SYMBOLS = [row["symbol"] for row in PAIRS[:-1]] + [
    "UNLISTED",
    " AVELD ",
    "aveld",
    "😀",
    "￮",
]

_MALFORMED_VALUES = [
    None,
    b"",
    b"\x81\xfd",
    b"null",
    b"{}",
    b'"code"',
    b'[{"symbol": "A"}]',
    b'{"sy',
]
_EMPTY_PAYLOADS = [None, "", "[]", " [ ] "]
_MALFORMED_PAYLOADS = [
    *_EMPTY_PAYLOADS,
    "<html>",
    '[{"symbol": "A"',
    '{"code": -1}',
    "7",
    "[1] x",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    messages = [
        _random_message(rng, offset) for offset in rng.sample(range(-50, 5000), 900)
    ]
    return {
        "ticker_history": _history(rng),
        "ticker_messages": messages,
        "snapshot_fetches": [_random_fetch(rng, fetch_id) for fetch_id in range(150)],
        "batch_log": [_random_batch_log_row(rng, row_index) for row_index in range(60)]
        * 2,
        "trading_pairs": PAIRS,
    }


def _random_symbol(rng: random.Random) -> str:
    return "ORUXVELD" if rng.random() < 0.35 else rng.choice(SYMBOLS)


def _history(rng: random.Random) -> list[dict]:
    market_log_prices = [0.0]
    for _ in range(80):
        market_log_prices.append(market_log_prices[-1] + rng.gauss(0, 0.1))
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        for day_offset in range(-78, 2):
            for _ in range(rng.choice([0] + [1] * 14 + [2]) if symbol_index else 8):
                correlated_price = 100 * math.exp(
                    market_log_prices[day_offset] + rng.gauss(0, 0.004 * symbol_index)
                )
                volatile_price = rng.choice([1, 1, 1, 2, 2, 3, 6, 0.3, 30])
                price = [correlated_price, volatile_price, correlated_price, 5][
                    symbol_index % 4
                ]
                close_time = at(
                    days=day_offset,
                    hours=rng.choice([0, 0, 6, 23]),
                    seconds=symbol_index % 2,
                )
                rows.append(_random_history_row(rng, symbol, close_time, price))
    rows.append(
        _random_history_row(rng, "ORUXVELD", datetime(1970, 1, 21, tzinfo=UTC), 1)
    )
    rows.append(
        _random_history_row(
            rng, "AVELD", datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC), 1
        )
    )
    rows.append(stored("UNDATED", None, last_price=1))
    rows.append(stored("EXTREME", at(), first_id=-(2**63), last_id=2**63 - 1, count=1))
    rows += rng.choices(rows, k=100) + [rows[40]] * 200
    rng.shuffle(rows)
    return rows


def _random_history_row(
    rng: random.Random, symbol: str, close_time: datetime, price: float
) -> dict:
    values = {name: rng.choice([0, 1, 1, 2, 3]) for name in TICKER_COLUMNS[1:]}
    values |= {
        "close_time": close_time,
        "last_price": rng.choice([price] * 40 + [0, -price]),
        "price_change": rng.choice([-1, 0, 1, 1]),
        "price_change_percent": rng.choice([-2, -1, 0, 1, 1, 2, 2, 3, 3]),
        "quote_volume": rng.choice([0, 1, 1, 2, 2, 3, 10, 15, "999999999999.99999999"]),
        "last_id": rng.randrange(-1, 5),
    }
    values = {
        name: None if rng.random() < 0.02 else value for name, value in values.items()
    }
    return stored(symbol, **values)


def _random_ticker(rng: random.Random) -> dict:
    hour_ms = to_epoch_millis(at(hours=rng.randrange(-30, 60)))
    fields = {
        "symbol": rng.choice([_random_symbol(rng)] * 20 + [None, 7]),
        "priceChange": rng.choice(["1", "-1", "0", "0.000000004", 1.5, "n/a"]),
        "lastPrice": rng.choice(
            ["100", "105", "95", "99.75", 101, "1E-8", "0", "-1", ""]
        ),
        "volume": rng.choice(
            ["1,234.5", "999999999999.99999999", "1000000000000", "1e31"]
        ),
        "closeTime": rng.choice(
            [hour_ms] * 20 + [hour_ms + 999, -1500, 9 * 10**18, str(hour_ms)]
        ),
        "lastId": rng.choice([5] * 8 + [-1, None]),
        "count": rng.choice([1, "5", 5.5, 10**19]),
        "book": rng.choice([{"symbol": "INNER"}, [1, {}], True, '"},{"', None]),
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.95}


def _random_message(rng: random.Random, offset: int) -> dict:
    published_at = at(
        days=rng.choice([0, 0, 1, 2, 7, 8, 10, 14, 18]), seconds=30 * rng.randrange(40)
    )
    value = (
        rng.choice(_MALFORMED_VALUES) if rng.random() < 0.05 else _random_ticker(rng)
    )
    return message(offset, value, published_at, feed_id=rng.choice([1, 1, 1, 2, 3]))


def _random_fetch(rng: random.Random, fetch_id: int) -> dict:
    elements = [_random_ticker(rng) for _ in range(rng.randrange(8))]
    elements += rng.sample(
        [None, {}, 7, '{"symbol": "TEXT"}', [{"symbol": "NESTED"}]], 2
    )
    rng.shuffle(elements)
    payload = json.dumps(elements, indent=rng.choice([None, 1]))
    if rng.random() < 0.3:
        payload = rng.choice(_MALFORMED_PAYLOADS)
    feed_id, day_offset = (
        (rng.randrange(4), rng.randrange(-1, 9)) if fetch_id % 3 else (1, 0)
    )
    return make_fetch(
        fetch_id, payload, day(day_offset), feed_id, at(hours=rng.randrange(12))
    )


def _random_batch_log_row(rng: random.Random, row_index: int) -> dict:
    first_offset = rng.randrange(-100, 5000)
    last_offset = first_offset + rng.choice([-3, 0, 15, 16, 100, 255, 700, 1500])
    return {
        "run_id": row_index % 4,
        "feed_id": rng.randrange(1, 4),
        "batch_id": row_index % 3,
        "logged_at": at(days=rng.randrange(19), microseconds=rng.randrange(10**7)),
        "status": rng.choice(["started", "written", "written", "failed", "WRITTEN"]),
        "first_offset": rng.choice([first_offset] * 15 + [None]),
        "last_offset": rng.choice([last_offset] * 15 + [None]),
        "error_text": [None, " ", f"\ntimeout after {row_index} s \r\n at 1", "full"][
            row_index % 7 % 4
        ],
    }
