"""Test helpers for building small input tables and comparing results."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quotemill import sqltext
from quotemill.schema import TICKER_COLUMNS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_HISTORY_TYPES = {"symbol": pa.string(), "close_time": _TIMESTAMP_TYPE} | dict.fromkeys(
    ["first_id", "last_id", "count"], pa.int64()
)
SCHEMAS = {
    "snapshot_fetches": pa.schema(
        dict(
            fetch_id="int64",
            feed_id="int64",
            ds=pa.date32(),
            fetched_at=_TIMESTAMP_TYPE,
            payload="string",
        )
    ),
    "ticker_messages": pa.schema(
        dict(
            msg_offset="int64",
            feed_id="int64",
            published_at=_TIMESTAMP_TYPE,
            value="binary",
        )
    ),
    "ticker_history": pa.schema(
        {
            name: _HISTORY_TYPES.get(name, pa.decimal128(20, 8))
            for name in TICKER_COLUMNS
        }
    ),
    "batch_log": pa.schema(
        dict(
            run_id="int64",
            feed_id="int64",
            batch_id="int64",
            logged_at=_TIMESTAMP_TYPE,
            status="string",
        )
        | dict(first_offset="int64", last_offset="int64", error_text="string")
    ),
    "trading_pairs": pa.schema(
        dict.fromkeys(["symbol", "base_asset", "quote_asset", "replaced_by"], "string")
    ),
}

MONDAY = datetime(2025, 1, 27, tzinfo=UTC)


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from `MONDAY`."""
    return MONDAY + timedelta(**offset)


def day(day_offset: int) -> date:
    return at(days=day_offset).date()


def to_epoch_millis(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def message(offset, value, published_at=MONDAY, feed_id=1) -> dict:
    """Build a message row, serializing the value as JSON unless it is bytes or None."""
    if value is not None and not isinstance(value, bytes):
        value = json.dumps(value).encode()
    return dict(
        msg_offset=offset, feed_id=feed_id, published_at=published_at, value=value
    )


def make_fetch(fetch_id, payload, ds=MONDAY.date(), feed_id=1, fetched_at=None) -> dict:
    """Build a fetch row, serializing the payload as JSON unless it is a string or None."""
    if payload is not None and not isinstance(payload, str):
        payload = json.dumps(payload)
    fetched_at = fetched_at or at(seconds=fetch_id)
    return dict(
        fetch_id=fetch_id,
        feed_id=feed_id,
        ds=ds,
        fetched_at=fetched_at,
        payload=payload,
    )


def stored(symbol, close_time, **values) -> dict:
    """Build a ticker history row; omitted columns default to null."""
    typed_values = {
        name: (
            value
            if value is None or name in _HISTORY_TYPES
            else round(Decimal(value), 8)
        )
        for name, value in values.items()
    }
    return dict(symbol=symbol, close_time=close_time, **typed_values)


def make_pair(base, quote, symbol=None, replaced_by=None) -> dict:
    symbol = base + quote if symbol is None else symbol
    return dict(
        symbol=symbol, base_asset=base, quote_asset=quote, replaced_by=replaced_by
    )


def make_df(spark, table: str, rows) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def make_returns_df(spark, returns_by_symbol: dict[str, list]) -> DataFrame:
    """Build a daily returns DataFrame from one list per symbol; None marks a missing return."""
    rows = [
        dict(symbol=symbol, close_date=day(day_offset), log_return=float(value))
        for symbol, values in returns_by_symbol.items()
        for day_offset, value in enumerate(values)
        if value is not None
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def with_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through, failing each odd-numbered partition at the end of its first attempt."""

    def inject_failure(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2:
            raise RuntimeError("made to die")

    return df.mapInArrow(inject_failure, df.schema)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all five input tables as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(rows_by_table.get(name, ())), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's SQL statement ``name`` on DuckDB and return the result."""
    return run_sql(sqltext.load_statement(name), data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = (
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    )
    return sorted(rows, key=_non_float_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _non_float_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
