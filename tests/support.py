"""Test helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotewright import schemas, settings

LOW_THRESHOLD_CONF = {
    settings.HOT_KEY_ROWS.key: 20,
    settings.BROADCAST_BYTES.key: 0,
    settings.HOT_SYMBOL_RULES.key: 8,
    settings.OUTLIER_TAIL.key: 2,
    settings.FOLD_ROWS.key: 150,
    settings.SIMILARITY_BLOCK.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,6)": pa.decimal128(10, 6),
}


def at(text: str) -> datetime:
    """Parse text like '03-04 09:30' as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def create_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    columns = (column.split(" ") for column in schemas.TABLES[name].split(", "))
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_closes(folder: Path, close_prices: Iterable[float]) -> str:
    """Write one symbol's close prices as live quotes one second apart and return the directory path."""
    timestamps = (at("03-04") + timedelta(seconds=n) for n in count())
    quotes = [
        {
            "quote_id": n,
            "symbol": "AAA",
            "quote_time": timestamp,
            "arrived_at": timestamp,
            "close_price": price,
        }
        for n, (timestamp, price) in enumerate(zip(timestamps, close_prices))
    ]
    return write_tables(folder, live_quotes=quotes)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamp columns converted to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        utc_type = _ARROW_TYPES["timestamp"]
        columns = (
            column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
            for column in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets. Floats must match within the absolute or relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so that rounding errors cannot reorder rows."""
    column_keys = [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
    return [
        key[:1] if isinstance(value, float) else key
        for key, value in zip(column_keys, row)
    ] + column_keys


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
