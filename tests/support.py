"""Helpers for building small test inputs and comparing results as Python tuples."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickweir.definitions import load_definition
from clickweir.operators import ranking, skew, streaks
from clickweir.sinks.tables import create_small_dataframe
from clickweir.sources import tables
from clickweir.sources.streams import ParquetFolder
from clickweir.sources.tables import Table

EPOCH = datetime(1970, 1, 1)
MIDNIGHT = 1_743_292_800

ALL_TABLES = [table for table in vars(tables).values() if isinstance(table, Table)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def as_if_huge() -> Iterator[None]:
    """Lower thresholds so small inputs trigger hot-key splitting and rare-key pruning."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "RULE_OUT_FROM", 0)
        patch.setattr(skew, "ROWS_PER_DRAW", 1)
        patch.setattr(skew, "MAX_DRAWS", 32)
        patch.setattr(skew, "HOT_DRAWS", 3)
        patch.setattr(streaks, "DELAYS_PER_BLOCK", 8)
        yield


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def make_dataframe(
    spark: SparkSession, schema: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, treating naive datetimes as UTC."""
    return create_small_dataframe(spark, records, schema)


def make_login_attempts(spark: SparkSession, histories: Iterable[str]) -> DataFrame:
    """Build login events for users 0, 1, ... from strings like ``F0 S500`` (outcome, epoch ms)."""
    attempts = [
        (user_id, attempt)
        for user_id, history in enumerate(histories)
        for attempt in history.split()
    ]
    logins = [
        (
            seq,
            user_id,
            None,
            "fail" if attempt[0] == "F" else "success",
            at(int(attempt[1:]) / 1000),
        )
        for seq, (user_id, attempt) in enumerate(attempts)
    ]
    return make_dataframe(spark, tables.LOGIN_EVENTS.schema, reversed(logins))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in ascending order, with naive UTC timestamps."""
    table = df.toArrow().cast(to_arrow_schema(df.schema, timestamp_utc=False))
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def write_rows(path: Path, table: Table, data: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    arrow_types = _ARROW_TYPES | (
        {"timestamp": pa.timestamp("us")} if table is tables.EVENTS else {}
    )
    columns = map(str.split, table.schema.split(","))
    schema = pa.schema((name, arrow_types[data_type]) for name, data_type in columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all tables to a data directory, leaving unspecified tables empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        write_rows(
            Path(table.path(str(data_dir))), table, rows_by_table.get(table.name, ())
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return _connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that columns and rows match the result of the named reference SQL file."""
    assert_same_rows(df, load_definition(name), data_dir)


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the result of a DuckDB query."""
    cursor = _connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = _to_multiset(rows(df))
    expected = _to_multiset(cursor.fetchall())
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def behavior_line(
    seconds: int, user: int = 1, item: int = 1, behavior: str = "pv"
) -> str:
    return f"{user},{item},7,{behavior},{seconds}"


def log_line(seconds: int, url: str = "/", ip: str = "192.0.2.1") -> str:
    return f"{ip} - - {at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"


class FileFeed:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(self, source_dir: Path, table: Table):
        source_dir.mkdir()
        self.source = ParquetFolder(str(source_dir))
        self._folder, self._table = source_dir, table
        self._files = self._lines = 0

    def deliver(self, records: Iterable[tuple]) -> None:
        self._files += 1
        write_rows(self._folder / f"_{self._files}", self._table, records)
        (self._folder / f"_{self._files}").rename(
            self._folder / f"{self._files:04}.parquet"
        )

    def deliver_lines(self, lines: Iterable[str | None]) -> None:
        records = [(seq, EPOCH, line) for seq, line in enumerate(lines, self._lines)]
        self._lines += len(records)
        self.deliver(records)


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'")
    return connection


def _to_multiset(records: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in records
    )
