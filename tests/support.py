"""Building small tables, and comparing results."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signtally.schemas import INPUT_TABLES, MESSAGES_SCHEMA
from signtally.settings import TOPIC

# Just before the hour that the tests' session time zone skips for daylight saving.
START = datetime(2025, 3, 9, 1, 59)


def sample_dir(scale: str) -> str:
    """The folder of the sample tables of one scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def time_at(second: float | None) -> datetime | None:
    """The time ``second`` seconds after ``START``."""
    return None if second is None else START + timedelta(seconds=second)


def registration_line(code: str = "1", user: str = "7") -> str:
    """A well-formed registration line."""
    return f"{user}\t{code}\t2025-03-09 01:59:00"


def message(
    offset: int,
    value: str | None = registration_line(),
    second: float | None = 0,
    partition: int = 0,
    topic: str = TOPIC,
    key: str | None = None,
) -> tuple:
    """One row of ``topic_messages``."""
    return topic, partition, offset, time_at(second), key, value


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(fields))


def make_df(rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of the given rows."""
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema), schema)


def messages(*rows: tuple) -> DataFrame:
    """A DataFrame of ``message`` rows."""
    return make_df(rows, MESSAGES_SCHEMA)


def add_file(data_dir: str | Path, table: str, rows: Iterable[Sequence]) -> str:
    """Add one Parquet file to a table in one step, and return the table's folder."""
    folder = Path(data_dir, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    number = len(list(folder.glob("part-*")))
    hidden = folder / f"_{uuid.uuid4().hex}"
    pq.write_table(_to_arrow_table(rows, INPUT_TABLES[table]), hidden)
    # Streams take files in the order of their modification times.
    os.utime(hidden, (1_700_000_000 + number,) * 2)
    hidden.rename(folder / f"part-{number:05d}.parquet")
    return str(folder)


def collect_sorted(result: DataFrame) -> list[tuple]:
    """The rows of a result, in a fixed order with nulls first."""
    columns = (column.to_pylist() for column in result.toArrow().columns)
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """``rows`` in the order that ``rows_of`` uses."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL with the tables of ``data_dir`` as views; missing tables are empty."""
    connection = duckdb.connect()
    for name, schema in INPUT_TABLES.items():
        path = Path(data_dir, f"{name}.parquet")
        connection.register(
            name, pq.read_table(path) if path.exists() else _to_arrow_table([], schema)
        )
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """The result has the columns, types and rows, with their repeats, that the SQL gives."""

    def bag(relation: duckdb.DuckDBPyRelation) -> Counter:
        return Counter(
            tuple(
                f"{value:.12g}" if isinstance(value, float) else value for value in row
            )
            for row in relation.fetchall()
        )

    actual = duckdb.from_arrow(result.toArrow())
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    assert actual.types == expected.types, (actual.types, expected.types)
    got, wanted = bag(actual), bag(expected)
    assert (
        got == wanted
    ), f"surplus: {list(got - wanted)[:5]}, missing: {list(wanted - got)[:5]}"


def delete_last_commit(folder: str | Path) -> None:
    """Leave a stream's checkpoint as a crash would just after its last batch was written out."""
    commits = Path(folder, "checkpoint", "commits")
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
