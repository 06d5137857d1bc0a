"""Shared test helpers for writing input directories, querying DuckDB and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import skew
from wardflow.sources.inputs import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(number: int) -> date:
    """Return the date for a day of the year in 2025, where 1 is January 1."""
    return date(2025, 1, 1) + timedelta(days=number - 1)


def noon(number: int) -> datetime:
    """Return the timestamp for noon on `day(number)`."""
    return datetime(2025, 1, 1, 12) + timedelta(days=number - 1)


def stay(
    a_id: int,
    p_id: int | None,
    start_day: int,
    end_day: int,
    room: int | None = 1,
    d_id: int = 1,
) -> tuple:
    """Build an admission row from `day(start_day)` to `day(end_day)`."""
    return a_id, p_id, d_id, 1, room, str(day(start_day)), str(day(end_day))


def make_lab_test(
    t_id: int,
    p_id: int | None,
    number: int,
    result: str,
    l_id: int | None = 1,
    d_id: int = 1,
) -> tuple:
    """Build a row for a lab test taken and recorded on `day(number)`."""
    return t_id, p_id, d_id, l_id, day(number), result, noon(number)


def patient(
    p_id: int,
    department: str | None = None,
    name: str | None = None,
    born: date | None = None,
) -> tuple:
    """Build a synthetic patient row."""
    return p_id, name, None, None, born, department


def write_rows(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of the input table `name`."""
    fields = [field.split() for field in INPUT_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables in `data_dir` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats only break ties, so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> list:
        values = [(value is not None, value) for value in row]
        return [
            (True, 0) if isinstance(value, float) else (not_null, value)
            for not_null, value in values
        ] + values

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return in_order(df.collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12 if b == 0 else 0)
        return a == b

    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    connection = connect_duckdb(data_dir)
    sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, DUCKDB_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert_same_rows(df.collect(), connection.sql(sql).fetchall())


@contextmanager
def stop_at(owner, name: str, call: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or `after`) the given call to `owner.name` and expect the block to raise it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Treat every table as large, so joins and windows use the same code paths as they do at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "MAX_SAMPLE_FRACTION", 1.0)
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
