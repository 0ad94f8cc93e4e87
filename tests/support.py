"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.schemas import ColumnTypes, to_ddl


class SimulatedCrash(Exception):
    """Raised by tests to simulate an application crash."""


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task at the end of its first attempt to force a retry."""

    def fail_after_batches(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A lost task, made up for the test")

    return df.mapInArrow(fail_after_batches, df.schema)


def at(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(
    schema: ColumnTypes, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Create an Arrow table from tuples in column order, or from mappings whose missing columns default to null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def create_df(
    spark: SparkSession, schema: ColumnTypes, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(to_ddl(schema))
    )


def _to_python_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return {name: _to_python_value(item) for name, item in value.items()}
    return (
        [_to_python_value(item) for item in value] if isinstance(value, list) else value
    )


def _order(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in row
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=_order)


def collect_rows(result: DataFrame | pa.Table, *columns) -> list[tuple]:
    """Collect a result as sorted tuples with UTC timestamps, optionally selecting `columns` from a DataFrame."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(map(_to_python_value, column.to_pylist()) for column in result.columns))
    )


def collect_values(df: DataFrame, column) -> list:
    return [value for (value,) in collect_rows(df, column)]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = (
            a == b or (isinstance(a, float) and b is not None and math.isclose(a, b))
            for a, b in zip(row, expected_row)
        )
        assert all(matches), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
