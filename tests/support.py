"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyard.sources.schemas import SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema.

    Omitted columns are null. Decimals, dates and timestamps may be given as strings.
    """
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in rows], schema
    )


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(item, data_type.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_temporal(data_type) and isinstance(value, str):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(
    statement: str, folder: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a DuckDB query over the input tables, checking the result's column names if given."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        assert columns is None or result.columns == list(columns)
        return result.fetchall()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several (all by default)."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], in_order: bool = False
) -> None:
    """Assert that rows match, comparing floats with a tolerance and all other values exactly."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not in_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: Sequence) -> list[tuple]:
    exact_values_first = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    null_mask = tuple(value is None for value in row)
    return [
        (value is None, type(value).__name__, value) for value in exact_values_first
    ] + [null_mask]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
