"""Test helpers for comparing results and inspecting query plans and data files."""

import math
import tracemalloc
from collections.abc import Iterable, Sized
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.session import MAX_BROADCAST_SETTING
from shelfrank.sources.dataset import TABLE_SCHEMAS

TOLERANCE = 1e-7
NO_BROADCAST = {
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples of Python values."""
    return sorted(
        zip(*(column.to_pylist() for column in _as_arrow(table).columns)), key=_sort_key
    )


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``TOLERANCE``."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names, scalar column types and rows match."""
    table = _as_arrow(actual)
    assert table.column_names == expected.column_names
    for field, expected_field in zip(table.schema, expected.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} is not {expected_field}"
    assert_rows(table, to_sorted_rows(expected))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def list_data_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*.parquet"))


def measure_rows_and_peak_mb(batches: Iterable[Sized]) -> tuple[int, float]:
    """Consume the lazy ``batches`` and return the total row count and peak Python and NumPy memory usage in MiB."""
    tracemalloc.start()
    try:
        return sum(map(len, batches)), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value[:32]])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    return (1, value)


def _values_match(left: Any, right: Any) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float | int):
        return bool(np.isclose(left, right, TOLERANCE, TOLERANCE, equal_nan=True))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False
