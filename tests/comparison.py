"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.sources.feeds import FEEDS


def run_sql(statement: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement against the feeds present in ``data_dir`` and any extra ``tables``."""
    with duckdb.connect() as conn:
        for feed in FEEDS:
            if Path(feed.path(data_dir)).exists():
                conn.read_parquet(feed.path(data_dir)).create_view(feed.name)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding errors."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    assert (
        actual_table.num_rows == expected.num_rows
    ), f"{actual_table.num_rows} rows, not {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual_table), _sorted_rows(expected)):
        assert all(
            map(_is_close, row.values(), expected_row.values())
        ), f"{row} is not {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
