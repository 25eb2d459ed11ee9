"""Helpers for comparing a DataFrame with expected rows or with a query's reference SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from galewatch.plans.statements import build_statement
from galewatch.schemas import TABLE_SCHEMAS
from galewatch.sources.inputs import table_path

FLOAT_TOLERANCE = 1e-9


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(value) if isinstance(value, list) else value


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for name, values in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(values.type):
            values = values.cast(pa.timestamp("us"))
        columns[name] = [_normalize_value(value) for value in values.to_pylist()]
    return [dict(zip(columns, row)) for row in zip(*columns.values())]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    selected = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in records(selected)), key=_row_sort_key
    )


def _row_sort_key(row: Iterable) -> tuple:
    """Return a sort key that compares non-float values first, so rounding errors cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _is_close(first: object, second: object, tolerance: float) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=FLOAT_TOLERANCE, abs_tol=tolerance)
    return first == second


def assert_rows_equal(
    actual: list[dict],
    expected: list[dict],
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that the rows are equal as multisets. Columns listed in ``tolerances`` are left out of the sort key."""
    tolerances = tolerances or {}
    assert len(actual) == len(expected)

    def sort_key(record: dict) -> tuple:
        return _row_sort_key(
            [record[name] for name in sorted(record) if name not in tolerances]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(
                actual_row[name],
                expected_row[name],
                tolerances.get(name, FLOAT_TOLERANCE),
            )
            for name in actual_row
        ), (actual_row, expected_row)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


# A feels-like temperature on a rounding tie may round either way. A square root near zero amplifies rounding errors.
_COLUMN_TOLERANCES = {"temperature_ressentie": 0.1 + FLOAT_TOLERANCE, "rmse": 1e-6}


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> int:
    """Assert that the columns and rows match the query's reference SQL, and return the row count."""
    expected = run_sql(data_dir, build_statement(query_name))
    assert result.columns == expected.column_names
    assert_rows_equal(records(result), records(expected), _COLUMN_TOLERANCES)
    return expected.num_rows
