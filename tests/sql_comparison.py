"""Comparing a query's rows with those of its plain SQL definition, which DuckDB runs."""

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pyarrow.Table:
    """Run the statement with every Parquet table in the folder as a view of its name."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            database.read_parquet(str(files)).create_view(table.stem)
        return pyarrow.table(database.sql(statement))


def assert_matches_sql(rows: DataFrame, statement: str, data_dir: str) -> None:
    """Both have the same columns, types and rows, in any order; doubles may differ by rounding."""
    actual = rows.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    for name, found, wanted in zip(
        actual.column_names, actual.schema.types, expected.schema.types
    ):
        assert _type_family(found) == _type_family(
            wanted
        ), f"{name} is {found}, not {wanted}"
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"


def _type_family(kind: pyarrow.DataType) -> object:
    """The engines widen whole numbers differently; DuckDB's widest arrive as decimals."""
    if pyarrow.types.is_integer(kind) or (
        pyarrow.types.is_decimal(kind) and kind.scale == 0
    ):
        return int
    return str if kind in (pyarrow.string(), pyarrow.large_string()) else kind


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    def order(row: tuple) -> tuple:
        exact = [str(value) for value in row if not isinstance(value, float)]
        return exact, [
            f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=order)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
