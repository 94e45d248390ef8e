"""Compare a DataFrame with expected rows, ignoring row order."""

import math
import tomllib
from pathlib import Path

from pyspark.sql import DataFrame

EXPECTED_COLUMNS = tomllib.loads(Path(__file__).with_name("columns.toml").read_text())


def assert_columns(df: DataFrame, query_name: str) -> None:
    assert [f"{name} {dtype}" for name, dtype in df.dtypes] == EXPECTED_COLUMNS[
        query_name
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _values_match(actual, expected) -> bool:
    """Compare two values. Floats match within a tolerance, and an expected frozenset matches any of its members."""
    if isinstance(expected, frozenset):
        return actual in expected
    if isinstance(expected, float) and isinstance(actual, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, "" if isinstance(value, float) else str(value))
        for value in row
    ]


def assert_rows(df: DataFrame, expected) -> None:
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"columns  {df.columns}\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected) :][:3]}, lacking {expected[len(actual) :][:3]}"
