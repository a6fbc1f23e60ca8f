"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from paysieve.definitions import expand_definitions
from paysieve.sources import datasets

_SIGNIFICANT_DIGITS = 12


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in datasets.ALL:
            path = dataset.path(data_dir)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.read_parquet(files).create(dataset.name)
        return connection.sql(expand_definitions(statement)).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _normalize_values(column: pa.ChunkedArray, is_ratio: bool) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if not pa.types.is_floating(column.type):
        return column.to_pylist()
    digits = _SIGNIFICANT_DIGITS if is_ratio else 17
    return [
        (
            value
            if value is None
            else "NaN" if math.isnan(value) else float(f"{value:.{digits}g}")
        )
        for value in column.to_pylist()
    ]


def _row_multiset(table: pa.Table) -> Counter:
    """Count normalized rows, keeping amounts and thresholds exact and rounding computed doubles."""
    columns = [
        _normalize_values(
            table[name], is_ratio="amount" not in name and name != "threshold"
        )
        for name in table.column_names
    ]
    return Counter(zip(*columns, strict=True))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual_columns, expected_columns = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual_table, expected_table)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns {actual_columns}, expected {expected_columns}"
    actual_rows = _row_multiset(actual_table)
    expected_rows = _row_multiset(expected_table)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )
