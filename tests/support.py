"""Test helpers for writing small input tables and comparing rows."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearlens.catalog import specification
from wearlens.sources.tables import SCHEMAS


def write_tables(data_dir, **tables):
    """Append one Parquet file with the given rows to each named table. Missing fields are written as null."""
    for name, rows in tables.items():
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        # Write and then rename, so that a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), path / "_incoming")
        (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return [row.asDict() for row in df.collect()]


def run_reference_sql(name, data_dir):
    """Run the named SQL specification in DuckDB and return its rows as dicts."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    result = connection.sql(specification(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame's rows match the expected dicts, ignoring row order."""
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    exact_cols = [name for name, dtype in df.dtypes if dtype != "double"]
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]

    def sort_key(row):
        return [str(row[name]) for name in exact_cols] + [
            f"{row[name] or 0:.7g}" for name in double_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatched_cols = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n  found  {actual_row}\n  wanted {expected_row}"
