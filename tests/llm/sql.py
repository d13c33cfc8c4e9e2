"""Helper for running a query's reference SQL in DuckDB."""

from pathlib import Path

import duckdb


def run_sql(statement, data_dir):
    path = Path(data_dir, "documents.parquet")
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
    )
    result = connection.sql(statement)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]
