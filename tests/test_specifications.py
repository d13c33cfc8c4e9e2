"""Test that every job with a SQL specification returns the same rows as that SQL does in DuckDB."""

import pytest

from tests.support import assert_same_rows, run_reference_sql
from wearlens.catalog import jobs, specifications


@pytest.mark.parametrize("name", sorted(specifications()))
def test_job_matches_its_specification(spark, data_dir, name):
    expected = run_reference_sql(name, data_dir)
    assert expected
    assert_same_rows(jobs()[name](spark, data_dir), expected)
