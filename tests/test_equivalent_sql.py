"""Every job with a SQL restatement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from talentlake import catalog
from talentlake.plans.equivalent_sql import QUERIES
from tests.compare import diff, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    df = getattr(catalog, name)(spark, folder)
    columns, expected = rows_of_duckdb(QUERIES[name], folder)
    actual = rows_of_spark(df)
    assert list(df.columns) == columns
    assert actual == expected, diff(actual, expected)
