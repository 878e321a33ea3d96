"""Test the corpus jobs that can be expressed in SQL against their specifications run in DuckDB."""

import duckdb
import pytest

from stargauge.llm import jobs, jobs_sql
from tests.helpers import sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "name",
    ["archive_pages", "benchmark_overlap", "repeated_passages", "top_collocations"],
)
def test_job_matches_sql_specification(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(jobs_sql, name.upper()))
        actual_df = getattr(jobs, name)(spark, medium_dir)
        assert actual_df.columns == expected.columns
        assert collect_sorted_rows(actual_df) == sort_rows(expected.fetchall())
