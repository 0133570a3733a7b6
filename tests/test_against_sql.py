"""Test each job that has an exact result against its reference SQL on sample, edge-case and empty inputs."""

from functools import partial

import pytest

from deskroute.jobs import discover_jobs
from deskroute.session import run_concurrently
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    get_reference_sql,
)

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize(
    "job", JOBS_WITH_REFERENCE_SQL.values(), ids=JOBS_WITH_REFERENCE_SQL
)
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, job):
    def assert_matches_reference(input_dir: str) -> None:
        expected = run_duckdb_query(input_dir, get_reference_sql(job))
        assert expected or input_dir == empty_dir
        assert_same_rows(collect_rows(job(spark, input_dir)), expected)

    run_concurrently(
        spark,
        [
            partial(assert_matches_reference, input_dir)
            for input_dir in (sample_dir, awkward_dir, empty_dir)
        ],
    )
