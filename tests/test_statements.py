"""Test that each job matches its reference SQL query, if it has one, and that all jobs handle empty input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import reelmart
from reelmart import jobs
from tests.support import assert_matches_sql, write_tables

STATEMENTS = {path.stem for path in Path(reelmart.__file__).parent.glob("*/sql/*.sql")}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def runs(request, spark, odd, empty):
    """Yield futures for the selected jobs, keyed by (job, input directory). Jobs run concurrently as each mostly waits."""
    selected_runs = [
        (
            item.callspec.params["job"],
            empty if item.function is test_job_runs_on_empty_tables else odd,
        )
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        run: pool.submit(lambda job, input_dir: job(spark, input_dir).toArrow(), *run)
        for run in selected_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS if job.__name__ in STATEMENTS]
)
def test_job_matches_reference_sql(runs, odd, job):
    assert_matches_sql(runs[job, odd].result(), job.__name__, odd)


@pytest.mark.parametrize("job", jobs.JOBS)
def test_job_runs_on_empty_tables(runs, empty, job):
    expected_row_counts = {jobs.cell_parse_audit: 6, jobs.daily_refresh: 9}
    assert len(runs[job, empty].result()) == expected_row_counts.get(job, 0)
