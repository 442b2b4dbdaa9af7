"""Every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkweave.cli import get_all_jobs
from tests.messy_wiki import generate_messy_tables
from tests.support import assert_matches_sql, get_job_queries, write_inputs

JOBS = get_all_jobs()
STATEMENTS = get_job_queries()


@pytest.fixture(scope="module")
def wikis(small_wiki, tmp_path_factory):
    datasets = ["page", "pagelinks", "redirect", "linktarget"]
    blank_lines = [
        (line_number, dataset, "") for line_number, dataset in enumerate(datasets)
    ]
    return {
        "small": small_wiki,
        "messy": write_inputs(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty"), dump_lines=blank_lines),
    }


@pytest.fixture(scope="module")
def runs(spark, wikis, request):
    """Yield job futures for this module's selected tests; the jobs are small, so run concurrently."""

    def run_job(name, wiki):
        return JOBS[name](spark.newSession(), wikis[wiki]).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]
    thread_pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["wiki"]): thread_pool.submit(run_job, **case)
        for case in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("wiki", ["small", "messy", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, wikis, name, wiki):
    assert_matches_sql(runs[name, wiki].result(), wikis[wiki], STATEMENTS[name])
