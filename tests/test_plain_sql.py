"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    SKEW_STRESS_CONF,
    assert_matches_reference_sql,
    get_physical_plan,
    settings,
    write_export,
)
from tillwork.jobs import all_jobs, load_reference_sql
from tillwork.runtime import temporary_steps

JOBS = {name: job for name, job in all_jobs().items() if load_reference_sql(job)}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, samples, awkward, tmp_path_factory):
    """Yield an export path and futures for the selected jobs run on it concurrently. "awkward" uses SKEW_STRESS_CONF."""
    case = request.param
    folders = {"sample": str(samples / "sf0.001"), "awkward": awkward}
    folder = folders.get(case) or write_export(tmp_path_factory.mktemp("empty"))
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    job_names = [params["name"] for params in selected_params if params["runs"] == case]

    def run_job(name):
        return JOBS[name](spark, folder).toArrow()

    with settings(
        spark, SKEW_STRESS_CONF if case == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        yield folder, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(runs, name):
    folder, futures = runs
    assert_matches_reference_sql(JOBS[name], folder, futures[name].result())


def test_planned_stock_replay_can_be_collected_while_another_job_runs(
    spark, awkward, strained
):
    job = JOBS["replay_stock_requests"]
    inventory_df = job(spark, awkward)
    get_physical_plan(inventory_df)
    with temporary_steps(spark):
        assert_matches_reference_sql(job, awkward, inventory_df.toArrow())
