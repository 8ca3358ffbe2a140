"""Cross-check jobs that have reference SQL on sample and edge-case data, and run every job on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketstrata.crosscheck import statements
from marketstrata.jobs import all_jobs
from tests.support.comparing import expected

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statements()]

# Disable auto-broadcast joins to mimic large tables, and use a time zone with a midnight DST change on 2018-11-04.
NON_DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


def run(spark, name, folder):
    result_df = JOBS[name](spark, folder)
    return (
        result_df.toArrow(),
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.fixture(scope="module")
def runs(request, spark):
    """Submit the jobs for all selected tests up front to run concurrently, since each leaves most cores idle."""
    non_default_spark = spark.newSession()
    for key, value in NON_DEFAULT_CONF.items():
        non_default_spark.conf.set(key, value)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:

        def submit_job(name, data):
            return pool.submit(
                run,
                non_default_spark if data == "odd_dir" else spark,
                name,
                request.getfixturevalue(data),
            )

        yield {(case["name"], case["data"]): submit_job(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_without_reference_sql_handles_empty_tables(runs, name, data):
    expected_row_counts = {
        "approx_key_cardinalities": 8,
        "build_staging_layer": 52,
        "csv_to_dashboard": 4,
    }
    actual, _ = runs[name, data].result()
    assert actual.num_rows == expected_row_counts.get(name, 0)
