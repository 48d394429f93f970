"""Check that every job with a reference SQL query matches DuckDB on both typical and edge-case data."""

import inspect

import pytest

from emberwick.cli import batch_jobs
from emberwick.plans import retail
from tests.support import assert_matches_sql, get_physical_plan, settings

JOBS_WITH_SQL = [
    pytest.param(job, sql, id=name)
    for name, job in batch_jobs().items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, sql, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


def test_timestamps_are_independent_of_session_time_zone(spark, awkward_dir):
    """One invoice line has a timestamp in this time zone's spring DST gap."""
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(
            retail.invoice_summary(spark, awkward_dir),
            awkward_dir,
            retail.INVOICE_SUMMARY_SQL,
        )
        assert_matches_sql(
            retail.customer_rfm(spark, awkward_dir),
            awkward_dir,
            retail.CUSTOMER_RFM_SQL,
        )
