"""Compare the SQL report functions with the jobs of the same names."""

from datetime import datetime
from inspect import signature

import pytest

from tallyard.plans.consumption.reports import monthly_report
from tallyard.plans.stock.metrics import register_sql_reports
from tallyard.plans.stock.reports import (
    low_stock_brief,
    low_stock_report,
    stock_headroom,
)
from tests.support import assert_same_rows

AS_OF = datetime(2025, 12, 20, 6)
REPORT_CALLS = {
    "low_stock_report()": (low_stock_report, {}),
    "low_stock_report(percentage => 99.95)": (low_stock_report, {"percent": 99.95}),
    "low_stock_report(-250)": (low_stock_report, {"percent": -250}),
    "low_stock_brief()": (low_stock_brief, {}),
    "low_stock_brief(percentage => 150)": (low_stock_brief, {"percent": 150}),
    "stock_headroom()": (stock_headroom, {}),
    "monthly_report()": (monthly_report, {}),
    "monthly_report(NULL, NULL)": (monthly_report, {}),
    "monthly_report(3)": (monthly_report, {"month": 3}),
    "monthly_report(year => 2026, month => 1)": (
        monthly_report,
        {"month": 1, "year": 2026},
    ),
}


@pytest.fixture(scope="module")
def session(spark, odd_dir):
    isolated_session = spark.newSession()
    register_sql_reports(isolated_session, odd_dir, as_of=AS_OF)
    return isolated_session


@pytest.mark.parametrize("call", REPORT_CALLS)
def test_sql_function_matches_job_schema_and_rows(session, odd_dir, at_once, call):
    def run_sql_and_job(call: str) -> list[tuple]:
        job, options = REPORT_CALLS[call]
        as_of_kwargs = {"as_of": AS_OF} if "as_of" in signature(job).parameters else {}
        results = session.sql(f"FROM {call}"), job(
            session, odd_dir, **as_of_kwargs, **options
        )
        return [(df.dtypes, df.collect()) for df in results]

    (dtypes, rows), (expected_dtypes, expected_rows) = at_once(run_sql_and_job)
    assert dtypes == expected_dtypes and expected_rows
    assert_same_rows(rows, expected_rows)


def test_month_filter_is_pushed_down_and_plan_has_no_window(session, capsys):
    session.sql(
        "SELECT * FROM low_stock_report() JOIN monthly_report(3) USING (name)"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(date_used,2025-03-01T00:00), LessThan(date_used,2025-04-01"
        in plan
    )
    assert "Window" not in plan and "NestedLoop" not in plan
