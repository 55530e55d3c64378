"""Compare the audit report and calendar rule SQL functions with their equivalent jobs."""

from datetime import datetime

import pytest

from tallyard import cli
from tallyard.plans.compliance import gating, reports
from tallyard.sources.store import Store
from tests.support import assert_same_rows, values

AS_OF = datetime(2025, 12, 27, 6)
REPORT_CALLS = {
    "audit_summary()": (reports.audit_report, {}),
    "audit_summary(days_back => 40)": (reports.audit_report, {"days_back": 40}),
    "audit_summary(-9000)": (reports.audit_report, {"days_back": -9000}),
    "audit_by_table()": (reports.audit_by_table, {}),
    "audit_denied(30)": (reports.audit_denied, {"days_back": 30}),
    "audit_top_users(days_back => 2)": (reports.audit_top_users, {"days_back": 2}),
}


@pytest.fixture(scope="module")
def session(spark, odd_dir):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    reports.register_sql_compliance(isolated_session, odd_dir, as_of=AS_OF)
    return isolated_session


@pytest.mark.parametrize("call", REPORT_CALLS)
def test_sql_function_matches_job_schema_and_rows(session, odd_dir, at_once, call):
    def run_sql_and_job(call: str) -> list[tuple]:
        job, options = REPORT_CALLS[call]
        results = session.sql(f"FROM {call}"), job(
            session, odd_dir, as_of=AS_OF, **options
        )
        return [(df.dtypes, df.collect()) for df in results]

    (dtypes, rows), (expected_dtypes, expected_rows) = at_once(run_sql_and_job)
    assert dtypes == expected_dtypes and expected_rows
    assert_same_rows(rows, expected_rows)


def test_calendar_functions_match_classify_restrictions(session, odd_dir):
    actual = session.sql(
        """
        SELECT DISTINCT seq, ts, is_holiday(date(ts)), is_weekday(day => date(ts)),
               operation_restriction(date(ts))
        FROM {changes}
        """,
        changes=Store(session, odd_dir).read("row_changes"),
    ).collect()
    assert_same_rows(actual, gating.classify_restrictions(session, odd_dir).collect())
    assert len({row[-1] for row in actual}) == 3


def test_day_defaults_to_as_of_date_and_null_day_is_restricted(session):
    result_df = session.sql(
        "SELECT is_weekday(), is_holiday(NULL), operation_restriction(NULL)"
    )
    assert values(result_df) == [(False, False, "WEEKDAY_RESTRICTION")]


def test_date_filter_is_pushed_down_and_log_is_not_shuffled_by_date(session, capsys):
    session.sql("""
        SELECT operation_restriction(date(operation_date)) FROM audit_entries(3)
        UNION ALL SELECT message FROM audit_denied(3)
        """).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("GreaterThanOrEqual(operation_date,2025-12-24T06:00)") == 2
    assert "hashpartitioning(cast" not in plan and "NestedLoop" not in plan
    assert "TakeOrderedAndProject" in plan


def test_cli_runs_sql_statement_over_tables_and_functions(spark, inputs, out_dir):
    resource = {"res_id": 1, "name": "Nut", "stock_level": 1, "threshold": 9}
    input_dir = inputs(stock_resources=[resource])
    statement = """
        SELECT name, reorder_quantity(res_id) AS quantity, operation_restriction() AS restriction
        FROM low_stock_brief() LEFT ANTI JOIN reorders USING (res_id)
    """
    cli.main(
        [
            "run_sql",
            input_dir,
            "--output",
            out_dir,
            "--show",
            "0",
            "--statement",
            statement,
        ]
    )
    assert values(Store(spark, out_dir).read("run_sql")) == [
        ("Nut", 18, "WEEKDAY_RESTRICTION")
    ]
    with pytest.raises(SystemExit):
        cli.main(["run_sql", input_dir])
