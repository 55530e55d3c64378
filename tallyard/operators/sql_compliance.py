"""SQL table functions for the audit report sections, and scalar functions for the calendar rule.

Nothing is precomputed. Each call is planned with its enclosing query, and its date filter is
pushed down to the audit log scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.operators.audit_reports import (
    DEFAULT_DENIAL_LIMIT,
    DEFAULT_USER_LIMIT,
    MESSAGE_WIDTH,
)

ENTRIES_VIEW = "reported_entries"
HOLIDAYS_VIEW = "listed_holidays"

_DAY_FUNCTION_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(day DATE DEFAULT DATE '{today}') RETURN {body}
"""

_CALENDAR_RULE_EXPRESSIONS = {
    "is_holiday": f"EXISTS (SELECT 1 FROM {HOLIDAYS_VIEW} WHERE holiday_date = day)",
    "is_weekday": "coalesce(dayofweek(day) BETWEEN 2 AND 6, true)",
    "operation_restriction": f"""
        CASE
            WHEN is_holiday(day) THEN '{rules.HOLIDAY_RESTRICTION}'
            WHEN is_weekday(day) THEN '{rules.WEEKDAY_RESTRICTION}'
        END
    """,
}

_SECTION_FUNCTION_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION {{name}}(days_back INT DEFAULT {{days_back}}) RETURNS TABLE
    RETURN
        WITH entries AS (
            SELECT * FROM {ENTRIES_VIEW}
            WHERE operation_date >= TIMESTAMP_NTZ '{{as_of}}' - days_back * INTERVAL 1 DAY
        )
        {{body}}
"""

_SECTION_QUERIES = {
    "audit_entries": "SELECT * FROM entries",
    "audit_summary": rf"""
        SELECT *, coalesce(regexp_replace(
                   string(round((successful * 10000 div total_operations) * 0.01, 1)),
                   r'\.0$|^0(?=\.[1-9])', ''
               ) || '%', 'N/A') AS success_rate
        FROM (
            SELECT count(*) AS total_operations,
                   sum(int(status <=> '{rules.SUCCESS}')) AS successful,
                   sum(int(status <=> '{rules.DENIED}')) AS denied
            FROM entries
        )
    """,
    "audit_by_table": """
        SELECT table_name, operation_type, status, count(*) AS operation_count
        FROM entries GROUP BY table_name, operation_type, status
    """,
    "audit_denied": f"""
        SELECT audit_id,
               upper(date_format(date(operation_date), 'dd-MMM'))
                   || substring(string(operation_date), 11, 6) AS op_time,
               user_name, operation_type, table_name,
               left(error_message, {MESSAGE_WIDTH}) AS message
        FROM entries WHERE status = '{rules.DENIED}'
        ORDER BY operation_date DESC, audit_id DESC LIMIT {DEFAULT_DENIAL_LIMIT}
    """,
    "audit_top_users": f"""
        SELECT user_name, count(*) AS operation_count FROM entries GROUP BY user_name
        ORDER BY operation_count DESC, user_name DESC LIMIT {DEFAULT_USER_LIMIT}
    """,
}


def register_calendar_rule(holidays: DataFrame, as_of: datetime) -> None:
    """Register ``is_holiday``, ``is_weekday`` and ``operation_restriction`` in the session.

    Each takes a ``day`` that defaults to the date of ``as_of``. A null day counts as a weekday.
    """
    # Safe to broadcast: there is one row per date, however large the tables grow.
    F.broadcast(holidays.select("holiday_date").distinct()).createOrReplaceTempView(
        HOLIDAYS_VIEW
    )
    for name, body in _CALENDAR_RULE_EXPRESSIONS.items():
        holidays.sparkSession.sql(
            _DAY_FUNCTION_SQL.format(name=name, today=as_of.date(), body=body)
        )


def register_audit_reports(
    audit_log: DataFrame, as_of: datetime, days_back: int
) -> None:
    """Register five table functions in the session, each taking an optional ``days_back``.

    ``audit_entries`` returns the log entries from ``days_back`` days before ``as_of`` onward.
    ``audit_summary``, ``audit_by_table``, ``audit_denied`` and ``audit_top_users`` return the
    report sections for those entries.
    """
    audit_log.createOrReplaceTempView(ENTRIES_VIEW)
    for name, body in _SECTION_QUERIES.items():
        statement = _SECTION_FUNCTION_SQL.format(
            name=name, days_back=days_back, as_of=as_of, body=body
        )
        audit_log.sparkSession.sql(statement)
