"""Test calendar restrictions, audit entries, and reports on the audit and violation logs."""

from tests.worked.tables import (
    MONDAY,
    SATURDAY,
    SUNDAY,
    UnorderedRows,
    make_row_changes,
    draws,
    entries,
    add_sequential_ids,
    orders,
    rows,
)

HOLIDAYS = rows(
    "holiday_id holiday_date holiday_name is_recurring recurrence_type",
    (1, SUNDAY, "Listed", None, None),
    (2, "2025-01-03", "Forgotten", "Y", "YEARLY"),
)
WEEKEND_AND_MONDAY_CHANGES = make_row_changes(
    "ts", (f"{SATURDAY} 23:59",), (SUNDAY,), (MONDAY,)
)


def test_holiday_list_is_sorted_by_date_without_expanding_recurrences(run):
    actual = run("holiday_list", "holiday_date is_recurring", holidays=HOLIDAYS)
    assert actual == [("2025-01-03", "Y"), (SUNDAY, None)]


def test_holiday_restriction_applies_only_to_listed_date(run):
    tables = {"holidays": HOLIDAYS, "row_changes": WEEKEND_AND_MONDAY_CHANGES}
    assert run(
        "classify_restrictions", "is_holiday is_weekday restriction", **tables
    ) == UnorderedRows(
        (False, False, None),
        (True, False, "HOLIDAY_RESTRICTION"),
        (False, True, "WEEKDAY_RESTRICTION"),
    )


def test_change_on_unlisted_holiday_recurrence_is_reported(run):
    tables = {"holidays": HOLIDAYS, "row_changes": WEEKEND_AND_MONDAY_CHANGES}
    assert run("unlisted_holiday_changes", "seq holiday_name", **tables) == [
        (1, "Forgotten")
    ]


def test_usage_audit_json_truncates_to_seconds_escapes_text_and_includes_nulls(run):
    row = {
        "date_used": "2025-05-06 07:08:09.9",
        "quantity_used": "0.5",
        "department": 'é "B"',
    }
    changes = make_row_changes(
        "op log_id new_row",
        ("INSERT", 7, row),
        ("DELETE", None, None),
        table_name="USAGE_LOG",
    )
    expected_fields = (
        r'"date_used":"2025-05-06 07:08:09","quantity_used":0.50,"department":"é \"B\""'
    )
    assert run(
        "audit_usage", "record_id old_values new_values", row_changes=changes
    ) == UnorderedRows(
        ("7", None, '{"res_id":1,' + expected_fields + "}"),
        (
            None,
            '{"res_id":1,"date_used":null,"quantity_used":null,"department":null}',
            None,
        ),
    )


def test_order_audit_messages_render_nulls_as_empty_strings(run):
    changes = make_row_changes(
        "op new_row",
        ("INSERT", {"quantity": "-0.50"}),
        ("UPDATE", {"status": "Ordered"}),
        ("DELETE", None),
        ("update", None),
        table_name="REORDERS",
        order_id=8,
        ts=MONDAY,
    )
    assert run("audit_reorders", "error_message", row_changes=changes) == UnorderedRows(
        ("New reorder for resource ID 1, quantity: -.5",),
        ("Reorder ID 8 status changed from  to Ordered",),
        ("Reorder ID 8 deleted, was for resource ID 1",),
    )


def test_recent_audit_entries_are_ordered_by_id_not_date(run):
    audit_entries = entries(
        "operation_date", *[("2025-12-05 14:07:59",)] * 5, ("2025-05-01",)
    )
    actual = run("recent_audit", "audit_id op_time", audit_log=audit_entries)
    assert actual == [
        (6, "01-MAY 00:00"),
        *((audit_id, "05-DEC 14:07") for audit_id in (5, 4, 3, 2)),
    ]


def test_recent_violations_are_ordered_by_id_not_date(run):
    violations = rows(
        "violation_date", *[("2025-12-05 14:07:59",)] * 3, ("2025-05-01",)
    )
    tables = {"security_violations": add_sequential_ids("violation_id", violations)}
    actual = run("recent_violations", "violation_id violation_time", **tables)
    assert actual == [(4, "01-MAY 00:00"), (3, "05-DEC 14:07"), (2, "05-DEC 14:07")]


def test_denied_audit_entry_matches_violations_up_to_one_second_earlier(run):
    assert run(
        "violation_compliance_report",
        "month_start violations users unaudited",
        security_violations=rows(
            "user_name violation_date",
            ("bo", "2025-03-03 08:00:03.999999"),
            ("bo", "2025-03-03 08:00:04"),
            ("bo", "2025-03-03 08:00:05"),
            ("bo", "2025-03-03 08:00:05.000001"),
            ("Bo", "2025-03-03 08:00:05"),
            attempted_operation="UPDATE",
            attempted_table="RESOURCES",
        ),
        audit_log=entries(
            "user_name table_name status operation_date",
            ("bo", "RESOURCES", "DENIED", "2025-03-03 08:00:05"),
            ("Bo", "RESOURCES", "SUCCESS", "2025-03-03 08:00:05"),
        ),
    ) == [("2025-03-01", 5, 2, 3)]


def test_usage_audit_reconciliation_reports_each_mismatch_type(run):
    assert run(
        "usage_audit_reconciliation",
        "record_id finding audit_id audited_quantity quantity_used",
        usage_log=draws(
            "date_used", ("2025-11-30",), *[("2025-12-01",)] * 4, quantity_used=1
        ),
        audit_log=entries(
            "record_id operation_type new_values",
            ("02", "INSERT", '{"quantity_used":1}'),
            ("3", "INSERT", '{"quantity_used":5}'),
            ("3", "UPDATE", '{"quantity_used":.995}'),
            ("4", "UPDATE", '{"quantity_used":.75}'),
            ("5", "DELETE", None),
            ("6", "DELETE", None),
            table_name="USAGE_LOG",
            operation_date="2025-12-02",
        ),
    ) == UnorderedRows(
        ("2", "UNAUDITED", None, None, 1),
        ("02", "VANISHED", 1, 1, None),
        ("4", "ALTERED", 4, 0.75, 1),
        ("5", "RESTORED", 5, None, 1),
    )


def test_backfill_assigns_audit_ids_to_orders_before_usage(run):
    expected_json = '{"res_id":1,"date_used":"2025-05-06 00:00:00","quantity_used":2.00,"department":null}'
    assert run(
        "backfill_audit_trail",
        "audit_id record_id user_name new_values error_message",
        reorders=orders("quantity", ("2.50",)),
        usage_log=draws("quantity_used", (1,), (2,), date_used="2025-05-06"),
        audit_log=entries(
            "record_id status",
            *[("1", "SUCCESS"), ("2", "ERROR"), ("+2", "SUCCESS")],
            table_name="USAGE_LOG",
        ),
    ) == UnorderedRows(
        (4, "1", "BACKFILL", None, "New reorder for resource ID 1, quantity: 2.5"),
        (5, "2", "BACKFILL", expected_json, None),
    )


def test_status_transition_duration_is_measured_from_previous_entry(run):
    transition_message = "Reorder ID 1 status changed from Pending to Approved"
    assert run(
        "reorder_stage_durations",
        "from_status to_status moves timed_moves mean_hours median_hours max_hours",
        audit_log=entries(
            "operation_date error_message",
            ("2025-11-03 00:00", transition_message),
            ("2025-11-03 00:30", transition_message),
            ("2025-11-03 05:00", transition_message + " again"),
            ("2025-11-03 06:00", transition_message),
            ("2025-11-03 13:30", transition_message),
            table_name="REORDERS",
            record_id="1",
        ),
    ) == [("Pending", "Approved", 4, 3, 3, 1, 7.5)]
