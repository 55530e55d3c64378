"""Test threshold crossings, automatic reorders and order reports."""

from tests.worked.tables import (
    MONDAY,
    SATURDAY,
    UnorderedRows,
    make_row_changes,
    orders,
    rows,
)

SUPPLIER_TABLES = {
    "suppliers": rows("supplier_id contact", (1, "desk"), (2, "idle")),
    "stock_resources": rows(
        "res_id name supplier_id unit_price", (1, "Bolts", 1, "0.5")
    ),
}


def make_stock_fields(stock_level, threshold) -> dict:
    return {"name": "Bolts", "stock_level": stock_level, "threshold": threshold}


def test_crossing_requires_prior_stock_at_or_above_threshold_and_unrestricted_day(run):
    updates = make_row_changes(
        "ts old_row new_row",
        (SATURDAY, make_stock_fields(10, 10), make_stock_fields("9.99", 10)),
        (SATURDAY, make_stock_fields(9, 10), make_stock_fields(8, 10)),
        (SATURDAY, make_stock_fields(10, 10), make_stock_fields(10, 11)),
        (SATURDAY, make_stock_fields(11, 10), make_stock_fields(10, 10)),
        (SATURDAY, None, make_stock_fields(1, 10)),
        (MONDAY, make_stock_fields(10, 10), make_stock_fields(1, 10)),
    )
    actual = run(
        "threshold_crossings", "seq new_stock new_threshold", row_changes=updates
    )
    assert actual == UnorderedRows((1, 9.99, 10), (3, 10, 11))


def test_auto_reorder_attempts_are_audited_through_first_success(run):
    low_stock_rows = [
        (make_stock_fields(1, 99999999),),
        (make_stock_fields("9.5", 10),),
        (make_stock_fields(2, 10),),
    ]
    updates = make_row_changes(
        "new_row", *low_stock_rows, old_row=make_stock_fields(12, 10)
    )
    columns = "seq operation_type status old_values new_values"
    assert run("audit_auto_reorders", columns, row_changes=updates) == UnorderedRows(
        (1, "AUTO_REORDER_ERROR", "ERROR", None, None),
        (
            2,
            "AUTO_REORDER",
            "SUCCESS",
            '{"old_stock":12.00,"threshold":10.00}',
            '{"new_stock":9.50,"reorder_qty":20.00}',
        ),
    )


def test_reorder_list_excludes_unknown_resources_and_sorts_newest_first(run):
    order_rows = [
        (1, "2025-02-01"),
        (1, "2025-01-01"),
        (1, "2025-02-01"),
        (9, "2025-03-01"),
    ]
    reorders = orders("res_id order_date", *order_rows)
    actual = run(
        "reorder_list", "order_id resource_name", reorders=reorders, **SUPPLIER_TABLES
    )
    assert actual == [(3, "Bolts"), (1, "Bolts"), (2, "Bolts")]


def test_delivery_at_any_time_on_due_date_is_on_time(run):
    assert run(
        "supplier_scorecard",
        "order_count cancelled deliveries mean_lead_days median_lead_days on_time_share",
        reorders=orders(
            "status expected_delivery actual_delivery",
            ("Delivered", "2025-03-02", "2025-03-02 12:00"),
            ("Delivered", "2025-03-02", "2025-03-03 12:00"),
            ("Delivered", None, "2025-03-01"),
            ("Delivered", None, "2025-03-13"),
            ("Delivered", "2025-03-02", "2025-02-01"),
            ("Cancelled", None, None),
            order_date="2025-03-01",
        ),
        **SUPPLIER_TABLES,
    ) == UnorderedRows((6, 1, 4, 4, 2, 0.5), (0, 0, 0, None, None, None))


def test_procurement_digest_counts_each_open_order_once(run):
    assert run(
        "procurement_digest",
        "supplier_id status supplier_contact open_orders overdue undated open_value",
        reorders=orders(
            "res_id status expected_delivery",
            (1, "Pending", "2025-12-30 23:59"),
            (1, "Pending", "2025-12-31"),
            (1, "Pending", None),
            (1, "Ordered ", None),
            (9, "Approved", None),
            quantity=3,
        ),
        **SUPPLIER_TABLES,
    ) == UnorderedRows(
        (1, "Pending", "desk", 3, 1, 1, 4.5), (None, "Approved", None, 1, 0, 1, 0)
    )


def test_detects_order_lifecycle_violations(run):
    assert run(
        "check_order_lifecycle",
        "order_id column_name rule",
        reorders=orders(
            "status approval_date actual_delivery",
            ("Approved", None, None),
            ("Pending", None, "2025-03-09"),
            ("Delivered", "2025-02-28", None),
            ("Delivered", "2025-03-01", "2025-03-01"),
            order_date="2025-03-01",
        ),
    ) == UnorderedRows(
        (1, "approval_date", "NOT_STAMPED"),
        (2, "status", "OPEN_AFTER_DELIVERY"),
        (2, "status", "ALREADY_ON_ORDER"),
        (3, "approval_date", "BEFORE_ORDER"),
        (3, "actual_delivery", "NOT_STAMPED"),
    )
