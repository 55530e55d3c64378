"""Test the tables written by the jobs that create orders and update their status."""

from datetime import datetime

import pytest

from tallyard.plans.purchasing import orders, statuses
from tallyard.sources.store import Store
from tests.support import values

SATURDAY = datetime(2026, 1, 3)
NEXT_SATURDAY = datetime(2026, 1, 10)
LOW, FINE, ON_ORDER, TOO_LARGE, UNKNOWN = range(1, 6)


@pytest.fixture
def folder(inputs) -> str:
    levels = {
        LOW: (5, 10),
        FINE: (45, 10),
        ON_ORDER: (5, 30),
        TOO_LARGE: (5, 99_999_999),
    }
    threshold_crossing = {
        "ts": SATURDAY,
        "table_name": "RESOURCES",
        "op": "UPDATE",
        "res_id": FINE,
    }
    new_statuses = ("Approved", "Approved", "Lost", "Delivered", "Pending")
    return inputs(
        suppliers=[{"supplier_id": 1, "name": "Acme"}],
        stock_resources=[
            {
                "res_id": res_id,
                "stock_level": stock,
                "threshold": threshold,
                "supplier_id": 1,
            }
            for res_id, (stock, threshold) in levels.items()
        ],
        usage_log=[
            {
                "log_id": log_id,
                "res_id": LOW,
                "date_used": "2025-12-29",
                "quantity_used": quantity,
            }
            for log_id, quantity in enumerate((6, 7, 7))
        ],
        reorders=[
            {"order_id": 20, "res_id": ON_ORDER, "quantity": 100, "status": "Pending"}
        ],
        reorder_requests=[
            {"seq": seq, "ts": SATURDAY, "res_id": res_id, "approved_by": "ana"}
            for seq, res_id in enumerate((LOW, LOW, FINE, ON_ORDER, TOO_LARGE, UNKNOWN))
        ],
        status_events=[
            {
                "seq": seq,
                "ts": SATURDAY,
                "order_id": 20,
                "new_status": status,
                "updated_by": user,
            }
            for seq, (status, user) in enumerate(
                zip(new_statuses, (None, "bo", "bo", "cy", "cy"))
            )
        ],
        row_changes=[
            {
                **threshold_crossing,
                "seq": seq,
                "old_row": {"stock_level": 45, "threshold": 10},
                "new_row": {"stock_level": 9, "threshold": threshold},
            }
            for seq, threshold in enumerate((99_999_999, 10, 11))
        ],
    )


def new_orders(store: Store) -> list[tuple]:
    new_orders_df = store.read("reorders").where("order_id > 20 AND status = 'Pending'")
    return values(
        new_orders_df,
        "order_id",
        "res_id",
        "quantity",
        "approved_by",
        "expected_delivery",
    )


def test_reorder_sweep_continues_after_failures_and_is_idempotent(
    spark, folder, out_dir, tmp_path
):
    first_run_df = orders.reorder_sweep(spark, folder, out_dir, as_of=SATURDAY)
    assert values(first_run_df, "outcome") == [
        "ACTIVE_ORDER",
        "CREATED",
        "INVALID_QUANTITY",
    ]
    assert values(Store(spark, out_dir).read("sweep_summary")) == [(1,)]

    orders.reorder_sweep(spark, out_dir, str(tmp_path / "again"), as_of=SATURDAY)
    rerun_output = Store(spark, str(tmp_path / "again"))
    assert values(rerun_output.read("sweep_summary")) == [(0,)]
    assert new_orders(rerun_output) == [(21, LOW, 247, "SYSTEM_AUTO", NEXT_SATURDAY)]


def test_rejected_requests_include_error_messages(spark, folder, out_dir):
    orders.create_reorders(spark, folder, out_dir)
    output = Store(spark, out_dir)
    assert new_orders(output) == [(21, LOW, 247, "ana", NEXT_SATURDAY)]
    assert values(output.read("rejected_reorder_requests"), "seq", "error_message") == [
        (1, "There are already 1 active reorders for this resource"),
        (2, "Stock level (45) is above threshold (10)"),
        (3, "There are already 1 active reorders for this resource"),
        (4, "The order quantity must be from 0.01 to 99999999.99"),
        (5, "Resource ID 5 not found"),
    ]


def test_unchecked_orders_ignore_stock_and_have_no_expected_delivery(
    spark, folder, out_dir
):
    orders.create_reorders_unchecked(spark, folder, out_dir)
    output = Store(spark, out_dir)
    expected_orders = [
        (21, LOW, 247),
        (22, LOW, 247),
        (23, FINE, 20),
        (24, ON_ORDER, 60),
    ]
    assert new_orders(output) == [(*order, "ana", None) for order in expected_orders]
    assert values(
        output.read("rejected_reorder_requests"), "outcome", "broken_constraint"
    ) == [
        ("INVALID_QUANTITY", "0 < reorders.quantity <= 99999999.99"),
        ("UNKNOWN_RESOURCE", "reorders.res_id is in stock_resources"),
    ]


def test_auto_reorder_logs_failure_and_orders_at_next_threshold_crossing(
    spark, folder, out_dir
):
    orders.auto_reorder(spark, folder, out_dir)
    output = Store(spark, out_dir)
    assert new_orders(output) == [(21, FINE, 20, None, NEXT_SATURDAY)]
    assert values(output.read("audit_log"), "audit_id", "operation_type", "status") == [
        (1, "AUTO_REORDER_ERROR", "ERROR"),
        (2, "AUTO_REORDER", "SUCCESS"),
    ]


def test_status_events_set_approval_and_delivery_fields_once_and_are_audited(
    spark, folder, out_dir
):
    statuses.update_reorder_status(spark, folder, out_dir)
    output = Store(spark, out_dir)
    status_columns = ("status", "approved_by", "approval_date", "actual_delivery")
    assert values(output.read("reorders"), *status_columns) == [
        ("Delivered", "bo", SATURDAY, SATURDAY)
    ]
    rejected = values(output.read("rejected_status_events"), "seq", "error_code")
    assert rejected == [(2, None), (4, -20005)]
    assert values(
        output.read("audit_log"), "audit_id", "user_name", "error_message"
    ) == [
        (1, "SYSTEM", "Reorder ID 20 status changed from Pending to Approved"),
        (2, "bo", "Reorder ID 20 status changed from Approved to Approved"),
        (3, "cy", "Reorder ID 20 status changed from Approved to Delivered"),
    ]


def test_set_reorder_status_leaves_other_columns_unchanged(spark, folder, out_dir):
    statuses.set_reorder_status(spark, folder, out_dir)
    output = Store(spark, out_dir)
    assert values(output.read("reorders")) == values(
        Store(spark, folder).read("reorders")
    )
    assert values(output.read("rejected_status_events"), "new_status") == ["Lost"]
