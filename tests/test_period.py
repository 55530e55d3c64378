"""Test full-period posting against a reference implementation that processes calls sequentially."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyard.operators.merges import RESOURCE_FIELDS, USAGE_FIELDS
from tallyard.operators.period.timeline import FEED_ORDER
from tallyard.plans.posting.all_feeds import post_all_feeds
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.rules import (
    ACTIVE_STATUSES,
    CLOSED_STATUSES,
    ORDER_STATUSES,
    ROW_OPERATIONS,
)
from tallyard.session import settings
from tallyard.sources.schemas import STORED_TABLE_SCHEMAS, id_column
from tallyard.sources.store import Store
from tests import odd_tables
from tests.support import assert_same_rows, read_rows, values, write_tables
from tests.worked.tables import SATURDAY, SUNDAY, make_row_changes, draws, orders

EDITED_TABLES = {
    "RESOURCES": "stock_resources",
    "USAGE_LOG": "usage_log",
    "REORDERS": "reorders",
}


class ReferenceProcessor:
    """In-memory reference implementation. Each feed has a handler that returns a call's outcome."""

    def __init__(self, folder: str) -> None:
        self.tables = {
            table: {row[id_column(table)]: row for row in read_rows(folder, table)}
            for table in EDITED_TABLES.values()
        }
        self.resources, self.usage, self.orders = self.tables.values()
        self.stored_usage = dict(self.usage)
        self.closed_days = {
            row["holiday_date"] for row in read_rows(folder, "holidays")
        }
        self.new_usage, self.new_orders = [], []
        self.outcomes, self.audited = {}, Counter()
        calls = {
            (call["ts"], rank, call["seq"]): (feed, call)
            for rank, feed in enumerate(FEED_ORDER)
            for call in read_rows(folder, feed)
        }
        for sort_key in sorted(calls):
            feed, call = calls[sort_key]
            self.now = call["ts"]
            if outcome := getattr(self, feed)(call):
                self.outcomes[feed, call["seq"], 0] = outcome

    def denial(self, op="UPDATE"):
        if self.now.date() not in self.closed_days and self.now.weekday() >= 5:
            return None
        self.audited["RESOURCES", op, "DENIED"] += 1
        return f"{'HOLIDAY' if self.now.date() in self.closed_days else 'WEEKDAY'}_RESTRICTION"

    def order(self, res_id, window_end, approved_by=None):
        all_orders = [*self.orders.values(), *self.new_orders]
        if any(
            row["res_id"] == res_id and row["status"] in ACTIVE_STATUSES
            for row in all_orders
        ):
            return "ACTIVE_ORDER"
        window_start = self.now - timedelta(days=30)
        min_qty = 2 * self.resources[res_id]["threshold"]
        usage_rows = [
            row
            for row in [*self.usage.values(), *self.new_usage]
            if row["res_id"] == res_id
        ]
        used = [
            row["quantity_used"]
            for row in usage_rows
            if window_start <= row["date_used"] <= window_end
        ]
        order_qty = max(Decimal(37) * sum(used) / max(len(used), 1), min_qty).quantize(
            1, ROUND_HALF_UP
        )
        order_qty = order_qty if order_qty > 0 else min_qty
        if not 0 < order_qty < 10**8:
            return "INVALID_QUANTITY"
        order = {"res_id": res_id, "quantity": order_qty, "status": "Pending"}
        self.new_orders.append(
            {**order, "order_date": self.now, "approved_by": approved_by}
        )
        self.audited["REORDERS", "INSERT", "SUCCESS"] += 1
        return "CREATED"

    def watch(self, res_id, old):
        new = self.resources[res_id]
        if old and None not in (old["stock_level"], old["threshold"]):
            if (
                old["stock_level"] >= old["threshold"]
                and new["stock_level"] < new["threshold"]
            ):
                outcome = self.order(res_id, self.now)
                self.audited["RESOURCES", "AUTO_REORDER", "SUCCESS"] += (
                    outcome == "CREATED"
                )
                failed = outcome == "INVALID_QUANTITY"
                self.audited["RESOURCES", "AUTO_REORDER_ERROR", "ERROR"] += failed

    def move(self, res_id, delta):
        old = self.resources[res_id]
        new_level = old["stock_level"] + delta
        self.resources[res_id] = {
            **old,
            "stock_level": new_level,
            "last_updated": self.now,
        }
        self.audited["RESOURCES", "UPDATE", "SUCCESS"] += 1
        self.watch(res_id, old)
        return "ACCEPTED"

    def row_changes(self, call):
        table_name, op = call["table_name"], call["op"]
        table = EDITED_TABLES.get(table_name)
        if not table or op not in ROW_OPERATIONS or call[id_column(table)] is None:
            return "UNSUPPORTED_CHANGE"
        if table_name == "RESOURCES" and (denial := self.denial(op)):
            return denial
        key = call[id_column(table)]
        new = call["new_row"] or {}
        ids = {id_column(table): key, "res_id": call["res_id"]}

        def is_positive(field):
            return (new.get(field) or 0) > 0

        if op == "DELETE":
            self.tables[table].pop(key, None)
        elif table_name == "REORDERS":
            if not (is_positive("quantity") and new["status"] in ORDER_STATUSES):
                return "INVALID_ROW"
            order = self.orders.setdefault(key, {"order_date": self.now})
            order.update(ids, quantity=new["quantity"], status=new["status"])
        elif table_name == "USAGE_LOG":
            if not (is_positive("quantity_used") and new["date_used"]):
                return "INVALID_ROW"
            fields = {field: new[field] for field in USAGE_FIELDS}
            self.usage[key] = {**self.stored_usage.get(key, {}), **ids, **fields}
        else:
            has_valid_stock = is_positive("stock_level") or new.get("stock_level") == 0
            if not (has_valid_stock and is_positive("threshold") and new["name"]):
                return "INVALID_ROW"
            fields = {field: new[field] for field in RESOURCE_FIELDS}
            self.resources[key] = {**ids, **fields, "last_updated": self.now}
            self.watch(key, op == "UPDATE" and call["old_row"])
        self.audited[table_name, op, "SUCCESS"] += 1
        return "APPLIED"

    def status_events(self, call):
        order = self.orders.get(call["order_id"], {})
        status = call["new_status"]
        if order.get("status") is None:
            return "UNKNOWN_ORDER"
        if order["status"] in CLOSED_STATUSES:
            return "CLOSED_ORDER"
        if status not in ORDER_STATUSES:
            return "INVALID_STATUS"
        if status == "Delivered" and (denial := self.denial()):
            return denial
        updates = {
            "Approved": {"approval_date": self.now, "approved_by": call["updated_by"]},
            "Delivered": {"actual_delivery": self.now},
        }.get(status, {})
        order.update(
            {field: updates[field] for field in updates if order.get(field) is None},
            status=status,
        )
        self.audited["REORDERS", "UPDATE", "SUCCESS"] += 1
        if status == "Delivered" and order["res_id"] in self.resources:
            self.move(order["res_id"], order["quantity"])
        return "APPLIED"

    def delivery_batches(self, call):
        ids = call["res_ids"]
        quantities = call["quantities"]
        if ids is None or quantities is None or len(ids) != len(quantities):
            return "UNEQUAL_LISTS"
        for line, pair in enumerate(zip(ids, quantities), 1):
            self.outcomes["delivery_batches", call["seq"], line] = self.receive(*pair)
        return None

    def receive(self, res_id, quantity):
        if res_id not in self.resources:
            return "UNKNOWN_RESOURCE"
        if quantity is None:
            return "INVALID_QUANTITY"
        if quantity < 0 and self.resources[res_id]["stock_level"] + quantity < 0:
            return "INSUFFICIENT_STOCK"
        return self.denial() or self.move(res_id, quantity)

    def usage_requests(self, call):
        res_id = call["res_id"]
        quantity = call["quantity_used"]
        if res_id not in self.resources:
            return "UNKNOWN_RESOURCE"
        if quantity is not None and quantity > self.resources[res_id]["stock_level"]:
            return "INSUFFICIENT_STOCK"
        if quantity is None or quantity <= 0:
            return "INVALID_QUANTITY"
        if denial := self.denial():
            return denial
        self.new_usage.append(
            {"res_id": res_id, "date_used": self.now, "quantity_used": quantity}
        )
        self.audited["USAGE_LOG", "INSERT", "SUCCESS"] += 1
        return self.move(res_id, -quantity)

    def reorder_requests(self, call):
        resource = self.resources.get(call["res_id"])
        if not resource:
            return "UNKNOWN_RESOURCE"
        if resource["stock_level"] >= resource["threshold"]:
            return "NOT_LOW"
        return self.order(call["res_id"], datetime.max, call["approved_by"])


@pytest.mark.parametrize(("seed", "slice_rows"), [(7, 100_000), (11, 20)])
def test_post_all_feeds_matches_sequential_reference(
    spark, tmp_path, out_dir, seed, slice_rows
):
    folder = write_tables(tmp_path / "in", **odd_tables.generate_tables(seed))
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        post_all_feeds(spark, folder, out_dir)
    source = Store(spark, folder)
    output = Store(spark, out_dir)
    reference = ReferenceProcessor(folder)
    assert (
        reference.new_usage
        and reference.audited["RESOURCES", "AUTO_REORDER", "SUCCESS"]
    )

    outcomes = values(output.read("call_outcomes"), "feed", "seq", "line", "outcome")
    assert_same_rows(
        outcomes,
        [(*call_key, outcome) for call_key, outcome in reference.outcomes.items()],
    )

    inserts = {
        "stock_resources": [],
        "usage_log": reference.new_usage,
        "reorders": reference.new_orders,
    }
    for table, new_rows in inserts.items():
        existing_rows = list(reference.tables[table].values())
        rows = output.read(table).orderBy(id_column(table)).collect()
        columns = STORED_TABLE_SCHEMAS[table].names
        assert_same_rows(
            rows[: len(existing_rows)], [map(row.get, columns) for row in existing_rows]
        )
        assert (
            len({row[0] for row in rows})
            == len(rows)
            == len(existing_rows) + len(new_rows)
        )
        assert all(
            expected.items() <= row.asDict().items()
            for expected, row in zip(new_rows, rows[len(existing_rows) :])
        )

    new_audit_df = output.read("audit_log").where(
        f"audit_id > {source.highest_id('audit_log')}"
    )
    assert (
        Counter(values(new_audit_df, "table_name", "operation_type", "status"))
        == reference.audited
    )
    denial_count = sum(
        count
        for (_, _, status), count in reference.audited.items()
        if status == "DENIED"
    )
    before, after = (
        store.read("security_violations").count() for store in (source, output)
    )
    assert after - before == denial_count
    assert all(output.read(feed).isEmpty() for feed in FEED_ORDER)


def test_orders_use_point_in_time_usage_and_reinsert_after_delete_resets_fields(
    spark, inputs, out_dir
):
    res_ids = (1, 2, 3)
    corrected_usage = {"date_used": "2025-12-30", "quantity_used": 10}
    threshold_crossing = {"ts": "2026-01-10", "quantity_used": 2}
    folder = inputs(
        stock_resources=[
            {"res_id": res_id, "stock_level": 10, "threshold": 10} for res_id in res_ids
        ],
        usage_log=draws(
            "res_id", *zip(res_ids), date_used="2025-12-30", quantity_used=1000
        ),
        usage_requests=[
            {"seq": res_id, "res_id": res_id, **threshold_crossing}
            for res_id in res_ids
        ],
        reorders=orders(
            "res_id order_date status approved_by actual_delivery",
            (9, "2025-02-01", "Delivered", "bo", "2025-02-09"),
        ),
        row_changes=make_row_changes(
            "ts table_name op res_id log_id order_id new_row",
            (SATURDAY, "USAGE_LOG", "DELETE", 1, 1, None, None),
            (SATURDAY, "USAGE_LOG", "UPDATE", 2, 2, None, corrected_usage),
            ("2026-01-11", "USAGE_LOG", "UPDATE", 3, 3, None, corrected_usage),
            (SATURDAY, "REORDERS", "DELETE", 9, None, 1, None),
            (
                SUNDAY,
                "REORDERS",
                "INSERT",
                9,
                None,
                1,
                {"quantity": 5, "status": "Pending"},
            ),
        ),
    )
    post_all_feeds(spark, folder, out_dir)
    reorders_df = Store(spark, out_dir).read("reorders")
    assert values(reorders_df, "res_id", "quantity") == [
        (1, 74),
        (2, 222),
        (3, 18537),
        (9, 5),
    ]
    reinserted = values(
        reorders_df.where("res_id = 9"), "order_date", "approved_by", "actual_delivery"
    )
    assert reinserted == [(datetime(2026, 1, 4), None, None)]
