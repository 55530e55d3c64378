"""Small test tables with a high proportion of edge cases.

All data is synthetic, including the corrupted audit row images. Keys are skewed: one resource, one
order and one user each account for a third of the related rows. Timestamps come from a coarse grid
to produce ties and exact boundary values, and feeds contain late and duplicate events.
"""

from datetime import date, datetime, timedelta
from random import Random

from tallyard.rules import DEFAULT_AS_OF, ORDER_STATUSES, ROW_OPERATIONS

RESOURCE_COUNT = 40
ORDER_COUNT = 70
USAGE_COUNT = 900

TEXTS = (
    None,
    "",
    " ",
    "Pit",
    "pit ",
    " PIT",
    'a "b" \\c',
    "two\nlines\t",
    "Ø40 µ 🛠",
    "x" * 101,
)
NAMES = TEXTS[1:]
USERS = ("ana", "Ana", "bo", "cy", "dee", "éa", "🛠", "ﬀ", "", "u" * 101)
STATUSES = (*ORDER_STATUSES, *ORDER_STATUSES, "Completed", "pending", "Ordered ", "")
QUANTITIES = (1, 1, 2, 3, 3, 5, 6, 7, "0.01", "0.5", "2.5", "12.75", 0, -4, 400)
LEVELS = (0, "0.5", "-0.5", -20, 8, "9.99", 10, 12, 15, 20, 30, 45, 100, "99999999.99")
THRESHOLDS = (0, "0.2", -5, 10, 10, 10, "12.25", 25, 99999999)
NUMERIC_STRINGS = (
    "3",
    "2.5",
    ".75",
    "-.5",
    "1.005",
    "",
    "null",
    '"4"',
    "123456789",
    "1",
)

TERMS_COLUMNS = (
    "supplier_id",
    "order_cost",
    "min_order_value",
    "weekly_capacity",
    "lead_weeks",
)
TERMS = (
    (1, 20, 30, 700, 1),
    (2, -5, -1, None, -2),
    (3, "0.5", 90, 60, 0),
    (6, 0, 0, -1, 2**31 - 1),
    (99, 3, "0.01", "99999999.99", 12),
    (100, 0, 0, 0, 0),
)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all thirteen tables, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "suppliers": [generator.supplier(number) for number in range(1, 7)],
        "stock_resources": [
            generator.resource(number) for number in range(1, RESOURCE_COUNT + 1)
        ],
        "usage_log": [generator.draw(number) for number in range(1, USAGE_COUNT + 1)],
        "reorders": [generator.order(number) for number in range(1, ORDER_COUNT + 1)],
        "holidays": generator.holidays(),
        "audit_log": [generator.audit_entry(number) for number in range(1, 601)],
        "security_violations": [
            generator.violation(number) for number in range(1, 151)
        ],
        "usage_requests": generator.feed(400, generator.usage_request),
        "reorder_requests": generator.feed(120, generator.reorder_request),
        "status_events": generator.feed(200, generator.status_event),
        "delivery_batches": generator.feed(90, generator.delivery_batch),
        "row_changes": generator.feed(500, generator.row_change),
        "supplier_terms": [dict(zip(TERMS_COLUMNS, terms)) for terms in TERMS],
    }


class _RowGenerator(Random):
    def pick(self, *choices):
        return self.choice(choices)

    def skewed(self, count: int) -> int:
        """Return an ID that is 1 (the hot key) a third of the time and occasionally unmatched."""
        return 1 if self.random() < 1 / 3 else self.randint(2, count + 2)

    def user(self) -> str:
        return self.pick("service", self.choice(USERS), self.choice(USERS))

    def time(self, first_day: int, last_day: int) -> datetime:
        offset = self.pick(
            0, 0, 0.5, 1, 1.000001, 120, 121, 1800, 3600, 3601, 9000, 86399.999999
        )
        return DEFAULT_AS_OF + timedelta(
            days=self.randint(first_day, last_day), seconds=offset
        )

    def past(self) -> datetime:
        # On day -297, 02:30 falls in the DST gap of the test session's time zone.
        return self.time(
            *self.pick((-370, 5), (-32, 2), (-8, -6), (-15, -15), (-297, -297))
        )

    def feed(self, count: int, make_payload) -> list[dict]:
        day_ranges = ((0, 27), (2, 5), (17, 18))
        events = [
            {
                "seq": 3 * number,
                "ts": self.time(*self.choice(day_ranges)),
                **make_payload(),
            }
            for number in range(count)
        ]
        events += self.choices(events, k=count // 5)
        self.shuffle(events)
        return events

    def supplier(self, number: int) -> dict:
        name = self.choice(NAMES) if number > 4 else f"Supplier {number}"
        return {
            "supplier_id": number,
            "name": name,
            "contact": "" if number == 6 else "desk",
        }

    def resource_fields(self, name: str) -> dict:
        return {
            "name": self.pick(name, name, self.choice(NAMES)),
            "stock_level": self.choice(LEVELS),
            "threshold": self.choice(THRESHOLDS),
            "category": self.pick(
                "Blasting", " BLASTING ", "Blasting\n", "énergie", "", None
            ),
            "supplier_id": self.pick(1, 1, 1, 2, 3, 5, 6, 99, None),
            "unit_price": self.pick("0.75", "2.5", 40, 40, 0, -1, None),
        }

    def resource(self, number: int) -> dict:
        row = {"res_id": number, **self.resource_fields(f"Item {number}")}
        if number == 1:
            row.update(stock_level=250, threshold=100)
        return {**row, "last_updated": self.pick(self.past(), None)}

    def draw_details(self) -> dict:
        return {
            "department": self.choice(TEXTS),
            "operator_id": self.pick("W1", "W1", "W1", "W2", "w2", " ", "", None),
            "equipment_used": self.pick("Rig", "Rig", "rig", "", None),
            "notes": self.choice(TEXTS),
        }

    def draw(self, number: int) -> dict:
        return {
            "log_id": number,
            "res_id": self.skewed(self.pick(6, RESOURCE_COUNT)),
            "date_used": self.past(),
            "quantity_used": self.choice(QUANTITIES),
            **self.draw_details(),
        }

    def order(self, number: int) -> dict:
        order_date = self.past()
        return {
            "order_id": number,
            "res_id": self.skewed(RESOURCE_COUNT),
            "order_date": order_date,
            "quantity": self.pick(*QUANTITIES, 30, 30, 30),
            "status": (
                "Pending"
                if number == 1
                else self.pick(self.choice(STATUSES), "Delivered")
            ),
            "expected_delivery": self.pick(
                order_date + timedelta(days=3), self.time(-1, 9), None
            ),
            "approved_by": self.pick("ana", "", None, None),
            "approval_date": self.pick(order_date, None),
            "actual_delivery": self.pick(
                order_date + timedelta(hours=self.randint(-20, 150)), None
            ),
        }

    def holidays(self) -> list[dict]:
        days = (
            "2025-12-24",
            "2026-01-02",
            "2026-01-04",
            "2026-01-04",
            "2025-01-17",
            "2026-01-10",
        )
        return [
            {
                "holiday_id": number,
                "holiday_date": date.fromisoformat(day),
                "holiday_name": self.choice(NAMES),
                "is_recurring": recurring,
                "recurrence_type": "YEARLY",
            }
            for number, (day, recurring) in enumerate(
                zip(days, ("N", "y", "", None, "Y", "Y"))
            )
        ]

    def audit_entry(self, number: int) -> dict:
        old, new = self.choices(("Pending", "Approved", "Ordered", "pending"), k=2)
        message = f"Reorder ID 7 status changed from {old} to {new}"
        price, quantity = self.choices(NUMERIC_STRINGS, k=2)
        image = f'{{"name":"3/4"","unit_price":{price},"quantity_used":{quantity},"unit_price":9}}'
        record_id = str(self.skewed(RESOURCE_COUNT))
        return {
            "audit_id": number,
            "table_name": self.pick(
                *["RESOURCES", "USAGE_LOG", "REORDERS"] * 4, "resources", ""
            ),
            "operation_type": self.pick(*ROW_OPERATIONS, "UPDATE", "UPDATE", "MERGE"),
            "operation_date": self.past(),
            "user_name": self.user() if number % 5 else f"chain{number // 10}",
            "record_id": self.pick(*[record_id] * 9, "01", "x", "9999", None),
            "new_values": self.pick(image, image, image, "{}", None),
            "status": self.pick(
                *["SUCCESS"] * 6, *["DENIED"] * 3, "ERROR", "denied", None
            ),
            "error_message": self.pick(
                message, message, message, f"{message}\n", "🛠" * 60, None
            ),
            "machine_name": (
                self.pick("", None) if number % 5 else f"desk{(number + 5) // 10}"
            ),
        }

    def violation(self, number: int) -> dict:
        return {
            "violation_id": number,
            "violation_date": self.past(),
            "user_name": self.pick("service", self.user()),
            "attempted_operation": self.pick(
                "UPDATE", "UPDATE", "UPDATE", "DELETE", ""
            ),
            "attempted_table": self.pick("RESOURCES", "USAGE_LOG", "REORDERS"),
            "restriction_type": self.pick(
                "WEEKDAY_RESTRICTION", "HOLIDAY_RESTRICTION", "r" * 51
            ),
        }

    def called_resource(self) -> int | None:
        return None if self.random() < 0.05 else self.skewed(RESOURCE_COUNT)

    def usage_request(self) -> dict:
        quantity = self.pick(*QUANTITIES, None)
        return {
            "res_id": self.called_resource(),
            "quantity_used": quantity,
            **self.draw_details(),
        }

    def reorder_request(self) -> dict:
        return {
            "res_id": self.called_resource(),
            "approved_by": self.pick("ana", "", None),
        }

    def status_event(self) -> dict:
        order_id = None if self.random() < 0.05 else self.skewed(ORDER_COUNT)
        stays_open = order_id == 1 and self.random() < 0.9
        status = (
            self.choice(ORDER_STATUSES[:3])
            if stays_open
            else self.pick(*STATUSES, None)
        )
        return {
            "order_id": order_id,
            "new_status": status,
            "updated_by": self.pick("bo", "", None),
        }

    def delivery_batch(self) -> dict:
        line_count = self.pick(0, 1, 2, 3, 12)
        res_ids = [self.called_resource() for _ in range(line_count)]
        length_mismatch = self.pick(0, 0, 0, 0, 0, 1, -1)
        quantities = self.choices(
            (*QUANTITIES, -300, -30, None), k=max(0, line_count + length_mismatch)
        )
        return {
            "res_ids": self.pick(*[res_ids] * 15, None),
            "quantities": self.pick(*[quantities] * 15, None),
            "delivery_date": self.pick(self.past(), None),
        }

    def image(self, table: str) -> dict | None:
        if table == "RESOURCES":
            typical_fields = {
                "name": "Item",
                "stock_level": self.pick(5, 9, 10, 20, 60),
                "threshold": 10,
            }
            fields = self.pick(typical_fields, self.resource_fields("Item"))
        elif table == "USAGE_LOG":
            fields = {
                "date_used": self.past(),
                "quantity_used": self.choice(QUANTITIES),
            }
            fields["department"] = self.choice(TEXTS)
        else:
            fields = {
                "quantity": self.choice(QUANTITIES),
                "status": self.choice(STATUSES),
            }
        if self.random() < 0.05:
            return None
        return {name: value for name, value in fields.items() if self.random() > 0.05}

    def row_change(self) -> dict:
        table = self.pick(
            *["RESOURCES"] * 10, *["USAGE_LOG"] * 4, *["REORDERS"] * 3, "OTHER", ""
        )
        return {
            "table_name": table,
            "op": self.pick(
                *ROW_OPERATIONS * 2, *["UPDATE"] * 8, "update", "AUTO_REORDER"
            ),
            "res_id": self.skewed(RESOURCE_COUNT),
            "log_id": self.pick(
                self.skewed(30), self.randint(1, USAGE_COUNT + 300), None
            ),
            "order_id": self.pick(
                self.skewed(ORDER_COUNT), self.skewed(ORDER_COUNT + 9), None
            ),
            "old_row": self.image(table),
            "new_row": self.image(table),
            "user_name": self.user(),
            "ip_address": self.pick("192.0.2.1", "192.0.2.2", "", None),
            "session_id": self.pick("1", "🛠" * 50, "s" * 51, None),
            "machine_name": self.choice(TEXTS),
            "sid": self.pick("12", None),
            "module_name": self.pick("handheld", "", None),
            "action_name": self.pick("issue", None),
        }
