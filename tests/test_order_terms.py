"""Test ordering under supplier terms against hand-computed examples and a sequential replay."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tallyard.catalog import get_equivalent_sql
from tallyard.plans.forecasting.supply import release_planned_orders
from tallyard.plans.purchasing.orders import (
    create_reorders,
    create_reorders_within_terms,
)
from tallyard.plans.upkeep.checks import check_supplier_terms
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import settings
from tallyard.sources.store import Store
from tests import odd_tables
from tests.support import assert_same_rows, run_sql, values
from tests.worked.tables import draws, add_sequential_ids, orders, rows

MONDAY = datetime(2026, 1, 5)
TERMS_FIELDS = "supplier_id min_order_value weekly_capacity lead_weeks"
RESOURCES = "res_id supplier_id threshold unit_price"


def day(offset: float) -> datetime:
    return MONDAY + timedelta(offset)


def test_order_quantities_and_dates_match_hand_computed_example(spark, inputs, out_dir):
    resources = [
        (1, 1, 25, 1),
        (2, 1, 20, 1),
        (3, 1, 1, 3),
        (4, 1, 500, 7),
        (5, 1, 35, 1),
    ]
    resources += [(6, 2, 5, 1), (7, 3, 5, 1), (8, 1, 5, None)]
    requests = [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 8),
        (4, 9),
        (6, 0),
        (7, 0),
        (8, 0),
        (2, 2),
    ]
    input_dir = inputs(
        supplier_terms=rows(TERMS_FIELDS, (1, 10, 100, 2), (2, 50, 40, 1)),
        stock_resources=rows(RESOURCES, *resources, (9, 1, 5, 1), stock_level=0),
        reorders=orders(
            "quantity status",
            (30, "Delivered"),
            (90, "Cancelled"),
            res_id=9,
            order_date=day(6),
        ),
        usage_log=draws("res_id date_used quantity_used", (8, day(-1), 10)),
        reorder_requests=add_sequential_ids(
            "seq",
            rows("res_id ts", *((res_id, day(offset)) for res_id, offset in requests)),
        ),
    )
    options = {"week_start": MONDAY.date(), "max_wait_weeks": 1, "audit": True}
    outcomes_df = create_reorders_within_terms(spark, input_dir, out_dir, **options)
    assert values(
        outcomes_df, "seq", "outcome", "quantity", "order_date", "expected_delivery"
    ) == [
        # The existing order leaves 70 of the first week's capacity, and this one leaves 20.
        (1, "CREATED", 50, day(0), day(14)),
        (2, "CREATED", 40, day(7), day(21)),
        # Raised to the minimum order value, this still fits in the first week, unlike request 2.
        (3, "CREATED", Decimal("3.34"), day(2), day(16)),
        # Capped at the weekly capacity, this needs an empty week and none is available.
        (4, "NO_CAPACITY", None, None, None),
        # Deferred request 2 takes priority in this request's week, so this is deferred too.
        (5, "CREATED", 70, day(14), day(28)),
        (6, "NO_CAPACITY", None, None, None),
        (7, "NO_LOT", None, None, None),
        (8, "CREATED", 10, day(0), day(7)),
        # Without a unit price only the lead time applies: 30 + 14 days at a rate of 10.
        (9, "CREATED", 440, day(0), day(14)),
        (10, "ACTIVE_ORDER", None, None, None),
    ]
    output_store = Store(spark, out_dir)
    new_orders_df = output_store.read("reorders").where("status = 'Pending'")
    assert values(new_orders_df, "order_id", "res_id") == list(
        enumerate([1, 7, 8, 2, 3, 5], start=3)
    )
    assert values(new_orders_df, "order_date") == [
        day(offset) for offset in (0, 0, 0, 2, 7, 14)
    ]
    assert values(output_store.read("rejected_reorder_requests"), "seq") == [
        4,
        6,
        7,
        10,
    ]
    assert (
        output_store.read("audit_log").count() == 6
        and output_store.read("reorder_requests").isEmpty()
    )


def test_sliced_orders_match_sql_and_satisfy_terms_under_limited_capacity(
    spark, inputs, out_dir
):
    rng = Random(3)

    def make_resource(res_id: int) -> tuple:
        price = rng.choice(["0.07", 1, "2.5", 9])
        return res_id, rng.choice([1, 1, 1, 2, 3]), rng.randint(1, 40), price

    def make_request() -> tuple:
        return rng.randrange(400), day(rng.randrange(-10, 14) / 2)

    input_dir = inputs(
        supplier_terms=rows(
            TERMS_FIELDS, (1, 15, 4000, 1), (2, 0, 300, 0), (3, 60, 2500, 3)
        ),
        stock_resources=rows(RESOURCES, *map(make_resource, range(400)), stock_level=0),
        reorders=orders(
            "res_id order_date",
            *(make_request() for _ in range(40)),
            quantity=9,
            status="Delivered",
        ),
        reorder_requests=add_sequential_ids(
            "seq", rows("res_id ts", *(make_request() for _ in range(600)))
        ),
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 100}):
        actual = create_reorders_within_terms(spark, input_dir, out_dir).collect()
    assert_same_rows(
        actual, run_sql(get_equivalent_sql(create_reorders_within_terms), input_dir)
    )
    outcome_counts = Counter(row.outcome for row in actual)
    assert outcome_counts["CREATED"] > 200 and outcome_counts["NO_CAPACITY"] > 30
    assert max(row.order_date for row in actual if row.order_date) > day(28)
    assert check_supplier_terms(spark, out_dir).where("order_id > 40").isEmpty()


def test_matches_create_reorders_without_supplier_terms(spark, inputs):
    input_dir = inputs(**odd_tables.generate_tables(seed=7) | {"supplier_terms": []})
    actual = create_reorders_within_terms(spark, input_dir).collect()
    assert_same_rows(actual, run_sql(get_equivalent_sql(create_reorders), input_dir))


def test_rejects_negative_max_wait_weeks(spark, inputs):
    with pytest.raises(ValueError, match="cannot wait"):
        create_reorders_within_terms(spark, inputs(), max_wait_weeks=-1)


def test_released_orders_consume_weekly_capacity_and_count_in_next_plan(
    spark, inputs, tmp_path
):
    def release_orders(input_dir: str, as_of: datetime, weeks: int) -> list[tuple]:
        out_dir = str(tmp_path / f"{as_of:%d}-{weeks}")
        outcomes_df = release_planned_orders(
            spark, input_dir, out_dir, as_of=as_of, weeks=weeks
        )
        return values(
            outcomes_df, "outcome", "quantity", "order_date", "expected_delivery"
        )

    # Net demand is 70 per week from the second week on. The high order cost favors fewer orders.
    input_dir = inputs(
        supplier_terms=rows(TERMS_FIELDS, (1, 0, 150, 1), order_cost=30),
        stock_resources=rows(RESOURCES, (1, 1, 5, 1), stock_level=70),
        usage_log=draws("date_used quantity_used", (day(-1), 300)),
    )
    assert release_orders(input_dir, day(0), weeks=3) == [
        ("CREATED", 140, day(0), day(7))
    ]
    released_store = Store(spark, str(tmp_path / "05-3"))
    stored_orders = values(
        released_store.read("reorders"), "order_id", "quantity", "status", "approved_by"
    )
    assert stored_orders == [(1, 140, "Pending", "SYSTEM_AUTO")]
    assert release_orders(released_store.uri, day(7), weeks=2) == []

    # Once delivered and consumed, the order still counts against that week's capacity,
    # leaving too little for another.
    delivered_df = released_store.read("reorders").replace("Pending", "Delivered")
    depleted_store = released_store.publish(None, reorders=delivered_df)
    assert release_orders(depleted_store.uri, day(0), weeks=2) == [
        ("NO_CAPACITY", None, None, None)
    ]


def test_breaches_are_reported_only_beyond_each_limit(spark, inputs):
    input_dir = inputs(
        supplier_terms=rows(TERMS_FIELDS, (1, 10, 100, 1)),
        stock_resources=rows(RESOURCES, (1, 1, 5, 2)),
        reorders=orders(
            "order_date quantity status expected_delivery",
            (day(0), 5, "Ordered", day(7)),
            (day(1), 80, "Cancelled", day(1)),
            (day(2), 45, "Delivered", day(8.5)),
            (day(6), "4.99", "Pending", None),
            (day(7), 50, "Pending", None),
        ),
    )
    breaches_df = check_supplier_terms(spark, input_dir, week_start=date(2026, 3, 2))
    assert values(breaches_df, "order_id", "breach", "week_value") == [
        (3, "DUE_TOO_EARLY", 100),
        (4, "BELOW_MINIMUM", Decimal("109.98")),
        (4, "OVER_CAPACITY", Decimal("109.98")),
    ]
