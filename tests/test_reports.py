"""Tests for report parameters and the registered SQL functions."""

import logging
from datetime import datetime

import pytest

from tallyard.plans.consumption import reports as consumption
from tallyard.plans.stock import metrics, reports
from tallyard.sources.store import Store
from tests.support import values
from tests.worked import tables


@pytest.fixture
def folder(inputs) -> str:
    levels = {"Fuel": (750, 1000), "Bits": (5, 10), "Idle": (-1, 0), "Fine": (45, 10)}
    usage = [
        (1, "2025-11-30 08:00", 999),
        (1, "2025-12-05 08:00", 200),
        (1, "2025-12-16 00:00", 300),
        (1, "2025-12-28 08:00", 400),
        (2, "2025-12-27 12:00", 6),
        (2, "2025-12-29 08:00", 7),
    ]
    return inputs(
        stock_resources=[
            {
                "res_id": res_id,
                "name": name,
                "stock_level": stock,
                "threshold": threshold,
            }
            for res_id, (name, (stock, threshold)) in enumerate(levels.items(), 1)
        ],
        usage_log=[
            {
                "log_id": log_id,
                "res_id": res_id,
                "date_used": ts,
                "quantity_used": quantity,
            }
            for log_id, (res_id, ts, quantity) in enumerate(usage)
        ],
    )


def test_low_stock_report_writes_sorted_rows_and_count(spark, folder, out_dir, caplog):
    with caplog.at_level(logging.INFO, "tallyard"):
        reports.low_stock_report(spark, folder, out_dir, percent=75)
    output_store = Store(spark, out_dir)
    report_df = output_store.read("low_stock_report")
    file_order_df = report_df.orderBy("_metadata.file_name", "_metadata.row_index")
    assert [(row.position, row.name) for row in file_order_df.collect()] == [
        (1, "Bits"),
        (2, "Idle"),
    ]
    assert values(output_store.read("low_stock_summary")) == [(2,)]
    assert "Items needing attention: 2" in caplog.messages


def test_later_as_of_excludes_older_usage(spark, folder):
    stockout_df = metrics.stockout_days(spark, folder, as_of=datetime(2026, 1, 20))
    assert values(stockout_df.where("res_id = 1"), "days_until_stockout") == [1]


def test_odd_length_trend_window_is_split_at_noon(spark, folder):
    trends_df = metrics.consumption_trend(spark, folder, days_back=7)
    assert values(trends_df.where("res_id = 2")) == [(2, 6.0, 6.5, "STABLE (8.3%)")]


def test_month_and_year_default_separately(spark, folder):
    assert values(consumption.monthly_report(spark, folder, month=11)) == [
        ("Fuel", 999)
    ]
    assert consumption.monthly_report(spark, folder, year=2024).isEmpty()


def test_sql_functions_handle_known_and_unknown_ids(spark, folder):
    metrics.register_sql_routines(spark, folder)
    result_df = spark.sql("""
        SELECT stockout_days(id), reorder_quantity(id), consumption_trend(id),
               validate_stock(id, needed), validate_stock_brief(id, needed)
        FROM VALUES (1, 750.01), (4, 35), (99, 1) AS calls (id, needed) ORDER BY id
        """)
    shortage_msg = "INSUFFICIENT_STOCK: Only 750"
    assert list(map(tuple, result_df.collect())) == [
        (
            2,
            11100,
            "INCREASING (40%)",
            f"{shortage_msg} available for Fuel",
            shortage_msg,
        ),
        (
            None,
            20,
            "INSUFFICIENT_DATA",
            "SUFFICIENT_STOCK: 45 available",
            "SUFFICIENT_STOCK",
        ),
        (None, None, None, "ERROR: Resource not found", "ERROR: RESOURCE NOT FOUND"),
    ]


@pytest.mark.parametrize("days_back", [7, 30, 45])
def test_sql_consumption_trend_accepts_lookback_days(spark, odd_dir, days_back):
    metrics.register_sql_routines(spark, odd_dir)
    sql_df = spark.sql(
        f"SELECT res_id, consumption_trend(res_id, {days_back}) FROM stock_metrics"
    )
    expected_df = metrics.consumption_trend(spark, odd_dir, days_back=days_back)
    assert values(sql_df) == values(expected_df, "res_id", "trend")


def test_usage_is_allocated_fifo_to_opening_stock_and_receipts(spark, inputs):
    receipts = [
        (5, "2025-03-10"),
        (3, "2025-03-02"),
        (4, "2025-03-10"),
        (99, "2025-04-01"),
    ]
    usage = [
        (2, "2025-03-01"),
        (9, "2025-03-05"),
        (1, "2025-03-12"),
        (50, "2025-04-01"),
    ]
    input_dir = inputs(
        stock_resources=[{"res_id": 1, "stock_level": 2}],
        reorders=tables.orders(
            "quantity actual_delivery", *receipts, status="Delivered"
        ),
        usage_log=tables.draws("quantity_used date_used", *usage),
    )
    trace_df = reports.trace_draws_to_deliveries(
        spark, input_dir, as_of=datetime(2025, 4, 1)
    )
    assert sorted(trace_df.drop("res_id", "department").collect()) == [
        (1, 1, None, 2, None),
        (2, 1, 2, 3, 3),
        (2, 2, 1, 5, -5),
        (2, 3, 3, 1, -5),
        (3, 1, 3, 1, 2),
    ]
