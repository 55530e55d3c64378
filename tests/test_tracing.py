"""Test usage-to-delivery tracing against a FIFO queue, and check its scans, shuffles and staging."""

import random
from collections import deque
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyard.operators import tracing
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import settings
from tallyard.sources.scratch import stage
from tallyard.sources.store import Store
from tests.support import assert_same_rows

START = datetime(2025, 1, 1)
AS_OF = datetime(2025, 12, 31)
TABLES = ("stock_resources", "usage_log", "reorders")


def compute_fifo_trace(
    resources: list[dict], usage: list[dict], orders: list[dict]
) -> list[tuple]:
    def filter_and_sort(
        rows: list[dict], res_id: int, amount_col: str, time_col: str, id_col: str
    ) -> list[dict]:
        valid_rows = [
            row
            for row in rows
            if row["res_id"] == res_id and (row[amount_col] or 0) > 0 and row[time_col]
        ]
        return sorted(valid_rows, key=lambda row: (row[time_col], row[id_col] or 0))

    trace = []
    for res_id in {row["res_id"] for row in resources} - {None}:
        usage_rows = filter_and_sort(
            usage, res_id, "quantity_used", "date_used", "log_id"
        )
        receipts = filter_and_sort(
            orders, res_id, "quantity", "actual_delivery", "order_id"
        )
        net_outflow = sum(row["quantity_used"] for row in usage_rows) - sum(
            row["quantity"] for row in receipts
        )
        levels = [
            max(row["stock_level"] or 0, 0)
            for row in resources
            if row["res_id"] == res_id
        ]
        sources = deque(
            [level + net_outflow, None, None]
            for level in levels
            if level + net_outflow > 0
        )
        sources += (
            [row["quantity"], row["order_id"], row["actual_delivery"]]
            for row in receipts
        )
        for usage_row in usage_rows:
            unallocated, part = usage_row["quantity_used"], 0
            while unallocated:
                available, order_id, delivered_at = sources.popleft()
                allocated = min(unallocated, available)
                part = part + 1
                days_held = (
                    delivered_at and (usage_row["date_used"] - delivered_at).days
                )
                trace.append(
                    (
                        usage_row["log_id"],
                        part,
                        res_id,
                        None,
                        order_id,
                        allocated,
                        days_held,
                    )
                )
                unallocated -= allocated
                if available > allocated:
                    sources.appendleft([available - allocated, order_id, delivered_at])
    return trace


@pytest.mark.parametrize("slice_rows", [5, 60, 100_000])
def test_trace_matches_fifo_reference_on_edge_cases_and_skewed_keys(
    spark, inputs, slice_rows
):
    def make_movements(
        counts: dict, id_col: str, time_col: str, amount_col: str, **common_fields: str
    ) -> list[dict]:
        res_ids = [res_id for res_id, count in counts.items() for _ in range(count)]
        amounts = [
            None,
            *(Decimal(quarters) / 4 for quarters in (-1, 0, 1, 2, 4, 4, 8, 9, 200)),
        ]
        times = [None, *(START + timedelta(day) for day in range(20))]
        rows = [
            {
                id_col: index or None,
                "res_id": res_id,
                time_col: rng.choice(times),
                amount_col: rng.choice(amounts),
            }
            for index, res_id in enumerate(res_ids)
        ]
        return [row | common_fields for row in rows + rows[::7]]

    rng = random.Random(5)
    levels = [
        (1, 10),
        (2, None),
        (3, -5),
        (4, 700),
        (4, 700),
        (5, 3),
        (6, 3),
        (None, 9),
    ]
    resources = [{"res_id": res_id, "stock_level": level} for res_id, level in levels]
    usage_counts = {1: 300, 2: 8, 3: 30, 4: 30, 5: 40, 9: 30, None: 30}
    receipt_counts = {1: 170, 2: 50, 3: 60, 4: 20, 6: 5, 9: 5, None: 5}
    usage = make_movements(usage_counts, "log_id", "date_used", "quantity_used")
    orders = make_movements(
        receipt_counts, "order_id", "actual_delivery", "quantity", status="Delivered"
    )
    store = Store(
        spark, inputs(stock_resources=resources, usage_log=usage, reorders=orders)
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        trace = tracing.trace_usage_to_sources(*store.tables(*TABLES), AS_OF).collect()
    assert_same_rows(trace, compute_fifo_trace(resources, usage, orders))


def test_empty_tables_produce_empty_trace(spark, inputs):
    assert tracing.trace_usage_to_sources(
        *Store(spark, inputs()).tables(*TABLES), AS_OF
    ).isEmpty()


def test_trace_plan_scans_and_shuffles_usage_once_without_staging_it(
    spark, odd_dir, monkeypatch, capsys
):
    staged_schemas = []
    monkeypatch.setattr(
        tracing, "stage", lambda df: staged_schemas.append(df.schema) or stage(df)
    )
    tracing.trace_usage_to_sources(
        *Store(spark, odd_dir).tables(*TABLES), AS_OF
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("usage_log.parquet") == plan.count("hashpartitioning") == 1
    assert not any("log_id" in schema.simpleString() for schema in staged_schemas)
