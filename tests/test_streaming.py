"""Tests for streaming jobs with late-arriving files, duplicates, restarts and crashes."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyard.catalog import JOBS_BY_AREA, get_equivalent_sql
from tallyard.operators import monitor
from tallyard.sources import upserts
from tallyard.sources.schemas import FEED_SCHEMAS, STORED_TABLE_SCHEMAS
from tallyard.sources.store import Store
from tallyard.streaming import mirrors
from tallyard.streaming.compliance import (
    stream_audit,
    stream_denial_bursts,
    stream_gate,
)
from tallyard.streaming.stock import (
    stream_bulk_delivery,
    stream_daily_demand,
    stream_stock_monitor,
)
from tests.support import make_arrow_table, assert_same_rows, read_rows, run_sql, values

STREAMS = JOBS_BY_AREA["Streaming"]


class StreamingInputFolder:
    """An input directory in which each feed is a subdirectory that receives new Parquet files."""

    def __init__(self, folder: Path, **tables: list[dict]) -> None:
        folder.mkdir()
        self.path = str(folder)
        self._arrived = 0
        for table in STORED_TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(table, tables.get(table, ())),
                folder / f"{table}.parquet",
            )

    def arrive(self, feed: str, rows: list[dict]) -> None:
        feed_dir = Path(self.path, f"{feed}.parquet")
        feed_dir.mkdir(exist_ok=True)
        self._arrived += 1
        pq.write_table(make_arrow_table(feed, rows), feed_dir / "_arriving")
        (feed_dir / "_arriving").rename(feed_dir / f"{self._arrived}.parquet")


def make_batch_feeder(odd_dir: str, folder: Path) -> Callable[[int], str]:
    """Return a function that writes one of three batches of every edge-case feed.

    The batches overlap in event time and contain duplicate rows.
    """
    stream_input = StreamingInputFolder(
        folder, **{t: read_rows(odd_dir, t) for t in STORED_TABLE_SCHEMAS}
    )

    def write_batch(batch_index: int) -> str:
        for feed in FEED_SCHEMAS:
            rows = read_rows(odd_dir, feed)
            median_ts = sorted(row["ts"] for row in rows)[len(rows) // 2]
            # The last batch holds only events after the median, so earlier days stay unchanged.
            batch_ids = [
                i % (3 if row["ts"] > median_ts else 2) for i, row in enumerate(rows)
            ]
            stream_input.arrive(
                feed, [row for row, b in zip(rows, batch_ids) if b == batch_index]
            )
        return stream_input.path

    return write_batch


@pytest.fixture
def odd_in_thirds(odd_dir, tmp_path) -> Callable[[int], str]:
    return make_batch_feeder(odd_dir, tmp_path / "live")


@pytest.mark.parametrize("published", [False, True])
def test_output_is_exactly_once_after_crash_before_or_after_publish(
    spark, odd_dir, odd_in_thirds, out_dir, monkeypatch, published
):
    original_update = Store.update

    def crash_in_second_batch(store, outputs, batch_id):
        if batch_id != 1 or published:
            original_update(store, outputs, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    input_dir = [odd_in_thirds(batch_index) for batch_index in range(3)][-1]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Store, "update", crash_in_second_batch)
        stream_daily_demand(spark, input_dir, out_dir, files_per_batch=1)
    result_df = stream_daily_demand(spark, input_dir, out_dir)
    assert_same_rows(
        result_df.collect(), run_sql(get_equivalent_sql(stream_daily_demand), odd_dir)
    )


def test_deduplicates_across_batches_and_restarts(spark, tmp_path, out_dir):
    stream_input = StreamingInputFolder(tmp_path / "live")
    for run_seqs in ([1, 2, 3], [1]):
        for seq in run_seqs:
            request = {
                "seq": seq,
                "ts": f"202{seq}-01-03",
                "res_id": 1,
                "quantity_used": 2,
            }
            stream_input.arrive("usage_requests", [request])
        result_df = stream_daily_demand(
            spark, stream_input.path, out_dir, files_per_batch=1
        )
    assert values(result_df, "requests") == [1, 1, 1]


def test_stream_with_trigger_interval_keeps_ingesting_files(spark, tmp_path, out_dir):
    stream_input = StreamingInputFolder(tmp_path / "live")
    request = {"ts": "2026-01-03", "res_id": 1, "quantity_used": 2}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_demand, spark, stream_input.path, out_dir, every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for seq in (1, 2):
                stream_input.arrive("usage_requests", [{**request, "seq": seq}])
                while Store(spark, out_dir).version < seq and query.isActive:
                    time.sleep(0.2)
        finally:
            query.stop()
    assert values(future.result(), "requests", "quantity") == [(2, 4)]


def test_gate_logs_each_denial_once_with_consecutive_ids(spark, odd_in_thirds, out_dir):
    odd_in_thirds(0)
    source = Store(spark, odd_in_thirds(1))
    stream_gate(spark, source.uri, out_dir, files_per_batch=1)
    output_store = Store(spark, out_dir)
    num_denials = output_store.read("denied_changes").count()
    for log, key in (
        ("security_violations", "violation_id"),
        ("audit_log", "audit_id"),
    ):
        old_ids = values(source.read(log), key)
        assert values(output_store.read(log), key) == [
            *old_ids,
            *range(old_ids[-1] + 1, old_ids[-1] + 1 + num_denials),
        ]
    inserted_df = output_store.read("audit_log").exceptAll(source.read("audit_log"))
    assert values(inserted_df, "status") == ["DENIED"] * num_denials


def test_audit_trail_includes_session_id_and_order_description(spark, inputs, out_dir):
    row = {
        "seq": 1,
        "ts": "2026-01-05",
        "table_name": "REORDERS",
        "op": "DELETE",
        "res_id": 3,
    }
    stream_audit(
        spark, inputs(row_changes=[{**row, "order_id": 8, "session_id": "77"}]), out_dir
    )
    assert values(
        Store(spark, out_dir).read("audit_trail"), "session_id", "error_message"
    ) == [("77", "Reorder ID 8 deleted, was for resource ID 3")]


def test_sparse_updates_do_not_rewrite_mirror_buckets(spark, tmp_path, out_dir):
    orders = [{"order_id": order_id, "status": "Pending"} for order_id in range(39)]
    stream_input = StreamingInputFolder(tmp_path / "live", reorders=orders)
    mirrors.stream_reorder_status(spark, stream_input.path, out_dir)
    snapshot = Store(spark, out_dir).locations()

    cancel = {"ts": "2026-01-02", "new_status": "Cancelled"}
    stream_input.arrive(
        "status_events", [{**cancel, "seq": i, "order_id": i} for i in (8, 18, 28, 38)]
    )
    mirror_df = mirrors.stream_reorder_status(spark, stream_input.path, out_dir)
    assert values(mirror_df, "status") == ["Cancelled"] * 4 + ["Pending"] * 35
    assert (
        len(snapshot) == upserts.DEFAULT_BUCKETS
        and snapshot < Store(spark, out_dir).locations()
    )


def test_late_denial_merges_two_bursts(spark, tmp_path, out_dir):
    def make_denials(*timestamps: str) -> list[dict]:
        change = {
            "table_name": "RESOURCES",
            "op": "DELETE",
            "res_id": 1,
            "user_name": "bo",
        }
        return [
            {**change, "seq": int(ts[-5:].replace(":", "")), "ts": ts}
            for ts in timestamps
        ]

    stream_input = StreamingInputFolder(tmp_path / "live")
    stream_input.arrive(
        "row_changes", make_denials("2026-01-05 23:40", "2026-01-06 00:40")
    )
    assert stream_denial_bursts(spark, stream_input.path, out_dir).isEmpty()
    stream_input.arrive("row_changes", make_denials("2026-01-06 00:10"))
    assert values(stream_denial_bursts(spark, stream_input.path, out_dir)) == [
        ("bo", datetime(2026, 1, 5, 23, 40), datetime(2026, 1, 6, 0, 40), 3, 1)
    ]


def test_late_delivery_retracts_rejection_and_order(spark, tmp_path, out_dir):
    stream_input = StreamingInputFolder(
        tmp_path / "live",
        stock_resources=[{"res_id": 1, "stock_level": 10, "threshold": 5}],
        reorders=[{"order_id": 4, "res_id": 1, "quantity": 50, "status": "On hold"}],
    )

    def run_monitor() -> tuple[list, list, list]:
        stock = values(
            stream_stock_monitor(spark, stream_input.path, out_dir), "stock_level"
        )
        orders_df, rejections_df = Store(spark, out_dir).tables(
            "raised_orders", "rejections"
        )
        return (
            stock,
            values(orders_df, "status", "expected_delivery"),
            values(rejections_df, "outcome"),
        )

    assert run_monitor() == ([10], [], [])

    request = {"ts": "2026-01-03", "res_id": 1, "quantity_used": 6}
    stream_input.arrive(
        "usage_requests", [{**request, "seq": 1}, {**request, "seq": 2}]
    )
    assert run_monitor() == (
        [4],
        [("Pending", datetime(2026, 1, 10))],
        ["INSUFFICIENT_STOCK"],
    )

    delivery = {"ts": "2026-01-02", "new_status": "Delivered"}
    stream_input.arrive(
        "status_events", [{**delivery, "seq": 1, "order_id": 4}, {**delivery, "seq": 2}]
    )
    assert run_monitor() == ([48], [], ["UNKNOWN_ORDER"])


def test_late_event_replays_only_subsequent_events_for_same_resource(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_requests(*calls: tuple[int, int, int]) -> list[dict]:
        return [
            {
                "seq": seq,
                "ts": datetime(2026, 1, 3, hour),
                "res_id": res_id,
                "quantity_used": 4,
            }
            for seq, res_id, hour in calls
        ]

    def judge_calls_spy(calls_df, *tables):
        processed_seqs.append(values(calls_df, "seq"))
        return original_judge_calls(calls_df, *tables)

    processed_seqs = []
    original_judge_calls = monitor.judge_calls
    monkeypatch.setattr(monitor, "judge_calls", judge_calls_spy)
    resources = [
        {"res_id": res_id, "stock_level": 12, "threshold": 1} for res_id in (1, 2)
    ]
    stream_input = StreamingInputFolder(tmp_path / "live", stock_resources=resources)
    first_batch = make_requests((1, 1, 1), (2, 2, 2), (3, 1, 5), (4, 2, 6))
    for batch in (
        first_batch,
        make_requests((5, 1, 7), (6, 2, 8)),
        make_requests((7, 1, 3)),
    ):
        stream_input.arrive("usage_requests", batch)
        balances_df = stream_stock_monitor(spark, stream_input.path, out_dir)

    assert processed_seqs == [[1, 2, 3, 4], [5, 6], [3, 5, 7]]
    assert values(Store(spark, out_dir).read("journal"), "seq") == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
    ]
    assert values(balances_df, "accepted", "rejected", "order_date") == [
        (3, 0, datetime(2026, 1, 3, 8)),
        (3, 1, datetime(2026, 1, 3, 5)),
    ]


def test_journal_is_read_only_when_an_event_is_late(
    spark, tmp_path, out_dir, monkeypatch
):
    def read_spy(store, table, *args):
        if table == "journal":
            read_versions.append(store.version)
        return original_read(store, table, *args)

    read_versions, original_read = [], Store.read
    monkeypatch.setattr(Store, "read", read_spy)
    resources = [{"res_id": res_id, "stock_level": 0} for res_id in (1, 2)]
    stream_input = StreamingInputFolder(tmp_path / "live", stock_resources=resources)
    # The second call is older than the first, but in order for its own resource.
    for seq, (res_id, day, quantity) in enumerate([(1, 9, -1), (2, 3, 5), (1, 8, 4)]):
        call = {"seq": seq, "ts": datetime(2026, 1, day), "res_ids": [res_id]}
        stream_input.arrive("delivery_batches", [{**call, "quantities": [quantity]}])
        balances_df = stream_bulk_delivery(spark, stream_input.path, out_dir)
    assert read_versions == [2] and values(balances_df, "res_id", "stock_level") == [
        (1, 3),
        (2, 5),
    ]


def test_late_receipt_allows_previously_rejected_return(spark, tmp_path, out_dir):
    stream_input = StreamingInputFolder(
        tmp_path / "live", stock_resources=[{"res_id": 1, "stock_level": 2}]
    )

    def process_delivery(
        seq: int, day: int, res_ids: list, quantities: list
    ) -> tuple[list, list]:
        call = {"seq": seq, "ts": datetime(2026, 1, day), "res_ids": res_ids}
        malformed_call = {**call, "seq": 99, "ts": "2026-01-01", "res_ids": None}
        stream_input.arrive(
            "delivery_batches", [{**call, "quantities": quantities}, malformed_call]
        )
        balances = values(stream_bulk_delivery(spark, stream_input.path, out_dir))
        return balances, values(
            Store(spark, out_dir).read("failed_delivery_lines"), "outcome"
        )

    failures = ["INSUFFICIENT_STOCK", "UNKNOWN_RESOURCE"]
    assert process_delivery(1, 5, [1, None], [-6, 1]) == (
        [(1, 2, 0, 1, None)],
        failures,
    )
    assert process_delivery(2, 4, [1], [5]) == (
        [(1, 1, 2, 0, datetime(2026, 1, 5))],
        failures[1:],
    )
    assert values(
        Store(spark, out_dir).read("rejected_delivery_calls"), "error_code"
    ) == [-20007]
