"""Test that changes are logged exactly once across chained jobs and that postings are auditable."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import pytest

from tallyard.catalog import JOBS, get_equivalent_sql
from tallyard.functions.dates import timestamp_literal
from tallyard.sources import logged
from tallyard.sources.schemas import STORED_TABLE_SCHEMAS
from tallyard.sources.store import Store
from tests.support import assert_same_rows, run_sql, values
from tests.worked.tables import SATURDAY, make_row_changes, orders, rows


def stored(spark, folder: str) -> dict[str, Counter]:
    store = Store(spark, folder)
    return {
        name: Counter(store.read(name).collect())
        for name in (*STORED_TABLE_SCHEMAS, "row_changes")
    }


@pytest.mark.parametrize(
    "name",
    [
        "guarded_resource_merge",
        "capture_audit_entries",
        "auto_reorder",
        "gate_denials",
        "violation_entries",
        "gate_changes_compound",
        "backfill_audit_trail",
        "stream_gate",
    ],
)
def test_job_is_idempotent_on_its_own_output(spark, odd_dir, tmp_path, at_once, name):
    def run_twice(name: str) -> tuple[list[dict], list[Counter]]:
        folders = [
            odd_dir,
            str(tmp_path / f"{name}-once"),
            str(tmp_path / f"{name}-twice"),
        ]
        results = [
            Counter(JOBS[name](spark, *io_dirs).collect())
            for io_dirs in pairwise(folders)
        ]
        return [stored(spark, folder) for folder in folders], results

    (initial, after_first, after_second), (first_result, second_result) = at_once(
        run_twice
    )
    assert (
        initial != after_first == after_second
        and after_second["row_changes"] == initial["row_changes"]
    )
    returns_only_new_rows = name in ("auto_reorder", "backfill_audit_trail")
    assert first_result and second_result == (
        Counter() if returns_only_new_rows else first_result
    )


def test_jobs_downstream_of_gate_denials_return_each_change_once(
    spark, odd_dir, tmp_path
):
    JOBS["gate_denials"](spark, odd_dir, gated_dir := str(tmp_path / "gated"))
    for name in ("stream_gate", "stream_audit"):
        expected = run_sql(get_equivalent_sql(JOBS[name]), odd_dir)
        assert_same_rows(JOBS[name](spark, gated_dir).collect(), expected)

    captured_df = JOBS["capture_audit_entries"](
        spark, gated_dir, out_dir := str(tmp_path / "captured")
    )
    expected = run_sql(get_equivalent_sql(JOBS["capture_audit_entries"]), odd_dir)
    assert_same_rows(
        captured_df.drop("audit_id").collect(), [row[:1] + row[2:] for row in expected]
    )
    new_audit_df = Store(spark, out_dir).read("audit_log").where("audit_id > 600")
    audit_columns = (
        "audit_id",
        "operation_date",
        "operation_type",
        "record_id",
        "status",
    )
    assert values(
        new_audit_df.join(captured_df, "audit_id", "left_semi"), *audit_columns
    ) == values(captured_df.where("audit_id > 0"), *audit_columns)
    denied_seqs = set(values(JOBS["gate_denials"](spark, odd_dir), "seq"))
    assert new_audit_df.count() == len(
        denied_seqs | set(values(captured_df.where("audit_id > 0"), "seq"))
    )


def test_logged_changes_are_stored_as_bitmaps_and_pruned_by_date_partition(
    spark, out_dir
):
    def make_changes(day: int, seqs: range):
        df = spark.range(seqs.start, seqs.stop, seqs.step).toDF("seq")
        return df.withColumn("ts", timestamp_literal(datetime(2026, 1, day)))

    store = Store(spark, out_dir)
    for day, seqs in (
        (1, range(-64, 640, 4)),
        (1, range(-63, 640, 4)),
        (2, range(640)),
    ):
        store = store.update(
            logged.mark_recorded(store, security_violations=make_changes(day, seqs))
        )
    assert store.read(logged.LOGGED_CHANGES).count() == 11 + 11 + 10
    flagged_df = logged.with_missing_record_flags(
        store, make_changes(1, range(-70, 700)), *logged.RECORD_TYPES[1:]
    )
    assert all("part=2026-01-01" in path for path in flagged_df.inputFiles())
    assert values(flagged_df.drop("ts")) == [
        (seq, not (-64 <= seq < 640 and seq % 4 < 2), True) for seq in range(-70, 700)
    ]


def test_post_all_feeds_does_not_duplicate_auto_reorder_error(spark, inputs, tmp_path):
    old_row = {"name": "Fuel", "stock_level": 99999999, "threshold": 99999999}
    folder = inputs(
        row_changes=make_row_changes(
            "old_row new_row", (old_row, old_row | {"stock_level": 1})
        )
    )
    for name in ("auto_reorder", "post_all_feeds"):
        JOBS[name](spark, folder, folder := str(tmp_path / name))
    operations = values(Store(spark, folder).read("audit_log"), "operation_type")
    assert operations == ["AUTO_REORDER_ERROR", "UPDATE"]


def test_chained_jobs_do_not_duplicate_log_records(spark, odd_dir, tmp_path):
    standalone_dir, folder = str(tmp_path / "direct"), odd_dir
    JOBS["guarded_resource_merge"](spark, odd_dir, standalone_dir)
    for name in ("violation_entries", "gate_denials", "guarded_resource_merge"):
        JOBS[name](spark, folder, folder := str(tmp_path / name))
    for log_table in ("audit_log", "security_violations"):
        chained_df, standalone_df = (
            Store(spark, path).read(log_table) for path in (folder, standalone_dir)
        )
        assert values(chained_df, *standalone_df.columns[1:]) == values(
            standalone_df, *standalone_df.columns[1:]
        )
        assert values(chained_df, standalone_df.columns[0]) == values(
            standalone_df, standalone_df.columns[0]
        )


DRAW = ["USAGE_LOG", "RESOURCES"]
ORDER = ["REORDERS"]


@pytest.mark.parametrize(
    ("name", "audited"),
    [
        ("record_usage", DRAW),
        ("record_usage_detailed", DRAW),
        ("record_usage_clamped", DRAW),
        ("create_reorders", ORDER),
        ("create_reorders_unchecked", ORDER),
        ("reorder_sweep", ORDER),
        ("replenishment_cycle", ["REORDERS", "RESOURCES", *DRAW, *ORDER]),
    ],
)
def test_audited_posting_passes_reconciliation(
    spark, inputs, tmp_path, at_once, name, audited
):
    def post_and_reconcile(name: str, **_: object) -> tuple[list, list]:
        JOBS[name](spark, folder, out_dir := str(tmp_path / name), audit=True)
        audit_entries = values(
            Store(spark, out_dir).read("audit_log"), "audit_id", "table_name"
        )
        return (
            audit_entries,
            JOBS["usage_audit_reconciliation"](spark, out_dir).collect(),
        )

    folder = inputs(
        suppliers=rows("supplier_id", (1,)),
        stock_resources=rows("res_id stock_level threshold supplier_id", (1, 9, 20, 1)),
        reorders=orders("quantity status", (2, "On hold")),
        status_events=rows(
            "seq ts order_id new_status", (1, "2026-01-01", 1, "Delivered")
        ),
        usage_requests=rows("seq ts res_id quantity_used", (1, SATURDAY, 1, 4)),
        reorder_requests=rows("seq ts res_id", (1, SATURDAY, 1)),
    )
    assert at_once(post_and_reconcile) == (list(enumerate(audited, start=1)), [])
