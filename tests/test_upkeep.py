"""Test the output of the load and merge jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyard.catalog import JOBS, get_equivalent_sql
from tallyard.plans.posting.all_feeds import post_all_feeds
from tallyard.plans.posting.usage import record_usage
from tallyard.plans.upkeep import checks, merges, storage
from tallyard.sources import history
from tallyard.sources.store import Store
from tests.support import assert_same_rows, run_sql, values, write_tables


def draw(log_id: int, day: int, res_id: int = 1) -> dict:
    details = {"quantity_used": 1, "notes": "kept"}
    return {
        "log_id": log_id,
        "res_id": res_id,
        "date_used": f"2025-06-0{day} 08:00",
        **details,
    }


def extract_partition_dates(paths) -> set[str]:
    return {path.split("part=")[1][:10] for path in paths if "part=" in path}


def test_loaded_tables_are_valid_and_quarantined_rows_list_violated_rules(
    spark, odd_dir, out_dir
):
    storage.load_inventory_tables(spark, odd_dir, out_dir)
    reload_df = storage.load_inventory_tables(spark, out_dir)
    assert (
        values(reload_df, "rows_quarantined") == [0] * 4
        and min(values(reload_df, "rows_loaded")) > 0
    )
    assert checks.check_foreign_keys(spark, out_dir).isEmpty()

    output_store = Store(spark, out_dir)
    assert (
        output_store.read("usage_log").where("department = '' OR notes = ''").isEmpty()
    )
    reasons_df = (
        output_store.read("quarantined_reorders")
        .select(F.inline("broken_rules"))
        .distinct()
    )
    assert values(reasons_df) == [
        ("quantity", "RANGE"),
        ("res_id", "NO_PARENT"),
        ("status", "DOMAIN"),
    ]


def test_duplicate_name_keeps_valid_resource_with_lowest_id(spark, inputs, out_dir):
    common_fields = {"name": "Bolts", "threshold": 1, "supplier_id": 1}
    folder = inputs(
        suppliers=[{"supplier_id": 1, "name": "Acme", "contact": "desk"}],
        stock_resources=[
            {**common_fields, "res_id": res_id, "stock_level": res_id - 2}
            for res_id in (1, 2, 3)
        ],
    )
    storage.load_inventory_tables(spark, folder, out_dir)
    quarantined_df = Store(spark, out_dir).read("quarantined_stock_resources")
    assert values(quarantined_df, "res_id", "broken_rules.rule") == [
        (1, ["RANGE"]),
        (3, ["REPEATED"]),
    ]


def test_history_is_read_and_overwritten_by_daily_partition(
    spark, inputs, out_dir, tmp_path
):
    usage = [
        draw(1, 1),
        draw(2, 2, res_id=5),
        draw(3, 2),
        draw(4, 2, res_id=5),
        draw(5, 3),
    ]
    storage.write_daily_history(spark, inputs(usage_log=usage), out_dir)
    second_day = date(2025, 6, 2)
    partition_df = history.read_date_range(
        Store(spark, out_dir), "usage_log", second_day, second_day
    )
    assert extract_partition_dates(partition_df.inputFiles()) == {"2025-06-02"}
    rows_in_file_order = partition_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert [row.res_id for row in rows_in_file_order] == [1, 5, 5]

    replacement_dir = write_tables(
        tmp_path / "redone", usage_log=[draw(8, 1), draw(9, 2)]
    )
    summary_df = storage.write_daily_history(
        spark, replacement_dir, out_dir, first_day=second_day
    )
    assert values(summary_df, "min_id", "row_count") == [(1, 1), (5, 1), (9, 1)]


def test_date_range_write_is_rejected_without_existing_history(spark, inputs, out_dir):
    with pytest.raises(ValueError, match="whole history"):
        storage.write_daily_history(spark, inputs(), out_dir, last_day=date(2025, 6, 1))
    assert Store(spark, out_dir).version == 0


def test_id_is_not_reused_after_partition_overwrite(spark, inputs, out_dir, tmp_path):
    storage.write_daily_history(
        spark, inputs(usage_log=[draw(1, 1), draw(9, 2)]), out_dir
    )
    replacement_dir = write_tables(tmp_path / "redone", usage_log=[draw(2, 2)])
    storage.write_daily_history(
        spark, replacement_dir, out_dir, first_day=date(2025, 6, 2)
    )
    assert Store(spark, out_dir).highest_id("usage_log") == 9


@pytest.fixture(scope="module")
def odd_by_day(spark, odd_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("daily"))
    storage.write_daily_history(spark, odd_dir, folder)
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "low_stock_report",
        "consumption_trend",
        "stockout_before_delivery",
        "threshold_review",
        "daily_stock_history",
        "inventory_kpis",
        "trailing_month_consumption",
        "monthly_report",
        "usage_window_analytics",
        "reorder_sweep",
        "create_reorders",
        "audit_auto_reorders",
        "audit_by_table",
    ],
)
def test_partition_pruning_does_not_change_report_results(
    spark, odd_dir, odd_by_day, name
):
    expected = run_sql(get_equivalent_sql(JOBS[name]), odd_dir)
    assert_same_rows(JOBS[name](spark, odd_by_day).collect(), expected)


def test_report_prunes_partitions_before_its_date_range(spark, odd_by_day):
    assert (
        min(extract_partition_dates(JOBS["usage_rate"](spark, odd_by_day).inputFiles()))
        == "2025-12-01"
    )


def test_corrections_rewrite_only_affected_partitions(spark, inputs, out_dir, tmp_path):
    base_change = {
        "ts": "2026-01-05",
        "table_name": "USAGE_LOG",
        "op": "UPDATE",
        "res_id": 1,
    }
    corrected_fields = {"date_used": "2025-06-04", "quantity_used": 7}
    changes = [
        {**base_change, "seq": 1, "log_id": 1, "new_row": corrected_fields},
        {**base_change, "seq": 2, "log_id": 2, "new_row": None},
    ]
    unpartitioned_dir = inputs(
        usage_log=[draw(1, 1), draw(2, 2), draw(3, 4)], row_changes=changes
    )
    storage.write_daily_history(spark, unpartitioned_dir, str(tmp_path / "daily"))
    partitioned_store = Store(spark, str(tmp_path / "daily"))

    merged_df = merges.merge_usage_corrections(spark, partitioned_store.uri, out_dir)
    rows = values(
        merged_df.select("log_id", F.day("date_used"), "quantity_used", "notes")
    )
    assert rows == [(1, 4, 7, "kept"), (2, 2, 1, "kept"), (3, 4, 1, "kept")]
    output_store = Store(spark, out_dir)
    assert extract_partition_dates(output_store.locations()) == {
        "2025-06-02",
        "2025-06-04",
    }
    assert extract_partition_dates(
        output_store.locations() - partitioned_store.locations()
    ) == {"2025-06-04"}
    assert values(output_store.read("quarantined_changes"), "seq") == [2]
    assert values(merges.merge_usage_corrections(spark, out_dir)) == values(merged_df)


@pytest.mark.parametrize("job", [record_usage, post_all_feeds])
def test_posting_preserves_daily_partitioning(spark, inputs, out_dir, tmp_path, job):
    unpartitioned_dir = inputs(
        stock_resources=[{"res_id": 1, "stock_level": 9, "threshold": 1}],
        usage_log=[draw(1, 1), draw(2, 7)],
        usage_requests=[
            {"seq": 1, "ts": "2025-06-07", "res_id": 1, "quantity_used": 1}
        ],
    )
    storage.write_daily_history(spark, unpartitioned_dir, str(tmp_path / "daily"))
    job(spark, str(tmp_path / "daily"), out_dir)
    saturday_df = history.read_date_range(
        Store(spark, out_dir), "usage_log", date(2025, 6, 7)
    )
    assert values(saturday_df, "log_id") == [2, 3]
    assert all("part=2025-06-07" in path for path in saturday_df.inputFiles())


def test_guarded_merge_is_idempotent_and_audits_or_quarantines_every_change(
    spark, odd_dir, out_dir
):
    merged_df = merges.guarded_resource_merge(spark, odd_dir, out_dir)
    assert values(merges.guarded_resource_merge(spark, out_dir)) == values(merged_df)

    source_store = Store(spark, odd_dir)
    output_store = Store(spark, out_dir)

    def count_added_rows(table: str, condition: str = "true") -> int:
        before, after = (
            store.read(table).where(condition).count()
            for store in (source_store, output_store)
        )
        return after - before

    change_filter = "table_name = 'RESOURCES' AND op IN ('INSERT', 'UPDATE', 'DELETE')"
    change_count = (
        source_store.read("row_changes").where(change_filter).distinct().count()
    )
    assert (
        count_added_rows("audit_log") + output_store.read("quarantined_changes").count()
        == change_count
    )
    assert (
        count_added_rows("audit_log", "status = 'DENIED'")
        == count_added_rows("security_violations")
        > 0
    )
