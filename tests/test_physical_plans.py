"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.catalog import JOBS
from tallyard.operators import lookback, merges
from tallyard.operators.usage_posting import post_requests
from tallyard.primitives import keyed
from tallyard.primitives.keyed import join_lookup
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import SKEW_SETTINGS, settings
from tallyard.sources.store import Store
from tests.support import values
from tests.worked.tables import draws

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["stockout_days", "consumption_trend", "monthly_report"]
)
def test_usage_log_scan_pushes_down_date_filter_and_prunes_columns(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, odd_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date_used,2025-12-01", plan)
    assert (
        "struct<res_id:bigint,date_used:timestamp_ntz,quantity_used:decimal(10,2)>"
        in plan
    )


def test_reconciliation_pushes_down_date_and_log_id_filters(spark, odd_dir, plan_of):
    plan = plan_of(JOBS["usage_audit_reconciliation"](spark, odd_dir))
    pushed_filters = re.findall(r"usage_log.parquet\]\n(.*)", plan)
    assert len(pushed_filters) == 2 and "FullOuter" not in plan
    assert (
        "GreaterThanOrEqual(date_used" in pushed_filters[0]
        and "LessThanOrEqual(log_id" in pushed_filters[1]
    )


def test_request_time_lookback_pushes_down_both_date_bounds(
    spark, odd_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(lookback, "stage", lambda df: df)
    tables = Store(spark, odd_dir).tables("reorder_requests", "usage_log")
    plan = plan_of(lookback.with_usage_at_request_time(*tables).rows)
    assert re.search(
        r"Pushed.*GreaterThanOrEqual\(date_used.*LessThanOrEqual\(date_used", plan
    )


@pytest.mark.parametrize("name", ["recent_usage", "audit_denied", "recent_audit"])
def test_top_n_queries_avoid_shuffle(spark, odd_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "sql_stock_metrics",
        "sql_stock_reports",
        "sql_audit_reports",
        "audit_auto_reorders",
        "violation_compliance_report",
        "compliance_summary",
    ],
)
def test_id_and_time_lookups_avoid_cartesian_and_nested_loop_joins(
    spark, odd_dir, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "CartesianProduct|NestedLoop", plan_of(JOBS[name](spark, odd_dir))
        )


@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_window_and_join_share_one_shuffle_per_side(
    spark, odd_dir, plan_of, slice_rows
):
    with settings(spark, {**NO_BROADCAST_CONF, MIN_SLICE_ROWS_SETTING: slice_rows}):
        tables = Store(spark, odd_dir).tables("usage_requests", "stock_resources")
        for df in (
            post_requests(*tables),
            JOBS["usage_cost_at_historic_price"](spark, odd_dir),
        ):
            shuffle_pattern = (
                r"Arguments: hashpartitioning\((?:_slice#\d+, )?res_id#\d+L, \d+\)"
            )
            assert len(re.findall(shuffle_pattern, plan_of(df))) == 2


def test_lookup_join_on_aggregate_splits_skewed_partitions(spark, plan_of):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 50,
    }
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    df = spark.range(0, 100_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(
        spark, {**NO_BROADCAST_CONF, **SKEW_SETTINGS, **small_partition_conf}
    ):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        result_df = joined_df.groupBy("key").agg(F.max(F.col("id") * F.col("count")))
        result_df.collect()
        assert "skew=true" in plan_of(result_df)


def test_lookback_prunes_rows_outside_each_resource_request_range_before_sort(
    table, monkeypatch
):
    staged_counts = []
    monkeypatch.setattr(
        lookback, "stage", lambda df: staged_counts.append(df.count()) or df
    )
    timestamps = [datetime(2025, 1, 1) + timedelta(day) for day in range(100)]
    usage_rows = ((res_id, ts) for res_id in (1, 2) for ts in timestamps)
    usage_df = table(
        "usage_log", draws("res_id date_used", *usage_rows, quantity_used=2)
    )
    requests = [
        {"seq": 1, "res_id": 1, "ts": timestamps[9]},
        {"seq": 2, "res_id": 2, "ts": timestamps[90]},
    ]
    result_df = lookback.with_usage_at_request_time(
        table("reorder_requests", requests), usage_df
    ).rows
    assert values(result_df, "res_id", "usage_rows", "total_used") == [
        (1, 10, 20),
        (2, 31, 62),
    ]
    assert staged_counts == [2]


@pytest.mark.parametrize(("words", "most_joined"), [(1, 2000), (1 << 18, 55)])
def test_merge_joins_only_prefiltered_rows(spark, monkeypatch, words, most_joined):
    def apply_changes_spy(target_df, *args):
        joined_counts.append(target_df.count())
        return keyed.apply_changes(target_df, *args)

    joined_counts = []
    monkeypatch.setattr(merges, "apply_changes", apply_changes_spy)
    monkeypatch.setattr(keyed, "_FILTER_WORDS", words)
    deletes_df = spark.range(0, 4000, 40).selectExpr("id AS log_id", "'DELETE' AS op")
    merged_df = merges.merge_usage(spark.range(2000).toDF("log_id"), deletes_df)
    assert values(merged_df, "log_id") == [
        log_id for log_id in range(2000) if log_id % 40
    ]
    assert 50 <= joined_counts[0] <= most_joined
