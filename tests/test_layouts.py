"""Test read-optimized layouts: audit trails with Bloom filters and tables bucketed by resource."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tallyard import cli
from tallyard.catalog import JOBS, get_equivalent_sql
from tallyard.plans.compliance.lookups import read_audit_trail
from tallyard.plans.compliance.trail import write_user_audit_trails
from tallyard.plans.upkeep.storage import write_bucketed_tables
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tallyard.session import settings
from tallyard.sources import buckets, outputs
from tallyard.sources.store import Store
from tests.support import assert_same_rows, run_sql, values, write_tables
from tests.worked.tables import entries

ENTRY_COUNT = 30_000
SIMILAR_USER_NAMES = ["ana", "Ana", "ana ", "", "éa", "éa"]


@pytest.fixture(scope="module")
def trails(spark, tmp_path_factory) -> str:
    """Write audit trails in which one user has a third of the rows and IDs decrease over time."""
    other_users = [*SIMILAR_USER_NAMES, *(f"user {i}" for i in range(94))]
    audit_rows = (
        (
            other_users[n // 3 % 100] if n % 3 else "service",
            datetime(2025, 12, 1) - timedelta(n // 100),
        )
        for n in range(ENTRY_COUNT)
    )
    base_dir = tmp_path_factory.mktemp("trails")
    input_dir = write_tables(
        base_dir / "in", audit_log=entries("user_name operation_date", *audit_rows)
    )
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {MIN_SLICE_ROWS_SETTING: 500}
    ):
        patch.setattr(outputs, "SEARCHED_ROWS", 500)
        for _ in range(2):
            assert (
                write_user_audit_trails(spark, input_dir, str(base_dir / "out")).count()
                == ENTRY_COUNT
            )
    return str(base_dir / "out")


def read_with_scan_count(df: DataFrame) -> tuple[list, int]:
    """Return the collected rows and the number of rows decoded by the Parquet scan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        rows = df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return rows, scan.metrics().apply("numOutputRows").value()


def test_audit_trails_preserve_audit_log_rows(spark, odd_dir, out_dir):
    write_user_audit_trails(spark, odd_dir, out_dir)
    trails_df, audit_log_df = Store(spark, out_dir).tables(
        "user_audit_trails", "audit_log"
    )
    assert_same_rows(
        trails_df.select(audit_log_df.columns).collect(), audit_log_df.collect()
    )


@pytest.mark.parametrize(
    ("audit_id", "found"), [(14_000, 1), (14_001, 1), (ENTRY_COUNT + 1, 0)]
)
def test_lookup_by_id_skips_nearly_all_row_groups(spark, trails, audit_id, found):
    rows, scanned_count = read_with_scan_count(
        read_audit_trail(spark, trails, audit_id=audit_id)
    )
    assert [row.audit_id for row in rows] == [
        audit_id
    ] * found and scanned_count <= 1500


def test_lookup_by_id_scans_most_rows_without_bloom_filters(spark, trails):
    with settings(spark, {"parquet.filter.bloom.enabled": False}):
        assert (
            read_with_scan_count(read_audit_trail(spark, trails, audit_id=14_000))[1]
            > ENTRY_COUNT / 2
        )


@pytest.mark.parametrize("name", [*SIMILAR_USER_NAMES, "nobody"])
def test_lookup_by_user_returns_sorted_trail_and_skips_other_users(spark, trails, name):
    rows, scanned_count = read_with_scan_count(
        read_audit_trail(spark, trails, user_name=name)
    )
    expected = [(name, entry_no) for entry_no in range(1, 201)] * (name != "nobody")
    assert [
        (row.user_name, row.entry_no) for row in rows
    ] == expected and scanned_count <= 2000
    assert rows == sorted(rows, key=lambda row: (row.operation_date, row.audit_id))


def test_date_range_filter_skips_row_groups_in_long_trail(spark, trails):
    date_range = {"first_day": date(2025, 6, 1), "last_day": date(2025, 6, 3)}
    rows, scanned_count = read_with_scan_count(
        read_audit_trail(spark, trails, user_name="service", **date_range)
    )
    assert len(rows) == 100 and scanned_count <= 2000


def test_cli_lookup_requires_user_name_or_audit_id(spark, trails, capsys):
    cli.main(["read_audit_trail", trails, "--audit-id", "20"])
    assert "|user 0 " in capsys.readouterr().out
    with pytest.raises(ValueError, match="either a user name or an audit id"):
        cli.main(["read_audit_trail", trails])


def count_exchanges(df: DataFrame, capsys) -> int:
    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        df.explain()
    return capsys.readouterr().out.count("Exchange")


def test_bucketed_tables_join_without_a_shuffle_in_any_session(
    spark, odd_dir, tmp_path, capsys, monkeypatch
):
    out_dir = str(tmp_path / "it's bucketed")
    assert (
        count_exchanges(
            write_bucketed_tables(spark, odd_dir, out_dir, buckets=4), capsys
        )
        == 0
    )

    # Simulate a fresh catalog by switching to table names that are not registered yet.
    monkeypatch.setattr(
        buckets,
        "_name",
        lambda path, original_name=buckets._name: f"new_{original_name(path)}",
    )
    session = spark.newSession()
    Store(session, out_dir).create_views()
    joined_df = session.table("reorders").join(
        session.table("stock_resources"), "res_id"
    )
    query = "SELECT order_id, name FROM reorders JOIN stock_resources USING (res_id)"
    assert count_exchanges(joined_df, capsys) == 0
    assert_same_rows(
        joined_df.select("order_id", "name").collect(), run_sql(query, odd_dir)
    )


@pytest.mark.usefixtures("tiny_slices")
def test_hot_key_and_appended_rows_are_stored_unbucketed(
    spark, odd_dir, tmp_path, capsys
):
    write_bucketed_tables(
        spark, odd_dir, bucketed_dir := str(tmp_path / "bucketed"), buckets=4
    )
    store = Store(spark, bucketed_dir)
    bucketed_df, unbucketed_df = store.parts("usage_log")
    assert (
        set(values(unbucketed_df, "res_id")) == {1}
        and bucketed_df.where("res_id = 1").isEmpty()
    )
    assert (
        count_exchanges(
            bucketed_df.join(store.read("stock_resources"), "res_id"), capsys
        )
        == 0
    )

    job = JOBS["create_reorders_unchecked"]
    new_orders = job(
        spark, bucketed_dir, orders_dir := str(tmp_path / "ordered")
    ).collect()
    assert_same_rows(new_orders, run_sql(get_equivalent_sql(job), odd_dir))
    assert Store(spark, orders_dir).read("reorders").count() == 70 + len(new_orders)
