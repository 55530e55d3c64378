"""Tests for schema enforcement on read, atomic publishing and staging storage."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyard.sources import layout, scratch, upserts
from tallyard.sources.outputs import (
    AppendOutput,
    TruncateOutput,
    InsertOutput,
    PartitionedOutput,
    UpsertOutput,
)
from tallyard.sources.schemas import SCHEMAS, SchemaError
from tallyard.sources.store import Store
from tests.support import make_arrow_table, values

SUPPLIER = {"supplier_id": 1, "name": "Acme", "contact": "desk"}


@pytest.fixture
def source(spark, inputs) -> Store:
    holiday = {"holiday_id": 41, "holiday_date": "2025-01-01", "holiday_name": "First"}
    request = {"seq": 1, "ts": "2026-01-01", "res_id": 1}
    return Store(
        spark,
        inputs(suppliers=[SUPPLIER], holidays=[holiday], usage_requests=[request]),
    )


def test_read_reports_missing_column(spark, inputs):
    input_dir = inputs()
    incomplete_table = make_arrow_table("suppliers", [SUPPLIER]).drop_columns("contact")
    pq.write_table(incomplete_table, f"{input_dir}/suppliers.parquet")
    with pytest.raises(SchemaError, match="suppliers lacks the columns: contact"):
        Store(spark, input_dir).read("suppliers")


def test_stream_reports_missing_column(spark, inputs):
    input_dir = inputs()
    incomplete_table = make_arrow_table("status_events", []).drop_columns("seq")
    pq.write_table(incomplete_table, f"{input_dir}/status_events.parquet")
    with pytest.raises(SchemaError, match="status_events lacks the columns: seq"):
        Store(spark, input_dir).stream("status_events")


def test_read_reports_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table reorders"):
        Store(spark, str(tmp_path)).read("reorders")


def test_read_casts_and_reorders_columns_to_match_schema(spark, inputs):
    input_dir = inputs()
    row = {"extra": 0, "approved_by": "a", "res_id": "7", "ts": "2026-01-02", "seq": 1}
    pq.write_table(pa.Table.from_pylist([row]), f"{input_dir}/reorder_requests.parquet")
    df = Store(spark, input_dir).read("reorder_requests")
    assert df.schema == SCHEMAS["reorder_requests"]
    assert values(df) == [(1, datetime(2026, 1, 2), 7, "a")]


def test_output_exposes_input_tables_without_copying_data(source, out_dir):
    output_store = source.publish(out_dir, usage_requests=TruncateOutput())
    assert values(output_store.read("suppliers"), "name") == ["Acme"]
    assert output_store.read("usage_requests").isEmpty()
    assert output_store.locations() < source.locations()
    assert not list(Path(out_dir).rglob("*.parquet"))


def test_job_cannot_write_to_its_input(source):
    with pytest.raises(ValueError, match="own input"):
        source.publish(urlparse(source.uri).path + "/")


def test_failed_write_publishes_nothing(spark, source, out_dir):
    source.publish(out_dir, first=spark.range(1), second=spark.range(1))
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        source.publish(out_dir, first=spark.range(5), second=failing_df)
    assert Store(spark, out_dir).read("first").count() == 1


def test_inserts_get_consecutive_ids_and_defaults(spark, source, tmp_path):
    rows = [(2, datetime(2026, 1, 1), "Later"), (1, datetime(2026, 1, 1), "Sooner")]
    inserts_df = spark.createDataFrame(
        rows, "seq bigint, ts timestamp_ntz, holiday_name string"
    )
    store = source
    for step, df in enumerate((inserts_df, inserts_df.limit(0), inserts_df)):
        store = store.publish(str(tmp_path / f"step{step}"), holidays=InsertOutput(df))
    assert values(
        store.read("holidays"), "holiday_id", "holiday_name", "is_recurring"
    ) == [
        (41, "First", None),
        (42, "Sooner", "N"),
        (43, "Later", "N"),
        (44, "Sooner", "N"),
        (45, "Later", "N"),
    ]
    assert set(values(store.read("holidays"), "created_date")) == {
        None,
        datetime(2026, 1, 1),
    }


def test_overwrites_only_specified_partitions(spark, out_dir):
    def partition_by_day(rows, replaced_partitions):
        df = spark.createDataFrame(
            [(date(2026, 1, d), v) for d, v in rows], "day date, v int"
        )
        return {"days": PartitionedOutput(df, "day", ["v"], replaced_partitions)}

    store = Store(spark, out_dir).update(
        partition_by_day([(1, 10), (2, 20), (3, 30)], None)
    )
    store = store.update(partition_by_day([(2, 21)], {"2026-01-02", "2026-01-03"}))
    assert values(store.read("days"), "v") == [10, 21]


def test_table_rewrite_compacts_appends_and_preserves_batch_id(spark, out_dir):
    store = Store(spark, out_dir)
    for batch_id in range(11):
        store = store.update(
            {"trail": AppendOutput(spark.range(batch_id, batch_id + 1))}, batch_id
        )
    store = store.update({"trail": store.read("trail")})
    assert (store.version, store.batch_id, len(store.locations())) == (12, 10, 1)
    assert values(store.read("trail"), "id") == list(range(11))


def test_appends_are_compacted_once_on_reaching_threshold(spark, out_dir, monkeypatch):
    monkeypatch.setattr(layout, "FOLD_AFTER", 3)
    store, path_counts = Store(spark, out_dir), []
    for i in range(7):
        store = store.update({"trail": AppendOutput(spark.range(i, i + 1))})
        path_counts.append(len(store.locations()))
    assert path_counts == [1, 2, 1, 2, 3, 2, 3] and values(
        store.read("trail"), "id"
    ) == list(range(7))


def test_upserts_are_appended_then_compacted_into_buckets(spark, out_dir, monkeypatch):
    def upsert(store: Store, changes: dict) -> Store:
        changes_df = spark.createDataFrame(changes.items(), "id bigint, v bigint")
        expected.update(changes)
        store = store.update(
            {"t": UpsertOutput(changes_df, ["id"], F.col("v").isNull(), base_df)}
        )
        assert values(store.read("t")) == [
            row for row in expected.items() if row[1] is not None
        ]
        return store

    monkeypatch.setattr(layout, "FOLD_AFTER", 3)
    base_df = spark.range(99).withColumn("v", F.col("id"))
    expected = dict(enumerate(range(99)))
    store = upsert(Store(spark, out_dir), {0: None})
    snapshot = store.locations()
    for changes in ({1: None, 30: 7, 10**15: 1}, {1: 5, 30: None}, {1: 6}):
        assert snapshot <= store.locations()
        store = upsert(store, changes)
    assert len(snapshot) == len(store.locations()) == upserts.DEFAULT_BUCKETS
    assert 1 <= len(snapshot - store.locations()) <= 3
    lookup_df = store.rows_for("t", spark.range(1, 2))
    assert (
        values(lookup_df) == [(1, 6)]
        and len({Path(f).parent for f in lookup_df.inputFiles()}) == 1
    )


@pytest.mark.parametrize("count", [0, 20, 3000])
def test_key_lookup_handles_any_number_of_ids(spark, out_dir, count):
    store = Store(spark, out_dir).update({"t": spark.range(9000)})
    ids_df = spark.range(0, 2 * count, 2)
    assert values(store.rows_for("t", ids_df.union(ids_df)), "id") == list(
        range(0, 2 * count, 2)
    )


def test_balance_exceeding_declared_precision_is_preserved(source, out_dir, table):
    resources_df = table(
        "stock_resources", [{"res_id": 1, "stock_level": "99999999.99"}]
    )
    doubled_df = resources_df.withColumn("stock_level", F.col("stock_level") * 2)
    output_store = source.publish(out_dir, stock_resources=doubled_df)
    assert values(output_store.read("stock_resources"), "stock_level") == [
        Decimal("199999999.98")
    ]


def test_staged_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    def stage_and_get_path(df) -> Path:
        return Path(urlparse(scratch.stage(df).inputFiles()[0]).path)

    unscoped_path = stage_and_get_path(spark.range(3))
    with scratch.staging_scope():
        scoped_path = stage_and_get_path(spark.range(3))
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_job_retains_only_staged_tables_referenced_by_result(spark):
    @scratch.releases_stages
    def job():
        staged_dfs.extend(scratch.stage(spark.range(3)) for _ in range(2))
        return staged_dfs[1].where("id > 0")

    staged_dfs = []
    assert values(job(), "id") == [1, 2]
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in staged_dfs] == [
        False,
        True,
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
