"""Tests that backfilled entries are appended directly to the audit log, regardless of its contents."""

from collections import Counter

import pytest

from tallyard.catalog import JOBS
from tallyard.plans.compliance.trail import backfill_audit_trail
from tallyard.sources import store
from tallyard.sources.store import Store
from tests.support import values
from tests.worked.tables import rows

USAGE = rows(
    "log_id res_id quantity_used",
    (2, 1, 5),
    (2, 1, 5),
    (None, None, None),
    (3, 1, 1),
    (3, 1, 1),
)
ORDERS = rows("order_id res_id quantity", (3, None, 2.5))
LOG = rows(
    "audit_id table_name record_id status",
    *[(7, "USAGE_LOG", "3", "SUCCESS")] * 2,
    (None, "USAGE_LOG", None, "SUCCESS"),
    (-4, "REORDERS", "3", None),
    user_name="BACKFILL",
    operation_date="2025-12-31",
)


def test_writes_entries_to_audit_log_without_staging(
    spark, odd_dir, out_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        store, "stage", lambda _: pytest.fail("the entries were staged")
    )
    entries_df = backfill_audit_trail(spark, odd_dir, out_dir)
    assert set(entries_df.inputFiles()) <= set(
        Store(spark, out_dir).read("audit_log").inputFiles()
    )
    entries_df.explain("formatted")
    assert "GreaterThan(audit_id" in capsys.readouterr().out


def test_returns_only_new_entries_despite_null_and_duplicate_ids(
    spark, inputs, out_dir
):
    input_dir = inputs(usage_log=USAGE, reorders=ORDERS, audit_log=LOG)
    entries_df = backfill_audit_trail(spark, input_dir, out_dir)
    null_image = (
        '{"res_id":null,"date_used":null,"quantity_used":null,"department":null}'
    )
    usage_image = '{"res_id":1,"date_used":null,"quantity_used":5.00,"department":null}'
    assert values(
        entries_df, "audit_id", "record_id", "new_values", "error_message"
    ) == [
        (8, "3", None, "New reorder for resource ID , quantity: 2.5"),
        (9, None, null_image, None),
        (10, "2", usage_image, None),
        (11, "2", usage_image, None),
    ]
    assert Store(spark, out_dir).read("audit_log").count() == len(LOG) + 4


@pytest.mark.parametrize(("orders", "ids"), [([], []), (ORDERS, [1])])
def test_audit_ids_start_at_one_for_empty_log(spark, inputs, orders, ids):
    assert (
        values(backfill_audit_trail(spark, inputs(reorders=orders)), "audit_id") == ids
    )


def test_date_partitioned_log_gets_same_entries_as_unpartitioned(
    spark, inputs, out_dir
):
    usage = [row | {"date_used": "2025-03-01"} for row in USAGE]
    input_dir = inputs(usage_log=usage, reorders=ORDERS, audit_log=LOG)
    JOBS["write_daily_history"](spark, input_dir, out_dir)
    unpartitioned, partitioned = (
        Counter(backfill_audit_trail(spark, path).collect())
        for path in (input_dir, out_dir)
    )
    assert (
        Store(spark, out_dir).partitioning("audit_log")
        and len(unpartitioned) == 4
        and partitioned == unpartitioned
    )
