"""Tests for the output of the compliance gate and audit jobs."""

import json
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tallyard.plans.compliance import gating, reports, trail
from tallyard.sources.schemas import id_column
from tallyard.sources.store import Store
from tests.support import read_rows, values


def appended(spark, source_dir: str, out_dir: str, table: str) -> DataFrame:
    max_source_id = Store(spark, source_dir).highest_id(table)
    return (
        Store(spark, out_dir).read(table).where(f"{id_column(table)} > {max_source_id}")
    )


@pytest.mark.parametrize(
    ("job", "entries_per_denial"),
    [(gating.gate_denials, 1), (gating.gate_changes_compound, 0)],
)
def test_gate_logs_denials_and_passes_allowed_changes_through(
    spark, odd_dir, out_dir, job, entries_per_denial
):
    job(spark, odd_dir, out_dir)
    verdicts = dict(values(gating.gate_dry_run(spark, odd_dir), "seq", "verdict"))
    allowed_seqs = {
        seq for seq, verdict in verdicts.items() if verdict.endswith("ALLOWED")
    }
    denial_count = len(verdicts) - len(allowed_seqs)
    assert (
        appended(spark, odd_dir, out_dir, "security_violations").count()
        == denial_count
        > 0
    )
    assert (
        appended(spark, odd_dir, out_dir, "audit_log").count()
        == denial_count * entries_per_denial
    )

    allowed_rows = Store(spark, out_dir).read("allowed_changes").collect()
    input_by_seq = {row["seq"]: row for row in read_rows(odd_dir, "row_changes")}
    assert sorted(row.seq for row in allowed_rows) == sorted(allowed_seqs)
    assert all(
        row.asDict(recursive=True) == input_by_seq[row.seq] for row in allowed_rows
    )


def test_stored_violations_match_returned_rows(spark, odd_dir, out_dir):
    returned_df = gating.violation_entries(spark, odd_dir, out_dir).drop("seq")
    stored_df = appended(spark, odd_dir, out_dir, "security_violations")
    assert values(stored_df, *returned_df.columns) == values(returned_df)


def test_capture_logs_valid_entries_and_quarantines_invalid_ones(
    spark, odd_dir, out_dir
):
    returned_df = trail.capture_audit_entries(spark, odd_dir, out_dir)
    valid_df = returned_df.where("audit_id > 0").drop("seq")
    assert values(
        appended(spark, odd_dir, out_dir, "audit_log"), *valid_df.columns
    ) == values(valid_df)
    quarantined_df = Store(spark, out_dir).read("quarantined_audit_entries")
    assert (
        values(quarantined_df, "seq")
        == values(returned_df.where("audit_id = -1"), "seq")
        != []
    )


def test_special_characters_round_trip_through_json_row_image(spark, inputs):
    name = 'a"b\\c/\n\t\x01\x1f é🛠'
    change = {
        "seq": 1,
        "ts": "2026-01-03",
        "table_name": "RESOURCES",
        "op": "INSERT",
        "res_id": 1,
    }
    input_dir = inputs(
        row_changes=[{**change, "new_row": {"name": name, "stock_level": 0}}]
    )
    image = trail.audit_resources(spark, input_dir).first().new_values
    assert json.loads(image)["name"] == name
    assert image.endswith('é🛠","stock_level":0.00,"threshold":null}')


def test_audit_report_writes_sections_for_requested_period(spark, odd_dir, out_dir):
    period = {"as_of": datetime(2025, 12, 20), "days_back": 10}
    summary = reports.audit_report(spark, odd_dir, out_dir, **period).first()
    timestamps = [row["operation_date"] for row in read_rows(odd_dir, "audit_log")]
    assert summary.total_operations == sum(
        ts >= datetime(2025, 12, 10) for ts in timestamps
    )
    for section in (
        reports.audit_by_table,
        reports.audit_denied,
        reports.audit_top_users,
    ):
        written_df = Store(spark, out_dir).read(section.__name__)
        assert values(written_df) == values(section(spark, odd_dir, **period))


@pytest.mark.parametrize(
    ("day", "gate"),
    [
        ("2025-12-25", ("ACTIVE (blocked)", "HOLIDAY_RESTRICTION")),
        ("2025-12-27", ("INACTIVE (allowed)", "NONE")),
        ("2026-12-25", ("ACTIVE (blocked)", "WEEKDAY_RESTRICTION")),
    ],
)
def test_holiday_restriction_applies_only_on_listed_date(spark, inputs, day, gate):
    input_dir = inputs(
        holidays=[{"holiday_id": 1, "holiday_date": "2025-12-25", "is_recurring": "Y"}]
    )
    summary_df = reports.compliance_summary(
        spark, input_dir, as_of=datetime.fromisoformat(day)
    )
    assert values(summary_df, "gate_status", "restriction") == [gate]
