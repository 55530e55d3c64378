"""Tests for data quality checks and change data capture (CDC) processing."""

from tests.worked.tables import (
    MONDAY,
    SATURDAY,
    SUNDAY,
    UnorderedRows,
    make_row_changes,
    draws,
    orders,
    rows,
)

BOLTS_FIELDS = {"name": "Bolts", "stock_level": 10, "threshold": 1}
RESOURCES = rows("res_id", (1,), (2,), **BOLTS_FIELDS)


def test_row_counts_include_empty_tables(run):
    assert run(
        "table_counts", "table_name count_summary", stock_resources=RESOURCES
    ) == [
        ("Reorders", "REORDERS: 0"),
        ("Resources", "RESOURCES: 2"),
        ("Suppliers", "SUPPLIERS: 0"),
        ("Usage Log", "USAGE LOG: 0"),
    ]


def test_row_validation_counts_code_points_and_does_not_trim(run):
    assert run(
        "check_rows",
        "table_name row_id column_name rule",
        suppliers=rows(
            "supplier_id name contact", (1, "😀" * 50, " "), (2, "x" * 51, "")
        ),
        stock_resources=rows("res_id name stock_level threshold", (1, "Bolts", 0, 0)),
        usage_log=draws("quantity_used", ("0.01",), (0,), date_used=MONDAY),
        reorders=orders(
            "status", ("Ordered ",), ("Ordered",), quantity=1, order_date=MONDAY
        ),
    ) == UnorderedRows(
        ("suppliers", 2, "name", "TOO_LONG"),
        ("suppliers", 2, "contact", "REQUIRED"),
        ("stock_resources", 1, "threshold", "RANGE"),
        ("stock_resources", 1, "supplier_id", "REQUIRED"),
        ("usage_log", 2, "quantity_used", "RANGE"),
        ("reorders", 1, "status", "DOMAIN"),
    )


def test_uniqueness_check_flags_only_exact_duplicates(run):
    assert run(
        "check_unique",
        "table_name column_name key_value occurrences",
        stock_resources=[*RESOURCES, {"res_id": 3, "name": "bolts"}],
        holidays=rows("holiday_id", (1,), (2,), (3,), holiday_date="2025-07-04"),
        row_changes=make_row_changes("op", ("INSERT",), ("DELETE",)),
    ) == UnorderedRows(
        ("stock_resources", "name", "Bolts", 2),
        ("holidays", "holiday_date", "2025-07-04", 3),
        ("row_changes", "seq", "1", 2),
    )


def test_resource_version_ignores_stock_changes_and_closes_on_delete(run):
    assert run(
        "resource_versions",
        "version_no name valid_from valid_to",
        stock_resources=RESOURCES[:1],
        row_changes=make_row_changes(
            "ts op new_row",
            (SATURDAY, "UPDATE", BOLTS_FIELDS | {"stock_level": 3}),
            (f"{SATURDAY} 09:00", "DELETE", None),
            (SUNDAY, "INSERT", BOLTS_FIELDS | {"name": "Overtaken"}),
            (SUNDAY, "UPDATE", BOLTS_FIELDS | {"name": "Nuts"}),
            (MONDAY, "DELETE", None),
        ),
    ) == UnorderedRows(
        (1, "Bolts", None, f"{SATURDAY} 09:00"), (2, "Nuts", SUNDAY, None)
    )


def test_detects_lost_updates_from_stale_stock_levels(run):
    transitions = [(11, 7), (7, 5), (7, 4)]
    row_images = [
        [BOLTS_FIELDS | {"stock_level": level} for level in pair]
        for pair in transitions
    ]
    tables = {
        "stock_resources": RESOURCES,
        "row_changes": make_row_changes("old_row new_row", *row_images),
    }
    result = run(
        "lost_updates", "seq overwritten_seq actual_stock assumed_stock", **tables
    )
    assert result == UnorderedRows((1, None, 10, 11), (3, 2, 5, 7))


def test_upsert_applies_latest_change_regardless_of_day(run):
    assert run(
        "stream_resource_upsert",
        "res_id name stock_level last_updated",
        stock_resources=RESOURCES,
        row_changes=make_row_changes(
            "res_id ts op new_row",
            (1, MONDAY, "DELETE", None),
            (1, SUNDAY, "UPDATE", BOLTS_FIELDS),
            (2, MONDAY, "UPDATE", None),
            (3, MONDAY, "UPDATE", {"name": "Nuts"}),
        ),
    ) == UnorderedRows((2, "Bolts", 10, None), (3, "Nuts", None, MONDAY))
