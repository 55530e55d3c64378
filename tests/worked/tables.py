"""Helpers for building test rows concisely."""

from collections import Counter

SATURDAY = "2026-01-03"
SUNDAY = "2026-01-04"
MONDAY = "2026-01-05"


def rows(columns: str, *values: tuple, **common_fields: object) -> list[dict]:
    """Build one row per tuple, adding ``common_fields`` to each."""
    return [common_fields | dict(zip(columns.split(), row)) for row in values]


def add_sequential_ids(id_col: str, records: list[dict]) -> list[dict]:
    """Return the rows with sequential IDs starting at 1."""
    return [{id_col: row_id} | row for row_id, row in enumerate(records, start=1)]


def draws(columns: str, *values: tuple, **common_fields: object) -> list[dict]:
    """Build usage log rows, defaulting to resource 1."""
    return add_sequential_ids(
        "log_id", rows(columns, *values, **{"res_id": 1} | common_fields)
    )


def orders(columns: str, *values: tuple, **common_fields: object) -> list[dict]:
    """Build order rows, defaulting to resource 1."""
    return add_sequential_ids(
        "order_id", rows(columns, *values, **{"res_id": 1} | common_fields)
    )


def entries(columns: str, *values: tuple, **common_fields: object) -> list[dict]:
    """Build audit log entries, defaulting to successful updates."""
    defaults = {"operation_type": "UPDATE", "status": "SUCCESS"}
    return add_sequential_ids(
        "audit_id", rows(columns, *values, **defaults | common_fields)
    )


def make_row_changes(
    columns: str, *values: tuple, **common_fields: object
) -> list[dict]:
    """Build row changes, defaulting to updates of resource 1 on an unrestricted day.

    The first change is repeated to simulate duplicate delivery.
    """
    defaults = {"ts": SATURDAY, "table_name": "RESOURCES", "op": "UPDATE", "res_id": 1}
    changes = add_sequential_ids(
        "seq", rows(columns, *values, **defaults | common_fields)
    )
    return [*changes, changes[0]]


class UnorderedRows:
    """Matcher that compares equal to a list of the expected rows in any order."""

    def __init__(self, *expected: tuple) -> None:
        self._expected = expected

    def __eq__(self, actual: object) -> bool:
        return Counter(actual) == Counter(self._expected)

    def __repr__(self) -> str:
        return repr(list(self._expected))
