"""Shared builders for the ``audit_log`` and ``security_violations`` outputs of jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators import audit_trail, gate
from tallyard.operators.feeds import EVENT_ORDER_COLUMNS
from tallyard.sources import logged
from tallyard.sources.inserts import with_defaults
from tallyard.sources.outputs import AppendOutput, InsertOutput, Output
from tallyard.sources.schemas import id_column
from tallyard.sources.store import Store

_DENIAL_RECORD_BUILDERS = {
    "audit_log": gate.denial_entries,
    "security_violations": gate.violations,
}


def build_denial_outputs(store: Store, denials: DataFrame) -> dict[str, Output]:
    """Build a DENIED audit entry and a violation per denied call, assigning IDs in one pass."""
    denials_with_ids = store.reserve_ids(
        denials, **dict.fromkeys(_DENIAL_RECORD_BUILDERS, F.lit(1))
    )
    return {
        table: AppendOutput(rows)
        for table, rows in _build_denial_rows(denials_with_ids).items()
    }


def build_missing_denial_outputs(
    source: Store, denials: DataFrame, target: Store | None = None
) -> dict[str, Output]:
    """Build the denial records missing from ``source``, for it or a stream's ``target`` store."""
    store = target or source
    denials = logged.with_missing_record_flags(
        source, denials, *_DENIAL_RECORD_BUILDERS
    )
    missing_flags = {
        table: F.col(f"needs_{table}") for table in _DENIAL_RECORD_BUILDERS
    }
    rows_by_table = _build_denial_rows(store.reserve_ids(denials, **missing_flags))
    return {
        table: AppendOutput(rows) for table, rows in rows_by_table.items()
    } | logged.mark_recorded(store, **rows_by_table)


def build_audit_outputs(*changes: DataFrame) -> dict[str, Output]:
    """Build an audit entry per applied change. Entries for the same call follow argument order."""
    entries = audit_trail.union_with_step_order(
        *map(audit_trail.success_entries, changes)
    )
    return {"audit_log": InsertOutput(entries, (*EVENT_ORDER_COLUMNS, "step"))}


def build_insert_outputs(
    source: Store,
    table: str,
    calls: DataFrame,
    audit: bool,
    build_changes: Callable[[DataFrame], Sequence[DataFrame]],
) -> dict[str, Output]:
    """Build outputs that insert ``calls`` with new IDs and optionally audit the changes."""
    if not audit:
        return {table: InsertOutput(calls)}
    new_rows = source.with_new_ids(table, calls)
    return {table: AppendOutput(new_rows)} | build_audit_outputs(
        *build_changes(new_rows)
    )


def _build_denial_rows(denials_with_ids: DataFrame) -> dict[str, DataFrame]:
    return {
        table: with_defaults(
            table, build_rows(denials_with_ids.dropna(subset=id_column(table)))
        )
        for table, build_rows in _DENIAL_RECORD_BUILDERS.items()
    }
