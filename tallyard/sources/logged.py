"""Track which row changes already have an audit entry, a violation or an automatic order.

Several jobs read the row change feed, so none of them can mark it as consumed. Instead, each job
tracks what it has recorded in ``logged_changes`` and skips those changes. This makes recording
idempotent: each change is recorded once, however the jobs are chained or rerun.

A change is identified by its day and ``seq``. The state is stored as bitmaps, with one row per 64
consecutive sequence numbers of a day and one column per record type. The table is partitioned by
day, so a batch reads only the partitions of its own changes, and one join covers all record types.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import or_zero
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.sources.layout import get_partition_names
from tallyard.sources.outputs import AppendOutput, Output, PartitionedOutput
from tallyard.sources.store import Store

LOGGED_CHANGES = "logged_changes"
RECORD_TYPES = ("audit_log", "security_violations", "automatic_order")

_BITMAP_KEY_COLUMNS = _DAY, _WORD = "noted_day", "noted_word"


def with_missing_record_flags(
    store: Store, changes_df: DataFrame, *record_types: str
) -> DataFrame:
    """Add a ``needs_<record_type>`` flag per record type, true if the change still lacks that record."""
    if LOGGED_CHANGES not in store:
        return changes_df.withColumns(
            {f"needs_{record_type}": F.lit(True) for record_type in record_types}
        )
    merged_bits = F.struct(
        *(F.bit_or(record_type).alias(record_type) for record_type in record_types)
    ).alias("noted")
    bitmaps_df = (
        _read_logged_bitmaps(store, changes_df)
        .groupBy(*_BITMAP_KEY_COLUMNS)
        .agg(merged_bits)
    )
    joined_df = join_lookup(
        changes_df.withColumns(_bitmap_key()), bitmaps_df, _BITMAP_KEY_COLUMNS
    )
    flag_cols = {
        f"needs_{name}": or_zero(f"noted.{name}").bitwiseAND(_bit_mask()) == 0
        for name in record_types
    }
    return joined_df.withColumns(flag_cols).select(*changes_df.columns, *flag_cols)


def filter_unrecorded(
    store: Store, changes_df: DataFrame, record_type: str
) -> DataFrame:
    """Return the changes that do not yet have a record of the given type."""
    return (
        with_missing_record_flags(store, changes_df, record_type)
        .where(f"needs_{record_type}")
        .drop(f"needs_{record_type}")
    )


def with_audit_ids(store: Store, changes_df: DataFrame) -> DataFrame:
    """Add each change's ``audit_id``, or null if it has not been logged yet."""
    if LOGGED_CHANGES not in store:
        return changes_df.withColumn("audit_id", F.lit(None).cast("bigint"))
    audit_ids_df = _read_logged_bitmaps(store, changes_df).select(
        _DAY, F.inline("audit_ids")
    )
    return (
        changes_df.withColumn(_DAY, F.to_date("ts"))
        .join(audit_ids_df, [_DAY, "seq"], "left")
        .drop(_DAY)
    )


def mark_recorded(
    store: Store, **changes_by_record_type: DataFrame
) -> dict[str, Output]:
    """Build the output that marks changes as recorded. Publish it together with the records.

    Changes passed as ``audit_log`` must include ``audit_id``. It is stored in a separate column
    that only :func:`with_audit_ids` reads.
    """

    def build_markers(record_type: str, changes_df: DataFrame) -> DataFrame:
        audit_id = (
            F.col("audit_id")
            if record_type == "audit_log"
            else F.lit(None).cast("bigint")
        )
        record_type_col = F.lit(record_type).alias("record")
        return changes_df.select(
            record_type_col, "seq", "ts", audit_id.alias("audit_id")
        )

    def when_record_type(record_type: str, value: Column) -> Column:
        return F.when(F.col("record") == record_type, value)

    markers_df = union_all(
        *(build_markers(*item) for item in changes_by_record_type.items())
    ).withColumns(_bitmap_key())
    bitmaps_df = markers_df.groupBy(*_BITMAP_KEY_COLUMNS).agg(
        *(
            F.bit_or(when_record_type(record_type, _bit_mask())).alias(record_type)
            for record_type in RECORD_TYPES
        ),
        F.collect_list(
            when_record_type("audit_log", F.struct("seq", "audit_id"))
        ).alias("audit_ids"),
    )
    build_initial_output = partial(PartitionedOutput, by=_DAY, sort=[_WORD])
    return {
        LOGGED_CHANGES: (
            AppendOutput if LOGGED_CHANGES in store else build_initial_output
        )(bitmaps_df)
    }


def _bitmap_key() -> dict[str, Column]:
    return {_DAY: F.to_date("ts"), _WORD: F.shiftright("seq", 6)}


def _bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(seq & 63))")


def _read_logged_bitmaps(store: Store, changes_df: DataFrame) -> DataFrame:
    return store.read(
        LOGGED_CHANGES, get_partition_names(changes_df, "to_date(ts)").__contains__
    )
