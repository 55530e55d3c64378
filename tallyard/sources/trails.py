"""Per-user audit trails, laid out for data skipping on lookups by user or audit ID.

Rows are sorted by user and time, so Parquet statistics can prune the row groups of other users and
dates. That sort order scatters the audit IDs, so each row group also has a Bloom filter.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.primitives.measures import row_number
from tallyard.primitives.ordered import OrderedGroups
from tallyard.session import get_shuffle_partitions
from tallyard.sources.outputs import IndexedOutput
from tallyard.sources.store import Store

TRAILS_TABLE = "user_audit_trails"

# Spark can skip row groups using a date predicate, but not a TIMESTAMP_NTZ predicate.
_DAY_COLUMN = "operation_day"


def build_trail_outputs(audit_log: DataFrame) -> dict[str, IndexedOutput]:
    """Build the output that stores each audit entry with its per-user row number, ``entry_no``.

    A single range shuffle serves both the row numbering and the file layout. To handle skew, a
    high-volume user's entries are split into time slices that are written by separate tasks.
    """
    user_groups = OrderedGroups.of(
        audit_log, ["user_name"], ["operation_date", "audit_id"]
    )
    num_partitions = get_shuffle_partitions(audit_log.sparkSession)
    partitioned_df = user_groups.sliced.repartitionByRange(
        num_partitions, *reversed(user_groups.slicing.partition_by)
    )
    numbered_df = (
        replace(user_groups, sliced=partitioned_df).measured(entry_no=row_number()).rows
    )
    trails_df = numbered_df.withColumn(_DAY_COLUMN, F.to_date("operation_date"))
    return {
        TRAILS_TABLE: IndexedOutput(
            trails_df.sortWithinPartitions("user_name", "entry_no"), "audit_id"
        )
    }


def read_user_entries(
    store: Store, user_name: str, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Return the entries for an exact user name in an inclusive date range, ordered by ``entry_no``."""
    date_bounds = (F.lit(day.isoformat()).cast("date") for day in (start, end))
    predicate = (F.col("user_name") == user_name) & F.col(_DAY_COLUMN).between(
        *date_bounds
    )
    # A global sort samples its input first. Repartitioning beforehand avoids decoding the files twice.
    return (
        store.read(TRAILS_TABLE)
        .where(predicate)
        .drop(_DAY_COLUMN)
        .repartition("entry_no")
        .orderBy("entry_no")
    )


def read_entry_by_id(store: Store, audit_id: int) -> DataFrame:
    """Return the entry with the given audit ID, or an empty DataFrame if there is none."""
    return (
        store.read(TRAILS_TABLE).where(F.col("audit_id") == audit_id).drop(_DAY_COLUMN)
    )
