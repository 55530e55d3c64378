"""Global ordering of transactions across feeds, and version keys for edited rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.feeds import deduplicate

# Transactions with the same timestamp are applied in this feed order.
FEED_ORDER = (
    "row_changes",
    "status_events",
    "delivery_batches",
    "usage_requests",
    "reorder_requests",
)
EDIT, EVENT, RECEIPT, DRAW, ORDER_REQUEST = range(len(FEED_ORDER))

# ``line`` orders the rows within one transaction, such as the lines of a bulk receipt.
TIME_ORDER_COLUMNS = ("ts", "feed", "seq", "line")


def prepare_feed(df: DataFrame, feed_id: int) -> DataFrame:
    """Deduplicate a feed and add the columns used to order transactions across feeds."""
    return deduplicate(df).withColumns({"feed": F.lit(feed_id), "line": F.lit(0)})


def is_from_feed(*feed_ids: int) -> Column:
    """Return whether the transaction came from one of the given feeds."""
    return F.col("feed").isin(*feed_ids)


def version(seq_column: str | None = None) -> Column:
    """Build a version key from the column holding the edit's ``seq``. Omit it for stored rows.

    The value is wrapped in a struct so that joins on the key are null-safe.
    """
    edit_seq = F.col(seq_column) if seq_column else F.lit(None).cast("bigint")
    return F.struct(edit_seq.alias("edit")).alias("version")
