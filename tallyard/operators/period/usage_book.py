"""Version history of the usage log, for point-in-time lookups within the period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.operators import merges, usage_posting
from tallyard.operators.lookback import place
from tallyard.operators.period.edits import filter_applied_edits
from tallyard.operators.period.timeline import DRAW, EDIT, is_from_feed
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.primitives.measures import next_row
from tallyard.primitives.ordered import OrderedGroups


def build_usage_versions(
    usage: DataFrame, edits: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return all stored, edited and newly accepted usage rows with ``valid_from`` and ``valid_to``.

    An edit closes the row's current version and, unless it is a delete, opens a new one.
    """
    changes = filter_applied_edits(edits, rules.USAGE_LOG).select(
        "log_id",
        "res_id",
        "op",
        *merges.get_new_image_columns(["date_used", "quantity_used"]),
        place(EDIT).alias("valid_from"),
    )
    first_changes = changes.groupBy("log_id").agg(F.min("valid_from").alias("valid_to"))
    edited_versions = (
        OrderedGroups.of(changes, ["log_id"], ["valid_from"])
        .measured(following=next_row("valid_from"))
        .rows.where(~merges.is_delete())
        .withColumn("valid_to", F.col("following.valid_from"))
    )
    log_versions = union_all(
        join_lookup(usage, first_changes, ["log_id"]), edited_versions
    )
    return usage_posting.union_usage_with_accepted(
        log_versions, ledger.where(is_from_feed(DRAW)), DRAW
    )
