"""Merge change data capture (CDC) events into the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.operators.feeds import EVENT_ORDER_COLUMNS
from tallyard.operators.integrity import Rule, broken_rules
from tallyard.primitives.keyed import (
    apply_changes,
    last_per_key,
    split_by_bloom_filter,
    union_all,
)
from tallyard.primitives.measures import next_row, previous_row, running_sum
from tallyard.primitives.ordered import OrderedGroups

# Fields of the after image (``new_row``) that a merge writes to the target table.
RESOURCE_FIELDS = (
    "name",
    "stock_level",
    "threshold",
    "unit_of_measure",
    "category",
    "supplier_id",
    "unit_price",
)
USAGE_FIELDS = ("date_used", "quantity_used", "department")

# Fields tracked in the version history; a stock-only change does not create a new version.
VERSIONED_FIELDS = ("name", "threshold", "supplier_id", "unit_price")


def is_delete() -> Column:
    """Return whether the change is a delete."""
    return F.col("op") == rules.DELETE


def get_new_image_columns(fields: Sequence[str]) -> list[Column]:
    """Return the given fields of the after image as top-level columns."""
    return [F.col(f"new_row.{name}").alias(name) for name in fields]


def validate(changes: DataFrame) -> DataFrame:
    """Add ``broken_rules``, listing the constraints that each insert or update would violate."""
    new_row = F.col("new_row")
    constraints = [
        (rules.RESOURCES, "name", "REQUIRED", new_row["name"] != ""),
        (rules.RESOURCES, "stock_level", "RANGE", new_row["stock_level"] >= 0),
        (rules.RESOURCES, "threshold", "RANGE", new_row["threshold"] > 0),
        (rules.USAGE_LOG, "date_used", "REQUIRED", new_row["date_used"].isNotNull()),
        (rules.USAGE_LOG, "quantity_used", "RANGE", new_row["quantity_used"] > 0),
        (rules.REORDERS, "quantity", "RANGE", new_row["quantity"] > 0),
        (
            rules.REORDERS,
            "status",
            "DOMAIN",
            new_row["status"].isin(*rules.ORDER_STATUSES),
        ),
    ]
    target_table = F.when(~is_delete(), F.col("table_name"))
    validation_rules = [
        Rule(field, rule, (target_table == table) & ~condition.eqNullSafe(True))
        for table, field, rule, condition in constraints
    ]
    return changes.withColumn("broken_rules", broken_rules(validation_rules))


def get_latest_resource_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per resource, flattened to its after image. Supports streaming."""
    flattened_df = changes.select(
        "res_id", *EVENT_ORDER_COLUMNS, "op", *get_new_image_columns(RESOURCE_FIELDS)
    )
    return last_per_key(flattened_df, ["res_id"]).withColumnRenamed(
        "ts", "last_updated"
    )


def merge_resources(resources: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the next resource snapshot, treating both inserts and updates as upserts."""
    return apply_changes(resources, latest_changes, ["res_id"], is_delete())


def get_latest_usage_changes(changes: DataFrame, usage: DataFrame) -> DataFrame:
    """Return the latest change per usage row, flattened to its after image, with ``stored_date``.

    Columns missing from the change feed keep their stored values.
    """
    flattened_df = changes.select(
        "log_id",
        *EVENT_ORDER_COLUMNS,
        "op",
        "res_id",
        *get_new_image_columns(USAGE_FIELDS),
    )
    candidates_df, _ = split_by_bloom_filter(usage, flattened_df.select("log_id"))
    stored_df = candidates_df.select(
        "log_id",
        F.col("date_used").alias("stored_date"),
        "operator_id",
        "equipment_used",
        "notes",
    )
    return last_per_key(flattened_df, ["log_id"]).join(stored_df, "log_id", "left")


def merge_usage(usage: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply late inserts, updates and deletes to the usage log without shuffling the full log."""
    candidates_df, unchanged_df = split_by_bloom_filter(
        usage, latest_changes.select("log_id")
    )
    return apply_changes(
        candidates_df, latest_changes, ["log_id"], is_delete()
    ).unionByName(unchanged_df)


def resource_versions(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per resource version, with its validity interval."""
    state = F.col("state")
    new_state = F.when(~is_delete(), F.struct(*get_new_image_columns(VERSIONED_FIELDS)))
    states_df = union_all(
        resources.select("res_id", F.struct(*VERSIONED_FIELDS).alias("state")),
        changes.select("res_id", *EVENT_ORDER_COLUMNS, new_state.alias("state")),
    )
    is_last_at_timestamp = ~F.struct("ts").eqNullSafe(F.col("following"))
    versions = (
        OrderedGroups.of(states_df, ["res_id"], EVENT_ORDER_COLUMNS)
        .without_repeats()
        .measured(following=next_row("ts"))
        .where(is_last_at_timestamp)
        .measured(before=previous_row(state))
        .where(~state.eqNullSafe(F.col("before.state")))
        .measured(
            ending=next_row("ts"), version_no=running_sum(F.when(state.isNotNull(), 1))
        )
    )
    return versions.rows.where(state.isNotNull()).select(
        "res_id",
        "version_no",
        "state.*",
        F.col("ts").alias("valid_from"),
        F.col("ending.ts").alias("valid_to"),
    )


def lost_updates(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Find updates whose before image has a different stock level than the previous change left."""
    is_update = F.col("op") == rules.UPDATE
    stock_levels_df = union_all(
        resources.select("res_id", "stock_level"),
        changes.select(
            "res_id",
            *EVENT_ORDER_COLUMNS,
            "user_name",
            F.when(is_update, F.col("old_row.stock_level")).alias("assumed_stock"),
            F.when(~is_delete(), F.col("new_row.stock_level")).alias("stock_level"),
        ),
    )
    stock_history = (
        OrderedGroups.of(stock_levels_df, ["res_id"], EVENT_ORDER_COLUMNS)
        .without_repeats()
        .measured(before=previous_row("seq", "stock_level"))
    )
    return stock_history.rows.where(
        F.col("assumed_stock") != F.col("before.stock_level")
    ).select(
        "seq",
        "ts",
        "res_id",
        "user_name",
        F.col("before.seq").alias("overwritten_seq"),
        F.col("before.stock_level").alias("actual_stock"),
        "assumed_stock",
    )
