"""Integrity constraints for stored tables, and checks that report violations."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions import orders
from tallyard.functions.text import message, build_struct
from tallyard.primitives.keyed import join_lookup, union_all
from tallyard.sources.schemas import id_column

# Required string columns and their maximum lengths in code points.
REQUIRED_TEXT_WIDTHS = {
    "suppliers": {"name": 50, "contact": 50},
    "stock_resources": {"name": 50},
    "holidays": {"holiday_name": 100},
    "audit_log": {"table_name": 50, "user_name": 100},
    "security_violations": {
        "user_name": 100,
        "attempted_operation": 50,
        "attempted_table": 50,
        "restriction_type": 50,
    },
}

# Other columns that must not be null.
NOT_NULL_COLUMNS = {
    "stock_resources": ("stock_level", "threshold", "supplier_id"),
    "usage_log": ("res_id", "date_used", "quantity_used"),
    "reorders": ("res_id", "order_date", "quantity", "status"),
    "holidays": ("holiday_date",),
    "audit_log": ("operation_type", "operation_date"),
    "security_violations": ("violation_date",),
}

# Range constraints on numeric columns.
POSITIVE_COLUMNS = {
    "stock_resources": "threshold",
    "usage_log": "quantity_used",
    "reorders": "quantity",
}
NON_NEGATIVE_COLUMNS = {"stock_resources": "stock_level"}

# Columns restricted to a fixed set of values.
ALLOWED_VALUES = {
    "reorders": {"status": rules.ORDER_STATUSES},
    "holidays": {"is_recurring": ("Y", "N")},
    "audit_log": {
        "operation_type": rules.AUDIT_OPERATIONS,
        "status": rules.AUDIT_STATUSES,
    },
}

# Unique columns other than the primary key.
UNIQUE_COLUMNS = {"stock_resources": ("name",), "holidays": ("holiday_date",)}

# Parent of each child table. The foreign key has the same name as the parent's primary key.
PARENT_TABLES = {
    "stock_resources": "suppliers",
    "usage_log": "stock_resources",
    "reorders": "stock_resources",
}

# Display labels for a load's row count report.
COUNT_LABELS = {
    "suppliers": "Suppliers",
    "stock_resources": "Resources",
    "usage_log": "Usage Log",
    "reorders": "Reorders",
}


class Rule(NamedTuple):
    """A column validation rule. The ``broken`` predicate is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def build_max_length_rule(column: str, max_length: int) -> Rule:
    """Build a rule that limits a string column to ``max_length`` code points."""
    return Rule(column, "TOO_LONG", F.length(column) > max_length)


def get_row_rules(table: str) -> list[Rule]:
    """Return the table's rules that can be evaluated on a single row."""
    row_rules = []
    for column, max_length in REQUIRED_TEXT_WIDTHS.get(table, {}).items():
        row_rules.append(
            Rule(column, "REQUIRED", F.col(column).isNull() | (F.col(column) == ""))
        )
        row_rules.append(build_max_length_rule(column, max_length))
    for column in NOT_NULL_COLUMNS.get(table, ()):
        row_rules.append(Rule(column, "REQUIRED", F.col(column).isNull()))
    if column := NON_NEGATIVE_COLUMNS.get(table):
        row_rules.append(Rule(column, "RANGE", F.col(column) < 0))
    if column := POSITIVE_COLUMNS.get(table):
        row_rules.append(Rule(column, "RANGE", F.col(column) <= 0))
    for column, values in ALLOWED_VALUES.get(table, {}).items():
        row_rules.append(Rule(column, "DOMAIN", ~F.col(column).isin(*values)))
    return row_rules


def violates_any_rule(row_rules: Sequence[Rule]) -> Column:
    """Return whether the row violates any rule, or null if the result is unknown."""
    return reduce(operator.or_, (rule.broken for rule in row_rules))


def passes_all_rules(row_rules: Sequence[Rule]) -> Column:
    """Return whether the row violates none of the rules. The result is never null."""
    return ~violates_any_rule(row_rules).eqNullSafe(True)


def broken_rules(row_rules: Sequence[Rule]) -> Column:
    """Return an array with a ``column_name`` and ``rule`` struct for each violated rule."""

    def to_violation_array(rule: Rule) -> Column:
        violation = build_struct(column_name=F.lit(rule.column), rule=F.lit(rule.name))
        return F.when(rule.broken, F.array(violation)).otherwise(F.array())

    # Concatenating arrays supports codegen, whereas filtering a single array does not.
    return F.concat(*map(to_violation_array, row_rules))


def is_valid() -> Column:
    """Return whether a row's ``broken_rules`` array is empty."""
    return F.size("broken_rules") == 0


def check_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per row-level rule violation in the given tables."""

    def find_violations(table: str) -> DataFrame:
        row_rules = get_row_rules(table)
        return (
            tables[table]
            .where(violates_any_rule(row_rules))
            .select(
                F.lit(table).alias("table_name"),
                F.col(id_column(table)).alias("row_id"),
                F.inline(broken_rules(row_rules)),
            )
        )

    return union_all(*map(find_violations, tables))


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per duplicated value in a primary key or unique column."""

    def find_duplicates(table: str, column: str) -> DataFrame:
        counts = tables[table].where(F.col(column).isNotNull()).groupBy(column).count()
        return counts.where(F.col("count") > 1).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            F.col("count").alias("occurrences"),
        )

    unique_keys = [
        (table, column)
        for table in tables
        for column in (id_column(table), *UNIQUE_COLUMNS.get(table, ()))
    ]
    return union_all(*(find_duplicates(table, column) for table, column in unique_keys))


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per foreign key reference to a missing supplier or resource."""

    def find_orphans(table: str) -> DataFrame:
        foreign_key = id_column(PARENT_TABLES[table])
        child_rows = tables[table].where(F.col(foreign_key).isNotNull())
        return child_rows.join(
            tables[PARENT_TABLES[table]], foreign_key, "left_anti"
        ).select(
            F.lit(table).alias("table_name"),
            F.col(id_column(table)).alias("row_id"),
            F.lit(foreign_key).alias("column_name"),
            F.col(foreign_key).alias("missing_id"),
        )

    return union_all(*map(find_orphans, PARENT_TABLES))


def check_order_lifecycle(reorders: DataFrame) -> DataFrame:
    """Return one row per order lifecycle violation, such as an inconsistent status or date."""
    status = F.col("status")
    delivery_date = F.col("actual_delivery")
    sort_key = F.struct("order_date", "order_id")
    oldest_active = (
        reorders.where(orders.is_active())
        .groupBy("res_id")
        .agg(F.min(sort_key).alias("oldest"))
    )
    missing_approval = F.col("approval_date").isNull()
    lifecycle_rules = [
        Rule(
            "approval_date",
            "NOT_STAMPED",
            (status == rules.APPROVED) & missing_approval,
        ),
        Rule(
            "approval_date",
            "BEFORE_ORDER",
            F.col("approval_date") < F.col("order_date"),
        ),
        Rule(
            "actual_delivery",
            "NOT_STAMPED",
            (status == rules.DELIVERED) & delivery_date.isNull(),
        ),
        Rule("actual_delivery", "BEFORE_ORDER", delivery_date < F.col("order_date")),
        Rule(
            "status",
            "OPEN_AFTER_DELIVERY",
            orders.is_active() & delivery_date.isNotNull(),
        ),
        Rule(
            "status",
            "ALREADY_ON_ORDER",
            orders.is_active() & (sort_key > F.col("oldest")),
        ),
    ]
    invalid_orders = join_lookup(reorders, oldest_active, ["res_id"]).where(
        violates_any_rule(lifecycle_rules)
    )
    return invalid_orders.select(
        "order_id", "res_id", F.inline(broken_rules(lifecycle_rules))
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stock table's row count, as a number and as a summary string."""
    counts = [
        tables[table].agg(
            F.lit(label).alias("table_name"),
            F.count("*").alias("record_count"),
            message(f"{label.upper()}: ", F.count("*")).alias("count_summary"),
        )
        for table, label in COUNT_LABELS.items()
    ]
    return union_all(*counts).orderBy("table_name")
