"""Validate the four stock tables in dependency order so that only consistent rows are loaded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators import integrity
from tallyard.operators.feeds import nullify_empty_strings
from tallyard.operators.integrity import PARENT_TABLES, Rule
from tallyard.primitives.keyed import join_lookup
from tallyard.sources.schemas import STORED_TABLE_SCHEMAS, id_column
from tallyard.sources.scratch import stage

STOCK_TABLES = ("suppliers", "stock_resources", "usage_log", "reorders")


def validate_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``broken_rules`` column to each table. Rows with an invalid parent are also invalid.

    Empty strings become null in valid rows; invalid rows keep their original values.
    """
    suppliers = _apply_rules(
        "suppliers", tables["suppliers"], integrity.get_row_rules("suppliers")
    )
    resources = stage(_validate_resources(tables["stock_resources"], suppliers))
    validated = {"suppliers": suppliers, "stock_resources": resources}
    for table in ("usage_log", "reorders"):
        validated[table] = _apply_rules(
            table, *_join_parent_keys(table, tables[table], resources)
        )
    return validated


def _join_parent_keys(
    table: str, df: DataFrame, parents: DataFrame
) -> tuple[DataFrame, list[Rule]]:
    foreign_key = id_column(PARENT_TABLES[table])
    parent_keys = parents.where(integrity.is_valid()).select(
        foreign_key, F.lit(True).alias("has_parent")
    )
    foreign_key_rule = Rule(
        foreign_key,
        "NO_PARENT",
        F.col(foreign_key).isNotNull() & F.col("has_parent").isNull(),
    )
    return df.join(parent_keys, foreign_key, "left"), [
        *integrity.get_row_rules(table),
        foreign_key_rule,
    ]


def _validate_resources(resources: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Validate resources. Among otherwise valid rows sharing a name, only the lowest id passes."""
    joined, row_rules = _join_parent_keys("stock_resources", resources, suppliers)
    passes_rules = integrity.passes_all_rules(row_rules)
    duplicate_names = (
        joined.where(passes_rules)
        .groupBy("name")
        .agg(F.min("res_id").alias("name_holder"), F.count("*").alias("namesakes"))
        .where(F.col("namesakes") > 1)
    )
    unique_name_rule = Rule(
        "name", "REPEATED", passes_rules & (F.col("res_id") != F.col("name_holder"))
    )
    return _apply_rules(
        "stock_resources",
        join_lookup(joined, duplicate_names, ["name"]),
        [*row_rules, unique_name_rule],
    )


def _apply_rules(table: str, df: DataFrame, row_rules: Sequence[Rule]) -> DataFrame:
    violations = integrity.broken_rules(row_rules).alias("broken_rules")
    return nullify_empty_strings(
        df.select(*STORED_TABLE_SCHEMAS[table].names, violations), integrity.is_valid()
    )
