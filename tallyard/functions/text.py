"""String helpers for messages, labels and the audit trail's JSON row images."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.amounts import AMOUNT_TYPE


def message(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, treating nulls as empty strings."""
    columns = [
        F.lit(part) if isinstance(part, str) else part.cast("string") for part in parts
    ]
    return F.concat_ws("", *columns)


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalize_label(text: Column | str) -> Column:
    """Trim and uppercase a grouping label, defaulting to UNKNOWN if it is null or blank."""
    return F.coalesce(blank_to_null(F.upper(F.trim(text))), F.lit("UNKNOWN"))


def case_when(selector: Column, cases: Mapping[str, Column | str | int]) -> Column:
    """Build a CASE expression that maps ``selector`` through ``cases``; null if no key matches."""
    (first_key, first_value), *remaining_cases = cases.items()
    case_expr = F.when(selector == first_key, first_value)
    for key, value in remaining_cases:
        case_expr = case_expr.when(selector == key, value)
    return case_expr


def build_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.named_struct(
        *(arg for key, value in fields.items() for arg in (F.lit(key), value))
    )


def build_json_object(**fields: Column) -> Column:
    """Serialize the fields as compact, valid JSON, preserving key order and null values."""
    return F.to_json(build_struct(**fields), {"ignoreNullFields": "false"})


def extract_audit_amount(row_image: Column, key: str) -> Column:
    """Extract the number after the first occurrence of ``key``; null if missing or on overflow.

    Uses a regex instead of a JSON parser because older audit row images are not always valid JSON.
    """
    number = F.regexp_extract(row_image, f'"{key}":' + r"(-?(?:\d*\.\d{1,3}|\d+))?", 1)
    return blank_to_null(number).try_cast(AMOUNT_TYPE)
