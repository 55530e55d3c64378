"""Schemas for the stored tables and input feeds. The first column of each table is its ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyard.functions.amounts import AMOUNT_TYPE

ID = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


STORED_TABLE_SCHEMAS = {
    "suppliers": _build_schema(
        supplier_id=ID, name=TEXT, contact=TEXT, email=TEXT, phone=TEXT, address=TEXT
    ),
    "stock_resources": _build_schema(
        res_id=ID,
        name=TEXT,
        stock_level=AMOUNT_TYPE,
        threshold=AMOUNT_TYPE,
        unit_of_measure=TEXT,
        category=TEXT,
        supplier_id=ID,
        unit_price=AMOUNT_TYPE,
        last_updated=TIMESTAMP,
    ),
    "usage_log": _build_schema(
        log_id=ID,
        res_id=ID,
        date_used=TIMESTAMP,
        quantity_used=AMOUNT_TYPE,
        department=TEXT,
        operator_id=TEXT,
        equipment_used=TEXT,
        notes=TEXT,
    ),
    "reorders": _build_schema(
        order_id=ID,
        res_id=ID,
        order_date=TIMESTAMP,
        quantity=AMOUNT_TYPE,
        status=TEXT,
        expected_delivery=TIMESTAMP,
        approved_by=TEXT,
        approval_date=TIMESTAMP,
        actual_delivery=TIMESTAMP,
    ),
    "holidays": _build_schema(
        holiday_id=ID,
        holiday_date=DateType(),
        holiday_name=TEXT,
        is_recurring=TEXT,
        recurrence_type=TEXT,
        created_date=TIMESTAMP,
        created_by=TEXT,
    ),
    "audit_log": _build_schema(
        audit_id=ID,
        table_name=TEXT,
        operation_type=TEXT,
        operation_date=TIMESTAMP,
        user_name=TEXT,
        record_id=TEXT,
        old_values=TEXT,
        new_values=TEXT,
        status=TEXT,
        error_message=TEXT,
        ip_address=TEXT,
        session_id=TEXT,
        machine_name=TEXT,
    ),
    "security_violations": _build_schema(
        violation_id=ID,
        violation_date=TIMESTAMP,
        user_name=TEXT,
        attempted_operation=TEXT,
        attempted_table=TEXT,
        restriction_type=TEXT,
        violation_details=TEXT,
        ip_address=TEXT,
        session_info=TEXT,
    ),
}

# The before or after image of a changed row. Fields that belong to other tables are null.
ROW_IMAGE_SCHEMA = _build_schema(
    name=TEXT,
    stock_level=AMOUNT_TYPE,
    threshold=AMOUNT_TYPE,
    unit_of_measure=TEXT,
    category=TEXT,
    supplier_id=ID,
    unit_price=AMOUNT_TYPE,
    date_used=TIMESTAMP,
    quantity_used=AMOUNT_TYPE,
    department=TEXT,
    quantity=AMOUNT_TYPE,
    status=TEXT,
)

# In each feed, ``seq`` is the arrival sequence number and ``ts`` is the event time. Rows may
# arrive late or be duplicated; rows with the same ``seq`` are identical.
FEED_SCHEMAS = {
    "usage_requests": _build_schema(
        seq=ID,
        ts=TIMESTAMP,
        res_id=ID,
        quantity_used=AMOUNT_TYPE,
        department=TEXT,
        operator_id=TEXT,
        equipment_used=TEXT,
        notes=TEXT,
    ),
    "reorder_requests": _build_schema(
        seq=ID, ts=TIMESTAMP, res_id=ID, approved_by=TEXT
    ),
    "status_events": _build_schema(
        seq=ID, ts=TIMESTAMP, order_id=ID, new_status=TEXT, updated_by=TEXT
    ),
    "delivery_batches": _build_schema(
        seq=ID,
        ts=TIMESTAMP,
        res_ids=ArrayType(ID),
        quantities=ArrayType(AMOUNT_TYPE),
        delivery_date=TIMESTAMP,
    ),
    "row_changes": _build_schema(
        seq=ID,
        ts=TIMESTAMP,
        table_name=TEXT,
        op=TEXT,
        res_id=ID,
        log_id=ID,
        order_id=ID,
        old_row=ROW_IMAGE_SCHEMA,
        new_row=ROW_IMAGE_SCHEMA,
        user_name=TEXT,
        ip_address=TEXT,
        session_id=TEXT,
        machine_name=TEXT,
        sid=TEXT,
        module_name=TEXT,
        action_name=TEXT,
    ),
}

# Supplier contract terms: read-only reference data used only by order planning.
# ``weekly_capacity`` is the maximum order value per week, or null if unlimited.
AGREEMENT_SCHEMAS = {
    "supplier_terms": _build_schema(
        supplier_id=ID,
        order_cost=AMOUNT_TYPE,
        min_order_value=AMOUNT_TYPE,
        weekly_capacity=AMOUNT_TYPE,
        lead_weeks=IntegerType(),
    )
}

SCHEMAS = {**STORED_TABLE_SCHEMAS, **FEED_SCHEMAS, **AGREEMENT_SCHEMAS}

# Logs that can be partitioned by day, mapped to (timestamp column, clustering column). Clustering
# the rows within a partition enables data skipping based on Parquet statistics.
DAILY_LOGS = {
    "usage_log": ("date_used", "res_id"),
    "audit_log": ("operation_date", "table_name"),
}


def id_column(table: str) -> str:
    """Return the name of the table's ID column."""
    return SCHEMAS[table].names[0]


def typed_null(field: StructField) -> Column:
    """Return a null literal cast to the field's data type."""
    return F.expr(f"CAST(NULL AS {field.dataType.simpleString()})")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(typed_null(field).alias(field.name) for field in schema))
        .limit(0)
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table's schema; raise ``SchemaError`` if any are missing.

    Wider decimals are preserved because deliveries can push a balance past its declared precision.
    """
    expected_schema = SCHEMAS[table]
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in expected_schema.names if name not in actual_types]
    if missing:
        raise SchemaError(f"table {table} lacks the columns: {', '.join(missing)}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in expected_schema
        if not _is_compatible_type(actual_types[field.name], field.dataType)
    }
    typed_df = df.withColumns(casts) if casts else df
    return (
        typed_df
        if list(actual_types) == expected_schema.names
        else typed_df.select(*expected_schema.names)
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale == expected.scale and actual.precision >= expected.precision
    return actual == expected
