"""Ad hoc SQL over a data directory, with all routines and reports registered as SQL functions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.compliance.reports import register_sql_compliance
from tallyard.plans.stock.metrics import register_sql_reports, register_sql_routines
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.store import Store


def register_sql(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> None:
    """Register the tables in ``data_dir`` as views and define all SQL functions over them."""
    Store(spark, data_dir).create_views()
    for register in (
        register_sql_routines,
        register_sql_reports,
        register_sql_compliance,
    ):
        register(spark, data_dir, as_of=as_of)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run a SQL statement with access to the tables in ``data_dir`` and all routines and reports."""
    register_sql(spark, data_dir, as_of=as_of)
    return spark.sql(statement)
