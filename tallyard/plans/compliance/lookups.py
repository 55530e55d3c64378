"""Lookup queries over stored audit trails, for use in investigations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources import trails
from tallyard.sources.store import Store


def read_audit_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    user_name: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
    audit_id: int | None = None,
) -> DataFrame:
    """Return a user's audit entries within a date range, or a single entry by ID.

    ``data_dir`` must be an output directory of ``write_user_audit_trails``.
    """
    if (user_name is None) == (audit_id is None):
        raise ValueError("give either a user name or an audit id")
    store = Store(spark, data_dir)
    if user_name is None:
        return trails.read_entry_by_id(store, audit_id)
    return trails.read_user_entries(store, user_name, first_day, last_day)
