"""Helpers for tables partitioned by day, mainly the two large log tables."""

from collections.abc import Callable, Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import dates
from tallyard.functions.dates import timestamp_literal
from tallyard.rules import LOOKBACK_DAYS
from tallyard.sources.layout import get_partition_names
from tallyard.sources.outputs import PartitionedOutput
from tallyard.sources.schemas import DAILY_LOGS, id_column
from tallyard.sources.store import Store


def first_day(df: DataFrame, time_column: Column | str) -> date:
    """Return the earliest date in the column, or ``date.max`` if there is none."""
    return df.agg(F.min(F.to_date(time_column))).first()[0] or date.max


def partition_filter_from_day(start_date: date) -> Callable[[str], bool]:
    """Return a predicate that selects daily partitions on or after ``start_date``."""
    return lambda day: date.fromisoformat(day) >= start_date


def day_partition_expr(table: str) -> str:
    """Return the SQL expression that partitions a log table by day."""
    return f"to_date({DAILY_LOGS[table][0]})"


def partition_by_day(
    table: str, df: DataFrame, replacing: Collection[str] | None = None
) -> PartitionedOutput:
    """Build a day-partitioned output that overwrites the whole table or only the given days."""
    return PartitionedOutput(
        df,
        day_partition_expr(table),
        [DAILY_LOGS[table][1], id_column(table)],
        replacing,
    )


def read_date_range(
    store: Store, table: str, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Read an inclusive date range, pruning partitions if the table is partitioned by day."""
    df = store.read(
        table, lambda day: start_date <= date.fromisoformat(day) <= end_date
    )
    start_ts = datetime.combine(start_date, time.min)
    end_ts = datetime.combine(end_date, time.max)
    return df.where(
        F.col(DAILY_LOGS[table][0]).between(
            timestamp_literal(start_ts), timestamp_literal(end_ts)
        )
    )


def read_usage_for_lookback(store: Store, calls_df: DataFrame) -> DataFrame:
    """Read the usage log for order sizing, pruning partitions before the earliest lookback window."""
    if store.partitioning("usage_log") != day_partition_expr("usage_log"):
        return store.read("usage_log")
    start_date = first_day(calls_df, F.col("ts") - dates.days(LOOKBACK_DAYS))
    return store.read("usage_log", partition_filter_from_day(start_date))


def get_partitions_to_rewrite(
    store: Store, table: str, timestamps_df: DataFrame
) -> tuple[DataFrame, Collection[str] | None]:
    """Return the stored rows and daily partitions affected by any column of ``timestamps_df``.

    If the table is not partitioned by day, return all rows and ``None``.
    """
    if store.partitioning(table) != day_partition_expr(table):
        return store.read(table), None
    exploded_df = timestamps_df.select(
        F.explode(F.array(*timestamps_df.columns)).alias(DAILY_LOGS[table][0])
    )
    affected_days = get_partition_names(exploded_df.dropna(), day_partition_expr(table))
    return store.read(table, lambda day: day in affected_days), affected_days
