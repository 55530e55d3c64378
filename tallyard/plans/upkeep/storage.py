"""Jobs that write validated, partitioned or bucketed copies of the tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import orders
from tallyard.functions.amounts import TOTAL
from tallyard.operators import loading
from tallyard.operators.integrity import is_valid
from tallyard.operators.loading import STOCK_TABLES
from tallyard.primitives.keyed import update_totals, union_all
from tallyard.session import get_shuffle_partitions
from tallyard.sources import history
from tallyard.sources.outputs import BucketedOutput, SplitOutput
from tallyard.sources.schemas import DAILY_LOGS, id_column
from tallyard.sources.store import Store


def load_inventory_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the valid rows of each stock table and return read, loaded and quarantined counts.

    Invalid rows are written to ``quarantined_<table>`` along with the rules they violate.
    """
    source = Store(spark, data_dir)
    inputs = dict(zip(STOCK_TABLES, source.tables(*STOCK_TABLES)))
    outputs = {
        table: SplitOutput(df, is_valid(), f"quarantined_{table}")
        for table, df in loading.validate_tables(inputs).items()
    }
    published = source.publish(out_dir, **outputs)

    metric_readers = {
        "rows_read": inputs.get,
        "rows_loaded": published.read,
        "rows_quarantined": lambda table: published.read(f"quarantined_{table}"),
    }
    counts = [
        read_table(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias(metric)
        )
        for table in STOCK_TABLES
        for metric, read_table in metric_readers.items()
    ]
    sums = [F.sum(metric).alias(metric) for metric in metric_readers]
    return union_all(*counts).groupBy("table_name").agg(*sums)


def write_daily_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Write the usage and audit logs partitioned by day and return per-partition statistics.

    Only the partitions being written are overwritten in ``out_dir``. Downstream jobs that read
    ``out_dir`` preserve this partitioning. Rewriting a date range requires the target to already
    contain both partitioned logs, since the range would otherwise be mistaken for the full history.
    """
    source = Store(spark, data_dir)
    target = source.output(out_dir)
    has_partitioned_logs = all(
        target.partitioning(table) == history.day_partition_expr(table)
        for table in DAILY_LOGS
    )
    if (first_day, last_day) != (date.min, date.max) and not has_partitioned_logs:
        raise ValueError(
            f"write the whole history to {target.uri} before rewriting some days"
        )
    outputs = {
        table: history.partition_by_day(
            table,
            history.read_date_range(source, table, first_day, last_day),
            replacing=(),
        )
        for table in DAILY_LOGS
    }
    published = target.update(outputs, others_from=source)

    def get_partition_stats(table: str) -> DataFrame:
        day = F.expr(history.day_partition_expr(table)).alias("stored_day")
        return (
            published.read(table)
            .groupBy(F.lit(table).alias("table_name"), day)
            .agg(
                F.count("*").alias("row_count"),
                F.min(id_column(table)).alias("min_id"),
                F.max(id_column(table)).alias("max_id"),
            )
        )

    return union_all(*map(get_partition_stats, DAILY_LOGS))


def write_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Write resources, orders and usage bucketed by ``res_id`` and return per-resource activity.

    Downstream jobs read them from ``out_dir`` as catalog tables, so joins and aggregations on
    ``res_id`` avoid a shuffle. ``buckets`` defaults to the number of shuffle partitions.
    """
    source = Store(spark, data_dir)
    num_buckets = buckets or get_shuffle_partitions(spark)
    table_names = ("stock_resources", "reorders", "usage_log")
    outputs = (
        BucketedOutput(df, "res_id", num_buckets) for df in source.tables(*table_names)
    )
    published = source.publish(out_dir, **dict(zip(table_names, outputs)))

    metrics = {
        "reorders": (
            "orders",
            "on_order",
            F.when(orders.is_active(), F.col("quantity")),
        ),
        "usage_log": ("draws", "used", F.col("quantity_used")),
    }
    activity = published.read("stock_resources").select("res_id", "name", "stock_level")
    for table, (count_col, sum_col, amount) in metrics.items():
        activity = activity.withColumns(
            {count_col: F.expr("0L"), sum_col: F.lit(0).cast(TOTAL)}
        )
        for part in published.parts(table):
            activity = update_totals(
                activity, part, ["res_id"], {count_col: F.lit(1), sum_col: amount}
            )
    return activity
