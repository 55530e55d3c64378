"""Approximate dashboard metrics that shuffle fixed-size sketches instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.amounts import or_zero
from tallyard.functions.dates import month_start
from tallyard.functions.text import blank_to_null

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Tracking this many values keeps the error of a count under 0.03% of all rows.
TRACKED_VALUES = 10_000

# Top-k sketches are pre-aggregated into this many groups, so no single task merges them all.
SKETCH_MERGE_GROUPS = 256


def estimate_usage_percentiles(resources: DataFrame, usage: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of usage quantity per category and month."""
    estimates = F.percentile_approx(
        "quantity_used", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        usage.where(F.col("quantity_used") > 0)
        .join(resources, "res_id")
        .groupBy("category", month_start("date_used").alias("month_start"))
        .agg(
            F.count("*").alias("draws"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def estimate_active_counts(usage: DataFrame) -> DataFrame:
    """Estimate distinct active resources, operators and equipment, per month and overall."""
    id_columns = {
        "active_resources": F.col("res_id"),
        "active_operators": blank_to_null(F.col("operator_id")),
        "active_equipment": blank_to_null(F.col("equipment_used")),
    }
    monthly = usage.groupBy(month_start("date_used").alias("month")).agg(
        F.count("*").alias("usage_rows"),
        *(
            F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    # Merge the monthly sketches into the overall one, so the usage log is scanned only once.
    overall = monthly.agg(
        or_zero(F.sum("usage_rows")).alias("usage_rows"),
        *(F.hll_union_agg(name).alias(name) for name in id_columns),
    )
    period = F.coalesce(F.substring(F.col("month").cast("string"), 1, 7), F.lit("ALL"))
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        period.alias("period"),
        "usage_rows",
        *(F.hll_sketch_estimate(name).alias(name) for name in id_columns),
    )


def estimate_frequent_equipment(usage: DataFrame, min_share: float) -> DataFrame:
    """Return equipment that appears in at least ``min_share`` of usage records with equipment.

    To avoid false negatives, the result may include equipment with a share as low as 90% of
    ``min_share``.
    """
    cutoff = 0.9 * min_share
    top_k = int(1 / cutoff) + 1
    max_items_tracked = max(TRACKED_VALUES, 40 * top_k)
    sketches = (
        usage.where(F.col("equipment_used") != "")
        .select(
            "equipment_used",
            (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("draws"),
            F.expr(
                f"approx_top_k_accumulate(equipment_used, {max_items_tracked})"
            ).alias("sketch"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("draws").alias("total_draws"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        top_items.alias("equipment_used", "estimated_draws"), "total_draws"
    ).where(F.col("estimated_draws") >= F.col("total_draws") * cutoff)
