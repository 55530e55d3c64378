"""Select reorder thresholds by backtesting automatic reordering against historical usage.

Usage history is replayed for several multiples of each threshold at once, applying the supplier's
lead time and minimum order. Unlike a safety stock formula, this accounts for demand spikes,
rejected withdrawals and the limit of one open order per resource. Supplier capacity is not modeled.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard import rules
from tallyard.functions.amounts import TOTAL, safe_divide
from tallyard.operators.reorder_loop import replay_trials

# Candidate thresholds, as percentages of the current threshold.
BASELINE_PERCENT = 100
TRIAL_PERCENTS = (10, 25, 50, BASELINE_PERCENT, 200, 400, 800)

# Percentage of the requested quantity that should be fulfilled from stock.
TARGET_FILL_RATE_PERCENT = 98.0


def threshold_trials(
    resources_with_terms: DataFrame,
    usage: DataFrame,
    percents: Sequence[int] = TRIAL_PERCENTS,
) -> DataFrame:
    """Return the totals and ``fill_rate`` of each ``trial``, a percentage of the current threshold.

    The current threshold is always included. Each trial's opening stock is the minimum order
    quantity for its threshold, so current stock does not affect the result. Resources with no
    withdrawals or no positive threshold produce no trials.
    """
    trial = F.explode(F.lit(sorted({BASELINE_PERCENT, *percents}))).alias("trial")
    threshold = (F.col("threshold") * F.col("trial") / 100).cast(TOTAL)
    trials = (
        resources_with_terms.where(F.col("threshold") > 0)
        .select("res_id", trial, "threshold", "lead_days", "smallest_lot")
        .withColumns(
            {
                "threshold": threshold,
                "stock_level": threshold * rules.THRESHOLD_MULTIPLE,
            }
        )
    )
    fill_rate = safe_divide(F.col("accepted"), F.col("accepted") + F.col("refused"))
    return replay_trials(trials, usage).withColumn("fill_rate", fill_rate)


def select_best_thresholds(
    trials: DataFrame, target_percent: float = TARGET_FILL_RATE_PERCENT
) -> DataFrame:
    """Compare each current threshold with the lowest one that meets the target fill rate.

    If no trial meets the target, fall back to the one that fulfills the most demand.
    """
    accepted = F.col("accepted")
    refused = F.col("refused")
    meets_target = accepted * 100 >= (accepted + refused) * F.lit(
        Decimal(str(target_percent))
    )
    sort_key = F.struct(F.when(meets_target, 0).otherwise(refused), "trial")
    metric_columns = ("threshold", "orders", "fill_rate")
    is_baseline = F.col("trial") == BASELINE_PERCENT
    return trials.groupBy("res_id", "lead_days").agg(
        *(
            F.max(F.when(is_baseline, F.col(name))).alias(name)
            for name in metric_columns
        ),
        *(F.min_by(name, sort_key).alias(f"best_{name}") for name in metric_columns),
        F.bool_or(meets_target).alias("meets_target"),
    )
