"""Simple exponential smoothing of weekly demand."""

from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.models.series import with_demand_series
from tallyard.primitives.batches import map_batches

HISTORY_WEEKS = 52
SMOOTHING_FACTORS = np.arange(1, 10) / 10

# Relative tolerance within which two sums of squared errors are treated as tied.
TIE_TOLERANCE = 1e-9


def forecast_weekly_demand(
    resources: DataFrame, usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Forecast next week's demand using each resource's best-fitting smoothing factor.

    Ties go to the smallest factor. The recurrence is vectorized in NumPy across all factors and
    all resources in a batch; Spark's array functions would interpret it one step at a time.
    """

    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        demand = batch["demand"].flatten().to_numpy().reshape(-1, HISTORY_WEEKS, 1)
        level = demand[:, 0].repeat(len(SMOOTHING_FACTORS), axis=1)
        sse = np.zeros_like(level)
        for week in range(1, HISTORY_WEEKS):
            error = demand[:, week] - level
            sse += error * error
            level += SMOOTHING_FACTORS * error
        tie_threshold = sse.min(axis=1, keepdims=True) * (1 + TIE_TOLERANCE)
        rows = np.arange(len(demand))
        best_index = (sse <= tie_threshold).argmax(axis=1)
        return pa.record_batch(
            {
                "res_id": batch["res_id"],
                "alpha": SMOOTHING_FACTORS[best_index],
                "forecast": level[rows, best_index],
                "rmse": np.sqrt(sse[rows, best_index] / (HISTORY_WEEKS - 1)),
            }
        )

    series = with_demand_series(
        resources, usage, as_of, period_days=7, periods=HISTORY_WEEKS
    )
    forecasts = map_batches(
        series.select("res_id", F.col("demand").cast("array<double>")),
        partial(map, fit_batch),
        "res_id bigint, alpha double, forecast double, rmse double",
    )
    return forecasts.withColumn("alpha", F.col("alpha").cast("decimal(2,1)"))
