"""Test the accuracy of the trained models on holdout data."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.models import demand, lateness, segments
from tallyard.plans.forecasting import demand as demand_jobs
from tallyard.plans.forecasting import supply
from tallyard.rules import DEFAULT_AS_OF
from tallyard.sources.store import Store
from tests.support import get_sample_data_dir, values

HOLDOUT_START = "TIMESTAMP_NTZ '2025-12-03'"
SAFETY_FACTORS = np.arange(0, 4, 0.002)


@pytest.fixture(scope="module")
def sample(spark) -> Store:
    return Store(spark, get_sample_data_dir("sf0.01"))


def assert_classifier_metrics(
    labeled_scores: list[tuple], metrics, least_auc: float
) -> None:
    assert all(0 <= probability <= 1 for _, probability in labeled_scores)
    positives, negatives = (
        np.array([p for label, p in labeled_scores if label is target])
        for target in (True, False)
    )
    auc = np.mean(np.sign(positives[:, None] - negatives) / 2 + 0.5)
    assert auc >= least_auc and metrics.roc_auc == pytest.approx(auc)
    assert metrics.observed_share == pytest.approx(
        len(positives) / (len(positives) + len(negatives))
    )
    assert np.mean([*positives, *negatives]) == pytest.approx(
        metrics.observed_share, abs=0.1
    )


def test_demand_forecast_beats_naive_baseline(spark, sample, out_dir):
    holdout_df = demand_jobs.demand_forecast_model(spark, sample.uri, out_dir)
    _, baseline, actual, predicted = np.log1p(
        np.array(values(holdout_df), dtype=float)
    ).T
    errors = [
        np.sqrt(np.mean((forecast - actual) ** 2)) for forecast in (predicted, baseline)
    ]
    assert errors[0] <= 0.9 * errors[1] and predicted.min() >= 0

    output_store = Store(spark, out_dir)
    assert list(output_store.read("demand_forecast_quality").first()) == pytest.approx(
        errors
    )
    assert output_store.read("demand_forecast").where("forecast >= 0").count() == len(
        actual
    )


def test_stockout_risk_model_meets_min_auc_on_holdout(spark, sample, out_dir):
    labeled_scores = values(
        demand_jobs.stockout_risk_model(spark, sample.uri, out_dir), "exceeded", "risk"
    )
    output_store = Store(spark, out_dir)
    assert_classifier_metrics(
        labeled_scores,
        output_store.read("stockout_risk_quality").first(),
        least_auc=0.85,
    )
    assert output_store.read("stockout_risk").where(
        "risk BETWEEN 0 AND 1"
    ).count() == len(labeled_scores)


def test_late_delivery_model_meets_min_auc_on_holdout(spark, sample, out_dir):
    scored_df = supply.late_delivery_model(spark, sample.uri, out_dir)
    metrics = Store(spark, out_dir).read("late_delivery_quality").first()
    assert_classifier_metrics(
        values(scored_df, "was_late", "late_probability"), metrics, least_auc=0.75
    )


@pytest.mark.parametrize(
    ("model", "score"),
    [(demand.forecast_demand, "predicted"), (demand.stockout_risks, "risk")],
)
def test_scores_are_independent_of_holdout_usage_and_partitioning(
    spark, odd_dir, model, score
):
    resources_df, usage_df = Store(spark, odd_dir).tables(
        "stock_resources", "usage_log"
    )
    train_usage_df = usage_df.where(f"date_used < {HOLDOUT_START}").repartition(5)
    scores = [
        values(model(*tables, DEFAULT_AS_OF).tested, "res_id", score)
        for tables in (
            (resources_df, usage_df),
            (resources_df.repartition(3), train_usage_df),
        )
    ]
    assert scores[0] == scores[1] and all(
        0 <= value < math.inf for _, value in scores[0]
    )


def test_late_probabilities_have_no_target_leakage(spark, odd_dir):
    reorders_df, resources_df = Store(spark, odd_dir).tables(
        "reorders", "stock_resources"
    )
    is_before_holdout = F.expr(f"order_date < {HOLDOUT_START}")
    outcome_columns = ("status", "approved_by", "approval_date", "actual_delivery")
    masked_df = reorders_df.withColumns(
        {name: F.when(is_before_holdout, F.col(name)) for name in outcome_columns}
    )
    scores = [
        values(
            lateness.predict_late_probabilities(
                df, resources_df, datetime(2025, 12, 3)
            ).drop("was_late")
        )
        for df in (reorders_df, masked_df.repartition(3))
    ]
    assert scores[0] == scores[1] and all(
        0 <= probability <= 1 for *_, probability in scores[0]
    )


def test_segments_are_compact_converged_and_deterministic(spark, sample, out_dir):
    segmented_df = demand_jobs.consumption_segments(spark, sample.uri, out_dir)
    rows = np.array(values(segmented_df, *segments.SHARE_COLUMNS, "segment"))
    shares = rows[:, :-1]
    labels = rows[:, -1].astype(int)
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.4 * shares.var(
        axis=0
    ).sum() * len(shares)

    summary = np.array(values(Store(spark, out_dir).read("segment_summary")))
    assert np.allclose(
        summary, np.column_stack([range(4), np.bincount(labels), centroids])
    )
    rerun_df = segments.with_segments(segmented_df.drop("segment").repartition(5), 4)
    assert values(rerun_df) == values(segmented_df)


def test_assigns_segments_with_fewer_profiles_than_segments(spark, inputs):
    input_dir = inputs(
        stock_resources=[{"res_id": 0}, {"res_id": 1}],
        usage_log=[
            {
                "log_id": log_id,
                "res_id": log_id % 3,
                "date_used": "2025-06-02",
                "quantity_used": 1,
            }
            for log_id in range(60)
        ],
    )
    segmented_df = demand_jobs.consumption_segments(spark, input_dir)
    assert values(segmented_df, "res_id", "share_mon", "segment") == [
        (0, 1.0, 0),
        (1, 1.0, 0),
    ]
