"""Test approximate aggregations against exact results, on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from random import Random

import pytest

from tallyard.plans.consumption import patterns
from tests.support import read_rows, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = Random(4)

    def make_usage_row(log_id: int) -> dict:
        rare = f"Tool {log_id}"
        common = f"Rig {int(rng.paretovariate(0.6))}"
        return {
            "log_id": log_id,
            "res_id": rng.choice((1, rng.randrange(4), rng.randrange(30_000))),
            "date_used": datetime(2025, 1 + log_id % 2, 5),
            "quantity_used": round(rng.lognormvariate(2, 1.5) - 1, 2),
            "operator_id": rng.choice(
                ("", None, f"W{log_id // 3}" if log_id % 2 else None)
            ),
            "equipment_used": rng.choice((rare, rare, rare, common, common, "", None)),
        }

    resources = [
        {"res_id": 1, "category": "Fuel"},
        {"res_id": 2},
        {"res_id": 3, "category": ""},
    ]
    usage = map(make_usage_row, range(80_000))
    return write_tables(
        tmp_path_factory.mktemp("many"), stock_resources=resources, usage_log=usage
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, folder):
    categories = {
        row["res_id"]: row["category"] for row in read_rows(folder, "stock_resources")
    }
    quantities_by_group = defaultdict(list)
    for row in read_rows(folder, "usage_log"):
        if row["quantity_used"] > 0 and row["res_id"] in categories:
            month = date(2025, row["date_used"].month, 1)
            quantities_by_group[categories[row["res_id"]], month].append(
                row["quantity_used"]
            )

    estimates = patterns.approx_usage_percentiles(spark, folder).collect()
    assert len(estimates) == len(quantities_by_group) == 6
    for category, month, usage_count, *percentiles in estimates:
        quantities = sorted(quantities_by_group[category, month])
        assert usage_count == len(quantities)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in quantities
            assert (
                bisect_right(quantities, value) >= (quantile - 0.002) * usage_count - 1
            )
            assert (
                bisect_left(quantities, value) <= (quantile + 0.002) * usage_count + 1
            )


def test_distinct_counts_are_within_three_percent(spark, folder):
    rows = read_rows(folder, "usage_log")
    estimates = patterns.approx_active_counts(spark, folder).collect()
    assert sorted(row.period for row in estimates) == ["2025-01", "2025-02", "ALL"]
    for period, usage_count, *distinct_counts in estimates:
        period_rows = [
            row for row in rows if period in ("ALL", f"{row['date_used']:%Y-%m}")
        ]
        assert usage_count == len(period_rows)
        for column, estimate in zip(
            ("res_id", "operator_id", "equipment_used"), distinct_counts
        ):
            exact_count = len({row[column] for row in period_rows} - {None, ""})
            assert estimate == pytest.approx(exact_count, rel=0.03)


def test_finds_all_equipment_heavy_hitters_within_count_tolerance(spark, folder):
    exact_counts = Counter(
        filter(None, (row["equipment_used"] for row in read_rows(folder, "usage_log")))
    )
    exact_total = exact_counts.total()
    estimates = patterns.approx_busiest_equipment(spark, folder).collect()
    heavy_hitters = {
        name for name, count in exact_counts.items() if count >= 0.005 * exact_total
    }
    assert heavy_hitters and heavy_hitters <= {row.equipment_used for row in estimates}
    for name, estimate, reported_total in estimates:
        assert (
            reported_total == exact_total and exact_counts[name] >= 0.004 * exact_total
        )
        assert abs(estimate - exact_counts[name]) <= 0.0005 * exact_total
