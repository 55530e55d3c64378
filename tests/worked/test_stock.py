"""Tests for stock reports and forecasts."""

from datetime import datetime, timedelta

from tests.worked.tables import UnorderedRows, draws, orders, rows

SUPPLIERS = rows("supplier_id name contact", (1, "Acme", "desk"))
STOCK_LEVELS = rows(
    "res_id stock_level threshold supplier_id",
    (1, "9.99", 10, 1),
    (2, 10, 10, 1),
    (3, 15, 10, None),
    (4, 12, 10, 1),
    (5, -1, 0, 1),
    (6, 1, 2, 77),
)


def test_headroom_ranking_breaks_ties_by_id(run):
    assert run(
        "stock_headroom", "position res_id headroom", stock_resources=STOCK_LEVELS
    ) == [
        (1, 5, -1),
        (2, 6, -1),
        (3, 1, -0.01),
        (4, 2, 0),
        (5, 4, 2),
        (6, 3, 5),
    ]


def test_stock_status_lower_bounds_are_inclusive(run):
    tables = {"stock_resources": STOCK_LEVELS[:3], "suppliers": SUPPLIERS}
    assert run("stock_status", "stock_status supplier_name", **tables) == [
        ("BELOW THRESHOLD", "Acme"),
        ("LOW", "Acme"),
        ("OK", None),
    ]


def test_watchlist_filters_below_120_percent_and_sorts_null_ratios_last(run):
    assert run(
        "reorder_watchlist", "res_id status stock_ratio", stock_resources=STOCK_LEVELS
    ) == [
        (6, "NEEDS REORDER", 0.5),
        (1, "NEEDS REORDER", 0.999),
        (2, "OK", 1),
        (5, "NEEDS REORDER", None),
    ]


def test_low_stock_suppliers_excludes_unmatched_suppliers(run):
    tables = {"stock_resources": STOCK_LEVELS, "suppliers": SUPPLIERS}
    result = run("low_stock_suppliers", "res_id supplier_contact stock_ratio", **tables)
    assert result == [(1, "desk", 0.999), (5, "desk", None)]


def test_kpis_normalize_categories_and_filter_usage_to_one_year(run):
    assert run(
        "inventory_kpis",
        "category below_threshold out_of_stock stock_value on_order_value used_value turnover",
        stock_resources=rows(
            "res_id category stock_level threshold unit_price",
            (1, " straße ", 10, 10, 2),
            (2, "STRASSE", 0, 1, None),
            (3, "", -1, 1, 5),
        ),
        reorders=orders("quantity status", (4, "Ordered"), (9, "pending")),
        usage_log=draws(
            "date_used quantity_used",
            ("2025-01-01", 6),
            ("2025-06-01", -1),
            ("2025-12-31", 99),
        ),
    ) == UnorderedRows(
        ("STRASSE", 1, 1, 20, 8, 10, 0.5), ("UNKNOWN", 1, 1, -5, 0, 0, None)
    )


def test_reorder_point_uses_zero_usage_days_and_actual_lead_times(run):
    # Using 4 units every other day gives mean 2 and stddev 2: 2 * 4 + 1.65 * 2 * 2 = 14.6.
    usage_dates = [
        (datetime(2025, 10, 2) + timedelta(days=2 * n),) for n in range(-1, 46)
    ]
    assert run(
        "threshold_review",
        "res_id daily_mean daily_stddev lead_days reorder_point threshold_cover",
        stock_resources=rows("res_id threshold", (1, "7.3"), (2, 5)),
        usage_log=draws("date_used", *usage_dates, quantity_used=4),
        reorders=orders(
            "actual_delivery",
            ("2025-03-04 12:00",),
            ("2025-03-05 12:00",),
            ("2025-02-01",),
            order_date="2025-03-01",
            status="Delivered",
        ),
    ) == UnorderedRows((1, 2, 2, 4, 14.6, 0.5), (2, 0, 0, 7, 0, None))


def test_stock_history_derives_balances_by_reversing_daily_movements(run):
    result = run(
        "daily_stock_history",
        "stock_day used delivered closing_stock below_threshold",
        stock_resources=rows("res_id stock_level threshold", (1, 10, 13)),
        usage_log=draws(
            "date_used quantity_used", ("2025-12-30 23:59", 3), ("2025-12-31", 50)
        ),
        reorders=orders(
            "actual_delivery", ("2025-12-29",), quantity=20, status="Delivered"
        ),
    )
    assert len(result) == 30 and min(result) == ("2025-12-01", 0, 0, -7, True)
    assert sorted(result)[-2:] == [
        ("2025-12-29", 0, 20, 13, False),
        ("2025-12-30", 3, 0, 10, True),
    ]


def test_delivery_on_stockout_date_counts_as_covered(run):
    res_ids = [(1,), (2,), (3,), (4,)]
    assert run(
        "stockout_before_delivery",
        "res_id days_until_stockout gap_days coverage",
        stock_resources=rows("res_id", *res_ids, (5,), stock_level=11),
        usage_log=draws("res_id", *res_ids, date_used="2025-12-01", quantity_used=2),
        reorders=orders(
            "res_id expected_delivery",
            (1, "2026-01-05 23:00"),
            (2, "2026-01-06"),
            (3, "2025-12-30"),
            status="Pending",
        ),
    ) == UnorderedRows(
        (1, 5, 0, "COVERED"),
        (2, 5, 1, "GAP"),
        (3, 5, None, "NO_DUE_DATE"),
        (4, 5, None, "NO_ORDER"),
    )


def test_ageing_allocates_stock_to_latest_receipts_and_remainder_has_null_age(run):
    assert run(
        "stock_ageing",
        "res_id layer order_id age_days on_hand stock_value",
        stock_resources=rows(
            "res_id stock_level unit_price", (1, 10, 2), (2, 9, None), (3, 0, 1)
        ),
        reorders=orders(
            "res_id actual_delivery",
            (1, "2025-12-30 23:00"),
            (1, "2025-12-30 23:00"),
            (1, "2025-12-01"),
            (2, "2025-12-01"),
            (2, "2025-12-31"),
            (3, "2025-12-01"),
            quantity=6,
            status="Delivered",
        ),
    ) == UnorderedRows(
        (1, 1, 2, 1, 6, 12),
        (1, 2, 1, 1, 4, 8),
        (2, 1, 4, 30, 6, None),
        (2, 2, None, None, 3, None),
    )


def test_backtest_compares_per_row_and_per_day_rates_with_actual_usage(run):
    assert run(
        "usage_rate_backtest",
        "cutoff resources_tested per_row_error per_day_error per_row_too_low",
        stock_resources=rows("res_id", (1,), (2,)),
        usage_log=draws(
            "date_used quantity_used",
            ("2025-01-01 23:59", 500),
            ("2025-01-02", 1),
            ("2025-01-31", 3),
            ("2025-02-01", 67),
        ),
    ) == UnorderedRows(("2025-02-01", 1, 7, 63, 1), ("2025-03-01", 1, 1050, 70, 0))


def test_smoothing_tracks_recent_step_change_and_breaks_ties_by_lowest_alpha(run):
    # Resource 1 has forecast errors of 10 and 1. Resource 2 has one error, equal for every alpha.
    assert run(
        "smoothed_demand_forecast",
        "res_id alpha forecast rmse",
        stock_resources=rows("res_id", (1,), (2,), (3,)),
        usage_log=draws(
            "res_id date_used",
            (1, "2025-12-23"),
            (1, "2025-12-24"),
            (2, "2025-12-30"),
            (3, "2025-12-31"),
            quantity_used=10,
        ),
    ) == UnorderedRows(
        (1, 0.9, 9.9, round((101 / 51) ** 0.5, 6)),
        (2, 0.1, 1, round((100 / 51) ** 0.5, 6)),
        (3, 0.1, 0, 0),
    )
