"""Test the reports on resource usage and usage requests."""

from tests.worked.tables import UnorderedRows, draws, entries, rows


def test_recent_usage_returns_latest_ten_rows_and_breaks_ties_by_id(run):
    usage = draws("date_used", ("2027-01-01",), *[("2025-05-05",)] * 11)
    assert run("recent_usage", "log_id", usage_log=usage) == [
        (1,),
        *zip(range(12, 3, -1)),
    ]


def test_trailing_month_starts_on_november_30_and_flags_totals_over_1000(run):
    recommendation = "RECOMMENDATION: High consumption - monitor stock closely"
    assert run(
        "trailing_month_consumption",
        "position res_id total_consumption avg_daily peak_usage recommendation",
        stock_resources=rows("res_id", (1,), (2,), (3,)),
        usage_log=draws(
            "res_id date_used quantity_used",
            (1, "2025-11-30", 1000),
            (1, "2026-02-01", "0.01"),
            (2, "2025-11-29 23:59", 5),
            (2, "2025-12-01", 1000),
            (3, "2025-12-01", 1000),
        ),
    ) == UnorderedRows(
        (1, 1, 1000.01, 500.01, 1000, recommendation),
        (2, 3, 1000, 1000, 1000, None),
        (3, 2, 1000, 1000, 1000, None),
    )


def test_rows_with_same_timestamp_share_running_total_but_not_moving_average(run):
    assert run(
        "usage_window_analytics",
        "log_id running_total moving_avg daily_rank",
        usage_log=draws(
            "res_id date_used quantity_used",
            (1, "2025-12-23 23:59", 100),
            (1, "2025-12-24", 2),
            (1, "2025-12-24", 4),
            (1, "2025-12-25", 9),
            (1, "2025-12-26", -1),
            (2, "2025-12-24 18:00", 4),
        ),
    ) == [(2, 6, 2, 3), (3, 6, 3, 1), (4, 15, 5, 1), (5, 14, 4, 1), (6, 4, 4, 1)]


def test_blasting_usage_without_operator_is_reported_as_unattributed(run):
    assert run(
        "blasting_usage_register",
        "usage_day draws quantity operators unattributed_draws unattributed_quantity on_holiday",
        stock_resources=rows("res_id category", (1, " BLASTING"), (2, "Fuel")),
        holidays=rows("holiday_date", ("2025-07-04",)),
        usage_log=draws(
            "res_id operator_id quantity_used",
            *[(1, "op", 1), (1, "OP", 2), (1, "  ", 4), (1, None, 8), (2, None, 16)],
            date_used="2025-07-04 10:00",
        ),
    ) == [("2025-07-04", 4, 15, 2, 2, 12, True)]


def test_cost_rollup_aggregates_at_every_grain(run):
    assert run(
        "consumption_cost_rollup",
        "grain month_start department category usage_rows unpriced_rows cost",
        stock_resources=rows(
            "res_id category unit_price", (1, "Fuel", "0.25"), (2, None, None)
        ),
        usage_log=draws(
            "res_id department",
            *[(1, "pit "), (1, "PIT"), (2, "Pit"), (9, "Pit")],
            date_used="2025-03-31",
            quantity_used="0.75",
        ),
    ) == UnorderedRows(
        ("CATEGORY", "2025-03-01", "PIT", "FUEL", 2, 0, 0.375),
        ("CATEGORY", "2025-03-01", "PIT", "UNKNOWN", 1, 1, 0),
        ("DEPARTMENT", "2025-03-01", "PIT", None, 3, 1, 0.375),
        ("MONTH", "2025-03-01", None, None, 3, 1, 0.375),
        ("TOTAL", None, None, None, 3, 1, 0.375),
    )


def test_abc_class_is_based_on_cumulative_share_of_preceding_resources(run):
    assert run(
        "abc_classification",
        "position res_id cumulative_value abc_class",
        stock_resources=rows(
            "res_id unit_price", (1, 1), (2, 1), (3, 1), (4, 1), (5, -1)
        ),
        usage_log=draws(
            "res_id quantity_used", (1, 5), (2, 40), (3, 40), (4, 15), (4, -9), (5, 7)
        ),
    ) == UnorderedRows(
        (1, 2, 40, "A"),
        (2, 3, 80, "A"),
        (3, 4, 95, "B"),
        (4, 1, 100, "C"),
        (5, 5, 100, "C"),
    )


def test_usage_cost_uses_latest_audited_price_as_of_usage_time(run):
    assert run(
        "usage_cost_at_historic_price",
        "month_start usage_rows fallback_rows cost",
        stock_resources=rows("res_id unit_price", (1, 100)),
        usage_log=draws("date_used", ("2025-03-01",), ("2025-03-02",), quantity_used=2),
        audit_log=entries(
            "record_id new_values",
            ("1", '{"unit_price":9}'),
            ("1", '{"name":"6" pipe","unit_price":.755}'),
            ("1", '{"unit_price":}'),
            ("01", '{"unit_price":7}'),
            table_name="RESOURCES",
            operation_date="2025-03-02",
        ),
    ) == [("2025-03-01", 2, 1, 201.52)]


def test_detects_duplicate_usage_entries_within_two_minutes(run):
    usage = draws(
        "date_used operator_id",
        ("2025-03-01 08:00:00", None),
        ("2025-03-01 08:02:00", None),
        ("2025-03-01 08:02:00", None),
        ("2025-03-01 08:02:00", ""),
        ("2025-03-01 08:04:00.000001", None),
        quantity_used=3,
    )
    actual = run("double_usage_entries", "log_id previous_log_id", usage_log=usage)
    assert actual == UnorderedRows((2, 1), (3, 2))


def test_outliers_lie_beyond_three_iqrs_and_require_twenty_usage_rows(run):
    quantities = [2] * 5 + [4] * 13 + [10, "10.01"]
    usage = [(1, quantity) for quantity in quantities] + [
        (2, quantity) for quantity in [0, *quantities[1:]]
    ]
    tables = {"usage_log": draws("res_id quantity_used", *usage)}
    assert run("usage_outliers", "res_id quantity_used q1 q3", **tables) == [
        (1, 10.01, 2, 4)
    ]


USAGE_REQUEST_TABLES = {
    "stock_resources": rows("res_id stock_level unit_price", (1, 10, 3), (2, 5, 1)),
    "usage_requests": rows(
        "seq ts res_id quantity_used",
        (1, "2026-01-02", 1, 8),
        (2, "2026-01-01", 1, 6),
        (2, "2026-01-01", 1, 6),
        (3, "2026-01-03", 1, 2),
        (4, "2026-01-03", 2, 5),
        (5, "2026-01-03", 2, None),
    ),
}


def test_late_arriving_request_can_change_two_outcomes(run):
    columns = "res_id requests late_requests closing_by_arrival closing_by_time changed_verdicts"
    actual = run("late_request_reconciliation", columns, **USAGE_REQUEST_TABLES)
    assert actual == UnorderedRows((1, 3, 1, 0, 2, 2), (2, 2, 0, 0, 0, 0))


def test_unmet_demand_counts_only_valid_requests_with_insufficient_stock(run):
    columns = "res_id first_refused_at refused_requests refused_quantity refused_value fill_rate"
    assert run("unmet_demand", columns, **USAGE_REQUEST_TABLES) == [
        (1, "2026-01-02", 1, 8, 24, 0.5)
    ]
