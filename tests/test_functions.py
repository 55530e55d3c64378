"""Example-based tests for the amount, date, stock and text functions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import amounts, dates, stock, text
from tallyard.functions.stock import CheckTexts, Mean


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def amount_literal(value: object) -> Column:
    return F.lit(value).cast(amounts.AMOUNT_TYPE)


def make_mean(*quantities: int) -> Mean:
    return Mean(
        F.lit(sum(quantities)).cast(amounts.TOTAL),
        F.lit(max(len(quantities), 1)).cast("bigint"),
    )


def test_days_until_stockout_avoids_intermediate_rounding(evaluate):
    cases = [
        (20, make_mean(6, 7, 7)),
        (5000, make_mean(200, 300, 400)),
        (-25, make_mean(10)),
    ]
    days = [
        stock.days_until_stockout(amount_literal(level), rate) for level, rate in cases
    ]
    assert evaluate(*days) == [3, 16, -2]


def test_days_until_stockout_is_null_without_positive_usage(evaluate):
    rates = [make_mean(), make_mean(5, -5), make_mean(-1)]
    assert (
        evaluate(
            *(stock.days_until_stockout(amount_literal(9), rate) for rate in rates)
        )
        == [None] * 3
    )


def test_suggested_quantity_covers_37_times_mean_usage_or_twice_threshold(evaluate):
    cases = [
        (10, make_mean(6, 7, 7)),
        (2000, make_mean(100)),
        (30, make_mean()),
        ("0.25", make_mean()),
    ]
    quantities = [
        stock.suggested_quantity(amount_literal(threshold), rate)
        for threshold, rate in cases
    ]
    assert evaluate(*quantities) == [247, 4000, 60, 1]


def test_reorder_quantity_falls_back_to_twice_threshold_when_rounded_to_zero(evaluate):
    assert evaluate(stock.reorder_quantity(amount_literal("0.2"), make_mean())) == [
        Decimal("0.40")
    ]


def test_trend_label_classifies_before_rounding_percentage(evaluate):
    cases = {
        "INCREASING (40%)": (make_mean(200, 300), make_mean(300, 400)),
        "STABLE (10%)": (make_mean(100), make_mean(110)),
        "INCREASING (10%)": (make_mean(10000), make_mean(11001)),
        "STABLE (-.5%)": (make_mean(200), make_mean(199)),
        "STABLE (0%)": (make_mean(10000), make_mean(9999)),
        "DECREASING (-100%)": (make_mean(100), make_mean()),
        "INSUFFICIENT_DATA": (make_mean(), make_mean(7)),
    }
    assert evaluate(*(stock.trend_label(*means) for means in cases.values())) == list(
        cases
    )


def test_stock_availability_returns_first_matching_case(evaluate):
    messages = CheckTexts("unknown", F.lit("short"), "low", F.lit("enough"))
    required_quantities = (35, 36, 45, 46, None)
    checks = [
        stock.check_stock_availability(
            amount_literal(quantity), amount_literal(45), amount_literal(10), messages
        )
        for quantity in required_quantities
    ]
    assert evaluate(*checks) == ["enough", "low", "low", "short", "enough"]


def test_stock_to_threshold_ratio_exceeds_double_precision(evaluate):
    lower = stock.stock_to_threshold_ratio(
        amount_literal("99999999.97"), amount_literal("99999999.98")
    )
    higher = stock.stock_to_threshold_ratio(
        amount_literal("99999999.98"), amount_literal("99999999.99")
    )
    assert evaluate(lower < higher) == [True]


def test_divide_rounded_rounds_half_away_from_zero(evaluate):
    quotients = [
        amounts.divide_rounded(amount_literal(dividend), F.lit(8), decimals=2)
        for dividend in (1, -1, 3)
    ]
    assert evaluate(*quotients) == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.38")]


def test_amounts_are_formatted_without_leading_or_trailing_zeros(evaluate):
    expected = ["40", "100", "2.5", ".5", "-.5", ".05", "10.05", "0", "-10"]
    assert (
        evaluate(*(amounts.shortest(amount_literal(value)) for value in expected))
        == expected
    )


@pytest.mark.parametrize(
    ("time", "earlier"),
    [
        ("2025-12-31", "2025-11-30"),
        ("2025-11-30 08:15", "2025-10-31 08:15"),
        ("2024-03-30", "2024-02-29"),
        ("2025-01-15", "2024-12-15"),
    ],
)
def test_subtract_one_month_maps_month_end_to_month_end(time, earlier):
    assert dates.subtract_one_month(
        datetime.fromisoformat(time)
    ) == datetime.fromisoformat(earlier)


def test_local_timestamps_ignore_session_time_zone_dst(evaluate):
    dst_gap_time = dates.timestamp_literal(datetime(2025, 3, 9, 2, 30, 9, 999999))
    assert evaluate(
        dates.format_timestamp(dst_gap_time),
        dates.format_day_time(dst_gap_time),
        dates.days_between(
            dst_gap_time - dates.days(1), dst_gap_time + dates.days(0.5)
        ),
    ) == ["2025-03-09 02:30:09", "09-MAR 02:30", 1.5]


def test_extract_audit_amount_handles_malformed_json(evaluate):
    # Synthetic audit row images, deliberately corrupted for this test.
    expected_by_image = {
        '{"name":"3/4"","price":.75}': Decimal("0.75"),
        '{"price":-2.505}': Decimal("-2.51"),
        '{"price":2.50499}': Decimal("2.50"),
        '{"price":,"price":4}': None,
        '{"price":123456789}': None,
        "{}": None,
    }
    actual = evaluate(
        *(
            text.extract_audit_amount(F.lit(image), "price")
            for image in expected_by_image
        )
    )
    assert actual == list(expected_by_image.values())
