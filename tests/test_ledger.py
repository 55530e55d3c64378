"""Test the sliced ledger against a sequential reference implementation."""

from decimal import Decimal
from random import Random

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyard.primitives import ledger
from tallyard.primitives.ordered import OrderedGroups
from tallyard.session import settings
from tests.support import values

pytestmark = pytest.mark.usefixtures("tiny_slices")

Entry = tuple[int | None, int | None]


def draws(*quantities: int) -> list[Entry]:
    return [(-quantity, quantity) for quantity in quantities]


def assert_ledger_matches_reference(
    spark, accounts: list[tuple[int | None, list[Entry]]]
) -> None:
    """Assert that Spark and a sequential loop compute the same balances.

    Each account is an opening balance and a list of (change, required balance) entries.
    """
    rows, expected = [], []
    for account_id, (opening_balance, entries) in enumerate(accounts):
        balance = opening_balance
        for seq, (change, required_balance) in enumerate(entries):
            balance_before = balance
            if balance is not None and (
                required_balance is None or balance >= required_balance
            ):
                balance += change or 0
            rows.append((account_id, seq, opening_balance, change, required_balance))
            expected.append((account_id, seq, balance_before, balance))
    Random(0).shuffle(rows)
    entries_df = spark.createDataFrame(
        rows, "account int, turn int, o int, c int, n int"
    )
    groups = OrderedGroups.of(entries_df, ["account"], ["turn"])
    posted_df = ledger.post_entries(
        groups, *(F.col(name).cast("decimal(10,2)") for name in "ocn")
    )
    assert (
        values(posted_df, "account", "turn", "stock_before", "stock_after") == expected
    )


def test_rejected_entry_does_not_block_later_smaller_entry(spark):
    assert_ledger_matches_reference(
        spark, [(10, draws(6, 7, 3)), (-1, draws(1)), (None, draws(*[1] * 20))]
    )


def test_balances_are_exact_to_two_decimal_places(spark):
    entries_df = spark.range(3).select(F.lit(1).alias("account"), "id")
    tenth = F.lit(Decimal("0.10"))
    groups = OrderedGroups.of(entries_df, ["account"], ["id"])
    posted_df = ledger.post_entries(
        groups, opening=tenth * 3, change=-tenth, needs=tenth
    )
    assert values(posted_df, "stock_after") == [
        Decimal("0"),
        Decimal("0.1"),
        Decimal("0.2"),
    ]


def test_downstream_filter_does_not_change_balances(spark):
    entries_df = spark.range(20).select(F.lit(1).alias("account"), "id")
    groups = OrderedGroups.of(entries_df, ["account"], ["id"])
    posted_df = ledger.post_entries(
        groups, opening=F.lit(50), change=F.lit(-1), needs=F.lit(1)
    )
    assert values(posted_df.where("id = 19"), "stock_after") == [30]
    assert values(
        posted_df.join(spark.range(19, 20), "id", "left_semi"), "stock_after"
    ) == [30]


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Return a list that records the number of slices replayed in each pass."""
    slice_counts = []
    original_try_slices = ledger._try_slices

    def spy_try_slices(entries):
        trials = original_try_slices(entries)
        slice_counts.append(len(trials))
        return trials

    monkeypatch.setattr(ledger, "_try_slices", spy_try_slices)
    return slice_counts


def test_depleted_account_converges_in_few_passes(spark, passes):
    rng = Random(1)
    quantities = [rng.choice([10**6, *range(1, 60)]) for _ in range(3000)]
    assert_ledger_matches_reference(spark, [(40_000, draws(*quantities))])
    assert 1 < len(passes) <= 4


def test_work_stays_linear_when_each_slice_depends_on_the_previous(spark, passes):
    worst_case_quantities = [
        quantity for step in range(80) for quantity in (1, 100 - step)
    ]
    assert_ledger_matches_reference(spark, [(100, draws(*worst_case_quantities))])
    slice_count = passes[0]
    assert len(passes) > slice_count / 2 > 10 and sum(passes) < 7 * slice_count


@pytest.mark.parametrize("size", [1, 33, 1025, 300_000])
def test_sequential_steps_scale_with_accepted_entries_for_depleted_account(
    monkeypatch, size
):
    def spy_one_by_one(settler, start, end, balance):
        step_counts.append(end - start)
        return original_one_by_one(settler, start, end, balance)

    step_counts = []
    original_one_by_one = ledger._SequentialSettler._one_by_one
    monkeypatch.setattr(ledger._SequentialSettler, "_one_by_one", spy_one_by_one)
    quantities = np.random.default_rng(size).integers(1000, 2000, size)
    quantities[7::5000] = 3
    account_start_mask = np.arange(size) % 200_000 == 0
    opening_balances = np.full(size, 100)
    expected, balance, accepted_count = [], 0, 0
    for is_account_start, quantity in zip(
        account_start_mask.tolist(), quantities.tolist()
    ):
        expected.append(balance := 100 if is_account_start else balance)
        balance, accepted_count = balance - quantity * (
            quantity <= balance
        ), accepted_count + (quantity <= balance)
    assert (
        ledger.compute_balances_before(
            account_start_mask, opening_balances, -quantities, quantities, 0
        ).tolist()
        == expected
    )
    assert sum(step_counts) <= ledger._FAN_OUT * (accepted_count + 2)


def test_balances_carry_across_arrow_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert_ledger_matches_reference(
            spark, [(30, draws(*range(12, 0, -1))), (5, draws(2, 2, 2))]
        )


ENTRIES = st.one_of(
    st.integers(1, 40).map(lambda quantity: (-quantity, quantity)),
    st.tuples(st.none() | st.integers(-30, 60), st.none()),
)


@search_settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(
    st.lists(
        st.tuples(st.integers(-20, 200), st.lists(ENTRIES, min_size=20)), max_size=3
    )
)
def test_arbitrary_credits_and_debits_match_reference(spark, accounts):
    assert_ledger_matches_reference(spark, accounts)
