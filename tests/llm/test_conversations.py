"""Test conversation repair against a reference search over complete edit scripts.

All turns in this module are synthetic test data.
"""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyard.llm import jobs
from tallyard.llm.conversations import TurnColumns, plan_repairs, repair_conversations
from tallyard.llm.turn_decoder import ViterbiDecoder, EditCosts, TurnFeatures
from tallyard.primitives.slicing import MIN_SLICE_ROWS_SETTING
from tests.llm.plain_repairs import (
    find_min_cost_repair,
    find_turn_faults,
    sort_turns,
    reference_report,
)
from tests.support import read_rows, get_sample_data_dir, values

SCHEMA = "conv_id long, turn long, role string, text string"

# An insert is never optimal with the default costs, so also test cheap inserts and all-equal costs.
COSTS = [EditCosts(), EditCosts(4, 3, 1, 0), EditCosts(1, 1, 1, 1)]


def run_decoder(turns: list[tuple[str, str]], costs: EditCosts) -> tuple[int, str, int]:
    """Return the decoder's repair cost, edit codes and peak number of buffered turns."""
    decoder, repairs, max_buffered = ViterbiDecoder(costs), [], 0
    for turns_read, ((role, _), fault) in enumerate(
        zip(turns, find_turn_faults(turns)), start=1
    ):
        repairs += decoder.read(TurnFeatures(role[:1], fault, turns_read == len(turns)))
        max_buffered = max(max_buffered, turns_read - len(repairs))
    repairs += decoder.finish()
    return (
        sum(repair.cost for repair in repairs),
        "".join(repair.letters for repair in repairs),
        max_buffered,
    )


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(tuple(row))
    return grouped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def make_turn(conv_id: int | None, number: int) -> tuple:
        expected_role = ("user", "assistant")[number % 2]
        role = rng.choice(
            [expected_role] * 6
            + ["user", "assistant", "system", "agent", "Tool", "", None]
        )
        body = f"{'é😀 ' * 12}{rng.randrange(300)}"
        text = rng.choice(
            [f"{body}."] * 6 + [f"{body}? \n", body, f"{body}!\xa0", " \t", "", None]
        )
        return (
            conv_id,
            rng.choice([number] * 9 + [number + 3, -number, None]),
            role,
            text,
        )

    sizes = {
        0: 400,
        None: 90,
        **{conv_id: rng.randint(1, 9) for conv_id in range(1, 120)},
    }
    generated = [
        make_turn(conv_id, number)
        for conv_id, size in sizes.items()
        for number in range(size)
    ]
    long_texts = [
        (200, 0, "user", "x" * 500_000 + suffix) for suffix in ("a.", "b.", "a.")
    ]
    return [
        *generated,
        *rng.choices(generated, k=60),
        *[(0, 7, "user", "Again.")] * 150,
        *long_texts,
    ]


@pytest.mark.parametrize("costs", COSTS)
def test_decoder_finds_min_cost_edit_script(costs):
    templates = [*product(["system", "user", "assistant"], ["{}.", "{}"])]
    templates += [("tool", "{}."), ("user", "")]
    for length in range(5):
        for sequence in product(templates, repeat=length):
            turns = [(role, text.format(i)) for i, (role, text) in enumerate(sequence)]
            assert (
                run_decoder(turns, costs)[:2]
                == find_min_cost_repair(turns, costs, length < 4)[:2]
            )


def test_decoder_emits_edits_incrementally():
    rng = random.Random(2)
    turns = [
        (("user", "assistant")[i % 2], f"{i}.")
        for i in range(3000)
        if rng.random() < 0.9
    ]
    cost, edits, max_buffered = run_decoder(turns, EditCosts())
    assert (cost, edits) == find_min_cost_repair(turns, EditCosts())[
        :2
    ] and max_buffered < 30


@pytest.mark.parametrize("length", [400, 401])
def test_unresolved_tie_is_broken_by_first_edit_code(length):
    _, edits, max_buffered = run_decoder(
        [("tool", f"{i}.") for i in range(length)], EditCosts()
    )
    assert edits == "D" * (length % 2) + "R" * 400 and max_buffered >= 399


@pytest.mark.parametrize("costs", COSTS)
@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_reports_and_repaired_turns_match_reference(
    spark, rows, at_once, costs, slice_rows
):
    def run_repair(costs: EditCosts, slice_rows: int) -> tuple[list, list]:
        session = spark.newSession()
        session.conf.set(MIN_SLICE_ROWS_SETTING, slice_rows)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        turns = session.createDataFrame(rows, SCHEMA)
        report = jobs.build_repair_report(turns, turns, costs)
        return report.collect(), repair_conversations(turns, costs).collect()

    report, repaired = at_once(run_repair)
    conversations = group_by_conversation(rows)
    repaired = group_by_conversation(repaired)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: reference_report(conv_rows, costs)
        for conv_id, conv_rows in conversations.items()
    }
    for conv_id, conv_rows in conversations.items():
        expected = find_min_cost_repair(sort_turns(conv_rows), costs)[2]
        assert sorted(repaired[conv_id]) == [
            (i, *turn) for i, turn in enumerate(expected)
        ]


def test_sample_data_report_matches_reference(spark):
    data_dir = get_sample_data_dir("sf0.01")
    conversations = group_by_conversation(
        [tuple(row.values()) for row in read_rows(data_dir, "conversations")]
    )
    actual = {
        row[0]: row[1:] for row in jobs.conversation_repairs(spark, data_dir).collect()
    }
    assert actual == {
        conv_id: reference_report(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }


def test_repaired_conversations_have_valid_role_order(spark):
    repaired = jobs.repaired_conversations(
        spark, get_sample_data_dir("sf0.001")
    ).collect()
    for conv_rows in group_by_conversation(repaired).values():
        assert re.fullmatch(
            "s?(ua)+", "".join(role[0] for _, role, _ in sorted(conv_rows))
        )
    assert repaired


def test_supports_custom_column_names_and_colliding_extra_columns(spark):
    rows = [
        ("a", 1, "user", "Hi."),
        ("a", 2, "user", "Hello!"),
        ("a", 5, "assistant", "And th"),
    ]
    turns = spark.createDataFrame(
        rows, "chat string, step int, speaker string, said string"
    )
    turns = turns.withColumns(
        dict.fromkeys(["text", "copies", "fault", "_slice"], F.lit("mine"))
    )
    columns = TurnColumns("chat", "step", "speaker", "said")
    repaired = repair_conversations(turns, columns=columns)
    assert repaired.columns == list(columns)
    assert values(repaired) == [
        ("a", 0, "user", "Hi."),
        ("a", 1, "assistant", "Hello!"),
    ]
    plan = plan_repairs(turns, columns=columns)
    assert sorted(plan.select("turn", "fault", "gap", "edits").collect()) == [
        (1, None, 0, "K"),
        (2, None, 0, "R"),
        (5, "truncated", 2, "D"),
    ]


def test_handles_empty_tables_missing_conversations_and_extreme_turn_numbers(spark):
    turns = spark.createDataFrame(
        [(1, -(2**63), "user", ""), (1, 2**63 - 1, "user", "")], SCHEMA
    )
    empty_df = turns.where("turn = 0")
    empty_digest = sha256().hexdigest()
    assert repair_conversations(empty_df).isEmpty()
    assert jobs.build_repair_report(empty_df, empty_df).isEmpty()
    assert values(jobs.build_repair_report(empty_df, turns)) == [
        (1, *[0] * 6, "", empty_digest)
    ]
    assert values(jobs.build_repair_report(turns, turns)) == [
        (1, None, 2, 0, 0, 1, 4, "DD", empty_digest)
    ]


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)
