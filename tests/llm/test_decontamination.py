"""Test spaced-seed matching against a brute-force comparison of every window and benchmark item."""

import random
from itertools import combinations

import pytest

from tallyard.llm import decontamination
from tallyard.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tallyard.primitives.keyed import MAX_BROADCAST_SETTING
from tallyard.session import settings
from tests.llm.support import index_by_doc_id, documents
from tests.support import values

BENCHMARK_ITEM_WORDS = "which of these rivers flows north through nine countries before it reaches the sea".split()


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_matching_windows(
    words: list[str], items: list[list[str]]
) -> set[tuple[int, int, int]]:
    """Return (start, end, item_id) for every window that matches a benchmark item."""
    matches = set()
    for item_id, item in enumerate(items):
        length = min(len(item), 13)
        max_mismatches = 2 if length == 13 else 1 if length >= 10 else 0
        matches |= {
            (start, start + length, item_id)
            for start in range(len(words) - length + 1)
            for offset in range(len(item) - length + 1)
            if sum(
                a != b for a, b in zip(words[start:], item[offset : offset + length])
            )
            <= max_mismatches
            and (length >= 5 or words == item)
        }
    return matches


def covered_positions(spans) -> set[tuple[int, int]]:
    return {
        (position, item_id)
        for start, end, item_id in spans
        for position in range(start, end)
    }


def generate_contaminated_texts(
    rng: random.Random, items: list[list[str]], count: int
) -> list[list[str]]:
    """Generate texts of one or two items with random word substitutions and optional filler."""

    def make_segment() -> list[str]:
        item = [
            word if rng.random() > 0.12 else "x"
            for word in rng.choice(items)[rng.randrange(2) :]
        ]
        return [*rng.choices("abcde", k=rng.choice([0, 0, 3, 8])), *item]

    return [make_segment() + make_segment() * rng.randrange(2) for _ in range(count)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_overlaps_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(broadcast_bytes)
    items = [
        rng.choices("abcde", k=length)
        for length in (1, 3, 5, 6, 7, 9, 10, 12, 13, 20, 30)
    ]
    texts = generate_contaminated_texts(rng, items, 200)
    expected = [
        covered_positions(reference_matching_windows(words, items)) for words in texts
    ]
    assert 60 < sum(map(bool, expected)) < 170

    docs = documents(spark, enumerate(map(" ".join, texts)))
    with settings(spark, {MAX_BROADCAST_SETTING: broadcast_bytes}):
        flagged = flag_contaminated(
            docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
        )
        actual = index_by_doc_id(flagged, "contaminated", "overlaps", "overlap_words")
    for doc_id, positions in enumerate(expected):
        contaminated, spans, count = actual[doc_id]
        assert (contaminated, covered_positions(spans), count) == (
            bool(positions),
            positions,
            len(dict(positions)),
        )
        assert len(spans) == sum(
            (position - 1, item_id) not in positions for position, item_id in positions
        )


@pytest.mark.parametrize("crowd", [0, 2])
def test_grouping_items_into_classes_preserves_all_matches(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "CROWD", crowd)
    rng = random.Random(crowd)
    items = [
        BENCHMARK_ITEM_WORDS[: rng.choice([5, 8, 11, 14])] + rng.choices("abc", k=n % 4)
        for n in range(24)
    ]
    texts = generate_contaminated_texts(rng, items, 60)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    hits, members = find_overlaps(
        docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    matches = (
        hits.join(members, "passage")
        .select("doc_id", "start", "end", "item_id")
        .distinct()
    )
    expected = {
        (n, *window)
        for n, words in enumerate(texts)
        for window in reference_matching_windows(words, items)
    }
    assert set(matches.collect()) == expected and len(expected) > 200


def test_hit_count_does_not_grow_with_items_sharing_a_template(spark):
    template = " ".join([*BENCHMARK_ITEM_WORDS, "answer", "in", "full"])
    docs = documents(spark, [(n, f"{template} reply {n} goes here") for n in range(30)])
    few_items, many_items = (
        [(n, f"{template} q{n} r{n} s{n}") for n in range(size)] for size in (20, 200)
    )
    hit_counts = [
        find_overlaps(docs, make_benchmark_df(spark, items)).hits.count()
        for items in (few_items, many_items)
    ]
    flagged = flag_contaminated(docs, make_benchmark_df(spark, many_items))
    assert (
        hit_counts[0] == hit_counts[1]
        and values(flagged, "overlaps") == [[(0, 19, 0)]] * 30
    )


def test_detects_short_and_unspaced_items_and_counts_only_overlapping_words(spark):
    chinese = "".join(
        random.Random(1).choices("的一是在不了有和人这中大为上个国我以要他", k=200)
    )
    question = "What is the capital of Peru?"
    long_item = " ".join(BENCHMARK_ITEM_WORDS[:13])
    items = make_benchmark_df(
        spark, enumerate([question, chinese, long_item, "Yes, always"])
    )
    expected = {
        question: 6,
        f"Quiz: {question} Lima.": 6,
        f"题目：{chinese[:99]}错{chinese[100:]}。": 200,
        f"{long_item} {'clean ' * 1000}{long_item}": 26,
        "yes always": 2,
        "It is, yes, always so.": 0,
    }
    flagged = flag_contaminated(documents(spark, enumerate(expected)), items)
    assert dict(values(flagged, "text", "overlap_words")) == expected


def test_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else BENCHMARK_ITEM_WORDS[i] for i in range(13))
        for positions in substitutions
    ]
    items = make_benchmark_df(spark, [(0, " ".join(BENCHMARK_ITEM_WORDS[:13]))])
    flagged = flag_contaminated(documents(spark, enumerate(texts)), items)
    assert index_by_doc_id(flagged, "contaminated") == {
        n: len(positions) == 2 for n, positions in enumerate(substitutions)
    }


def test_ignores_case_and_punctuation_and_drops_only_contaminated_rows(spark):
    item = " ".join(BENCHMARK_ITEM_WORDS)
    uppercase_item = " | ".join(BENCHMARK_ITEM_WORDS).upper()
    rows = [(1, f"Q: {uppercase_item}?"), (1, "clean"), (None, f"«{item}»"), (2, None)]
    items = make_benchmark_df(spark, [(None, item), (None, item), (7, None), (8, "")])
    assert set(values(drop_contaminated(documents(spark, rows), items), "text")) == {
        "clean",
        None,
    }


def test_overlaps_do_not_span_documents(spark):
    docs = documents(
        spark,
        enumerate(
            [" ".join(BENCHMARK_ITEM_WORDS[:9]), " ".join(BENCHMARK_ITEM_WORDS[9:])]
        ),
        partitions=1,
    )
    assert (
        drop_contaminated(
            docs, make_benchmark_df(spark, [(0, " ".join(BENCHMARK_ITEM_WORDS))])
        ).count()
        == 2
    )


def test_empty_benchmark_flags_no_documents(spark):
    docs = documents(spark, [(0, " ".join(BENCHMARK_ITEM_WORDS))])
    assert values(
        flag_contaminated(docs, make_benchmark_df(spark, [])), "contaminated"
    ) == [False]


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("111111",))
