"""Test substring deduplication against a reference that tracks every seen window in a set."""

import random

import duckdb
import pytest

from tallyard.catalog import get_equivalent_sql
from tallyard.llm import jobs
from tallyard.llm.blocks import FAN_OUT_SETTING
from tallyard.llm.repeats import remove_repeats
from tallyard.primitives.keyed import MAX_BROADCAST_SETTING
from tallyard.session import settings
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, documents, split_words
from tests.support import assert_same_rows, get_sample_data_dir, values

# Simulate a large input: many Arrow batches, bucketing over several shuffles, and no broadcast.
LARGE_SCALE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2000,
    FAN_OUT_SETTING: 3,
    MAX_BROADCAST_SETTING: 0,
}


def reference_remove_repeats(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id] = len(words), len(removed_positions), kept_text
    return results


@pytest.mark.parametrize(
    ("window", "chosen"), [(20, {}), (20, LARGE_SCALE_SETTINGS), (7, {}), (1, {})]
)
def test_remove_repeats_matches_reference(spark, window, chosen):
    rng = random.Random(window)
    shared_words = [str(n) for n in range(400)]
    texts = [*EDGE_CASE_TEXTS, "la " * 70, "tick tock " * 25]
    for _ in range(80):
        words = []
        for _ in range(rng.randint(1, 3)):
            words += [f"w{rng.getrandbits(30)}" for _ in range(rng.randrange(12))]
            words += shared_words[rng.randrange(400) :][: window + rng.randint(-2, 4)]
        texts.append(rng.choice(" \n").join(words))
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    with settings(spark, chosen):
        cleaned = remove_repeats(documents(spark, rows), window=window)
        assert index_by_doc_id(
            cleaned, "n_words", "n_removed", "kept_text"
        ) == reference_remove_repeats(rows, window)


def test_detects_full_window_at_any_offset_and_ignores_shorter_matches(spark):
    def make_text(offset, passage_id, length):
        passage_words = [f"{passage_id}:{n}" for n in range(length)]
        return " ".join(
            [f"x{random.getrandbits(40)}" for _ in range(offset)] + passage_words
        )

    cases = [
        (original_offset, copy_offset, n)
        for original_offset in range(10)
        for copy_offset in range(10)
        for n in (19, 20)
    ]
    originals = [
        (i, make_text(original_offset, i, n))
        for i, (original_offset, _, n) in enumerate(cases)
    ]
    copies = [
        (1000 + i, make_text(copy_offset, i, n))
        for i, (_, copy_offset, n) in enumerate(cases)
    ]
    actual = index_by_doc_id(
        remove_repeats(documents(spark, originals + copies, partitions=8)), "repeats"
    )
    assert {doc_id: spans for doc_id, spans in actual.items() if spans} == {
        1000 + i: [(copy_offset, copy_offset + 20)]
        for i, (_, copy_offset, n) in enumerate(cases)
        if n == 20
    }


def test_keeps_first_occurrence_among_duplicate_rows_with_null_ids_last(spark):
    text = " ".join(map(str, range(30)))
    cleaned = remove_repeats(
        documents(spark, [(None, text), (4, text), (4, text), (8, text)])
    )
    assert set(values(cleaned, "doc_id", "n_removed")) == {
        (4, 0),
        (4, 30),
        (8, 30),
        (None, 30),
    }


def test_job_matches_equivalent_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_equivalent_sql(jobs.substring_dedup)).fetchall()
    assert_same_rows(jobs.substring_dedup(spark, data_dir).collect(), expected)
