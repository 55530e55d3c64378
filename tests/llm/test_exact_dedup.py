"""Test exact deduplication against a dict-based reference, with and without a history."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyard.catalog import get_equivalent_sql
from tallyard.llm import digest_index, jobs
from tallyard.llm.digest_index import DigestIndex
from tallyard.llm.exact_dedup import drop_exact_duplicates, exact_groups
from tallyard.llm.perfect_hash import PerfectHash
from tallyard.primitives.keyed import MAX_BROADCAST_SETTING
from tallyard.session import settings
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, index_by_doc_id, documents
from tests.support import assert_same_rows, get_sample_data_dir, values

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def generate_rows(seed: int, ids: range) -> list[tuple[int, str | None]]:
    """Generate skewed rows: about a third share one text, and many others differ only in case."""
    rng = random.Random(seed)

    def random_text() -> str | None:
        word = "".join(rng.choices("aAbBéÉ", k=rng.randint(1, 4)))
        return rng.choice(
            [
                "Common",
                word,
                word if rng.random() < 0.9 else rng.choice(EDGE_CASE_TEXTS),
            ]
        )

    return [(doc_id, random_text()) for doc_id in ids]


def reference_duplicate_groups(
    rows: list[tuple], history: list[tuple] = ()
) -> dict[int, tuple]:
    history_ids = {ascii_lower(text): doc_id for doc_id, text in history}
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    groups = [
        (history_ids.get(text, max(group)), group)
        for text, group in ids_by_text.items()
    ]
    return {
        doc_id: (keep_id, len(group), doc_id == keep_id)
        for keep_id, group in groups
        for doc_id in group
    }


@pytest.fixture
def colliding_digests(monkeypatch):
    """Force hash collisions by giving all texts of the same length the same digest."""
    length_digest = staticmethod(
        lambda text: F.unhex(F.sha2(F.length(text).cast("string"), 256))
    )
    monkeypatch.setattr(DigestIndex, "digest_of", length_digest)


@pytest.mark.parametrize("size", [0, 1, 2, 33, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.zeros((size, 4), np.uint64)
    keys[:, 3] = np.arange(size, dtype=np.uint64) << 40
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.bits) <= 3.5 * size + 256
    assert perfect_hash.slots(keys + 1).max(initial=-1) < max(size, 1)


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 4), np.uint64))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_duplicate_groups_match_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(digest_index, "DIGESTS_PER_SHARD", 20)
    rows = generate_rows(1, range(-300, 300))
    with settings(spark, {MAX_BROADCAST_SETTING: broadcast_bytes}):
        groups = exact_groups(documents(spark, rows))
    assert index_by_doc_id(groups, *RESULT_COLUMNS) == reference_duplicate_groups(rows)
    digests = {
        doc_id: sha256(ascii_lower(text).encode()).hexdigest() for doc_id, text in rows
    }
    assert index_by_doc_id(groups, "text_sha256") == digests


def test_persisted_index_matches_only_texts_in_history(spark, out_dir):
    old_rows = generate_rows(2, range(100))
    new_rows = generate_rows(3, range(100, 400))
    history = documents(spark, old_rows)
    expected = reference_duplicate_groups(new_rows, old_rows)
    DigestIndex.build(history, out_dir)
    index = DigestIndex.load(spark, out_dir)
    assert (
        index_by_doc_id(
            exact_groups(documents(spark, new_rows), index, history), *RESULT_COLUMNS
        )
        == expected
    )
    assert {kept for _, size, kept in expected.values() if size > 1} == {False, True}

    digests = [
        (doc_id, doc_id, sha256(ascii_lower(text).encode()).digest())
        for doc_id, text in new_rows
    ]
    probes = spark.createDataFrame(digests, "key long, id long, digest binary")
    assert {
        row.key: (row.known, row.locator) for row in index.look_up(probes).collect()
    } == {
        doc_id: (True, keep_id) if keep_id < 100 else (False, None)
        for doc_id, (keep_id, *_) in expected.items()
    }
    combined_groups = exact_groups(documents(spark, old_rows + new_rows), index)
    assert index_by_doc_id(
        combined_groups, *RESULT_COLUMNS
    ) == reference_duplicate_groups(old_rows + new_rows, old_rows)


@pytest.mark.usefixtures("colliding_digests")
def test_digest_collisions_are_resolved_by_byte_comparison(spark):
    rows = generate_rows(4, range(300))
    assert index_by_doc_id(
        exact_groups(documents(spark, rows)), *RESULT_COLUMNS
    ) == reference_duplicate_groups(rows)
    history = documents(spark, [(0, "abc")])
    new_rows = [(1, "ABC"), (2, "xyz"), (3, "XYZ"), (4, "rst")]
    assert values(
        drop_exact_duplicates(documents(spark, new_rows), None, history), "doc_id"
    ) == [3, 4]


def test_keeps_text_when_indexed_document_was_deleted_or_changed(spark):
    index = DigestIndex.build(
        documents(spark, [(1, "gone"), (2, "changed"), (3, "same")])
    )
    history = documents(spark, [(2, "another"), (3, "same")])
    new_docs = documents(
        spark, [(11, "gone"), (12, "gone"), (13, "changed"), (3, "same")]
    )
    assert values(drop_exact_duplicates(new_docs, index, history), "doc_id") == [12, 13]


def slots(spark, index: DigestIndex) -> dict[bytes, int | None]:
    rows = index.entries(spark, LongType()).collect()
    assert len({bytes(row.digest) for row in rows}) == len(rows)
    return {bytes(row.digest): row.id for row in rows}


def test_incremental_index_stores_each_text_once_across_crawls(spark, monkeypatch):
    monkeypatch.setattr(digest_index, "DIGESTS_PER_SHARD", 5)
    history_rows = []
    initial_index = index = DigestIndex.build(documents(spark, history_rows))
    for seed in range(2):
        crawl = generate_rows(seed, range(150 * seed, 150 * seed + 150))
        new_docs = drop_exact_duplicates(
            documents(spark, crawl), index, documents(spark, history_rows)
        )
        expected = reference_duplicate_groups(crawl, history_rows)
        history_rows += [row for row in crawl if expected[row[0]][-1]]
        index = index.updated(new_docs)
    assert slots(spark, index) == {
        sha256(ascii_lower(text).encode()).digest(): doc_id
        for doc_id, text in history_rows
    }
    assert index.shards > initial_index.shards and not slots(spark, initial_index)


def test_index_update_drops_entries_of_removed_and_changed_documents(spark, out_dir):
    history = [
        (1, "gone"),
        (2, "changed"),
        (3, "same"),
        (9, "moved"),
        (None, "nameless"),
    ]
    added = documents(
        spark, [(2, "another"), (4, "MOVED"), (5, None), (6, ""), (6, "")]
    )
    removed = documents(spark, [(1,), (None,), (77,)]).select("doc_id")
    DigestIndex.build(documents(spark, history)).updated(
        added, out_dir, removed=removed
    )
    expected = {b"another": 2, b"same": 3, b"moved": 4, b"": 6}
    actual = slots(spark, DigestIndex.load(spark, out_dir))
    assert actual == {
        sha256(text).digest(): doc_id for text, doc_id in expected.items()
    }


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (None, "A"),
        (4, "a"),
        (5, "b"),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated = values(
        drop_exact_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert Counter(deduplicated) == Counter([(5, "a"), (5, "b"), (None, "c")])


def test_supports_case_sensitive_matching_and_string_ids(spark):
    docs = spark.createDataFrame(
        [("x", "a"), ("y", "A"), ("z", "a")], "url string, body string"
    )
    column_kwargs = {"id_col": "url", "text_col": "body"}
    index = DigestIndex.build(docs, fold_case=False, **column_kwargs)
    assert values(drop_exact_duplicates(docs, index, **column_kwargs), "url") == [
        "y",
        "z",
    ]


def test_job_matches_equivalent_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_equivalent_sql(jobs.exact_duplicates)).fetchall()
    assert_same_rows(jobs.exact_duplicates(spark, data_dir).collect(), expected)
