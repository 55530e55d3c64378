"""Test the per-document reports on a corpus small enough to verify by hand."""

import math
import zlib
from hashlib import sha256

import pytest
from xxhash import xxh64_hexdigest

from tallyard.cli import main
from tallyard.llm import jobs
from tallyard.llm.__main__ import REPORTS
from tallyard.sources.store import Store
from tests.llm.support import index_by_doc_id, documents

# The email and IP addresses are synthetic test data.
ROWS = [
    (1, "É B\tc", "aa", "x"),
    (2, None, None, None),
    (3, "É b c", "aa", "x"),
    (4, "😀 1.2.3.4@a.example", "bb", "y"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_simhash_fingerprints_are_sixteen_hex_digits(spark, folder):
    shingle_hash = xxh64_hexdigest("É b c".encode(), 42)
    assert index_by_doc_id(
        jobs.simhash_groups(spark, folder), "fingerprint", "component_id"
    ) == {
        1: (shingle_hash, 1),
        2: ("0" * 16, 2),
        3: (shingle_hash, 1),
        4: (xxh64_hexdigest(ROWS[3][1].encode(), 42), 4),
    }


def test_short_text_has_one_chunk_and_null_text_has_none(spark, folder):
    actual = index_by_doc_id(jobs.chunk_fingerprints(spark, folder), "fingerprint")
    assert (
        [chunk & 0xFFFF for chunk in actual[1]] == [6]
        and actual[1] != actual[3]
        and actual[2] == []
    )


def test_pii_spans_use_code_point_offsets_and_sort_by_start_and_kind(spark, folder):
    report = jobs.personal_data_spans(spark, folder)
    actual = index_by_doc_id(
        report, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    spans = "email:2:19,ip:2:9"
    assert actual[4] == (1, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans)
    assert actual[2] == (0, 0, 0, 0, sha256(b"").hexdigest(), "")


def test_sizes_and_checksums_are_computed_on_utf8_bytes(spark, folder):
    encoded = {row[0]: (row[1] or "").encode() for row in ROWS}
    assert index_by_doc_id(
        jobs.shard_assignments(spark, folder), "size", "text_crc32"
    ) == {doc_id: (len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()}


def test_benchmark_overlaps_report_item_id_and_word_range(spark, tmp_path):
    item_text = " ".join("abcdefghijklmno")
    rows = [(1, f"Question: {item_text}"), (2, item_text[:20])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = documents(spark, [(7, item_text)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    report = jobs.benchmark_overlaps(spark, str(tmp_path))
    assert sorted(report.collect()) == [
        (1, True, 1, 15, "7:1:16"),
        (2, False, 0, 0, ""),
    ]


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_id = next(n for n in range(100) if zlib.crc32(str(n).encode()) % 7 == 2)
    rows = [(held_out_id, "a new"), (-1, "A a b")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = jobs.language_model_scores(spark, str(tmp_path))
    actual = index_by_doc_id(
        report, "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual[held_out_id] == (
        True,
        3,
        2,
        4,
        pytest.approx(math.log10(3 * 1 * 2 / 8**3)),
    )


def test_cli_publishes_report(spark, folder, out_dir):
    arguments = ["source_mix", folder, "--output", out_dir, "--show", "0"]
    main(arguments, {job.__name__: job for job in REPORTS})
    report = Store(spark, out_dir).read("source_mix")
    actual = index_by_doc_id(report, "size", "source_size", "target", "taken")
    assert actual[2] == (0, 0, 0, 0) and actual[4] == (2, 2, pytest.approx(16 / 3), 6)
    assert sorted([actual[1], actual[3]]) == [
        (3, 6, pytest.approx(8 / 3), sampled_size) for sampled_size in (0, 3)
    ]


def test_each_crawl_is_deduplicated_against_previous_crawls(spark, tmp_path):
    crawls = [
        {1: "a", 2: "A", 3: None},
        {4: "a", 5: "b", 6: "", 7: "B"},
        {8: "A", 9: "b", 10: "c"},
    ]
    results, history_kwargs = [], {}
    for i, crawl in enumerate(crawls):
        crawl_dir = f"{tmp_path}/crawl-{i}"
        out_dir = f"{tmp_path}/kept-{i}"
        documents(spark, crawl.items()).write.parquet(f"{crawl_dir}/documents.parquet")
        results.append(
            index_by_doc_id(
                jobs.new_documents(spark, crawl_dir, out_dir, **history_kwargs), "text"
            )
        )
        history_kwargs = {
            "history_dir": f"{tmp_path}/kept-*",
            "index_dir": f"{out_dir}/index",
        }
    assert results == [{2: "A", 3: None}, {7: "B"}, {10: "c"}]
    with pytest.raises(ValueError, match="give both"):
        jobs.new_documents(spark, crawl_dir, index_dir=history_kwargs["index_dir"])
