"""Test the pipeline end to end on a synthetic corpus with known bad records."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyard.llm.jobs import read_table
from tallyard.sources.scratch import stage
from tests.llm.support import documents, prose
from tests.support import values


def write_corpus(spark, data_dir, rows, benchmark_texts):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = documents(spark, enumerate(benchmark_texts)).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = prose(rng, 30)
    clean_rows = [
        (doc_id, prose(rng, 600, lang), lang, f"from {lang}")
        for doc_id, lang in enumerate(["aa", "bb"] * 15)
    ]
    bad_rows = [
        (100, None, "aa", None),
        (101, "12 345 6789", "aa", None),
        (102, clean_rows[0][1], "aa", None),
        (103, clean_rows[2][1].upper() + " ka", None, None),
        (104, f"{prose(rng, 200)} {benchmark_text} {prose(rng, 200)}", "aa", None),
    ]
    data_dir = write_corpus(spark, tmp_path, clean_rows + bad_rows, [benchmark_text])

    docs = read_table(spark, data_dir)
    ids_by_stage = {}
    columns = docs.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, data_dir))
        ids_by_stage[name] = values(docs, "doc_id")

    assert ids_by_stage["language_id"] == [*range(30), 102, 103, 104]
    assert ids_by_stage["simhash_near_dedup"] == [*range(30), 104]
    assert ids_by_stage["decontamination"] == [*range(30)]
    assert Counter(doc_id % 2 for doc_id in ids_by_stage["source_mix"]) == {
        0: 10,
        1: 20,
    }
    assert ids_by_stage["token_output"] == ids_by_stage["source_mix"]


@pytest.mark.parametrize("rows", [[], [(None, "ka lo mi", "aa", None)] * 2])
def test_run_handles_empty_input_and_null_ids(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert values(result, "doc_id", "start") == [(None, 0)][: len(rows)]


def test_run_rejects_string_ids_before_first_stage(spark, tmp_path):
    docs = spark.createDataFrame([("a", "ka lo")], "doc_id string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="need integer ids, but doc_id is string"):
        corpus_pipeline.run(spark, str(tmp_path))
