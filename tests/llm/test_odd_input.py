"""Test the shared operator contract on nulls, duplicates, column name conflicts and empty tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tallyard.llm import jobs
from tallyard.llm.alignment import align_tokens, count_links, score_links
from tallyard.llm.chunk_fingerprints import add_fingerprints
from tallyard.llm.decontamination import flag_contaminated
from tallyard.llm.exact_dedup import exact_groups
from tallyard.llm.kneser_ney import score_texts, train_ngram_model
from tallyard.llm.language_id import identify_languages, train_language_model
from tallyard.llm.mixing import plan_mix
from tallyard.llm.repeats import remove_repeats
from tallyard.llm.sanitisation import sanitise
from tallyard.llm.sharding import SlotMap, assign_shards, rebalance, record_key
from tallyard.llm.simhash import near_duplicate_groups
from tallyard.llm.token_shards import write_token_shards
from tallyard.sources.scratch import staging_scope
from tests.llm.support import DOCUMENTS, EDGE_CASE_TEXTS, documents, prose
from tests.support import get_sample_data_dir


def sharded(docs):
    return assign_shards(
        docs, rebalance(SlotMap.initial(8), docs, record_key()), record_key()
    )


def aligned(docs):
    with_links = align_tokens(docs, jobs.load_default_tokenizer_pair())
    return score_links(with_links, count_links(with_links))


# Operator name -> (transform, columns it adds).
OPERATORS = {
    "language": (
        lambda docs: identify_languages(docs, train_language_model(docs)),
        ["lang_pred", "score", "languages"],
    ),
    "chunks": (add_fingerprints, ["fingerprint"]),
    "simhash": (near_duplicate_groups, ["fingerprint", "component_id"]),
    "sanitise": (sanitise, ["spans", "sanitised_text"]),
    "shards": (sharded, ["virtual_slot", "spread", "shard"]),
    "overlaps": (
        lambda docs: flag_contaminated(docs, docs.where(F.length("text") < 1000)),
        ["contaminated", "overlaps", "overlap_words"],
    ),
    "scores": (
        lambda docs: score_texts(docs, train_ngram_model(docs)),
        ["n_tokens", "n_known", "base_score", "score", "perplexity"],
    ),
    "repeats": (remove_repeats, ["repeats", "n_words", "n_removed", "kept_text"]),
    "mix": (
        lambda docs: plan_mix(docs, jobs.build_cyclic_weights(docs)),
        ["size", "source_size", "target", "copies"],
    ),
    "alignment": (
        aligned,
        [
            "ids_a",
            "ids_b",
            "groups",
            "overlaps",
            "links",
            "n_links",
            "n_best",
            "count_sum",
        ],
    ),
    "exact": (exact_groups, ["keep_id", "group_size", "kept", "text_sha256"]),
}
NULLABLE_COLUMNS = {"component_id", "sanitised_text"}

INTERNAL_COLUMN_NAMES = "key id count term seed item_id weight block a.b _slice".split()
CONFLICTING_COLUMNS = sorted(
    {
        *INTERNAL_COLUMN_NAMES,
        *(name for _, added_columns in OPERATORS.values() for name in added_columns),
    }
)


def make_docs_with_conflicting_columns(spark, rows):
    return documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    text = prose(rng, 40)
    return [
        *(
            (doc_id, edge_case, "aa", "web")
            for doc_id, edge_case in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(50, text, "aa", "web")] * 2,
        (50, "another text under the same id", None, None),
        *[(None, text, "bb", None)] * 2,
        (None, None, None, None),
        (2**63 - 1, prose(rng, 150_000), "aa", "books"),
        (-(2**63), "x" * 500_000, "bb", "books"),
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_populates_output_columns(
    spark, odd_rows, at_once, name
):
    docs = make_docs_with_conflicting_columns(spark, odd_rows)
    added_columns = OPERATORS[name][1]
    result = at_once(lambda name: OPERATORS[name][0](docs).toArrow())
    rows = result.to_pylist()
    assert result.column_names == docs.columns
    assert Counter(tuple(map(row.get, DOCUMENTS.names)) for row in rows) == Counter(
        odd_rows
    )
    for row in rows:
        assert {
            column for column in CONFLICTING_COLUMNS if row[column] != "mine"
        } == set(added_columns)
        assert {
            column for column in added_columns if row[column] is None
        } <= NULLABLE_COLUMNS


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_empty_result_for_empty_input(spark, at_once, name):
    assert (
        at_once(
            lambda name: OPERATORS[name][0](
                make_docs_with_conflicting_columns(spark, [])
            ).collect()
        )
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_input_with_only_null_and_empty_texts(spark, at_once, name):
    docs = make_docs_with_conflicting_columns(spark, [(0, None, "aa"), (1, "")])
    assert len(at_once(lambda name: OPERATORS[name][0](docs).collect())) == 2


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_cleans_up_staging_tables_except_its_result(spark, at_once, name):
    def count_staging_tables(name):
        with staging_scope() as staging_dirs:
            assert len(OPERATORS[name][0](docs).collect()) == len(EDGE_CASE_TEXTS)
            return len(staging_dirs)

    docs = make_docs_with_conflicting_columns(spark, enumerate(EDGE_CASE_TEXTS))
    # The weights passed to the mix operator are also a staging table.
    assert at_once(count_staging_tables) <= (2 if name == "mix" else 1)


def test_token_shards_handle_edge_case_rows_and_empty_input(spark, odd_rows):
    for rows in (odd_rows, []):
        shards = write_token_shards(
            make_docs_with_conflicting_columns(spark, rows), jobs.load_default_encoder()
        )
        stored_id_counts = Counter(
            row.doc_id for row in jobs.compute_token_checksums(shards).collect()
        )
        assert stored_id_counts == Counter(row[0] for row in rows)


@pytest.mark.parametrize("name", dict(STAGES))
def test_pipeline_stage_handles_edge_case_rows(spark, odd_rows, at_once, name):
    docs = make_docs_with_conflicting_columns(spark, odd_rows)
    data_dir = get_sample_data_dir("sf0.001")
    result = at_once(lambda name: dict(STAGES)[name](spark, docs, data_dir).toArrow())
    id_counts = Counter(result["doc_id"].to_pylist())
    if name != "token_output":
        assert result.column_names == docs.columns
        assert all(
            set(result[column].to_pylist()) == {"mine"}
            for column in CONFLICTING_COLUMNS
        )
    blank_doc_count = id_counts[0] + id_counts[1] + id_counts[2]
    assert blank_doc_count == {
        "language_id": 0,
        "simhash_near_dedup": 1,
        "source_mix": 0,
    }.get(name, 3)
    assert id_counts[50] == {"simhash_near_dedup": 2, "source_mix": 9}.get(name, 3)
