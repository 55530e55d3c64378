"""Test the persisted Kneser-Ney model against a dict-based version of the textbook recursion."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tallyard.llm import blocks, kneser_ney, ngram_counts
from tallyard.llm.hash_arrays import CountsWriter, MappedCounts, read_bucket
from tallyard.llm.kneser_ney import (
    NgramModel,
    discounts,
    score_texts,
    train_ngram_model,
)
from tallyard.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_doc_id,
    documents,
    split_words,
)
from tests.support import values

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.uses = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *discounts([counts_of_counts[n] for n in range(1, 5)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.probability = cache(self.probability)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.uses) + 1)
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.followers[ngram[:-1]]
        if not next_counts:
            return lower_order_prob
        order_discounts = self.discounts[len(ngram)]
        ngram_count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            order_discounts[min(count, 3)] for count in next_counts.values()
        )
        return (
            ngram_count
            - order_discounts[min(ngram_count, 3)]
            + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def figures(self, text):
        unigram_counts = [self.uses[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.uses.total() + len(self.uses) + 1
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(unigram_counts), sum(map(bool, unigram_counts)), base_score, score


def generate_markov_texts(seed: int, count: int) -> list[str]:
    """Generate texts in which each word is usually determined by the previous two."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [0, 0]
        for _ in range(rng.randrange(40)):
            likely_word = (3 * words[-1] + words[-2] + 1) % 20
            words.append(
                likely_word if rng.random() < 0.8 else int(rng.paretovariate(0.4))
            )
        texts.append(" ".join(rng.choice("wW") + str(word) for word in words[2:]))
    return texts


RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference(spark, at_once, order):
    def train_and_score(order):
        model = train_ngram_model(documents(spark, enumerate(train_texts)), order=order)
        return model, index_by_doc_id(
            score_texts(documents(spark, enumerate(eval_texts)), model), *RESULT_COLUMNS
        )

    train_texts = generate_markov_texts(1, 200) + EDGE_CASE_TEXTS * 2
    eval_texts = (
        train_texts[:10]
        + generate_markov_texts(2, 30)
        + EDGE_CASE_TEXTS
        + ["never seen before"]
    )
    reference = ReferenceModel(train_texts, order)
    model, actual = at_once(train_and_score)
    assert model.train_tokens == reference.uses.total()
    assert actual == {
        doc_id: pytest.approx(reference.figures(text), rel=1e-12)
        for doc_id, text in enumerate(eval_texts)
    }


def test_scores_match_reference_with_more_buckets_than_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BUCKET", 200)
    monkeypatch.setattr(ngram_counts, "_BYTES_PER_WORD_COUNT", 4)
    texts = generate_markov_texts(1, 200)
    docs = documents(spark, enumerate(texts))
    reference = ReferenceModel(texts, 2)
    with settings(spark, {blocks.FAN_OUT_SETTING: 8}):
        model = train_ngram_model(docs, order=2)
    assert all(
        table.buckets > len(table.files) == 8 for table in (model.words, *model.grams)
    )
    actual = index_by_doc_id(score_texts(docs, model), *RESULT_COLUMNS)
    assert actual == {
        doc_id: pytest.approx(reference.figures(text), rel=1e-12)
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("order", "learned", "scored"), [(3, 200, 60), (1, 0, 5), (2, 9, 0)]
)
def test_routed_and_memory_mapped_lookups_give_identical_scores(
    spark, monkeypatch, order, learned, scored
):
    monkeypatch.setattr(blocks, "ROWS_PER_BUCKET", 200)
    model = train_ngram_model(
        documents(spark, enumerate(generate_markov_texts(1, learned))), order=order
    )
    texts = generate_markov_texts(2, scored) + [
        *EDGE_CASE_TEXTS,
        "w1 W4 " * 50_000,
    ] * bool(scored)
    rows = [(i % 50 or None, text) for i, text in enumerate(texts)] * 2
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS key", "2 AS page", "'x' AS score"
    )
    mapped_df = score_texts(docs, model)
    expected = values(mapped_df)

    monkeypatch.delattr(kneser_ney, "mount")
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}
    with settings(spark, {kneser_ney.MAX_MAPPED_SETTING: 0, **small_batch_settings}):
        routed_df = score_texts(docs, model)
    assert routed_df.dtypes == mapped_df.dtypes and values(routed_df) == expected


@pytest.mark.parametrize(
    "context", [(START, START), ("w1", "w4"), ("new", "w4"), ("w4", "new")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceModel(generate_markov_texts(1, 200), 3)
    assert sum(
        reference.probability((*context, word)) for word in [*reference.uses, "?"]
    ) == pytest.approx(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts([5, 0, 0, 0]) == discounts([1, 1, 9, 9]) == (0.5, 1.0, 1.5)


def test_persisted_model_beats_unigram_baseline_on_held_out_texts(spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    train_ngram_model(
        documents(spark, enumerate(generate_markov_texts(1, 300))), model_dir
    )
    held_out = documents(spark, enumerate(generate_markov_texts(2, 50)))
    rows = score_texts(held_out, NgramModel.load(spark, model_dir)).collect()
    assert sum(row.score for row in rows) > 0.6 * sum(row.base_score for row in rows)


@pytest.mark.parametrize("tail", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [1, 2, 17, 5000])
def test_memory_mapped_table_finds_only_stored_keys(tmp_path, tail, size):
    keys = np.random.default_rng(size).integers(2**64, size=2 * size, dtype=np.uint64)
    stored_keys = np.sort(keys[:size])
    counts = np.arange(2 * size).reshape(2, -1) % 300 + 2**40
    writers = defaultdict(lambda: CountsWriter(tmp_path.as_uri(), tail))
    for bucket in np.unique(stored_keys % 7).tolist():
        bucket_selector = stored_keys % 7 == bucket
        writers[bucket % 2].add(
            bucket // 2, stored_keys[bucket_selector], counts[:, bucket_selector]
        )
    files = [writers[i].close() if i in writers else None for i in range(2)]
    table = MappedCounts(str(tmp_path), files, buckets=7, width=2)
    assert (
        np.array_equal(table.counts(stored_keys), counts)
        and not table.counts(keys[size:]).any()
    )
    for bucket in (i for i in range(7) if files[i % 2]):
        bucket_table = read_bucket(tmp_path.as_uri(), files[bucket % 2], bucket // 2, 2)
        bucket_selector = keys % 7
        assert np.array_equal(
            bucket_table.counts(keys[bucket_selector == bucket]),
            table.counts(keys[bucket_selector == bucket]),
        )
