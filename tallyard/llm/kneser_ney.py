"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is unpruned: it keeps every n-gram in the training texts. Spark aggregates the counts into
sorted hash arrays that workers memory-map, so scoring needs no shuffle or broadcast of the model.
If the model is too large for one machine, scoring uses distributed lookups against its stored files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.array_files import mount, resolve_output_folder
from tallyard.llm.corpus import (
    Corpus,
    make_batch_udf,
    apply_text_settings,
    temp_column_name,
    stage_and_release,
    clean_text_column,
    with_derived_columns,
)
from tallyard.llm.hash_arrays import InMemoryCounts, MappedCounts
from tallyard.llm.ngram_counts import (
    NUM_CONTEXT_STATS,
    NUM_WORD_STATS,
    CountTable,
    Tokens,
    count_ngrams,
    count_words,
)
from tallyard.llm.routed_counts import (
    Page,
    StoredTable,
    fetch_entries,
    stage_pages,
    iter_pages,
    with_entries,
)
from tallyard.llm.words import splitmix64, window_hashes
from tallyard.primitives.batches import Batches, map_batches
from tallyard.sources.files import Location
from tallyard.sources.scratch import releases_stages, staging_scope

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Maximum size, in bytes, of a model that workers will memory-map.
MAX_MAPPED_SETTING = "spark.tallyard.maxMappedModelBytes"
DEFAULT_MAX_MAPPED_BYTES = 64 << 30

_METADATA_FILE = "model.json"
_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_SCORE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_TYPES.items())

_CountTables = Sequence[MappedCounts | InMemoryCounts]


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a stored model. ``grams`` holds one count table per order, starting at 1."""

    folder: str
    words: CountTable
    grams: Sequence[CountTable]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a trained model from ``folder``."""
        model_dir = Location(spark, folder)
        metadata = json.loads((model_dir / _METADATA_FILE).read_text())
        return cls(
            model_dir.uri,
            CountTable(*metadata["words"]),
            [CountTable(*t) for t in metadata["grams"]],
        )

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.words.total

    @property
    def tables(self) -> list[StoredTable]:
        """The vocabulary table, followed by the n-gram table for each order."""
        widths = [NUM_WORD_STATS, *[1 + NUM_CONTEXT_STATS] * (len(self.grams) - 1), 1]
        table_widths = zip((self.words, *self.grams), widths)
        return [
            StoredTable(table, f"{self.folder}/{table.subfolder}", width)
            for table, width in table_widths
        ]


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    text_col: str = "text",
) -> NgramModel:
    """Train a model on all texts, including duplicate rows, and write it to a new folder.

    If ``folder`` is omitted, the model is kept only for the lifetime of the application. Null texts
    are treated as empty and contribute only an end token. Empty input produces a model whose
    vocabulary contains only the unknown word.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    apply_text_settings(docs.sparkSession)
    model_dir = resolve_output_folder(docs.sparkSession, folder)
    texts = docs.select(clean_text_column(text_col).alias("text"))
    with staging_scope():
        word_counts = count_words(texts, model_dir.uri)
        model = NgramModel(
            model_dir.uri,
            word_counts,
            count_ngrams(texts, model_dir.uri, word_counts, order),
        )
    (model_dir / _METADATA_FILE).create_text(json.dumps(asdict(model)))
    return model


def score_texts(
    docs: DataFrame, model: NgramModel, *, text_col: str = "text"
) -> DataFrame:
    """Add each text's log10 probability as ``score``, and its per-token ``perplexity``.

    ``n_tokens`` is the word count plus one end token, so it is 1 for null or empty texts.
    ``n_known`` is the number of tokens seen in training, and ``base_score`` is the score under a
    unigram model with add-one smoothing. All out-of-vocabulary words map to a single unknown word.
    Models larger than :data:`MAX_MAPPED_SETTING` use distributed lookups instead of memory mapping,
    with identical results.
    See :mod:`tallyard.llm` for handling of long texts, duplicate rows, column conflicts and empty input.
    """

    def score_columns(scores: Column) -> dict[str, Column]:
        return {name: scores[name] for name in _SCORE_TYPES}

    spark = docs.sparkSession
    text = clean_text_column(text_col)
    apply_text_settings(spark)
    max_mapped_bytes = int(
        spark.conf.get(MAX_MAPPED_SETTING, str(DEFAULT_MAX_MAPPED_BYTES))
    )
    if Location(spark, model.folder).size() <= max_mapped_bytes:
        score_udf = make_batch_udf(_MappedScorer(spark, model).score, _SCORE_SCHEMA)
        scored_df = with_derived_columns(docs, score_udf(text), score_columns)
    else:
        key_col = temp_column_name()
        row_id = F.monotonically_increasing_id()
        corpus = Corpus(stage_and_release(docs.withColumn(key_col, row_id)), key_col)
        scored_df = corpus.annotated(
            _score_with_distributed_lookup(corpus.select(text=text), model),
            score_columns,
        )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = [
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


class _MappedScorer:
    """Scorer that is serialized to each task and memory-maps the model files on first use."""

    def __init__(self, spark: SparkSession, model: NgramModel) -> None:
        self._model = model
        self._mounts = [(mount(spark, table.folder), table) for table in model.tables]

    @cached_property
    def _tables(self) -> list[MappedCounts]:
        return [
            table.counted.mapped(get_local_folder(), table.width)
            for get_local_folder, table in self._mounts
        ]

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return the token counts and scores for each text in a batch."""
        return _compute_scores(self._model, self._tables, texts)


@releases_stages
def _score_with_distributed_lookup(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Look up word ids, then the n-grams built from those ids, and stage the scores for each key."""
    order, tables = len(model.grams), model.tables

    def word_lookup_keys(page: Page) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, Tokens.of(page.texts, order).hashes

    def ngram_lookup_keys(page: Page) -> Iterator[tuple[int, np.ndarray]]:
        tokens = Tokens.of(page.texts, order)
        hashes = splitmix64(tokens.looked_up(page.tables[0])[1])[tokens.codes]
        return (
            (length, window_hashes(hashes, range(length)))
            for length in range(1, order + 1)
        )

    def score_partition(batches: Batches) -> Batches:
        for page in iter_pages(batches, tables):
            scores = pa.RecordBatch.from_struct_array(
                _compute_scores(model, page.tables, page.texts)
            )
            yield scores.append_column("key", page.keys)

    pages = stage_pages(texts)
    word_entries = fetch_entries(pages, tables, word_lookup_keys)
    all_entries = word_entries.union(
        fetch_entries(with_entries(pages, word_entries), tables, ngram_lookup_keys)
    )
    scored_df = map_batches(
        with_entries(pages, all_entries), score_partition, f"{_SCORE_SCHEMA}, key long"
    )
    return stage_and_release(scored_df)


def _compute_scores(
    model: NgramModel, tables: _CountTables, texts: pa.Array
) -> pa.StructArray:
    vocabulary = model.words
    tokens = Tokens.of(texts, len(model.grams))
    (word_counts, ids), codes = (
        tokens.looked_up(tables[0]),
        tokens.codes[tokens.predicted],
    )
    base_scores = np.log10(
        (word_counts + 1) / (vocabulary.total + vocabulary.entries + 1)
    )
    probabilities = _interpolate_probabilities(model, tables[1:], tokens, ids)
    per_token = np.sign(word_counts)[codes], base_scores[codes], np.log10(probabilities)
    per_text = (
        np.add.reduceat(values, np.cumsum(tokens.sizes) - tokens.sizes)
        for values in per_token
    )
    return pa.StructArray.from_arrays(
        [tokens.sizes.astype(np.int64), *per_text], list(_SCORE_TYPES)
    )


def _interpolate_probabilities(
    model: NgramModel, tables: _CountTables, tokens: Tokens, ids: np.ndarray
) -> np.ndarray:
    """Compute token probabilities, interpolating from the uniform distribution up to the highest order.

    The entry for the n-gram ending at one token also holds the context statistics for the next token.
    """
    word_hashes = splitmix64(ids)
    token_hashes = word_hashes[tokens.codes]
    vocab_size = model.words.entries
    unigrams = model.grams[0]
    n1, n2 = unigrams.spectrum[:2]
    context_total, follower_counts = unigrams.total, (n1, n2, vocab_size - n1 - n2)
    probability = 1 / (vocab_size + 1)
    for length, (table, metadata) in enumerate(zip(tables, model.grams), start=1):
        # Look up each unigram once per batch rather than once per occurrence.
        entries = table.counts(
            window_hashes(token_hashes if length > 1 else word_hashes, range(length))
        )
        counts, *context_stats = (
            entries if length > 1 else entries.T.take(tokens.codes, axis=0).T
        )
        ngram_counts, order_discounts = counts[
            tokens.predicted - length + 1
        ], discounts(metadata.spectrum)
        discounted_counts = (
            ngram_counts - np.array([0, *order_discounts])[np.minimum(ngram_counts, 3)]
        )
        backoff_mass = sum(
            discount * count
            for discount, count in zip(order_discounts, follower_counts)
        )
        interpolated = (discounted_counts + backoff_mass * probability) / np.maximum(
            context_total, 1
        )
        probability = np.where(context_total > 0, interpolated, probability)
        if context_stats:
            context_total, *follower_counts = (
                stat[tokens.predicted - length] for stat in context_stats
            )
    return probability
