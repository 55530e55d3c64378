"""Language identification that models each text as a mixture of languages.

The method follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents" (2014). Each word is generated by one language, with a likelihood computed
from its character n-grams. Expectation-maximisation (EM) fits each text's mixture proportions, and
an additional language is selected only if it improves the log likelihood by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.corpus import (
    make_batch_udf,
    apply_text_settings,
    clean_text_column,
    with_derived_columns,
)
from tallyard.llm.words import UNSPACED_SCRIPTS, WordBatch, run_starts, isolate_matches
from tallyard.primitives.batches import Batches, map_batches

UNDETERMINED = "und"

# N-grams are hashed into a fixed number of features. Together with the language limit, this caps
# the collected and broadcast model at 128 MiB regardless of corpus size.
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
MAX_LANGUAGES = 256

# Interpolation weight of the cross-language mean in each language's n-gram probabilities.
SMOOTHING = 0.02

# Log-likelihood gain (nats) required per additional language, on top of the BIC term log(words) / 2.
LANGUAGE_PENALTY = 12.0
EM_TOLERANCE = 1e-3

# Words are weighted equally, so text without spaces is split into pseudo-words: 4 characters for
# scripts that do not use spaces, and otherwise 32, which is longer than almost any real word.
_WORD_SPLIT_PATTERN = rf"[{UNSPACED_SCRIPTS}]{{1,4}}|[^\s{UNSPACED_SCRIPTS}]{{32}}"

# Batches are processed in chunks of this size to bound memory regardless of the number of languages.
_MAX_BYTES_TIMES_LANGUAGES = 8 << 20

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and n-gram feature log likelihoods."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model from ``path``."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        log_likelihoods = pc.list_flatten(table["log_likelihoods"]).to_numpy()
        languages = tuple(table["lang"].to_pylist())
        log_priors = table["log_prior"].to_numpy()
        return cls(
            languages,
            log_priors,
            log_likelihoods.reshape(len(table), 1 << FEATURE_BITS),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with one row per language, for reuse on unlabelled corpora."""
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_likelihoods": pa.array(
                list(self.log_likelihoods), pa.list_(pa.float32())
            ),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)


def train_language_model(
    docs: DataFrame, *, text_col: str = "text", label_col: str = "lang"
) -> LanguageModel:
    """Train on the n-gram counts of labelled texts, skipping labels whose texts contain no letters."""
    apply_text_settings(docs.sparkSession)
    labelled_df = docs.select(
        clean_text_column(text_col), F.col(label_col).cast("string")
    )
    labelled_df = labelled_df.toDF("text", "label").where(F.col("label").isNotNull())
    label_counts = dict(
        labelled_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} different values")
    labels = sorted(label_counts)

    def count_features(batches: Batches) -> Batches:
        counts = np.zeros((len(labels), 1 << FEATURE_BITS))
        for batch in batches:
            for label in batch["label"].unique():
                words = _tokenize(batch["text"].filter(pc.equal(batch["label"], label)))
                features, word_lengths = _extract_ngram_features(words.vocabulary)
                weights = np.repeat(
                    np.bincount(words.codes, minlength=len(word_lengths)), word_lengths
                )
                for feature_ids in features:
                    feature_counts = np.bincount(
                        feature_ids, weights, 1 << FEATURE_BITS
                    )
                    counts[labels.index(label.as_py())] += feature_counts
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts.ravel()[nonzero_indices]}
        )

    partial_counts_df = map_batches(
        labelled_df, count_features, "cell long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(labels), 1 << FEATURE_BITS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    counts[:, 0] = 0
    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    languages = tuple(labels[index] for index in nonempty_rows)
    log_priors = np.log([label_counts[language] for language in languages])
    return LanguageModel(
        languages, log_priors, _compute_log_likelihoods(counts[nonempty_rows])
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and the detected ``languages`` in descending order of share.

    The score is the primary language's share of the words, multiplied by the posterior probability
    that the best single language is in the selected set, so it is low for mixed or ambiguous texts.
    Ties are broken by language name. Null texts and texts without letters get ``und``, a score of 0
    and no languages, as do all texts if the model has no languages.
    See :mod:`tallyard.llm` for handling of long texts, duplicate rows, column conflicts and empty input.
    """
    return with_derived_columns(
        docs,
        _language_prediction_column(docs, model, text_col),
        lambda prediction: {
            name: prediction[name] for name in ("lang_pred", "score", "languages")
        },
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose primary language has a score of at least ``min_score``.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.where(clean_text_column(text_col).rlike(r"\p{L}"))
    prediction = _language_prediction_column(docs, model, text_col)
    return docs.where(
        (F.size(prediction["languages"]) > 0) & (prediction["score"] >= min_score)
    )


def _language_prediction_column(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> Column:
    apply_text_settings(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        cumulative_cost = np.cumsum(pc.binary_length(texts).to_numpy()) * len(
            broadcast_model.value.languages
        )
        chunks = pairwise(
            [*run_starts(cumulative_cost // _MAX_BYTES_TIMES_LANGUAGES), len(texts)]
        )
        return pa.concat_arrays(
            [
                _identify_batch(texts[start:end], broadcast_model.value)
                for start, end in chunks
            ]
        )

    return make_batch_udf(predict, _RESULT_SCHEMA)(clean_text_column(text_col))


def _tokenize(texts: pa.Array) -> WordBatch:
    return WordBatch.of(isolate_matches(texts, _WORD_SPLIT_PATTERN), _normalize_letters)


def _normalize_letters(words: pa.Array) -> pa.Array:
    """Lowercase and collapse each run of non-letters to a space, keeping combining marks on letters."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), r"(^\pM|[^\pL\pM])\PL*", " "
    )
    return pc.ascii_trim_whitespace(normalized)


def _extract_ngram_features(
    vocabulary: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each n-gram length, the feature id at each character of the space-padded words.

    Feature 0 is reserved for n-grams that cross a word boundary. Also returns the length of each
    padded word in characters.
    """
    word_lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    padded = (
        " "
        + "  ".join(vocabulary.to_numpy(zero_copy_only=False))
        + " " * MAX_NGRAM_LENGTH
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    word_ends = np.cumsum(word_lengths)
    num_chars = word_lengths.sum()
    hashes = np.zeros(num_chars, np.uint32)
    crosses_boundary = np.zeros(num_chars, bool)
    features = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : offset + num_chars]
        ) * 0x9E3779B1
        features.append(
            np.where(crosses_boundary, 0, np.maximum(hashes >> (32 - FEATURE_BITS), 1))
        )
        crosses_boundary[np.maximum(word_ends - offset - 1, 0)] = True
    return features, word_lengths


def _compute_log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Return log likelihoods smoothed towards the mean, so that unseen n-grams favour no language."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    mean = frequencies.sum(axis=0) / max(len(frequencies), 1)
    smoothed = np.where(mean > 0, (1 - SMOOTHING) * frequencies + SMOOTHING * mean, 1)
    # Each character is counted once per n-gram length, so scale down to avoid overstating the evidence.
    return (np.log(smoothed) / MAX_NGRAM_LENGTH).astype(np.float32)


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words = _tokenize(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    confidence = np.zeros(len(texts))
    has_letters = words.sizes > 0
    if model.languages and has_letters.any():
        shares[has_letters, :-1], confidence[has_letters] = _choose_languages(
            words, model
        )

    ranked = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, ranked, axis=1)
    detected = shares > 0
    entries = pc.make_struct(
        labels.take(ranked[detected]), shares[detected], field_names=["lang", "share"]
    )
    return pa.StructArray.from_arrays(
        [
            labels.take(np.where(detected[:, 0], ranked[:, 0], len(labels) - 1)),
            np.clip(shares[:, 0] * confidence, 0, 1),
            pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(detected.sum(axis=1))], entries
            ),
        ],
        ["lang_pred", "score", "languages"],
    )


def _choose_languages(
    words: WordBatch, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions and posterior of the best language set for each text with letters."""
    features, word_lengths = _extract_ngram_features(words.vocabulary)
    word_scores = np.stack(
        [
            _segment_sums(sum(row[ids] for ids in features), word_lengths)
            for row in model.log_likelihoods
        ]
    )
    word_scores = np.maximum(word_scores - word_scores.max(axis=0), -60).astype(
        np.float32
    )
    likelihoods = np.exp(word_scores).take(words.codes, axis=1)
    word_counts = words.sizes[words.sizes > 0]
    penalty = LANGUAGE_PENALTY + np.log(word_counts) / 2

    monolingual_scores = _segment_sums(
        word_scores.take(words.codes, axis=1), word_counts
    )
    posterior = monolingual_scores + model.log_priors[:, None]
    posterior = np.exp(posterior - posterior.max(axis=0))
    shares = (
        np.arange(len(monolingual_scores))[:, None] == posterior.argmax(axis=0)
    ).astype(float)
    best_scores = monolingual_scores.max(axis=0)

    # Fitting all languages ranks them and gives an upper bound on the likelihood of any subset.
    full_proportions, upper_bound = fit_proportions(
        likelihoods, word_counts, np.ones_like(monolingual_scores)
    )
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, len(monolingual_scores)):
        can_improve = upper_bound - num_extra * penalty > best_scores
        if not can_improve.any():
            break
        initial_weights = (full_proportions * (ranks <= num_extra))[:, can_improve]
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        fitted, scores = fit_proportions(
            active_likelihoods, word_counts[can_improve], initial_weights
        )
        scores -= num_extra * penalty[can_improve]
        shares[:, can_improve] = np.where(
            scores > best_scores[can_improve], fitted, shares[:, can_improve]
        )
        best_scores[can_improve] = np.maximum(scores, best_scores[can_improve])
    return shares.T, (posterior * (shares > 0)).sum(axis=0) / posterior.sum(axis=0)


def fit_proportions(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their mixture proportions and log likelihoods.

    ``likelihoods`` has shape (languages, words) and ``initial_weights`` has shape (languages, texts).
    A language with an initial weight of 0 stays at 0. Convergence is checked per text, so results do
    not depend on the rest of the batch. The loop terminates because the likelihood is bounded and
    each step that exceeds the tolerance increases it by at least a fixed amount.
    """
    proportions = initial_weights / initial_weights.sum(axis=0)
    active = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    while True:
        posterior = active_likelihoods * np.repeat(
            proportions[:, active].astype(np.float32), word_counts[active], 1
        )
        posterior /= posterior.sum(axis=0)
        updated = _segment_sums(posterior, word_counts[active]) / word_counts[active]
        unconverged = (
            np.abs(updated - proportions[:, active]).max(axis=0) > EM_TOLERANCE
        )
        proportions[:, active] = updated
        if not unconverged.any():
            break
        if not unconverged.all():
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, word_counts[active]), axis=1
            )
            active = active[unconverged]
    marginals = (
        likelihoods * np.repeat(proportions.astype(np.float32), word_counts, axis=1)
    ).sum(axis=0)
    return proportions, _segment_sums(np.log(marginals), word_counts)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Segments must be non-empty."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=-1).astype(float)
