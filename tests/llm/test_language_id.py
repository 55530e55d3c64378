"""Test language identification: held-out accuracy, mixture proportions and undetermined texts."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard.llm import jobs, language_id
from tallyard.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import SYLLABLES, index_by_doc_id, documents, prose
from tests.support import get_sample_data_dir, values


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    invalid_rows = [
        (100, prose(rng, 500, "bb"), None),
        (101, "123 ...", "zz"),
        (102, None, "yy"),
    ]
    return train_language_model(documents(spark, rows + invalid_rows))


def test_training_skips_null_labels_and_texts_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    rng = random.Random(3)
    docs = documents(spark, enumerate(prose(rng, 3, lang) for lang in SYLLABLES))
    for name, trained in {"full": model, "blank": train_language_model(docs)}.items():
        trained.save(spark, str(tmp_path / name))
        loaded = language_id.LanguageModel.load(spark, str(tmp_path / name))
        assert np.array_equal(loaded.log_likelihoods, trained.log_likelihoods)
        predictions = [
            sorted(identify_languages(docs, lang_model).collect())
            for lang_model in (trained, loaded)
        ]
        assert predictions[0] == predictions[1]


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels = jobs.read_table(spark, data_dir).select("doc_id", "lang")
    held_out_rows = (
        jobs.language_id(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(held_out_rows) > 200 and all(
        0 <= row.score <= 1 for row in held_out_rows
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) >= 0.99


def test_recovers_language_proportions_of_mixed_texts(spark, model):
    rng = random.Random(2)
    mixtures = [{"aa": 300}, {"bb": 210, "aa": 90}, {"cc": 150, "aa": 90, "bb": 60}]
    texts = [
        " ".join(prose(rng, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    actual = index_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), model), "languages"
    )
    for doc_id, mixture in enumerate(mixtures):
        expected = [
            (lang, pytest.approx(n / 300, abs=0.03)) for lang, n in mixture.items()
        ]
        assert list(map(tuple, actual[doc_id])) == expected


def test_single_foreign_word_does_not_add_a_language(spark, model):
    docs = documents(spark, [(0, prose(random.Random(3), 200) + " ung")])
    assert index_by_doc_id(identify_languages(docs, model), "languages") == {
        0: [("aa", 1.0)]
    }


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(4)
    docs = documents(spark, [(0, prose(rng, 20_000) + " " + prose(rng, 60_000, "cc"))])
    actual = index_by_doc_id(identify_languages(docs, model), "lang_pred", "score")
    assert actual == {0: ("cc", pytest.approx(0.75, abs=0.01))}


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, enumerate([None, "", " 12 + 3 😀", "́ 1́", "漢", "(x)"]))
    actual = index_by_doc_id(identify_languages(docs, model), "lang_pred", "score")
    assert [actual[doc_id] for doc_id in range(4)] == [("und", 0.0)] * 4
    assert all(
        actual[doc_id][0] in SYLLABLES and actual[doc_id][1] < 0.5 for doc_id in (4, 5)
    )


def test_filter_drops_letterless_unknown_and_evenly_mixed_texts(spark, model):
    rng = random.Random(5)
    mixed_text = " ".join(prose(rng, 100, lang) for lang in SYLLABLES)
    docs = documents(
        spark, enumerate([prose(rng, 9, "bb"), None, "42", "漢字かな", mixed_text])
    )
    assert values(filter_by_language_score(docs, model), "doc_id") == [0]


def test_filter_without_labels_drops_only_letterless_texts(spark):
    docs = documents(spark, enumerate(["some words", "42"]))
    empty_model = train_language_model(docs)
    assert values(identify_languages(docs, empty_model), "lang_pred") == ["und", "und"]
    assert values(filter_by_language_score(docs, empty_model), "doc_id") == [0]


def test_training_rejects_too_many_labels(spark):
    labels = spark.range(language_id.MAX_LANGUAGES + 1).select(
        F.col("id").cast("string")
    )
    with pytest.raises(ValueError, match="different values"):
        train_language_model(labels, text_col="id", label_col="id")


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(6).random((2, 400)).astype(np.float32) ** 6
    proportions, log_likelihood = language_id.fit_proportions(
        likelihoods, np.array([400]), np.ones((2, 1))
    )
    grid = np.linspace(0.01, 0.99, 981)
    grid_log_likelihoods = [
        np.log(p * likelihoods[0] + (1 - p) * likelihoods[1]).sum() for p in grid
    ]
    assert proportions[0, 0] == pytest.approx(
        grid[np.argmax(grid_log_likelihoods)], abs=0.003
    )
    assert log_likelihood[0] == pytest.approx(max(grid_log_likelihoods), abs=0.01)


def test_text_without_spaces_is_weighted_by_length(spark):
    def random_chinese_text(length: int) -> str:
        return "".join(
            rng.choices("的一是在不了有和人这中大为上个国我以要他", k=length)
        )

    rng = random.Random(7)
    rows = [
        (0, random_chinese_text(3000), "zh"),
        (1, prose(rng, 900), "aa"),
        (2, prose(rng, 900, "cc"), "cc"),
    ]
    texts = [
        f"{random_chinese_text(2000)} {prose(rng, 10)}",
        f"{random_chinese_text(20)} {prose(rng, 100)}",
    ]
    texts.append(f"{prose(rng, 500, 'cc').replace(' ', '')} {prose(rng, 10)}")
    trained = train_language_model(documents(spark, rows))
    predictions = identify_languages(documents(spark, enumerate(texts)), trained)
    assert index_by_doc_id(predictions, "lang_pred") == {0: "zh", 1: "aa", 2: "cc"}
    assert min(values(predictions, "score")) > 0.85


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(0, "ka lo mi", "yy"), (1, "ka lo mi", "xx")])
    predictions = identify_languages(docs, train_language_model(docs))
    assert values(predictions, "lang_pred", "score") == [("xx", 0.5)] * 2


def reference_features(word: str) -> list[int]:
    """Return the hashed feature index of each character n-gram in the space-padded word."""
    padded, features = f" {word} ", []
    for start in range(len(padded)):
        rolling_hash = 0
        for character in padded[start : start + language_id.MAX_NGRAM_LENGTH]:
            rolling_hash = (
                ((rolling_hash ^ rolling_hash >> 15) + ord(character))
                * 0x9E3779B1
                % 2**32
            )
            features.append(max(rolling_hash >> (32 - language_id.FEATURE_BITS), 1))
    return features


def test_training_and_language_selection_match_brute_force_reference(spark):
    def penalised_log_likelihood(
        words: list[str], lang_indices: tuple[int, ...]
    ) -> float:
        likelihoods = np.exp(
            [
                log_likelihoods[list(lang_indices)][:, reference_features(word)].sum(1)
                for word in words
            ]
        )
        proportions = np.full(len(lang_indices), 1 / len(lang_indices))
        for _ in range(300):
            proportions = (
                likelihoods * proportions / (likelihoods @ proportions)[:, None]
            ).mean(axis=0)
        penalty = language_id.LANGUAGE_PENALTY + np.log(len(words)) / 2
        return np.log(likelihoods @ proportions).sum() - penalty * len(lang_indices)

    rng, langs = random.Random(8), list(SYLLABLES)
    rows = [(i, prose(rng, 300, lang), lang) for i, lang in enumerate(langs)]
    freqs = np.zeros((3, 1 << language_id.FEATURE_BITS))
    for i, text, _ in rows:
        counts = Counter(
            feature for word in text.split() for feature in reference_features(word)
        )
        freqs[i, list(counts)] = np.divide(list(counts.values()), counts.total())
    log_likelihoods = (
        np.log(np.where(freqs.any(axis=0), 0.98 * freqs + 0.02 * freqs.mean(axis=0), 1))
        / 4
    )
    trained = train_language_model(documents(spark, rows))
    assert np.allclose(trained.log_likelihoods, log_likelihoods)

    mixtures = [
        (rng.randint(1, 20), rng.choice([0, 1, 1, 9]), rng.choice([0, 1]))
        for _ in range(25)
    ]
    texts = [
        " ".join(map(prose, [rng] * 3, word_counts, rng.sample(langs, 3)))
        for word_counts in mixtures
    ]
    actual = index_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), trained), "languages"
    )
    subsets = [subset for size in (1, 2, 3) for subset in combinations(range(3), size)]
    for doc_id, text in enumerate(texts):
        best_subset = subsets[
            np.argmax(
                [penalised_log_likelihood(text.split(), subset) for subset in subsets]
            )
        ]
        assert sorted(entry.lang for entry in actual[doc_id]) == [
            langs[i] for i in best_subset
        ]
