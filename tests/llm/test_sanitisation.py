"""Tests for PII detection against Python regexes and for term disclosure on a synthetic corpus.

All names, addresses and numbers in this module are fictitious.
"""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyard.llm import sanitisation
from tallyard.llm.corpus import stage_and_release
from tallyard.llm.personal_data import DETECTORS, Detector, detect_entities
from tallyard.llm.sanitisation import (
    RedactionPolicy,
    find_disclosing_terms,
    sanitise,
    compute_term_frequencies,
)
from tallyard.primitives import keyed
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, documents

SINGLE_TEXT_POLICY = RedactionPolicy(min_texts=1)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_entities_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *(
            "ann@mail.example",
            "a@b.c_d@e.f",
            "10.0.0.255",
            "1.2.3.256",
            "000000000001.2.3.4.5",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (555) 010-0199",
            "+30569309025904",
        ),
        *" .-+@7é😀\n",
        " word ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(400)]
    docs = documents(spark, enumerate(texts)).withColumn(
        "found", detect_entities(F.col("text"))
    )
    actual = {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.found]
        for row in docs.collect()
    }
    assert actual == {
        doc_id: reference_spans(text) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_handles_long_character_runs_and_thousands_of_entities(spark):
    repeated_ips = "😀 to 10.0.0.1," * 5000
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "x@" + "b." * 100_000 + "c",
        repeated_ips,
    ]
    actual = index_by_doc_id(
        sanitise(documents(spark, enumerate(texts)), SINGLE_TEXT_POLICY),
        "sanitised_text",
    )
    assert actual == dict(
        enumerate([*texts[:3], "[EMAIL]", "😀 [REDACTED] [IP]," * 5000])
    )


@pytest.fixture(scope="module")
def letters(spark):
    texts = [
        "Write to Dr Quillfeather at q@clinic.example about the marathon",
        "Ask QUILLFEATHER, the marathon man: Q@clinic.example",
        "Only here: Zebulon z@home.example",
        "Only here: Zebulon z@home.example",
        "Call +30569309025904 now",
        None,
        *(f"Write to the market about item {n}" for n in range(94)),
    ]
    return documents(spark, enumerate(texts))


def test_generalises_or_redacts_terms_that_only_cooccur_with_an_entity(letters):
    actual = index_by_doc_id(
        sanitise(letters, RedactionPolicy(min_texts=2)), "sanitised_text"
    )
    assert [actual[doc_id] for doc_id in range(7)] == [
        "Write to Dr [REDACTED] at [EMAIL] about the mar*",
        "Ask [REDACTED], the mar* man: [EMAIL]",
        "Only here: Zebulon [EMAIL]",
        "Only here: Zebulon [EMAIL]",
        "Call [PHONE][CARD] now",
        None,
        "Write to the market about item 0",
    ]


def test_single_text_policy_masks_term_after_one_cooccurrence(spark):
    texts = [
        "Call Zebulon at z@home.example",
        "Call me at home, for example",
        "Zebra crossing",
    ]
    actual = index_by_doc_id(
        sanitise(documents(spark, enumerate(texts)), SINGLE_TEXT_POLICY),
        "sanitised_text",
    )
    # The stem occurs in two of the three texts, so its disclosure score for the address is only 37%.
    assert actual == dict(enumerate(["Call zeb* at [EMAIL]", *texts[1:]]))


def test_disclosure_is_mutual_information_over_information_content(letters):
    policy = RedactionPolicy(max_disclosure=0.0, min_texts=2)
    actual = find_disclosing_terms(
        letters, compute_term_frequencies(letters), policy
    ).collect()
    common_word_disclosure = math.log((2 / 96) / (2 / 100)) / -math.log(2 / 100)
    assert {row.term: row.disclosure for row in actual} == pytest.approx(
        {"quillfeather": 1, "marathon": 1, "the": common_word_disclosure}
    )


def test_masks_disclosing_term_in_texts_without_the_entity(spark):
    texts = [
        "Mira has MEASLES",
        "MEASLES again, Mira?",
        "Mira came by",
        *["All is well"] * 60,
    ]
    policy = RedactionPolicy(
        [*DETECTORS, Detector("diagnosis", "MEASLES")], max_disclosure=0.8, min_texts=2
    )
    spans = index_by_doc_id(
        sanitise(documents(spark, enumerate(texts)), policy), "spans"
    )
    assert spans[0] == [
        ("term", 0, 4, "[REDACTED]"),
        ("diagnosis", 9, 16, "[DIAGNOSIS]"),
    ]
    assert spans[2] == [("term", 0, 4, "[REDACTED]")] and spans[3] == []


FILLER = " and so on" * 30


def get_sanitised_first_words(
    spark, texts: list[str], policy: RedactionPolicy = RedactionPolicy()
) -> list[str]:
    """Sanitise the texts alongside 100 PII-free documents and return the first word of each."""
    docs = documents(spark, enumerate([*texts, *[f"Hello market{FILLER}"] * 100]))
    sanitised = index_by_doc_id(sanitise(docs, policy), "sanitised_text")
    return [sanitised[doc_id].split()[0] for doc_id in range(len(texts))]


def test_cooccurrence_is_counted_across_the_whole_text(spark):
    expected = {
        f"Quillfeather{FILLER} q@clinic.example": "[REDACTED]",
        f"Quillfeather{FILLER * 50} q@clinic.example": "[REDACTED]",
        f"Zebulon z@home.example{FILLER}": "[REDACTED]",
        f"Zebulon{FILLER} z@home.example": "[REDACTED]",
        f"Marlowe{FILLER} 10.0.0.1": "mar*",
        f"Marlowe{FILLER} 10.0.0.1 or 10.0.0.2": "mar*",
        "Yarrow yarrow@home.example": "[REDACTED]",
        "Hello yarrow@home.example": "Hello",
    }
    assert get_sanitised_first_words(spark, list(expected)) == list(expected.values())


def test_masking_requires_two_distinct_texts_regardless_of_distance(spark):
    duplicate_texts = [
        f"Quillfeather{FILLER} q@clinic.example",
        "Zebulon z@home.example",
    ] * 2
    assert (
        get_sanitised_first_words(spark, duplicate_texts)
        == ["Quillfeather", "Zebulon"] * 2
    )
    assert (
        get_sanitised_first_words(spark, duplicate_texts, SINGLE_TEXT_POLICY)
        == ["[REDACTED]"] * 4
    )


def test_stem_frequency_aggregates_all_its_terms(spark):
    pii_texts = [f"Quillfeather {word} q@clinic.example" for word in ("and", "so")]
    assert (
        get_sanitised_first_words(
            spark, [*pii_texts, *(f"Quiz{n}" for n in range(40))]
        )[:2]
        == ["qui*"] * 2
    )


def test_masks_all_names_in_multiple_texts_with_high_precision(spark):
    rng, texts, expected = random.Random(3), [], set()
    for person in range(120):
        for _ in range(text_count := 1 + person % 3):
            words = [f"word{int(rng.paretovariate(0.3))}" for _ in range(150)]
            words += [f"name{person}", f"p{person}@mail.example"]
            texts.append(" ".join(rng.sample(words, len(words))))
        expected |= {f"name{person}"} if text_count > 1 else set()
    rows = sanitise(documents(spark, enumerate(texts))).collect()
    spans = [
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    ]
    masked = {word for kind, word in spans if kind == "term"}
    assert expected <= masked and len(expected) / len(masked) > 0.95


def test_masks_secret_keys(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    keys = [
        pem_block,
        "AKIA" + "MADEUP01" * 2,
        "ghp_" + "madeup" * 6,
        "sk-" + "madeup0" * 4,
    ]
    keys.append("Password = 'made-up-1'")
    texts = [
        *(f"key: {key}." for key in keys),
        "ask-me-anything-at-all-in-2026 sk-8 token: 'a'",
    ]
    actual = index_by_doc_id(
        sanitise(documents(spark, enumerate(texts))), "sanitised_text"
    )
    assert actual == dict(enumerate([*["key: [SECRET]."] * 5, texts[-1]]))


def test_redacts_term_when_its_stem_discloses_a_distant_entity(spark):
    texts = [
        "Quillfeather q@clinic.example",
        *[f"Quiet{FILLER} 10.0.0.1"] * 20,
        *["Quiet"] * 10,
    ]
    assert get_sanitised_first_words(spark, texts, SINGLE_TEXT_POLICY) == [
        "[REDACTED]",
        *["Quiet"] * 30,
    ]


@pytest.mark.parametrize("threshold", [0.98, 0.6])
def test_disclosing_terms_match_brute_force_pair_counts(spark, threshold):
    rng, rows = random.Random(2), []
    for _ in range(150):
        people = rng.sample(range(60), rng.randint(0, 3))
        words = [f"name{person}" for person in people if rng.random() < 0.8]
        words += [f"word{rng.randrange(400)}" for _ in range(8)]
        addresses = [f"p{person}@mail.example" for person in people]
        rows += [
            (" ".join([*words, "." * 200, *addresses]), words, addresses)
        ] * rng.randint(1, 2)
    expected = {}
    for word in {word for _, words, _ in rows for word in words}:
        rows_with_word = [row for row in rows if word in row[1]]
        for address in {
            address for *_, addresses in rows_with_word for address in addresses
        }:
            texts_with_both = [
                text for text, _, addresses in rows_with_word if address in addresses
            ]
            information_content = math.log(
                len(rows) / sum(address in row[2] for row in rows)
            )
            disclosure = (
                1
                + math.log(len(texts_with_both) / len(rows_with_word))
                / information_content
            )
            if disclosure >= threshold and len(set(texts_with_both)) > 1:
                expected[word] = max(disclosure, expected.get(word, 0))
    docs = documents(spark, enumerate(row[0] for row in rows))
    terms_df = find_disclosing_terms(
        docs, compute_term_frequencies(docs), RedactionPolicy(max_disclosure=threshold)
    )
    assert {row.term: row.disclosure for row in terms_df.collect()} == pytest.approx(
        expected
    )
    assert len(expected) > 30


def test_terms_that_never_cooccur_with_an_entity_are_not_staged(spark, monkeypatch):
    def stage_and_count(df):
        row_counts.append((staged_df := stage_and_release(df)).count())
        return staged_df

    row_counts = []
    monkeypatch.setattr(sanitisation, "stage_and_release", stage_and_count)
    pii_texts = [f"Quillfeather {word} q@clinic.example" for word in ("and", "so")]
    clean_text = " ".join(f"word{n}" for n in range(2000))
    assert get_sanitised_first_words(spark, [*pii_texts, clean_text]) == [
        "[REDACTED]",
        "[REDACTED]",
        "word0",
    ]
    assert max(row_counts) < 20


@pytest.mark.parametrize("filter_words", [1, 1 << 18])
def test_candidate_terms_are_scored_on_all_rows_including_edge_cases(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(keyed, "_FILTER_WORDS", filter_words)
    common_text = " ".join(f"word{n}" for n in range(200))
    pii_text = f"İlse {common_text} q@clinic.example"
    masked_text = f"[REDACTED] {common_text} [EMAIL]"
    cases = [
        *(
            (n % 3 or None, pii_text + "!" * (n % 2), masked_text + "!" * (n % 2))
            for n in range(40)
        ),
        (1, "İLSE, İlse*", "[REDACTED], [REDACTED]*"),
        *((n % 50, common_text, common_text) for n in range(200)),
        *((None, text, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    actual = sanitise(documents(spark, (case[:2] for case in cases)))
    actual = actual.select("doc_id", "text", "sanitised_text").collect()
    assert Counter(map(tuple, actual)) == Counter(cases)


def test_ordinary_numbers_and_punctuation_trigger_no_prefilter(spark):
    docs = documents(
        spark, [(0, "Note: the well-known 2.5 kg bag, since 2024-03-01 = 19.99")]
    )
    prefilters = (
        detector.may_occur(F.col("text")) for detector in RedactionPolicy().detectors
    )
    assert not any(docs.select(*prefilters).first())


def test_prefilters_have_no_false_negatives(spark):
    # Fake keys in every format, one per text, both intact and with one character removed.
    samples = [
        *(
            prefix + "MADEUP01" * 5
            for prefix in ("AKIA", "ASIA", "AIza", "ghp_", "ghr_", "xoxb-")
        ),
        *(prefix + "madeup0" * 3 for prefix in ("sk-", "rk-", "sk_", "rk_")),
        *(
            f"TOKEN{sep}{quote}madeupone{quote}"
            for sep in ("=", " = ", ":", ": ")
            for quote in "'\""
        ),
        *(
            "-----BEGIN PRIVATE KEY-----",
            "30569309025904",
            "3056-9309 0259-04",
            "1.22.133.4",
        ),
        *("a@b.example", "+1 555 010 0199"),
    ]
    texts = [
        sample[:i] + sample[i + 1 :]
        for sample in samples
        for i in range(len(sample) + 1)
    ]
    detectors = RedactionPolicy().detectors
    text_col = F.col("text")
    unfiltered_detectors = [
        detector._replace(may_occur=F.isnotnull) for detector in detectors
    ]
    docs = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    rows = docs.select(
        text_col,
        detect_entities(text_col, detectors),
        detect_entities(text_col, unfiltered_detectors),
    ).collect()
    assert all(prefiltered == unfiltered for _, prefiltered, unfiltered in rows)
    assert {text for text, prefiltered, _ in rows if prefiltered} >= set(samples)
    assert (None, [], []) in rows
