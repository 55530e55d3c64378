"""Test content-defined chunking against a bytewise reference, and containment of edited texts."""

import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_hexdigest

from tallyard.llm.chunk_fingerprints import (
    GEAR_TABLE,
    ChunkSizes,
    add_fingerprints,
    fingerprint_to_hex,
    find_chunk_boundaries,
    containment_score,
)
from tests.llm.support import index_by_doc_id, documents, prose


def rolling_hash_chunk_ends(data: bytes, sizes: ChunkSizes) -> list[int]:
    ends, length, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        length = length + 1
        threshold_factor = 0.5 if length <= sizes.target else 2
        is_boundary = (
            length >= sizes.least
            and rolling_hash < threshold_factor * 2**16 / sizes.target
        )
        if is_boundary or length == sizes.most or end == len(data):
            ends.append(end)
            length = 0
    return ends


@settings(deadline=None)
@given(
    st.integers(),
    st.integers(0, 3000),
    st.sampled_from([ChunkSizes(), ChunkSizes(16, 32, 40)]),
)
def test_boundaries_match_rolling_gear_hash(seed, length, sizes):
    data = random.Random(seed).randbytes(length)
    assert list(find_chunk_boundaries(data, sizes)) == rolling_hash_chunk_ends(
        data, sizes
    )


def test_rejects_non_ascending_chunk_sizes():
    with pytest.raises(ValueError):
        ChunkSizes(least=128, target=64)


def test_containment_measures_shared_bytes_regardless_of_offset(spark):
    rng = random.Random(1)
    text, other = prose(rng, 4000), prose(rng, 4000)
    cases = [
        (text, text, 1.0),
        (text, "é " + text, 0.99),
        (text, other[:999] + text + other, 0.99),
        (text, text[: len(text) // 2] + other, 0.5),
        (text + other, text, 0.5),
        (text, other, 0.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, None, 0.0),
    ]
    docs = documents(
        spark, [(n, part, whole) for n, (part, whole, _) in enumerate(cases)]
    )
    docs = add_fingerprints(add_fingerprints(docs), text_col="lang", output_col="other")
    actual = index_by_doc_id(
        docs.withColumn("share", containment_score("fingerprint", "other")), "share"
    )
    assert actual == {
        n: pytest.approx(case[2], abs=0.02) for n, case in enumerate(cases)
    }


def test_fingerprint_entries_are_deduplicated_and_end_with_chunk_length(spark):
    docs = add_fingerprints(
        documents(spark, enumerate(["héllo", "héllo", "x" * 100_000, None]))
    )
    actual = index_by_doc_id(
        docs.withColumn("digits", fingerprint_to_hex("fingerprint")), "digits"
    )
    assert (
        actual[0] == actual[1] and len(actual[0]) == 16 and actual[0].endswith("0006")
    )
    assert len(actual[2]) <= 32 and actual[3] == ""


def test_fingerprints_and_containment_match_reference_chunk_sets(spark):
    def get_chunk_set(text: str) -> set[bytes]:
        boundaries = [0, *rolling_hash_chunk_ends(text.encode(), ChunkSizes())]
        return {text.encode()[start:end] for start, end in pairwise(boundaries)}

    rng = random.Random(2)
    texts = [
        prose(rng, rng.randint(1, 400), "bb") * rng.randint(1, 3) for _ in range(30)
    ]
    pairs = [
        (a, b[: rng.randrange(99)] + a[rng.randrange(len(a)) :])
        for a, b in pairwise(texts)
    ]
    docs = documents(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    docs = add_fingerprints(add_fingerprints(docs), text_col="lang", output_col="other")
    derived_cols = {
        "digits": fingerprint_to_hex("fingerprint"),
        "share": containment_score("fingerprint", "other"),
    }
    for doc_id, (hex_digits, score) in index_by_doc_id(
        docs.withColumns(derived_cols), "digits", "share"
    ).items():
        chunks, other_chunks = map(get_chunk_set, pairs[doc_id])
        entries = sorted(
            hex_digits[offset : offset + 16] for offset in range(0, len(hex_digits), 16)
        )
        assert entries == sorted(
            f"{xxh3_64_hexdigest(chunk)[:12]}{len(chunk):04x}" for chunk in chunks
        )
        assert score == sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
