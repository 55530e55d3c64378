"""Test token alignment against full-text library encodings and brute-force byte-range matching."""

import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyard.llm import jobs
from tallyard.llm.alignment import (
    align_tokens,
    project_token_values,
    count_links,
    score_links,
)
from tallyard.llm.encoding import resolve_tokenizer_path
from tallyard.llm.galloping import SortedLists, galloping_search
from tallyard.llm.tokenizer_pair import TokenizerPair
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_doc_id,
    documents,
    prose,
)
from tests.support import read_rows, get_sample_data_dir

FILE_A, FILE_B = (
    str(resolve_tokenizer_path(name)) for name in jobs.ALIGNED_TOKENIZER_FILES
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(FILE_A)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=FILE_B)


def reference_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return each token's ID, start byte offset and end byte offset for both tokenizers."""
    tokenizer_a, tokenizer_b = libraries()

    def decode_a(token_id: int) -> bytes:
        return bytes(
            code if code < 256 else NON_PRINTABLE_BYTES[code - 256]
            for code in map(ord, id_to_token(token_id))
        )

    def decode_b(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    id_to_token = tokenizer_a.id_to_token
    prefixed_text = f" {text or ''}"
    ids = tokenizer_a.encode(
        prefixed_text, add_special_tokens=False
    ).ids, tokenizer_b.encode(prefixed_text[1:])
    token_bytes = [list(map(decode_a, ids[0])), list(map(decode_b, ids[1]))]
    if not text or any(
        b"".join(pieces) != prefixed_text.encode() for pieces in token_bytes
    ):
        return [[], []]
    spans = (
        pairwise(accumulate(map(len, pieces), initial=0)) for pieces in token_bytes
    )
    return [
        [(token_id, *span) for token_id, span in zip(*side)] for side in zip(ids, spans)
    ]


@cache
def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    sides = reference_tokens(text)
    shared_ends = {end for *_, end in sides[0]} & {end for *_, end in sides[1]}

    def split_into_groups(side: list) -> list[list[int]]:
        ends = [
            index for index, (*_, end) in enumerate(side, start=1) if end in shared_ends
        ]
        return [
            [token_id for token_id, *_ in side[start:end]]
            for start, end in pairwise([0, *ends])
        ]

    return list(zip(*map(split_into_groups, sides)))


def reference_link_counts(texts) -> Counter:
    return Counter((a[-1], b[-1]) for text in texts for a, b in plain_groups(text))


@pytest.fixture(scope="module")
def pair():
    return jobs.load_default_tokenizer_pair()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    tokenizer_edge_cases = [
        "a ▁ b",
        "<s> <unk> <0x41>",
        "=" * 300,
        " " * 70 + "x",
        "1234567890" * 9,
        "漢字" * 200,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(prose(rng, 150, language) for language in SYLLABLES),
        "one",
    ]


def test_galloping_search_matches_binary_search():
    rng = np.random.default_rng(1)
    sizes = [
        (0, 0),
        (1, 1),
        (1, 5000),
        (63, 64),
        (64, 64),
        (65, 3000),
        (700, 701),
        (0, 4),
    ]
    lists = [
        np.sort(rng.choice(10**4, size, replace=False))
        for size_pair in sizes
        for size in size_pair
    ]
    for longer in lists[1::2]:
        longer[-1:] = 10**4
    lengths = np.array([len(array) for array in lists])
    starts = np.cumsum(lengths) - lengths
    queries, targets = (
        SortedLists(starts[side::2], lengths[side::2]) for side in (0, 1)
    )
    expected = map(np.searchsorted, lists[1::2], lists[::2])
    assert np.array_equal(
        galloping_search(np.concatenate(lists), queries, targets),
        np.concatenate(
            [start + offsets for start, offsets in zip(targets.starts, expected)]
        ),
    )


@search_settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.text("   \n\r\t\x1c\x85\xa0 　'stA1.,é—漢😀▁\x00"), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(pair, texts):
    actual = zip(*(side.ids.to_pylist() for side in pair.encode(pa.array(texts))))
    for text, ids in zip(texts, actual):
        assert list(ids) == [
            [token_id for token_id, *_ in side] for side in reference_tokens(text)
        ]


@pytest.mark.parametrize("swapped", [False, True])
def test_groups_and_overlaps_match_brute_force(spark, texts, swapped):
    order = slice(None, None, -1 if swapped else 1)
    pair = TokenizerPair.from_files(*(FILE_A, FILE_B)[order], by_word=not swapped)
    aligned = align_tokens(documents(spark, enumerate(texts)), pair)
    actual = index_by_doc_id(aligned, "ids_a", "ids_b", "groups", "overlaps")
    length_diff_signs = set()
    for doc_id, text in enumerate(texts):
        a, b = reference_tokens(text)[order]
        ends = [
            (i, j)
            for i, x in enumerate(a, 1)
            for j, y in enumerate(b, 1)
            if x[2] == y[2]
        ]
        overlap_indices = [
            [i for i, x in enumerate(a) if x[1] < y[2] and y[1] < x[2]] for y in b
        ]
        overlaps = [(indices[0], indices[-1] + 1) for indices in overlap_indices]
        assert actual[doc_id] == ([x[0] for x in a], [y[0] for y in b], ends, overlaps)
        length_diff_signs.add(np.sign(len(a) - len(b)))
    assert length_diff_signs == {-1, 0, 1}


def test_projects_token_values_per_group(spark, pair, texts):
    texts = [*texts, prose(random.Random(2), 60_000, next(iter(SYLLABLES)))]
    aligned = align_tokens(documents(spark, enumerate(texts)), pair).withColumns(
        {
            "fitting": F.transform("ids_a", lambda x: -x),
            "surplus": F.array_append("ids_a", 0),
        }
    )
    projections = {name: project_token_values(name) for name in ("fitting", "surplus")}
    actual = index_by_doc_id(aligned.withColumns(projections), *projections)
    for doc_id, groups in enumerate(map(plain_groups, texts)):
        assert actual[doc_id] == (
            [-sum(a) / len(b) for a, b in groups for _ in b],
            None,
        )


def test_vocabulary_map_picks_most_frequent_then_smallest_id(spark, texts, tmp_path):
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    counts = reference_link_counts(texts)
    expected = []
    for id_b in sorted({id_b for _, id_b in counts}):
        counts_by_id_a = {
            a: count for (a, b), count in sorted(counts.items()) if b == id_b
        }
        id_a = max(counts_by_id_a, key=counts_by_id_a.get)
        total_links = sum(counts_by_id_a.values())
        expected.append((id_b, id_a, total_links, counts_by_id_a[id_a] / total_links))
    assert sorted(jobs.vocabulary_map(spark, str(tmp_path)).collect()) == expected
    assert 0.5 in {share for *_, share in expected}


def test_counts_links_across_corpus_and_scores_unseen_links_as_zero(spark, pair, texts):
    counts = count_links(align_tokens(documents(spark, enumerate(texts * 2)), pair))
    assert {
        (id_a, id_b): count for id_a, id_b, count in counts.collect()
    } == reference_link_counts(texts * 2)
    scored = score_links(
        align_tokens(documents(spark, [(0, "one government")]), pair), counts
    )
    assert index_by_doc_id(scored, "n_links", "n_best", "count_sum") == {0: (2, 1, 4)}


def test_alignment_report_matches_reference(spark, texts, tmp_path):
    samples = [
        row["text"] for row in read_rows(get_sample_data_dir("sf0.001"), "documents")
    ]
    texts = [*texts, *samples[:50], " ".join(samples)]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    counts = reference_link_counts(texts)
    max_counts = Counter()
    expected = []
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for doc_id, groups in enumerate(map(plain_groups, texts)):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        expected.append(
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(links),
                sum(counts[link] == max_counts[link[1]] for link in links),
                sum(counts[link] for link in links),
                serialized and sha256(serialized.encode()).hexdigest(),
            )
        )
    tie_counts = Counter(
        id_b for (_, id_b), count in counts.items() if count == max_counts[id_b]
    )
    assert max(tie_counts.values()) > 1
    assert sorted(jobs.token_alignments(spark, str(tmp_path)).collect()) == expected
