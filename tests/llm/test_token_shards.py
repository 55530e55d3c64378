"""Tests for lossless token shard round trips and for the wavelet matrix against a NumPy array."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tallyard.llm import jobs
from tallyard.llm.encoding import Encoder
from tallyard.llm.token_shards import TokenShards, write_token_shards
from tallyard.llm.wavelet import WaveletMatrix
from tallyard.session import settings as spark_settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import values


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def encoder():
    return jobs.load_default_encoder()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [prose(rng, rng.randrange(300), "bb") for _ in range(60)]
    edge_case_rows = [(999, "twice"), (999, "twice"), (None, "no id")]
    return [(7 * n - 20, text) for n, text in enumerate(texts)] + edge_case_rows


@pytest.fixture(scope="module")
def shards(spark, rows, encoder, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("tokens"))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            documents(spark, rows), encoder, shard_dir, shard_tokens=1000
        )
    return TokenShards.open(spark, shard_dir)


def test_round_trip_preserves_document_order_and_ids(shards, rows, plain_ids):
    expected, start = [], 0
    for doc_id, text in rows:
        expected.append((doc_id, start, len(ids := plain_ids(text)), ids))
        start += len(ids)
    assert shards.manifest.count() > 15
    assert list(map(tuple, shards.read().orderBy("start").collect())) == expected
    checksums = [zlib.crc32(np.array(row[3], "<u4")) for row in expected]
    assert values(jobs.compute_token_checksums(shards), "ids_crc32") == sorted(
        checksums
    )


def test_reads_counts_and_locates_tokens_without_decoding(shards, rows, plain_ids):
    stream = [
        (token_id, doc_id, offset)
        for doc_id, text in rows
        for offset, token_id in enumerate(plain_ids(text))
    ]
    token = stream[2000][0]
    occurrences = [
        (position, *entry[1:])
        for position, entry in enumerate(stream)
        if entry[0] == token
    ]
    assert values(shards.tokens_between(900, 3100)) == [
        (n, stream[n][0]) for n in range(900, 3100)
    ]
    assert values(shards.occurrences(token)) == occurrences
    counts = dict(shards.count(token, jobs.EOS_TOKEN_ID, 10**6).collect())
    assert counts == {token: len(occurrences), jobs.EOS_TOKEN_ID: len(rows), 10**6: 0}


class FailOnceTokenizer(Encoder):
    def encode(self, texts):
        if "last" in texts.to_pylist() and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return super().encode(texts)


def test_ignores_files_from_failed_task_attempts(spark, out_dir):
    docs = documents(spark, enumerate(["a", "b", "c", "last"]))
    failing_encoder = FailOnceTokenizer.from_file(
        jobs.TOKENIZER_FILE, jobs.EOS_TOKEN_ID
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 1}):
        written_shards = write_token_shards(
            docs, failing_encoder, out_dir, shard_tokens=1
        )
    assert len(list(Path(out_dir).glob("*.arrow"))) > 4
    assert values(written_shards.read(), "doc_id", "start") == [
        (0, 0),
        (1, 2),
        (2, 4),
        (3, 6),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \t\n\x85 'sÉΣ́<|>1."), min_size=1, max_size=4))
def test_word_cache_does_not_change_token_ids(encoder, plain_ids, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert [chunk.tolist() for chunk in np.split(ids, np.cumsum(lengths)[:-1])] == [
        *map(plain_ids, texts)
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="each word"):
        Encoder.from_file("byte_bpe_50k.json", 50256, by_word=True)
    full_text_encoder = Encoder.from_file("byte_bpe_50k.json", 50256)
    ids, _ = full_text_encoder.encode(pa.array(["two  words\n"]))
    assert (
        Tokenizer.from_str(full_text_encoder.definition).decode(ids.tolist())
        == "two  words\n"
    )


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 63, 64, 65, 999, 70_000]),
    st.sampled_from([1, 2, 256, 2**16, 10**6]),
)
def test_wavelet_matrix_queries_match_source_array(size, alphabet_size):
    sequence = np.random.default_rng(size).integers(
        alphabet_size, size=size, dtype=np.uint32
    )
    matrix = WaveletMatrix.of(sequence)
    assert np.array_equal(matrix.decode(), sequence)
    assert np.array_equal(matrix.access(np.arange(size)), sequence)
    for value in [-1, 0, alphabet_size, *sequence[:3].tolist()]:
        assert np.array_equal(matrix.locate(value), np.flatnonzero(sequence == value))
        assert matrix.count(value, size // 3, size) == np.sum(
            sequence[size // 3 :] == value
        )
