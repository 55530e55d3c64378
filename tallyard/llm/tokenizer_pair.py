"""Encode the same texts with two tokenizers whose tokens decode to the exact input bytes.

A SentencePiece model prepends a space to its input, so the byte-level tokenizer is given one too.
Both then cover the same bytes, and their tokens can be compared by byte offset.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyard.llm.encoding import (
    PROBE_TEXT,
    load_plain_tokenizer,
    resolve_tokenizer_path,
)
from tallyard.llm.word_memory import WordCache

_SPACE_BYTE = 0x20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Tokens(NamedTuple):
    """The token ``ids`` of each text, and the byte length of every token in the vocabulary."""

    ids: pa.ListArray
    widths: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of two model files, each a byte-level ``tokenizers`` or a SentencePiece model.

    With ``by_word``, each distinct word is tokenized once and cached, which is several times
    faster. This gives the same ids only if no token contains a space after another character.
    """

    files: tuple[bytes, bytes]
    by_word: bool = False

    @classmethod
    def from_files(
        cls, path_a: str, path_b: str, by_word: bool = False
    ) -> TokenizerPair:
        """Load both model files. Relative paths resolve against ``TOKENIZER_DIR``, if it is set."""
        baseline = cls(
            (
                resolve_tokenizer_path(path_a).read_bytes(),
                resolve_tokenizer_path(path_b).read_bytes(),
            )
        )
        pair = replace(baseline, by_word=by_word)
        probe = pa.array([PROBE_TEXT])
        if by_word and any(
            a.ids != b.ids for a, b in zip(baseline.encode(probe), pair.encode(probe))
        ):
            raise ValueError("these tokenizers do not take each word on its own")
        return pair

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """Encode texts with both tokenizers, treating special-token strings as plain text.

        No special tokens are added. A text yields no tokens if it is empty or fails to round-trip
        exactly through either tokenizer.
        """
        tokenizers, cache = _load_tokenizers(self.files)
        words, offsets = _pretokenize(texts, self.by_word)
        dict_encoded = words.dictionary_encode()
        entries, codes = (
            cache.recall(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )

        lossy_indices = np.flatnonzero(
            ~entries["exact"].to_numpy(zero_copy_only=False)[codes]
        )
        is_lossless = np.diff(np.searchsorted(lossy_indices, offsets)) == 0
        word_counts = np.diff(offsets)
        codes, offsets = (
            codes[np.repeat(is_lossless, word_counts)],
            np.r_[0, np.cumsum(word_counts * is_lossless)],
        )
        ids_per_word = (entries[side].take(codes) for side in "ab")
        ids_per_text = (
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            for ids in ids_per_word
        )
        return [
            Tokens(ids, tokenizer.widths)
            for ids, tokenizer in zip(ids_per_text, tokenizers)
        ]


class _Vocabulary:
    """A mapping from token ids to their bytes."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self._spellings = pa.array(token_bytes, pa.binary())
        self.widths = pc.binary_length(self._spellings).to_numpy()
        self.id_type = np.min_scalar_type(len(token_bytes))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._spellings.take(ids.values)
        )
        return pc.binary_join(token_bytes, b"")


class _ByteLevelTokenizer(_Vocabulary):
    """A byte-level tokenizer.

    Its vocabulary maps printable bytes to themselves and the rest, in order, to U+0100 onwards.
    """

    def __init__(self, file: bytes) -> None:
        self._tokenizer = load_plain_tokenizer(file.decode())
        self._tokenizer.encode_special_tokens = True
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == _SPACE_BYTE or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, start=0x100))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        super().__init__(
            [
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Encode space-prefixed words to token ids."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, self.id_type))


class _SentencePieceTokenizer(_Vocabulary):
    """A SentencePiece model, whose pieces encode a space as U+2581 and a raw byte as ``<0xHH>``."""

    def __init__(self, file: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=file)
        super().__init__(list(map(self._bytes_of, range(self._model.get_piece_size()))))

    def encode(self, words: list[str]) -> pa.ListArray:
        """Encode space-prefixed words, stripping the space because the model prepends its own."""
        ids = self._model.encode([word[1:] for word in words], num_threads=1)
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def _load_tokenizers(
    files: tuple[bytes, bytes],
) -> tuple[list[_ByteLevelTokenizer | _SentencePieceTokenizer], WordCache]:
    tokenizers = [
        (
            _ByteLevelTokenizer
            if file.lstrip().startswith(b"{")
            else _SentencePieceTokenizer
        )(file)
        for file in files
    ]

    def encode_words(words: list[str]) -> dict[str, pa.Array]:
        word_bytes = pa.array(words, pa.binary())
        encodings = [tokenizer.encode(words) for tokenizer in tokenizers]
        round_trips = (
            pc.equal(tokenizer.decode(ids), word_bytes)
            for tokenizer, ids in zip(tokenizers, encodings)
        )
        return dict(zip("ab", encodings), exact=pc.and_(*round_trips))

    return tokenizers, WordCache(encode_words)


def _pretokenize(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and return its space-prefixed pieces, with per-text offsets.

    A text is split only at a single space followed by a byte that cannot start whitespace, because
    tokenizers differ in how they split longer runs of whitespace.
    """
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
    )
    text_offsets = np.r_[0, np.cumsum(pc.binary_length(prefixed).to_numpy())]
    data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8)[: text_offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        is_non_space = np.arange(256) > _SPACE_BYTE
        is_non_space[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        spaces = np.flatnonzero(data[1:-1] == _SPACE_BYTE) + 1
        is_boundary[spaces] = (data[spaces - 1] != _SPACE_BYTE) & is_non_space[
            data[spaces + 1]
        ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
