"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tallyard.llm.word_memory import WordCache
from tallyard.llm.words import WordBatch

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Sample text likely to expose tokenizers whose output depends on context across word boundaries.
PROBE_TEXT = " It's  twice\ttwice,\n\n42 times:\x0b\x0cÉtÉ \u0301e ΟΔΟΣ ?!\r\n"


def resolve_tokenizer_path(path: str) -> Path:
    """Resolve a tokenizer path. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get(TOKENIZER_FOLDER_VARIABLE, ""), path)


def load_plain_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition and the end-of-sequence (EOS) id appended to every text.

    With ``by_word``, each distinct word is tokenized once and cached, which is several times
    faster. This gives the same ids only if the tokenizer drops whitespace, has no token that spans
    whitespace, and splits a trailing comma or period from a word.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Encoder:
        """Load an encoder from a tokenizer file, located with :func:`resolve_tokenizer_path`."""
        resolved_path = resolve_tokenizer_path(path)
        definition = resolved_path.read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        probe = pa.array([PROBE_TEXT])
        if by_word and not np.array_equal(
            tokenizer.by_word(probe)[0], tokenizer.whole(probe)[0]
        ):
            raise ValueError(
                f"{resolved_path.name} does not tokenize each word on its own"
            )
        return cls(definition, end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count, both including EOS ids."""
        tokenizer = _load_tokenizer(self.definition)
        ids, end_offsets = (
            tokenizer.by_word(texts) if self.by_word else tokenizer.whole(texts)
        )
        return (
            np.insert(ids.astype(np.uint32), end_offsets, self.end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )


class _LoadedTokenizer:
    """A lazily loaded tokenizer. Both methods return concatenated ids and per-text end offsets."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text as a whole."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = [np.array(encode(text).ids, np.uint32) for text in texts.to_pylist()]
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize uncached words, then assemble each text from its words' token ids."""
        words = WordBatch.of(texts)
        parts = WordBatch.of(
            pc.replace_substring_regex(words.vocabulary, "([a-z])([.,])$", r"\1 \2")
        )
        ids = self._memory.recall(parts.vocabulary)["ids"].take(parts.codes)
        ids_per_word = pa.ListArray.from_arrays(
            ids.offsets.take(parts.offsets), ids.values
        )
        ids = ids_per_word.take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets[1:]]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_plain_tokenizer(self._definition)

    @cached_property
    def _memory(self) -> WordCache:
        """Per-word token cache. Misses are encoded as one text, delimited by a newline token."""
        tokenizer = load_plain_tokenizer(self._definition)
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        newline_id = tokenizer.token_to_id("\n")
        id_dtype = np.min_scalar_type(tokenizer.get_vocab_size())

        def tokenize_words(words: list[str]) -> dict[str, pa.Array]:
            joined_words = "\n".join([*words, ""])
            (encoding,) = tokenizer.encode_batch_fast(
                [joined_words], add_special_tokens=False
            )
            ids = np.array(encoding.ids, id_dtype)
            newline_positions = np.flatnonzero(ids == newline_id)
            offsets = np.r_[0, newline_positions - np.arange(len(newline_positions))]
            return {
                "ids": pa.ListArray.from_arrays(
                    offsets, np.delete(ids, newline_positions)
                )
            }

        return WordCache(tokenize_words)


_load_tokenizer = lru_cache(maxsize=1)(_LoadedTokenizer)
