"""A cache for per-word results, computed once per worker instead of once per occurrence."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-worker limit on the size of cached words and their ids, enough for about a million words.
MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 1000


class WordCache:
    """A size-bounded cache of the columns that ``compute_fn`` returns for a list of words."""

    def __init__(
        self, compute_fn: Callable[[list[str]], Mapping[str, pa.Array]]
    ) -> None:
        self._learn = compute_fn
        self._known = self._learned(pa.array([], pa.string()))

    def recall(self, vocabulary: pa.Array) -> pa.RecordBatch:
        """Return one row for each of the given distinct words, computing cache misses first."""
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        row_indices = np.full(len(vocabulary), -1)
        row_indices[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._known) + np.arange(len(misses))

        chunks = np.array_split(misses, len(misses) // _WORDS_PER_CALL + 1)
        new_batches = (self._learned(vocabulary.take(chunk)) for chunk in chunks)
        entries = pa.concat_batches([self._known, *new_batches])
        # Frequent words appear early, so a full cache loses few hits by rejecting new entries.
        if entries.nbytes <= MAX_CACHE_BYTES:
            self._known = entries
        return entries.drop_columns("word").take(row_indices)

    def _learned(self, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {"word": words.cast(pa.string()), **self._learn(words.to_pylist())}
        )
