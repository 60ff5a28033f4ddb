"""Arrow helpers for the steps that run in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that a task splits into words or tokens at a time.
SLICE_BYTES = 4 << 20
# Size limit for a task's word cache.
MEMORY_BYTES = 32 << 20
_OBJECT_BATCH_SIZE = 4_096


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each of at most `SLICE_BYTES` plus one whole text.

    Unused memory is released after each slice, because Arrow would otherwise retain it for the
    lifetime of the worker.
    """
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    for start, end in pairwise(boundaries):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded, to process each distinct word once.

    Text i has the words `distinct[code]` for code in `codes[bounds[i]:bounds[i + 1]]`. A word at
    either end of a text may be empty.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split and encode `texts`, which must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = _lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, word_values: pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        return np.diff(
            _lengths_to_offsets(word_values.to_numpy()[self.codes])[self.bounds]
        )

    def joined(self, word_bytes: pa.Array) -> pa.Array:
        """Concatenate the bytes for each text's words, given one byte string per distinct word."""
        per_text = pa.LargeListArray.from_arrays(
            self.bounds, word_bytes.take(self.codes)
        )
        return pc.binary_join(per_text, pa.scalar(b"", word_bytes.type))


class CachedWordMapper:
    """Applies a function to arrays of words, calling it once per uncached word."""

    def __init__(self, function: Callable[[str], object], result_type: pa.DataType):
        self._function = function
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > MEMORY_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        # Build the hash table on the input words, since the cache is much larger.
        encoded = words.cast(pa.large_string()).dictionary_encode()
        matches = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        uncached = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        self._words = pa.concat_arrays([self._words, uncached])
        self._results = pa.concat_arrays([self._results, *self._results_of(uncached)])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])

    def _results_of(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _OBJECT_BATCH_SIZE):
            batch = words[start : start + _OBJECT_BATCH_SIZE].to_pylist()
            yield pa.array(map(self._function, batch), self._results.type)
