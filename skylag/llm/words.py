"""Split texts into words and cache expensive per-word computations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skylag.llm.arrays import lengths_to_offsets


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    is_non_empty = pc.not_equal(trimmed, "")
    word_lists = pc.ascii_split_whitespace(trimmed.filter(is_non_empty))
    counts = np.zeros(len(texts), np.int64)
    counts[is_non_empty.to_numpy(zero_copy_only=False)] = (
        word_lists.value_lengths().to_numpy()
    )
    return word_lists.flatten(), lengths_to_offsets(counts)


def dictionary_encode_words(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the distinct words in order of first appearance and each word's index among them."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_word_indices(
    vocabulary: pa.StringArray, words: pa.StringArray
) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


class WordCache:
    """Memoises a vectorised function of words, evaluating it only on cache misses.

    When the cache exceeds ``max_bytes``, it evicts every word that the latest call did not use.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], max_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        unique_words, codes = dictionary_encode_words(words)
        matches = lookup_word_indices(unique_words, self._words)
        cache_indices = np.full(len(unique_words), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        results = self._results.take(cache_indices)
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = unique_words, results
        return results.take(codes)
