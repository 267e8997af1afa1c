"""Gap-weighted subsequence kernel for words, and its Nystroem approximation.

Two words are similar if they share subsequences of three to five characters, including the start
and end markers. A subsequence may skip up to two characters and its weight decays with each skip,
so a word with an inserted letter stays close to the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    spans,
)

SHORTEST, LONGEST = 3, 5
MAX_SKIPPED = 2
DECAY = 0.6

_CHARACTERS_PER_BATCH = 1 << 13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each sort key packs the word's row index, the subsequence hash and a two-bit skip count.
_ROW_SHIFT = 50


@dataclass(frozen=True)
class KernelMachine:
    """A kernel classifier in primal form, with one weight per subsequence."""

    subsequences: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: pa.StringArray) -> np.ndarray:
        """Return the decision function value for each word."""
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights, 0)
        for batch, rows, keys, values in subsequences(words):
            products = values * weights[self.subsequences.get_indexer(keys)]
            margins[batch] += np.bincount(rows, products, batch.stop - batch.start)
        return margins


class NystroemFeatureMap:
    """Maps words to feature vectors whose dot products approximate the kernel (Nystroem method)."""

    def __init__(self, landmarks: pa.StringArray) -> None:
        batches = [
            (batch.start + rows, *rest)
            for batch, rows, *rest in subsequences(landmarks)
        ]
        rows, keys, values = map(np.concatenate, zip(*batches))
        order = np.argsort(keys, kind="stable")
        unique_keys, key_counts = np.unique(keys, return_counts=True)
        self._count = len(landmarks)
        self._subsequences = pd.Index(unique_keys)
        self._offsets = lengths_to_offsets(key_counts)
        self._rows = rows[order]
        self._values = values[order]
        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks).astype(np.float64))
        is_stable = eigvals > 1e-4
        self._whitening = (eigvecs[:, is_stable] / np.sqrt(eigvals[is_stable])).astype(
            np.float32
        )

    def kernel(self, words: pa.StringArray) -> np.ndarray:
        """Return the normalised kernel matrix between ``words`` and the landmarks."""
        matrix = np.zeros((len(words), self._count), np.float32)
        for batch, rows, keys, values in subsequences(words):
            key_indices = self._subsequences.get_indexer(keys)
            match_counts = np.where(
                key_indices >= 0, np.diff(self._offsets)[key_indices], 0
            )
            match_indices = concat_ranges(self._offsets[key_indices], match_counts)
            cells = (
                np.repeat(rows, match_counts) * self._count + self._rows[match_indices]
            )
            products = np.repeat(values, match_counts) * self._values[match_indices]
            matrix[batch] = np.bincount(cells, products, matrix[batch].size).reshape(
                -1, self._count
            )
        return matrix

    def coordinates(self, words: pa.StringArray) -> np.ndarray:
        """Return one feature vector per word, as input for a linear model."""
        return self.kernel(words) @ self._whitening

    def machine(self, coefficients: np.ndarray) -> KernelMachine:
        """Convert a linear model on these features to a classifier that needs no landmarks."""
        landmark_weights = self._whitening @ coefficients[:-1]
        weights = np.add.reduceat(
            landmark_weights[self._rows] * self._values, self._offsets[:-1]
        )
        return KernelMachine(self._subsequences, weights, float(coefficients[-1]))


def subsequences(
    words: pa.StringArray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's slice and its L2-normalised sparse vectors as rows, keys and values."""
    delimited = pc.binary_join_element_wise("^", words, "$", "")
    lengths = pc.utf8_length(delimited).to_numpy()
    for start, end in spans(lengths, _CHARACTERS_PER_BATCH):
        text = get_binary_buffers(delimited[start:end])[0].tobytes().decode()
        entries = _enumerate_subsequences(text, lengths_to_offsets(lengths[start:end]))
        entries.sort()
        keys = entries >> 2
        run_starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
        weights = (DECAY ** np.arange(4)).take(entries.astype(np.uint8) & 3)
        values = np.add.reduceat(weights, run_starts)
        keys = keys[run_starts].view(np.int64)
        rows = keys >> (_ROW_SHIFT - 2)
        values /= np.sqrt(np.bincount(rows, values * values))[rows]
        yield slice(start, end), rows, keys & (1 << _ROW_SHIFT - 2) - 1, values


def _enumerate_subsequences(text: str, offsets: np.ndarray) -> np.ndarray:
    """Hash subsequences from all start positions at once, extending by one character per step."""
    size = len(text)
    rows = offsets_to_row_indices(offsets)
    padded = text + " " * (LONGEST + MAX_SKIPPED)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    remaining_chars = offsets[1:][rows] - np.arange(size)
    row_bits = rows.astype(np.uint64) << _ROW_SHIFT
    chunks, prefixes = [], [(0, code_points[:size] * _HASH_MULTIPLIER)]
    for length in range(2, LONGEST + 1):
        prefixes = [
            (
                skipped,
                (hashes ^ code_points[length - 1 + skipped :][:size])
                * _HASH_MULTIPLIER,
            )
            for prev_skipped, hashes in prefixes
            for skipped in range(prev_skipped, MAX_SKIPPED + 1)
        ]
        if length >= SHORTEST:
            for skipped, hashes in prefixes:
                entries = row_bits | hashes >> (66 - _ROW_SHIFT) << 2 | skipped
                chunks.append(entries[remaining_chars >= length + skipped])
    return np.concatenate(chunks)
