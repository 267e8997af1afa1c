"""Word shingling, circulant MinHash LSH bands and parity sketches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from skylag.llm.arrays import build_list_array, splitmix64
from skylag.llm.words import dictionary_encode_words, hash_words, split_words

SIGNATURE_SCHEMA = "n_shingles long, set_key binary, buckets array<long>, sketch binary"

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their word shingles is at least ``min_percent``.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words has one shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the overlap must be 1 to 100 per cent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingles of a UTF-8 encoded text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def holds(self, first: set, second: set) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold."""
        return self.suffices(len(first & second), len(first), len(second))

    def suffices(self, overlap: int, first_size: int, second_size: int) -> bool:
        """Return whether sets of these sizes with ``overlap`` shared shingles meet the threshold."""
        return (
            100 * overlap >= self.min_percent * (first_size + second_size - overlap) > 0
        )

    def hashed_shingles(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield each text's distinct 64-bit shingle hashes in ascending order."""
        words, offsets = split_words(texts)
        vocabulary, codes = dictionary_encode_words(words)
        word_hashes = shingles = hash_words(vocabulary)[codes]
        words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(word_hashes)
        )
        for shift in range(1, self.shingle_words):
            extended = splitmix64(splitmix64(shingles) + np.roll(word_hashes, -shift))
            shingles = np.where(words_remaining > shift, extended, shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes = np.sort(
                shingles[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash using only two permutations (Li and Li, "C-MinHash", 2022).

    The first permutes the shingle universe once. The second is circularly shifted by one more
    position for each coordinate of the signature. Sets with Jaccard similarity ``s`` share no band
    with probability ``(1 - s ** band_rows) ** bands``. With the defaults, that false negative rate
    is 3e-6 at 0.8 and below 1e-8 at 0.85.
    """

    bands: int = 32
    band_rows: int = 5
    universe_bits: int = 20
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum permuted value of the hashed shingles under each shift."""
        initial, shifted = self._permutations
        positions = initial[shingles >> (64 - self.universe_bits)]
        signature = np.full(shifted.shape[1], len(initial), np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            permuted = shifted[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key per signature and band. Keys differ between bands."""
        by_band = signatures.reshape(-1, self.bands, self.band_rows).astype(np.uint64)
        keys = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = splitmix64(keys + by_band[:, :, row])
        return keys.view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and a view of the second with one column per shift."""
        rng = np.random.default_rng(self.seed)
        universe_size = 1 << self.universe_bits
        initial, circulant = (
            rng.permutation(universe_size).astype(np.int32) for _ in range(2)
        )
        num_shifts = self.bands * self.band_rows
        return initial, sliding_window_view(
            np.resize(circulant, universe_size + num_shifts - 1), num_shifts
        )


def compute_signatures(
    texts: pa.StringArray, similarity: Similarity, minhash: CirculantMinHash
) -> dict:
    """Compute the ``SIGNATURE_SCHEMA`` columns. The 128-bit ``set_key`` identifies a shingle set."""
    shingle_sets = list(similarity.hashed_shingles(texts))
    buckets = minhash.buckets(
        np.stack([minhash.signature(shingles) for shingles in shingle_sets])
    )
    return {
        "n_shingles": list(map(len, shingle_sets)),
        "set_key": list(map(xxhash.xxh3_128_digest, shingle_sets)),
        "buckets": build_list_array(
            buckets.ravel(), minhash.bands * np.arange(len(shingle_sets) + 1)
        ),
        "sketch": list(map(parity_sketch, shingle_sets)),
    }


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap with two to four bits per shingle, in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound on
    the size of their sets' symmetric difference. This prunes pairs with no false negatives. The
    width is a power of two so that a sketch can be folded to the width of a smaller set's sketch.
    """
    width = max(64, 2 << len(shingles).bit_length())
    flip_counts = np.bincount(shingles.view(np.int64) & width - 1, minlength=width)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def fold_sketch(sketch: bytes, size: int) -> np.ndarray:
    """XOR-fold a sketch to the same set's ``size``-byte sketch, returned as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, size // 8)
    )
