"""Wavelet matrix storage for token shards, and the shard file format."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from skylag.llm.arrays import lengths_to_offsets

_MAGIC = b"SKYWM001"
# Magic bytes, followed by the counts of tokens, documents, distinct token ids and bit planes.
_HEADER = struct.Struct("<8s4Q")


class BitPlane:
    """A bit vector packed into 64-bit words, with cumulative counts for rank and select."""

    def __init__(self, words: np.ndarray, size: int) -> None:
        self.words = words
        self.size = size

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Build a bit plane from a boolean array."""
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(words, len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.words) + 1) - self._ones_before

    @property
    def zeros(self) -> int:
        """The number of unset bits."""
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        unpacked = np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        )
        return unpacked.view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_index = positions >> 6
        return self._ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based rank n."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = self.words[word_index] if bit else ~self.words[word_index]
        bit_offset = np.zeros(len(ranks), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(bits & (np.uint64(1) << bit_offset + step) - 1)
            bit_offset[popcount <= ranks - prefix_counts[word_index]] += step
        return 64 * word_index + bit_offset.astype(np.int64)

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, where zeros are ordered before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of token ids stored as bit planes, each stably sorted by the previous plane.

    Each id is encoded as its index in ``alphabet``, which is ordered by descending frequency, so
    the high-order planes are sparse and compress well. Every lookup takes one step per plane.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a non-empty array of token ids."""
        counts = np.bincount(ids)
        by_frequency = np.argsort(-counts, kind="stable")
        alphabet = by_frequency[: np.count_nonzero(counts)].astype("<u4")
        codes = (
            np.argsort(by_frequency).astype(np.min_scalar_type(len(alphabet))).take(ids)
        )
        planes = []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        codes = np.zeros(self.planes[0].size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unsorted = np.empty_like(codes)
            unsorted[np.flatnonzero(~bits)] = codes[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = unsorted
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.follow(positions, bits)
        return self.alphabet[codes]

    def count(self, token_id: int) -> int:
        """Return the number of occurrences of ``token_id``."""
        return len(self._descend(token_id)[1])

    def positions(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        code, leaf_range = self._descend(token_id)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(code >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token_id: int) -> tuple[int, range]:
        """Return the token's code and the range its occurrences occupy after the last plane."""
        codes = np.flatnonzero(self.alphabet == token_id)
        if not len(codes):
            return 0, range(0)
        code = int(codes[0])
        bounds = np.array([0, self.planes[0].size])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.follow(bounds, code >> shift & 1)
        return code, range(*bounds)


@dataclass(frozen=True)
class Shard:
    """Consecutive documents, stored as ids, start offsets and one wavelet matrix of tokens."""

    doc_ids: pa.Int64Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialise the shard as a header followed by one checksummed Zstandard frame.

        The frame holds the planes, offsets and document ids (64 bits each), the alphabet (32 bits
        each) and a null mask with one byte per document (1 if its id is null). All numbers are
        little-endian.
        """
        planes = self.tokens.planes
        alphabet = self.tokens.alphabet
        sections = [plane.words for plane in planes] + [
            self.offsets.astype("<i8"),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            alphabet,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        sizes = (planes[0].size, len(self.doc_ids), len(alphabet), len(planes))
        body = b"".join(section.tobytes() for section in sections)
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return _HEADER.pack(_MAGIC, *sizes) + compressor.compress(body)

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialise the output of ``to_bytes``. Invalid or corrupt content raises an error."""
        magic, num_tokens, num_docs, alphabet_size, num_planes = _HEADER.unpack_from(
            content
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token shard")
        reader = pa.BufferReader(zstandard.decompress(content[_HEADER.size :]))

        def read(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
            )

        planes = [
            BitPlane(read("<u8", num_tokens // 64 + 1), num_tokens)
            for _ in range(num_planes)
        ]
        offsets = read("<i8", num_docs + 1)
        doc_ids = read("<i8", num_docs)
        tokens = WaveletMatrix(read("<u4", alphabet_size), planes)
        return cls(pa.array(doc_ids, mask=read("?", num_docs)), offsets, tokens)
