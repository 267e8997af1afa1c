"""Encode texts as bigrams, each made up of a token and its context (the preceding token)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from skylag.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from skylag.llm.blocks import (
    batch_by_size,
    pack,
    unpack,
    words_to_arrays,
    words_from_arrays,
)
from skylag.llm.tasks import iter_text_slices
from skylag.llm.words import dictionary_encode_words, hash_words, split_words

# End-of-text token, also the first word's context. Words are never empty, so it cannot collide.
BOUNDARY = ""

_BIGRAMS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class BigramBatch:
    """A shuffle batch of bigrams, dictionary-encoded as indices into ``words``.

    The vocabulary slices of a bigram's context and token give its grid row and column respectively.
    ``owner`` maps each bigram to an index into the ``tags`` arrays, holding its document key or count.
    """

    words: pa.StringArray
    contexts: np.ndarray
    tokens: np.ndarray
    owner: np.ndarray
    tags: list[np.ndarray]

    @classmethod
    def in_texts(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[BigramBatch]:
        """Yield the bigrams in ``text``, a few million at a time, tagged with the other columns."""

        def encode_chunk(chunk: pa.RecordBatch) -> tuple:
            words, offsets = split_words(chunk["text"])
            tags = [np.array(column) for column in chunk.drop_columns("text").columns]
            return dictionary_encode_words(words), np.diff(offsets), tags

        chunks = map(encode_chunk, iter_text_slices(batches))
        for chunk_batch in batch_by_size(
            chunks, _BIGRAMS_PER_BATCH, size=lambda chunk: (chunk[1] + 1).sum()
        ):
            encoded_words, lengths, tags = zip(*chunk_batch)
            words, tokens = _merge_vocabularies(
                [(pa.array([BOUNDARY]), []), *encoded_words]
            )
            offsets = lengths_to_offsets(np.concatenate(lengths))
            tokens = np.insert(tokens, offsets[1:], 0)
            tag_indices = offsets_to_row_indices(offsets + np.arange(len(offsets)))
            yield cls(
                words,
                np.roll(tokens, 1),
                tokens,
                tag_indices,
                [*map(np.concatenate, zip(*tags))],
            )

    @classmethod
    def joined(cls, blocks: list[bytes]) -> BigramBatch:
        unpacked = list(map(unpack, blocks))
        encoded_words = [
            (words_from_arrays(*arrays[start : start + 2]), arrays[start + 2])
            for start in (0, 3)
            for arrays in unpacked
        ]
        words, word_indices = _merge_vocabularies(encoded_words)
        run_lengths, *tags = map(
            np.concatenate, zip(*(arrays[6:] for arrays in unpacked))
        )
        return cls(
            words,
            *np.split(word_indices, 2),
            offsets_to_row_indices(lengths_to_offsets(run_lengths)),
            tags,
        )

    def counted(self) -> BigramBatch:
        """Return the distinct bigrams, each tagged with its count."""
        keys, counts = np.unique(
            encode_bigram_keys(self.contexts, self.tokens), return_counts=True
        )
        tag_indices, distinct_counts = pd.factorize(counts)
        return BigramBatch(
            self.words, *decode_bigram_keys(keys), tag_indices, [distinct_counts]
        )

    def cells(self, side: int) -> np.ndarray:
        slices = assign_vocabulary_slices(self.words, side)
        return slices[self.contexts] * side + slices[self.tokens]

    def block(self, indices: np.ndarray) -> bytes:
        """Serialize the selected bigrams as dictionary-encoded words and run-length-encoded tags."""
        encoded_words = []
        for word_indices in (self.contexts[indices], self.tokens[indices]):
            codes, distinct_indices = pd.factorize(word_indices)
            downcast_codes = codes.astype(np.min_scalar_type(len(distinct_indices)))
            encoded_words += [
                *words_to_arrays(self.words.take(distinct_indices)),
                downcast_codes,
            ]
        tag_indices = self.owner[indices]
        run_starts = np.flatnonzero(np.diff(tag_indices, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(tag_indices)).astype(np.int32)
        return pack(
            *encoded_words,
            run_lengths,
            *(tag[tag_indices[run_starts]] for tag in self.tags),
        )


def assign_vocabulary_slices(words: pa.StringArray, side: int) -> np.ndarray:
    """Hash each word to a slice, using the smallest dtype that fits a cell index for fast sorting."""
    return (hash_words(words) % side).astype(np.min_scalar_type(side**2))


def encode_bigram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Pack each bigram into an int64 key, which is negative if either index is negative."""
    return contexts.astype(np.int64) << 32 | tokens


def decode_bigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys from ``encode_bigram_keys`` into context and token indices."""
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)


def _merge_vocabularies(
    encoded_chunks: list[tuple],
) -> tuple[pa.StringArray, np.ndarray]:
    """Merge dictionary-encoded chunks into one dictionary and one array of remapped indices."""
    dictionaries, codes = zip(*encoded_chunks)
    words, word_indices = dictionary_encode_words(pa.concat_arrays(dictionaries))
    offsets = lengths_to_offsets(list(map(len, dictionaries)))
    return words, np.concatenate(
        [
            word_indices[offset:][local_codes]
            for offset, local_codes in zip(offsets, codes)
        ]
    )
