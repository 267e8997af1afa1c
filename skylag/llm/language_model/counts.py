"""Exact unigram and bigram counts, partitioned over a square grid of bounded-size cells.

The vocabulary is hash-partitioned into one slice per grid row. A cell needs only the slices for
its row and its column, and the bigrams of a very frequent word are spread over a whole row or
column. The grid size scales with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import group_indices_by_label, sum_by_index
from skylag.llm.blocks import (
    reduce_blocks,
    batch_by_size,
    pack,
    route_blocks,
    unpack,
    words_to_arrays,
    words_from_arrays,
)
from skylag.llm.grid import ROUTED_BLOCK_SCHEMA, BATCH_BYTES, ShuffleGrid
from skylag.llm.language_model.pairs import (
    BigramBatch,
    encode_bigram_keys,
    assign_vocabulary_slices,
    decode_bigram_keys,
)
from skylag.llm.tasks import Columns, map_batches
from skylag.llm.words import dictionary_encode_words, lookup_word_indices
from skylag.plans.lineage import materialize
from skylag.plans.sessions import changed_setting

COUNT_STATS = ("total", "kinds", "once", "twice")

_COUNT_STATS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_STATS)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NgramCounts:
    """Materialized unigram and bigram counts, with ``COUNT_STATS`` summary columns in each row.

    ``vocabulary`` has one block of words and counts per ``slice``. ``pairs`` has two blocks per
    ``cell``: ``singles`` for bigrams seen once and ``repeats`` for those seen more than once.
    """

    grid: ShuffleGrid
    vocabulary: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, texts_df: DataFrame, cell_bytes: int) -> NgramCounts:
        """Count the n-grams in the ``text`` column, with about ``cell_bytes`` of text per cell."""
        grid = ShuffleGrid.of(
            (texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / cell_bytes
        )
        with changed_setting(texts_df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            vocabulary_df = materialize(_count_words(texts_df, grid.side), "vocabulary")
            return cls(
                grid,
                vocabulary_df,
                materialize(_count_bigrams(texts_df, vocabulary_df, grid), "pairs"),
            )

    @property
    def side(self) -> int:
        """The number of vocabulary slices, which is also the number of grid rows and columns."""
        return self.grid.side


def read_slice(block: bytes) -> tuple[pa.StringArray, np.ndarray]:
    """Deserialize a vocabulary block into words and their counts."""
    data, lengths, counts = unpack(block)
    return words_from_arrays(data, lengths), counts


def read_cell(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a ``singles`` or ``repeats`` block into contexts, tokens and counts."""
    key_deltas, counts = unpack(block)
    return *decode_bigram_keys(np.cumsum(key_deltas)), counts


def iter_indexed_bigrams(
    blocks: Iterator[bytes], row_words: pa.StringArray, column_words: pa.StringArray
) -> Iterator[tuple[BigramBatch, np.ndarray, np.ndarray]]:
    """Yield bigram batches with context and token indices into the two slices (-1 if unknown)."""
    for bigrams in map(BigramBatch.joined, batch_by_size(blocks, BATCH_BYTES)):
        contexts = lookup_word_indices(row_words, bigrams.words)[bigrams.contexts]
        yield bigrams, contexts, lookup_word_indices(column_words, bigrams.words)[
            bigrams.tokens
        ]


def replicate_slices_to_cells(
    slices_df: DataFrame, side: int, name: str
) -> list[DataFrame]:
    """Replicate each slice's block across its row and column, as "row <name>" and "column <name>"."""

    def explode_cells(cell_expr: str) -> Column:
        return F.expr(
            f"explode(transform(sequence(0, {side - 1}), other -> {cell_expr}))"
        )

    return [
        route_blocks(
            slices_df, explode_cells(f"slice * {side} + other"), "block", f"row {name}"
        ),
        route_blocks(
            slices_df,
            explode_cells(f"other * {side} + slice"),
            "block",
            f"column {name}",
        ),
    ]


def _count_words(texts_df: DataFrame, side: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bigrams in BigramBatch.in_texts(batches):
            counts = np.bincount(bigrams.tokens)
            for slice_id, indices in group_indices_by_label(
                assign_vocabulary_slices(bigrams.words, side)
            ):
                block = pack(
                    *words_to_arrays(bigrams.words.take(indices)), counts[indices]
                )
                yield {"receiver": [slice_id], "block": [block]}

    def reduce_slice(
        slice_id: int, _named_blocks: dict, blocks: Iterator[bytes]
    ) -> Iterator[Columns]:
        words = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        for block_batch in batch_by_size(blocks, BATCH_BYTES):
            batch_words, batch_counts = zip(*map(read_slice, block_batch))
            words, word_indices = dictionary_encode_words(
                pa.concat_arrays([words, *batch_words])
            )
            counts = sum_by_index(word_indices, np.concatenate([counts, *batch_counts]))
        order = pc.sort_indices(words).to_numpy()
        block = pack(*words_to_arrays(words.take(order)), counts[order])
        yield {"slice": [slice_id], "block": [block]} | _compute_count_stats(counts)

    shuffle_inputs = [
        route_blocks(
            map_batches(texts_df, count_partition, ROUTED_BLOCK_SCHEMA),
            "receiver",
            "block",
        )
    ]
    return reduce_blocks(
        shuffle_inputs,
        side,
        reduce_slice,
        f"slice int, block binary, {_COUNT_STATS_SCHEMA}",
    )


def _count_bigrams(
    texts_df: DataFrame, vocabulary_df: DataFrame, grid: ShuffleGrid
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bigrams in map(BigramBatch.counted, BigramBatch.in_texts(batches)):
            yield from grid.address(bigrams)

    def reduce_cell(
        cell: int, named_blocks: dict, blocks: Iterator[bytes]
    ) -> Iterator[Columns]:
        slices = (
            read_slice(named_blocks[f"{axis} words"])[0] for axis in ("row", "column")
        )
        keys = counts = np.zeros(0, np.int64)
        for bigrams, *word_indices in iter_indexed_bigrams(blocks, *slices):
            keys, counts = _merge_counts(
                keys,
                counts,
                encode_bigram_keys(*word_indices),
                bigrams.tags[0][bigrams.owner],
            )
        count_blocks = {
            name: [pack(np.diff(keys[mask], prepend=0), counts[mask])]
            for name, mask in (("singles", counts == 1), ("repeats", counts > 1))
        }
        yield {"cell": [cell]} | count_blocks | _compute_count_stats(counts)

    shuffle_inputs = [
        grid.mail(
            map_batches(texts_df, count_partition, ROUTED_BLOCK_SCHEMA), BigramBatch
        )
    ]
    shuffle_inputs += replicate_slices_to_cells(vocabulary_df, grid.side, "words")
    schema = f"cell int, singles binary, repeats binary, {_COUNT_STATS_SCHEMA}"
    return reduce_blocks(shuffle_inputs, grid.side**2, reduce_cell, schema)


def _merge_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    batch_keys: np.ndarray,
    batch_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a batch into the running counts and return the sorted distinct keys and their totals."""
    batch_keys, inverse = np.unique(batch_keys, return_inverse=True)
    batch_counts = sum_by_index(inverse, batch_counts)
    positions = np.searchsorted(keys, batch_keys)
    is_new = np.append(keys, -1)[positions] != batch_keys
    counts[positions[~is_new]] += batch_counts[~is_new]
    return np.insert(keys, positions[is_new], batch_keys[is_new]), np.insert(
        counts, positions[is_new], batch_counts[is_new]
    )


def _compute_count_stats(counts: np.ndarray) -> Columns:
    stats = (counts.sum(), len(counts), np.sum(counts == 1), np.sum(counts == 2))
    return {name: [int(value)] for name, value in zip(COUNT_STATS, stats)}
