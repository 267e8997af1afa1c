"""Shuffle the entries of large arrays across a square grid of partitions, avoiding small blocks.

A map task that wrote directly to each of a million cells would produce single-entry blocks. Above
about a thousand cells, the shuffle therefore has two stages: entries first go to any task in their
grid row, which merges the output of many map tasks and repartitions it by column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import group_indices_by_label, splitmix64
from skylag.llm.blocks import reduce_blocks, batch_by_size, pack, route_blocks, unpack
from skylag.llm.tasks import Columns

ROUTED_BLOCK_SCHEMA = "receiver int, block binary"
BATCH_BYTES = 6 << 20
MAX_DIRECT_SIDE = 32


class ShuffleBatch(Protocol):
    """A batch of entries, each of which maps to one grid cell."""

    @classmethod
    def joined(cls, blocks: list[bytes]) -> ShuffleBatch:
        """Deserialize several blocks and merge them into one batch."""

    def cells(self, side: int) -> np.ndarray:
        """Return the row-major cell index of each entry."""

    def block(self, indices: np.ndarray) -> bytes:
        """Serialize the entries at ``indices`` into a block."""


@dataclass(frozen=True)
class ShuffleGrid:
    """A ``side`` x ``side`` grid, shuffled in one stage if ``directly`` is set, otherwise in two."""

    side: int
    directly: bool

    @classmethod
    def of(cls, min_cells: float) -> ShuffleGrid:
        """Return the smallest grid with at least ``min_cells`` cells, and no fewer than four."""
        side = max(2, math.ceil(math.sqrt(min_cells)))
        return cls(side, side <= MAX_DIRECT_SIDE)

    def address(self, batch: ShuffleBatch) -> Iterator[Columns]:
        """Split a batch into one block per destination, as ``ROUTED_BLOCK_SCHEMA`` rows."""
        cells = batch.cells(self.side)
        for receiver, indices in group_indices_by_label(
            cells if self.directly else cells // self.side
        ):
            yield {"receiver": [receiver], "block": [batch.block(indices)]}

    def mail(self, blocks_df: DataFrame, kind: type[ShuffleBatch]) -> DataFrame:
        """Route the blocks from ``address`` to their cells, with an intermediate shuffle if needed."""
        if self.directly:
            return route_blocks(blocks_df, "receiver", "block")
        direct_grid = ShuffleGrid(self.side, directly=True)

        def repartition_by_cell(
            _receiver: int, _named_blocks: dict, blocks: Iterator[bytes]
        ) -> Iterator[Columns]:
            for block_batch in batch_by_size(blocks, BATCH_BYTES):
                yield from direct_grid.address(kind.joined(block_batch))

        intermediate_cell = F.expr(
            f"receiver * {self.side} + pmod(spark_partition_id(), {self.side})"
        )
        repartitioned_df = reduce_blocks(
            [route_blocks(blocks_df, intermediate_cell, "block")],
            self.side**2,
            repartition_by_cell,
            ROUTED_BLOCK_SCHEMA,
        )
        return direct_grid.mail(repartitioned_df, kind)

    def add_up(
        self,
        blocks_df: DataFrame,
        finalize: Callable[[KeyedSums], Columns],
        schema: str,
    ) -> DataFrame:
        """Aggregate partial sums by key; ``finalize`` converts each cell's totals to rows."""

        def merge_sums(
            _cell: int, _named_blocks: dict, blocks: Iterator[bytes]
        ) -> Iterator[Columns]:
            acc = []
            for block_batch in batch_by_size(blocks, BATCH_BYTES):
                acc = [KeyedSums.sum_of([*acc, KeyedSums.joined(block_batch)])]
            return map(finalize, acc)

        return reduce_blocks(
            [self.mail(blocks_df, KeyedSums)], self.side**2, merge_sums, schema
        )


@dataclass(frozen=True)
class KeyedSums:
    """A shuffle batch of ``sums`` by integer ``keys``, both stored as one array per column."""

    keys: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def sum_of(cls, batches: list[KeyedSums]) -> KeyedSums:
        """Merge batches, summing the values for each distinct key."""
        num_key_cols = len(batches[0].keys)
        columns = map(
            np.concatenate, zip(*([*batch.keys, *batch.sums] for batch in batches))
        )
        groups = pd.DataFrame(dict(enumerate(columns))).groupby(
            list(range(num_key_cols)), sort=False
        )
        summed = [column.to_numpy() for _, column in groups.sum().reset_index().items()]
        return cls(summed[:num_key_cols], summed[num_key_cols:])

    @classmethod
    def joined(cls, blocks: list[bytes]) -> KeyedSums:
        arrays = map(unpack, blocks)
        return cls.sum_of(
            [
                cls(columns[:num_key_cols], columns[num_key_cols:])
                for (num_key_cols,), *columns in arrays
            ]
        )

    def cells(self, side: int) -> np.ndarray:
        hashes = np.uint64(0)
        for key in self.keys:
            hashes = splitmix64(hashes + key.astype(np.uint64))
        return (hashes % side**2).astype(np.min_scalar_type(side**2))

    def block(self, indices: np.ndarray) -> bytes:
        columns = (column[indices] for column in (*self.keys, *self.sums))
        return pack(np.array([len(self.keys)], np.uint8), *columns)
