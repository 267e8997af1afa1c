"""Exhaustive search for edges between a bucket's components, in tiles of bounded size.

Pairs are only enumerated within a task. The first pass uses set sizes and sketches to find the
members that could have a match. The second reads only those members' texts and emits one edge for
each pair of components it merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.blocks import batch_by_size
from skylag.llm.near_dedup.signatures import Similarity, fold_sketch
from skylag.llm.tasks import Columns, map_batches

_TILE_KEYS = ["bucket", "first_block", "second_block"]
_MEMBER_COLUMNS = ["n_shingles", "node", "root", "block", "sketch"]
_ROWS_PER_BATCH = 4096


def find_links_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: Similarity, tile: int
) -> DataFrame:
    """Return verified ``high``-``low`` edges with the same connectivity as an all-pairs search.

    Each bucket is hash-partitioned into blocks with a weight of about ``tile``: first the members
    outside its main component, then those inside it. A tile is a pair of blocks. Blocks of the
    main component share a root, so they need not be compared with each other.
    """
    tiled_members = (
        members.selectExpr(
            "*",
            f"ceil(outsiders / {tile}) AS outer_blocks",
            f"ceil(insiders / {tile}) AS inner_blocks",
            "if(root = main, outer_blocks + pmod(xxhash64(node), inner_blocks),"
            " pmod(xxhash64(node), outer_blocks)) AS block",
            "outer_blocks + if(root = main, 0, inner_blocks) AS blocks_to_meet",
        )
        .withColumn("other", F.expr("explode(sequence(0, blocks_to_meet - 1))"))
        .select(
            "bucket",
            F.least("block", "other"),
            F.greatest("block", "other"),
            *_MEMBER_COLUMNS,
        )
        .toDF(*_TILE_KEYS, *_MEMBER_COLUMNS)
    )
    candidates = _map_tiles(
        tiled_members, _Tile.hopeful_members, similarity, tiled_members.schema.toDDL()
    )
    with_texts = candidates.join(texts, "node")
    return _map_tiles(with_texts, _Tile.links, similarity, "high long, low long")


def _map_tiles(
    members: DataFrame,
    tile_fn: Callable[[_Tile], Iterator[dict]],
    similarity: Similarity,
    schema: str,
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        tiles = groupby(rows, key=lambda row: [row[name] for name in _TILE_KEYS])
        results = (
            result
            for _, tile_rows in tiles
            for result in tile_fn(_Tile(list(tile_rows), similarity))
        )
        for result_batch in batch_by_size(results, _ROWS_PER_BATCH, size=lambda _: 1):
            yield {
                name: [result[name] for result in result_batch]
                for name in result_batch[0]
            }

    sorted_members = members.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "n_shingles", "node"
    )
    return map_batches(sorted_members, process_partition, schema)


class _Tile:
    """The members of two blocks, or of one block paired with itself, sorted by set size."""

    def __init__(self, members: list[dict], similarity: Similarity) -> None:
        self._members = members
        self._similarity = similarity
        self._sizes, self._roots, self._blocks = (
            np.array([row[name] for row in members])
            for name in ("n_shingles", "root", "block")
        )

    def hopeful_members(self) -> Iterator[dict]:
        """Return the members that still have a candidate match after the size and sketch filters."""
        is_candidate = np.zeros(len(self._members), bool)
        for i, candidates in self._partners():
            is_candidate[i] = is_candidate[candidates] = True
        return (self._members[idx] for idx in np.flatnonzero(is_candidate))

    def links(self) -> Iterator[dict]:
        """Yield edges that merge components, prefiltered on hashes and verified on exact shingles."""
        similarity = self._similarity
        sizes = self._sizes
        roots = self._roots
        texts = [member["text"] for member in self._members]
        hashed_sets = list(similarity.hashed_shingles(pa.array(texts, pa.string())))

        def is_match(i: int, j: int) -> bool:
            overlap = len(
                np.intersect1d(hashed_sets[i], hashed_sets[j], assume_unique=True)
            )
            exact_sets = (similarity.shingles(texts[idx].encode()) for idx in (i, j))
            return similarity.suffices(
                overlap, sizes[i], sizes[j]
            ) and similarity.holds(*exact_sets)

        for i, candidates in self._partners():
            for j in candidates:
                if roots[i] != roots[j] and is_match(i, j):
                    roots[roots == roots[j]] = roots[i]
                    endpoints = self._members[i]["node"], self._members[j]["node"]
                    yield {"high": max(endpoints), "low": min(endpoints)}

    def _partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member's index with the indices of its candidate matches, if it has any.

        Candidates come later in size order, have a different root, and pass the size and sketch
        bounds, neither of which can reject a true match.
        """
        sizes, min_percent, width = self._sizes, self._similarity.min_percent, 0
        sketches = [member["sketch"] for member in self._members]
        is_cross_block = (
            self._members[0]["first_block"] != self._members[0]["second_block"]
        )
        for i, end in enumerate(
            np.searchsorted(min_percent * sizes, 100 * sizes, side="right")
        ):
            eligible = self._roots[i:end] != self._roots[i]
            if is_cross_block:
                eligible &= self._blocks[i:end] != self._blocks[i]
            if not len(candidates := i + np.flatnonzero(eligible)):
                continue
            if len(sketches[i]) != width:
                width, offset = len(sketches[i]), i
                folded = np.stack(
                    [fold_sketch(sketch, width) for sketch in sketches[offset:]]
                )
            hamming = np.bitwise_count(
                folded[candidates - offset] ^ folded[i - offset]
            ).sum(axis=1)
            within_bound = hamming * (100 + min_percent) <= (
                sizes[candidates] + sizes[i]
            ) * (100 - min_percent)
            if within_bound.any():
                yield i, candidates[within_bound]
