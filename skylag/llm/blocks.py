"""Shuffle arrays as compressed blocks when one row per word would be too expensive."""

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import build_binary_array, get_binary_buffers, lengths_to_offsets
from skylag.llm.tasks import Columns, map_batches

Item = TypeVar("Item")
BlockReducer = Callable[[int, dict[str, bytes], Iterator[bytes]], Iterable[Columns]]

# Per-array header: NumPy dtype code and element count.
_ARRAY_HEADER = struct.Struct("<3sQ")


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one compressed block, split into byte planes for better compression."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for array in arrays:
        parts.append(
            compressor.compress(
                _ARRAY_HEADER.pack(array.dtype.str.encode(), len(array))
            )
        )
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts.append(compressor.compress(np.ascontiguousarray(plane)))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(block: bytes) -> list[np.ndarray]:
    """Deserialize the arrays in a block created by ``pack``."""
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(block)
    offset, arrays = 0, []
    while offset < len(payload):
        dtype_code, length = _ARRAY_HEADER.unpack_from(payload, offset)
        offset += _ARRAY_HEADER.size
        arrays.append(array := np.empty(length, dtype_code.decode()))
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            plane[:] = np.frombuffer(payload, np.uint8, length, offset)
            offset += length
    return arrays


def words_to_arrays(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert words to byte and length arrays suitable for ``pack``."""
    data, offsets = get_binary_buffers(words)
    return data, np.diff(offsets)


def words_from_arrays(data: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """Rebuild a string array from the output of ``words_to_arrays``."""
    return build_binary_array(data, lengths_to_offsets(lengths)).view(pa.string())


def route_blocks(
    df: DataFrame, reducer_id: Column | str, block: str, name: str | None = None
) -> DataFrame:
    """Key each row's ``block`` column by reducer id, as input for ``reduce_blocks``."""
    return df.select(reducer_id, F.lit(name).cast("string"), block).toDF(
        "receiver", "name", "block"
    )


def reduce_blocks(
    block_dfs: Iterable[DataFrame],
    num_reducers: int,
    reducer: BlockReducer,
    schema: str,
) -> DataFrame:
    """Run ``reducer`` once for each id in ``range(num_reducers)``, each in its own task.

    ``reducer`` receives its id, a dict of its named blocks and an iterator over its unnamed blocks.
    The unnamed blocks are streamed, so they do not need to fit in memory.
    """
    blocks_df = reduce(DataFrame.union, block_dfs)
    placeholders_df = blocks_df.sparkSession.range(num_reducers).select(
        "id", F.lit(""), F.lit(b"")
    )
    sorted_df = (
        blocks_df.union(placeholders_df.coalesce(1))
        .repartitionById(num_reducers, F.col("receiver").cast("int"))
        .sortWithinPartitions("receiver", F.asc_nulls_last("name"))
    )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for reducer_id, group in groupby(rows, key=lambda row: row[0]):
            named_blocks, unnamed_blocks = {}, iter(())
            for _, name, block in group:
                if name is None:
                    unnamed_blocks = chain([block], (row[2] for row in group))
                    break
                named_blocks[name] = block
            yield from reducer(reducer_id, named_blocks, unnamed_blocks)

    return map_batches(sorted_df, reduce_partition, schema)


def batch_by_size(
    items: Iterable[Item], limit: int, size: Callable[[Item], int] = len
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
