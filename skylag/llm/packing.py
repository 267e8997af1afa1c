"""Pack tokenized documents into training sequences, minimizing splits and padding.

A long document first fills full sequences of its own. The remainder of each document (its tail) is
packed with the minimum bin slack heuristic. The packing plan only maps the n-th tail of each length
to a position; Spark ranks the tails and joins them to the plan. Positions are global token offsets
into the concatenation of all sequences.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
    spans,
)
from skylag.llm.bin_slack import plan_packing_patterns
from skylag.llm.corpus import select_id_and_text
from skylag.llm.tasks import map_batches, map_texts
from skylag.llm.tokenization import DocumentEncoder
from skylag.plans.lineage import materialize

# Tails of length ``tail`` with a rank in [``first_rank``, ``end_rank``) are stored contiguously in
# groups of ``abreast``. The first group starts at ``origin``, and groups are ``stride`` apart.
# Full sequences of documents with this tail length are numbered from ``first_whole``.
_SLOT_COLUMNS = (
    "tail",
    "first_rank",
    "end_rank",
    "abreast",
    "origin",
    "stride",
    "first_whole",
)
_IDS_PER_BATCH = 1 << 21


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    max_slack: int = 16,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    The columns are ``doc_id``, ``start`` (token offset of the piece in its document), ``length``,
    ``token_ids`` (binary, little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Sequence ids and offsets are contiguous from 0. Each document ends with ``end_id``, so a null
    or empty text has one token. Duplicate rows are each packed separately.

    Sequences whose best packing still leaves more than ``max_slack`` tokens unused are concatenated
    and re-split, which bounds the padding for any length distribution. With ``max_slack=capacity``,
    only documents longer than a sequence are split.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for at least one id")
    spark = documents.sparkSession
    encoder = DocumentEncoder(tokenizer_path, end_id)
    encoded_df = materialize(
        _tokenize_documents(documents, encoder, capacity), "encoded"
    )
    # One row per tail length, so this collects at most ``capacity`` rows.
    tail_stats = encoded_df.groupBy("tail").agg(F.count("*"), F.sum("wholes")).collect()
    tail_counts = {tail: count for tail, count, _ in tail_stats}
    full_counts = {tail: count for tail, _, count in tail_stats}
    slots_df = spark.createDataFrame(
        _plan_slots(tail_counts, full_counts, capacity, max_slack)
    )
    assigned_df = (
        _add_running_counts(encoded_df)
        .join(F.broadcast(slots_df), "tail")
        .filter("rank >= first_rank AND rank < end_rank")
        .select("doc_id", "doc_tokens", "ids", _pieces(capacity).alias("pieces"))
    )
    return _split_into_pieces(assigned_df, encoder.id_type, capacity)


def assemble_sequences(pieces: DataFrame, *, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ordered ``token_ids``, unpadded ``length`` and ``segments``.

    ``segments`` lists the ``offset``, ``length`` and ``doc_id`` of each piece, for attention masks.
    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.token_ids)
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        capacity - F.col("length")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.concat(token_ids, padding).alias("token_ids"),
            "length",
            F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
                "segments"
            ),
        )
    )


def _tokenize_documents(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode(texts: pa.StringArray) -> dict:
        ids, offsets = broadcast_encoder.value.encode(texts)
        return {"ids": build_binary_array(ids, offsets), "doc_tokens": np.diff(offsets)}

    return map_texts(
        select_id_and_text(documents), encode, "ids binary, doc_tokens long"
    ).selectExpr(
        "*",
        f"(doc_tokens - 1) div {capacity} AS wholes",
        f"(doc_tokens - 1) % {capacity} + 1 AS tail",
        "spark_partition_id() AS lane",
        "monotonically_increasing_id() AS row_no",
    )


def _plan_slots(
    tail_counts: Mapping[int, int],
    full_counts: Mapping[int, int],
    capacity: int,
    max_slack: int,
) -> pa.Table:
    """Lay out full sequences, then patterns within ``max_slack``, then the rest without padding."""
    first_sequence_ids, num_sequences = {}, 0
    for tail in sorted(full_counts):
        first_sequence_ids[tail] = num_sequences
        num_sequences += full_counts[tail]
    position = num_sequences * capacity
    next_rank = Counter()
    slots = []
    for pattern in sorted(
        plan_packing_patterns(tail_counts, capacity), key=lambda pattern: -pattern.size
    ):
        stride = capacity if capacity - pattern.size <= max_slack else pattern.size
        origin = position
        for tail, group_size in sorted(pattern.contents.items(), reverse=True):
            end_rank = next_rank[tail] + group_size * pattern.repeats
            slots.append(
                (
                    tail,
                    next_rank[tail],
                    end_rank,
                    group_size,
                    origin,
                    stride,
                    first_sequence_ids[tail],
                )
            )
            next_rank[tail] = end_rank
            origin += tail * group_size
        position += stride * pattern.repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _add_running_counts(encoded_df: DataFrame) -> DataFrame:
    """Add the number of preceding documents and full sequences with the same tail length.

    Counts are computed per input partition and then offset, so a common length does not cause skew.
    """
    preceding = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy("tail").orderBy("lane").rowsBetween(*preceding)
    )
    row_window = (
        Window.partitionBy("tail", "lane").orderBy("row_no").rowsBetween(*preceding)
    )

    def running_sum(value: Column, window: Window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    partition_offsets_df = (
        encoded_df.groupBy("tail", "lane")
        .agg(F.count("*").alias("documents"), F.sum("wholes").alias("wholes"))
        .select(
            "tail",
            "lane",
            running_sum(F.col("documents"), partition_window).alias("lane_rank"),
            running_sum(F.col("wholes"), partition_window).alias("lane_wholes"),
        )
    )
    return encoded_df.join(
        partition_offsets_df.hint("shuffle_hash"), ["tail", "lane"]
    ).withColumns(
        {
            "rank": F.col("lane_rank") + running_sum(F.lit(1), row_window),
            "wholes_before": F.col("lane_wholes")
            + running_sum(F.col("wholes"), row_window),
        }
    )


def _pieces(capacity: int) -> Column:
    """Build a document's pieces: full sequences, the tail, and any overflow into the next sequence."""

    def make_piece(start: Column, length: Column, position: Column) -> Column:
        fields = {"start": start, "length": length, "place": position}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    first_sequence_id = F.col("first_whole") + F.col("wholes_before")
    full_pieces = F.transform(
        F.array_repeat(F.lit(capacity).cast("long"), F.col("wholes").cast("int")),
        lambda length, i: make_piece(
            i * length, length, (first_sequence_id + i) * length
        ),
    )
    position = F.expr(
        "origin + ((rank - first_rank) div abreast) * stride + (rank - first_rank) % abreast * tail"
    )
    start = F.col("wholes") * capacity
    fit_length = F.least("tail", capacity - position % capacity)
    overflow = make_piece(
        start + fit_length, F.col("tail") - fit_length, position + fit_length
    )
    all_pieces = F.concat(
        full_pieces, F.array(make_piece(start, fit_length, position), overflow)
    )
    return F.filter(all_pieces, lambda piece: piece["length"] > 0)


def _split_into_pieces(
    assigned_df: DataFrame, id_type: np.dtype, capacity: int
) -> DataFrame:
    """Explode to one row per piece. Pieces are ordered, so they map to consecutive token slices."""

    def explode_pieces(batches):
        for batch in batches:
            for first_row, end_row in spans(
                batch["doc_tokens"].to_numpy(), _IDS_PER_BATCH
            ):
                chunk = batch.slice(first_row, end_row - first_row)
                start, length, position = map(
                    np.asarray, chunk["pieces"].flatten().flatten()
                )
                doc_indices = offsets_to_row_indices(chunk["pieces"].offsets.to_numpy())
                ids = get_binary_buffers(chunk["ids"])[0].view(id_type).astype("<u4")
                yield {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "token_ids": build_binary_array(ids, lengths_to_offsets(length)),
                    "doc_tokens": chunk["doc_tokens"].take(doc_indices),
                    "sequence_id": position // capacity,
                    "offset": position % capacity,
                }

    return map_batches(
        assigned_df,
        explode_pieces,
        "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )
