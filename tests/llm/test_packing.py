"""Test that sequence packing places every token exactly once and minimizes padding."""

import random
from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from skylag.llm.bin_slack import solve_subset_sum, plan_packing_patterns
from skylag.llm.packing import assemble_sequences, pack_documents
from skylag.llm.queries import packed_pieces
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_rows


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def make_documents_with_lengths(spark, lengths):
    return documents(
        spark, [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    )


@pytest.mark.parametrize("seed", range(40))
def test_subset_sum_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    available = {
        length: rng.randint(0, 5) for length in sorted(rng.sample(range(2, 40), 4))
    }
    capacity = rng.randint(0, 90)
    candidates = product(
        *(range(0, size * count + 1, size) for size, count in available.items())
    )
    subset = solve_subset_sum(list(available), available, capacity)
    assert all(count <= available[length] for length, count in subset.items())
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_pattern_count_is_bounded_for_billions_of_documents():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**10 // length) for length in range(1, 513)}
    patterns = list(plan_packing_patterns(histogram, 512))
    packed_counts = Counter()
    for length_counts, repeats in patterns:
        packed_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert packed_counts == histogram and len(patterns) < 3 * 512
    assert max(pattern.size for pattern in patterns) == 512


def test_exact_fit_packs_documents_without_splitting(spark, word_tokenizer):
    # Greedy longest-first packing would pair 7 with 6 and need a third sequence.
    docs_df = make_documents_with_lengths(spark, [7, 6, 5, 4, 4, 4])
    pieces = pack_documents(
        docs_df, word_tokenizer, capacity=15, end_id=2, max_slack=15
    ).collect()
    assert len(pieces) == 6 and sequence_lengths(pieces) == [15, 15]


@pytest.mark.parametrize("max_slack, expected", [(1, [16] * 22 + [8]), (16, [9] * 40)])
def test_splits_documents_only_when_max_slack_is_exceeded(
    spark, word_tokenizer, max_slack, expected
):
    options = {"capacity": 16, "end_id": 2, "max_slack": max_slack}
    pieces = pack_documents(
        make_documents_with_lengths(spark, [9] * 40), word_tokenizer, **options
    ).collect()
    assert sequence_lengths(pieces) == expected


def test_packs_edge_case_rows_without_losing_tokens(
    odd_documents, no_documents, word_tokenizer, without_broadcast
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    options = {"capacity": 128, "end_id": 2}
    pieces = pack_documents(
        odd_documents, word_tokenizer, **options, max_slack=128
    ).collect()
    assert max(sequence_lengths(pieces)) == 128
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "").ids, 2]
        starts = range(0, len(ids), 128)
        expected.update(
            (doc_id, start, ids_to_bytes(ids[start : start + 128]), len(ids))
            for start in starts
        )
    assert (
        Counter((p.doc_id, p.start, p.token_ids, p.doc_tokens) for p in pieces)
        == expected
    )
    assert pack_documents(no_documents, word_tokenizer, **options).isEmpty()


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 2, 1, 8, ids_to_bytes([3])), (0, 0, 2, 7, ids_to_bytes([1, 2]))]
    rows.append((1, 0, 1, 9, ids_to_bytes([4])))
    schema = "sequence_id long, offset long, length long, doc_id long, token_ids binary"
    sequences_df = assemble_sequences(
        spark.createDataFrame(rows, schema), capacity=5, pad_id=999
    )
    assert sorted(sequences_df.collect()) == [
        (0, ids_to_bytes([1, 2, 3, 999, 999]), 3, [(0, 2, 7), (2, 1, 8)]),
        (1, ids_to_bytes([4]), 1, [(0, 1, 9)]),
    ]


def test_sample_corpus_packs_with_minimal_padding(spark, sample_dir, word_tokenizer):
    pieces = packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = defaultdict(list)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096 and len(lengths) <= 1.004 * sum(lengths) / 4096 + 1
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids, start = [*tokenizer.encode(text).ids, 2], 0
        for piece in pieces_by_doc[doc_id]:
            checksum = crc32(ids_to_bytes(ids[start : start + piece.length]))
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                start,
                checksum,
                len(ids),
            )
            start += piece.length
        assert start == len(ids)
