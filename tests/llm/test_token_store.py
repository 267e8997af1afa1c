"""Test wavelet matrices against NumPy arrays, and token stores against their input token IDs."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from skylag.llm.queries import stored_tokens
from skylag.llm.token_store import TokenStore
from skylag.llm.wavelet import Shard, WaveletMatrix
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, read_rows
from tests.support import assert_rows_equal

ROWS = EDGE_CASE_ROWS + [(100 + i, prose(80, i)) for i in range(40)]


def serialize_shard(token_ids):
    doc_ids = pa.array([None], pa.int64())
    return Shard(
        doc_ids, np.array([0, len(token_ids)]), WaveletMatrix.of(token_ids)
    ).to_bytes()


@pytest.mark.parametrize(
    "size, symbols", [(1, 1), (64, 2), (128, 3), (9000, 256), (9000, 70_000)]
)
def test_access_count_and_positions_match_numpy(size, symbols):
    ids = np.random.default_rng(size).integers(0, symbols, size)
    matrix = Shard.from_bytes(serialize_shard(ids)).tokens
    assert (
        matrix.ids().tolist() == matrix.access(np.arange(size)).tolist() == ids.tolist()
    )
    for token_id in {*ids[:20].tolist(), symbols}:
        expected = np.flatnonzero(ids == token_id).tolist()
        assert matrix.positions(token_id).tolist() == expected
        assert matrix.count(token_id) == len(expected)


def test_shard_is_compressed_and_corruption_is_detected():
    content = bytearray(
        serialize_shard(np.random.default_rng(0).zipf(1.5, 100_000) % 50_000)
    )
    assert len(content) < 100_000
    content[len(content) // 2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(b"x" * 100)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, byte_tokenizer):
    path = str(tmp_path_factory.mktemp("tokens") / "a store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs_df = documents(spark, ROWS)
        return TokenStore.write(
            docs_df, path, byte_tokenizer, end_id=2, shard_tokens=500
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def read_back(store):
    return sorted(store.documents().collect(), key=lambda row: row.start)


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    store, read_back, byte_tokenizer
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 2) for doc_id, text in ROWS
    )
    assert (
        Counter((r.doc_id, *np.frombuffer(r.token_ids, "<u4")) for r in read_back)
        == expected
    )
    doc_ids = [row.doc_id for row in read_back]
    assert (
        doc_ids == [*sorted(doc_ids[:-2]), None, None] and store.manifest().count() > 8
    )
    end_offsets = np.cumsum([row.n_tokens for row in read_back]).tolist()
    assert [row.start for row in read_back] == [0, *end_offsets[:-1]]


def test_token_lookups_span_shards(store, read_back):
    tokens = [
        (row.start + offset, row.doc_id, offset, token_id)
        for row in read_back
        for offset, token_id in enumerate(np.frombuffer(row.token_ids, "<u4").tolist())
    ]
    full_stops = [token[:3] for token in tokens if token[3] == 13]
    assert_rows_equal(store.occurrences(13), full_stops)
    assert_rows_equal(
        store.counts([13, 2, 60_000]),
        [(13, len(full_stops)), (2, len(ROWS)), (60_000, 0)],
    )
    last_tokens = [(position, token_id) for position, _, _, token_id in tokens[-3000:]]
    assert_rows_equal(
        store.tokens_between(len(tokens) - 3000, len(tokens) + 5), last_tokens
    )


def test_write_ignores_orphaned_shards_and_rejects_overwrite(
    no_documents, byte_tokenizer, tmp_path
):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards/0000000-000000-lost.wm").write_bytes(
        serialize_shard(np.arange(5))
    )
    empty_store = TokenStore.write(
        no_documents, str(tmp_path), byte_tokenizer, end_id=2
    )
    assert empty_store.documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(no_documents, str(tmp_path), byte_tokenizer, end_id=2)


def test_sample_corpus_checksums_match_reference_tokenizer(
    spark, data_root, byte_tokenizer
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    data_dir = str(data_root / "sf0.001")
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(data_dir, "documents", "doc_id", "text")):
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_rows_equal(stored_tokens(spark, data_dir), expected)
