"""Test BytePairCodec and DocumentEncoder against the tokenizers library."""

import json
import time
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skylag.llm.bpe import BytePairCodec, decode_documents, encode_documents
from skylag.llm.queries import bpe_round_trip
from skylag.llm.tokenization import DocumentEncoder
from skylag.llm.words import WordCache
from tests.llm.samples import EDGE_CASE_ROWS, counted, read_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0   　.,'sdtaeAZ09=é́İΣ½東😀’", "'ll", "the"]
FRAGMENTS += [
    "  ",
    "\n\n",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "ing",
    "0000",
    "aaaa",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def split_ids_by_text(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec(byte_tokenizer):
    return BytePairCodec(byte_tokenizer)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def encoder_and_library(request):
    path = request.getfixturevalue(request.param)
    return DocumentEncoder(path, end_id=2), Tokenizer.from_file(path)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_backtracking_encoder_matches_library_and_round_trips(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert split_ids_by_text(ids, offsets) == [
        encode_with_library(library, text) for text in texts
    ]
    assert codec.decode(ids, offsets) == texts


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_library(encoder_and_library, texts):
    encoder, library = encoder_and_library
    encoded = split_ids_by_text(*encoder.encode(pa.array(["unused", *texts])[1:]))
    assert encoded == [[*encode_with_library(library, text), 2] for text in texts]


def test_encoding_concatenated_tokens_matches_library(codec, library):
    random_ids = np.random.default_rng(0).integers(0, 50_000, (4000, 5)).tolist()
    texts = [library.decode(ids).replace(" ", "") for ids in random_ids]
    assert split_ids_by_text(*codec.encode(pa.array(texts))) == [
        encode_with_library(library, t) for t in texts
    ]


def test_unicode_character_classes_match_library(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [f"{chr(code)}'s" for code in code_points[::3]]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    assert split_ids_by_text(*codec.encode(pa.array(texts))) == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("unit", ["a", "=", "ab", "0", " "])
def test_long_repetitive_text_encodes_in_linear_time(codec, library, unit):
    text = unit * 200_001
    start_time = time.process_time()
    assert split_ids_by_text(*codec.encode(pa.array([text]))) == [
        encode_with_library(library, text)
    ]
    assert time.process_time() - start_time < 30


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    spark, byte_tokenizer, library
):
    id_lists = np.random.default_rng(1).integers(90, 260, (200, 6)).tolist() + [
        [50256, 99_999, 7]
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 64, -3])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    decoded = dict(decode_documents(encoded_df, byte_tokenizer).collect())
    assert decoded == {**dict(enumerate(expected)), -1: "", -2: "a"}


def test_edge_case_rows_round_trip(
    odd_documents, no_documents, byte_tokenizer, library
):
    encoded_df = encode_documents(odd_documents, byte_tokenizer)
    expected = Counter(
        (doc_id, tuple(encode_with_library(library, text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect())
        == expected
    )
    decoded = counted(decode_documents(encoded_df, byte_tokenizer), "doc_id", "text")
    assert decoded == Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    empty_df = encode_documents(no_documents, byte_tokenizer)
    assert decode_documents(empty_df, byte_tokenizer).isEmpty()


def test_sample_corpus_digests_match_library(spark, data_root, library):
    def compute_expected_row(doc_id, text):
        ids = encode_with_library(library, text)
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    data_dir = str(data_root / "sf0.001")
    expected = Counter(
        compute_expected_row(*row)
        for row in read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert counted(bpe_round_trip(spark, data_dir), "*") == expected


def test_unsupported_tokenizer_raises_or_falls_back_to_full_text_encoding(
    byte_tokenizer, tmp_path
):
    config = json.loads(Path(byte_tokenizer).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(str(path))
    ids, _ = DocumentEncoder(str(path), end_id=70_000).encode(
        pa.array(["one, two.\nthree"])
    )
    expected = encode_with_library(Tokenizer.from_file(str(path)), "one, two.\nthree")
    assert ids.tolist() == [*expected, 70_000]


def test_word_cache_evicts_when_full_without_changing_results():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, max_bytes=35)
    for words in (["a", "bb", "a"], ["bb"], ["ccc", "dddd", "bb"], ["a", "bb"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "a"]
