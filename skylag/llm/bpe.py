"""Backtracking byte-level BPE, which matches standard BPE output without applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text returns the same two tokens. The encoder takes the longest
Aho-Corasick match at the current position, falls back to shorter tokens until one is compatible
with the previous token, and backtracks if none is. Dead-end positions are never retried, which
keeps the running time linear in the text length.
"""

import json
import math
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from skylag.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    get_list_buffers,
    build_list_array,
)
from skylag.llm.corpus import select_id_and_text
from skylag.llm.tasks import map_batches, map_texts
from skylag.llm.tokenization import (
    encode_by_word,
    has_plain_added_tokens,
    to_token_id_array,
)
from skylag.llm.words import WordCache

# Byte-level pre-tokenization: contractions, letters, digits, punctuation and symbols, whitespace.
_PRETOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PAIR_TABLE_ENTRIES = 1 << 18


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, *, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, matching the ``tokenizers`` library's output.

    Null or empty text produces no ids, and special tokens in the text are mapped to their ids.
    ``with_decoded`` adds a ``decoded`` column by decoding the ids in the same pass.
    """
    broadcast_codec = documents_df.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )

    def encode_batch(texts: pa.StringArray) -> dict:
        ids, offsets = broadcast_codec.value.encode(texts)
        decoded = (
            {"decoded": broadcast_codec.value.decode(ids, offsets)}
            if with_decoded
            else {}
        )
        return {"token_ids": build_list_array(ids, offsets)} | decoded

    added_schema = "token_ids array<int>" + (", decoded string" if with_decoded else "")
    return map_texts(select_id_and_text(documents_df), encode_batch, added_schema)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    Special tokens are included in the text, null and unknown ids are skipped, a null array decodes
    to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )

    def decode_batches(batches):
        for batch in batches:
            texts = broadcast_codec.value.decode(*get_list_buffers(batch["token_ids"]))
            yield {"doc_id": batch["doc_id"], "text": texts}

    token_ids = F.coalesce(F.array_compact("token_ids"), F.array()).alias("token_ids")
    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), token_ids)
    return map_batches(tokens_df, decode_batches, "doc_id long, text string")


class BytePairCodec:
    """Byte-level BPE encoder and decoder. Lookup tables are built lazily in the calling process."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text("utf-8"))
        _require_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _build_byte_decoder()
        self._byte_tokens = [vocab[chr(code_point)] for code_point in byte_decoder]
        id_to_token = {
            id_: token.translate(byte_decoder) for token, id_ in vocab.items()
        }
        id_to_token |= {
            id_: token.encode().decode("latin-1")
            for token, id_ in self._special.items()
        }
        # One character per byte. The trailing empty entry is the fallback for unknown ids.
        self._spellings = [
            id_to_token.get(id_, "") for id_ in range(max(id_to_token) + 2)
        ]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        return encode_by_word(texts, self._memo)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence by concatenating its token bytes from the offset table."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = get_binary_buffers(self._offset_table.take(lookup_ids))
        texts = build_binary_array(data, token_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    @cached_property
    def _offset_table(self) -> pa.BinaryArray:
        """The bytes of all tokens in one contiguous buffer, with offsets indexed by token id."""
        return pa.array(
            [token.encode("latin-1") for token in self._spellings], pa.binary()
        )

    @cached_property
    def _memo(self) -> WordCache:
        encode_piece = _BacktrackingEncoder(
            self._spellings, self._byte_tokens, self._merges
        ).encode
        special_tokens = self._special
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        def encode_word(word: str) -> list[int]:
            ids = []
            for part in special_pattern.split(word):
                if part in special_tokens:
                    ids.append(special_tokens[part])
                else:
                    for piece in _pieces(part):
                        ids += encode_piece(piece.encode().decode("latin-1"))
            return ids

        return WordCache(
            lambda words: to_token_id_array(map(encode_word, words.to_numpy(False)))
        )


class _BacktrackingEncoder:
    """Encoder for a single pre-tokenized piece, represented as one character per byte."""

    def __init__(
        self,
        token_strings: list[str],
        byte_tokens: list[int],
        merges: list[tuple[int, int, int]],
    ) -> None:
        self._lengths = [len(token_str) for token_str in token_strings]
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._origin = {token: (-1, token, token) for token in byte_tokens}
        for rank, (left, right, token) in enumerate(merges):
            # Skip unreachable merges, whose left and right tokens can never be adjacent.
            if (
                left in self._origin
                and right in self._origin
                and self._stay_apart(left, right)
            ):
                self._merge_rank[left, right] = rank
                self._origin[token] = (rank, left, right)
        vocab = {token_strings[token]: token for token in self._origin}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter = [-1] * len(token_strings)
        for token_str, token in vocab.items():
            self._automaton.add_word(token_str, token)
            prefixes = (token_str[:end] for end in range(len(token_str) - 1, 0, -1))
            self._next_shorter[token] = next(
                (vocab[prefix] for prefix in prefixes if prefix in vocab), -1
            )
        self._automaton.make_automaton()
        # Cache pair compatibility on demand, since there are billions of possible pairs.
        self._compatible = lru_cache(_PAIR_TABLE_ENTRIES)(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        size = len(piece)
        longest_match = [-1] * (size + 1)
        for end_index, token in self._automaton.iter(piece):
            longest_match[end_index + 1 - lengths[token]] = token
        is_dead_end = bytearray(size + 1)
        tokens, position, token = [], 0, longest_match[0]
        while position < size:
            if token < 0:
                is_dead_end[position] = True
                token = tokens.pop()
                position -= lengths[token]
                token = next_shorter[token]
            elif is_dead_end[position + lengths[token]] or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. BPE would not merge across their boundary.

        Undoes the tokens' merges in reverse rank order. At each step, the two subtokens at the
        boundary must not have a merge that takes priority over the one just undone.
        """
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie here.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _pieces(text: str) -> list[str]:
    """Pre-tokenize text, deferring to ``tokenizers`` where Unicode versions may disagree."""
    if text.isascii() or text.strip().isprintable():
        return _PRETOKENIZER_PATTERN.findall(text)
    pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pre_tokens]


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to byte values. Printable bytes map to themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=0x100)
    )


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not has_plain_added_tokens(config)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
