"""Tokenize texts with a ``tokenizers`` vocabulary file, caching the ids of each distinct word."""

import json
import os
import re
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skylag.llm.arrays import (
    build_binary_array,
    get_binary_buffers,
    get_list_buffers,
    build_list_array,
    spans,
)
from skylag.llm.words import WordCache

# Pre-tokenizers that always split at the word boundaries used by ``split_into_words``.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Normalizers and pre-tokenizers that never use context across those boundaries.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_BYTES_PER_CALL = 1 << 16


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts to the same ids as the ``tokenizers`` library and appends ``end_id`` to each.

    Broadcast the encoder so that each Python worker reuses its word cache across tasks.
    Falls back to encoding whole texts unless the tokenizer is known to encode words independently.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text("utf-8")
        self._end_id = end_id
        config = json.loads(self._definition)
        self._by_word = _treats_words_separately(config)
        vocab_size = len(config["model"]["vocab"]) + len(config["added_tokens"])
        self.id_type = np.dtype("<u2" if max(vocab_size, end_id) < 1 << 16 else "<u4")

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat ``id_type`` array of token ids and each text's offset into it."""
        if self._by_word:
            ids, offsets = encode_by_word(texts, self._memo)
        else:
            ids, offsets = get_list_buffers(self._encode_each(texts))
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self._end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_each)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        return to_token_id_array(
            encoding.ids
            for start, end in spans(list(map(len, strings)), _BYTES_PER_CALL)
            for encoding in encode(strings[start:end], add_special_tokens=False)
        )


def encode_by_word(
    texts: pa.StringArray, cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word using ``cache``, returning flat token ids and per-text offsets."""
    words, word_offsets = split_into_words(texts)
    ids, offsets = get_list_buffers(cache(words))
    return ids, offsets[word_offsets]


def split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's offset into them.

    A word starts at a space or line feed that follows a visible character, or at a period or
    comma that follows a lowercase ASCII letter.
    """
    data, offsets = get_binary_buffers(texts)
    prev, curr = data[:-1], data[1:]
    space_boundary = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    punct_boundary = (
        ((curr == ord(".")) | (curr == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_boundary | punct_boundary
    # Don't split after possible non-ASCII whitespace: UTF-8 lead byte C2 (2 bytes) or E1-E3 (3 bytes).
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def to_token_id_array(sequences: Iterable[Sequence[int]]) -> pa.ListArray:
    """Convert sequences of token ids to an Arrow list array."""
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return build_list_array(np.array(ids, np.int32), np.array(offsets))


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether a tokenizer's added tokens all match literally and never span a word boundary."""
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[\s.,]", token["content"])
        for token in config["added_tokens"]
    )


def _treats_words_separately(config: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]]) if config[section] else []
        )

    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _SPLITTING_STEPS)
        and all(matches_any(step, _WORD_LOCAL_STEPS) for step in other_steps)
        and has_plain_added_tokens(config)
        and not config["model"].get("dropout")
    )
