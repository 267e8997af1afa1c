"""Toxicity inference: treat each text as a bag of words and score it by its most toxic words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.arrays import build_binary_array, get_binary_buffers, lengths_to_offsets
from skylag.llm.svm import decision_function, sigmoid
from skylag.llm.toxicity.kernel import KernelMachine
from skylag.llm.words import WordCache, dictionary_encode_words, split_words

# Values beyond the SVM margins of -1 and 1 add no information. A missing word counts as clean.
_CLEAN, _TOXIC = -1.0, 1.0
_TOP_K_WORDS = 2
_MAX_WORD_LENGTH = 100
# Fraction of toxic words at which the density feature saturates.
_SATURATION_THRESHOLD = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level classifier plus a logistic link from a text's top word margins to its score."""

    machine: KernelMachine
    link: np.ndarray

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        vocabulary, codes, offsets = extract_normalized_words(texts)
        margins = self._memo(vocabulary).to_numpy()[codes]
        return sigmoid(
            decision_function(compute_text_features(margins, offsets), self.link)
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._margins)

    def _margins(self, words: pa.StringArray) -> pa.Array:
        return pa.array(self.machine.margins(words))


def extract_normalized_words(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's index in it, and each text's offset into those indices.

    Words are lowercased and stripped of non-letters, and three or more consecutive single
    characters are merged into one word, so "T.w.i.t", "tw*it" and "t w i t" all become "twit".
    Very long runs of characters are split into several words to bound the kernel's memory use.
    """
    words, offsets = split_words(texts)
    if pc.any(pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)).as_py():
        chunked = pc.replace_substring_regex(
            texts, rf"[^ \t-\r]{{{_MAX_WORD_LENGTH}}}", r"\0 "
        )
        words, offsets = split_words(chunked)
    is_single_char = pc.utf8_length(pc.ascii_rtrim(words, ".,!?")).to_numpy() == 1
    extends_run = np.append(is_single_char & np.roll(is_single_char, 1), False)
    extends_run[offsets] = False
    starts = np.flatnonzero(
        ~(extends_run & (np.roll(extends_run, 1) | np.roll(extends_run, -1)))
    )
    data, byte_offsets = get_binary_buffers(words)
    raw_vocab, raw_codes = dictionary_encode_words(
        build_binary_array(data, byte_offsets[starts]).view(pa.string())
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(raw_vocab), r"[^\pL\pM]+", "")
    vocabulary, normalized_codes = dictionary_encode_words(normalized)
    return vocabulary, normalized_codes[raw_codes], np.searchsorted(starts, offsets)


def compute_text_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one feature row per text: its top word margins and its density of toxic words.

    The density keeps a long text from being flagged because of a few false-positive words.
    """
    margins = np.clip(margins, _CLEAN, _TOXIC)
    density = np.diff(lengths_to_offsets(margins > 0)[offsets]) / np.maximum(
        np.diff(offsets), 1
    )
    top_margins = np.full((len(offsets) - 1, _TOP_K_WORDS), _CLEAN)
    for rank in range(_TOP_K_WORDS):
        bags, max_indices = argmax_per_bag(margins, offsets)
        top_margins[bags, rank] = margins[max_indices]
        margins[max_indices] = _CLEAN
    return np.column_stack(
        [top_margins, np.interp(density, [0, _SATURATION_THRESHOLD], [_CLEAN, _TOXIC])]
    )


def argmax_per_bag(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty bags and the index in ``values`` of each one's first maximum."""
    sizes = np.diff(offsets)
    bags = np.flatnonzero(sizes)
    max_values = np.maximum.reduceat(values, offsets[bags])
    max_indices = np.flatnonzero(values == np.repeat(max_values, sizes[bags]))
    return bags, max_indices[np.searchsorted(max_indices, offsets[bags])]
