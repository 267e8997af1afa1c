"""Train the toxicity model at sentence level on a bounded sample of labelled texts.

Every sentence of a clean text is labelled clean. Most of a toxic text is also harmless, so only
its sentences that contain a likely toxic word are labelled toxic. Training uses multiple-instance
learning: a toxic sentence is represented by its most likely toxic word (the witness), and a clean
sentence by the word with the highest margin under the current classifier.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.arrays import offsets_to_row_indices, splitmix64
from skylag.llm.svm import fit_linear, logistic
from skylag.llm.toxicity.kernel import KernelMachine, NystroemFeatureMap
from skylag.llm.toxicity.model import (
    ToxicityModel,
    argmax_per_bag,
    extract_normalized_words,
    compute_text_features,
)
from skylag.llm.words import dictionary_encode_words

_STEM_LENGTHS = range(3, 13)
# Toxic-to-clean frequency ratios that a candidate stem and a candidate word must exceed.
_STEM_EXCESS, _WORD_EXCESS = 20, 4
_TRAINING_ROUNDS = 3
# Training words per landmark: toxic words in total, and clean words added in each round.
_TOXIC_WORDS, _CLEAN_WORDS = 2, 3
_NUM_OBFUSCATIONS = 12
_MACHINE_COST, _LINK_COST = 4.0, 3.0


@dataclass(frozen=True)
class _TrainingSample:
    """The words of all texts as indices into ``vocabulary``, with sentence and text offsets."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray


def fit_model(
    texts: pa.StringArray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    num_landmarks: int,
    seed: int,
) -> ToxicityModel:
    """Fit a model on labelled texts. ``weights`` is how many documents each text represents."""
    sentences = pc.split_pattern_regex(texts, r"[.!?] |\n")
    vocabulary, codes, offsets = extract_normalized_words(sentences.flatten())
    sample = _TrainingSample(
        vocabulary, codes, offsets, offsets[sentences.offsets.to_numpy()]
    )
    toxic_mask = is_toxic[offsets_to_row_indices(sample.texts)]
    dedup_mask = _non_duplicate_word_mask(sample, toxic_mask)
    toxic_mask, clean_mask = dedup_mask & toxic_mask, dedup_mask & ~toxic_mask
    classifier = KernelMachine(pd.Index([], "int64"), np.zeros(0), -1.0)
    if toxic_mask.any() and clean_mask.any():
        candidates = _select_toxic_candidates(sample, toxic_mask, clean_mask)
        classifier = _fit_kernel_machine(
            sample, candidates, clean_mask, num_landmarks, np.random.default_rng(seed)
        )
    features = compute_text_features(
        classifier.margins(vocabulary)[codes], sample.texts
    )
    costs = _LINK_COST * weights * len(weights) / max(weights.sum(), 1)
    return ToxicityModel(classifier, fit_linear(features, is_toxic, costs, logistic))


def _non_duplicate_word_mask(
    sample: _TrainingSample, toxic_mask: np.ndarray
) -> np.ndarray:
    """Return a mask that excludes empty words and words in repeated lines or near-duplicates."""
    trigram_hashes = toxic_mask.astype(np.uint64)
    for shift in (-1, 0, 1):
        trigram_hashes = splitmix64(trigram_hashes + 1) + np.roll(
            sample.codes, shift
        ).astype(np.uint64)
    is_new = ~pd.Series(trigram_hashes).duplicated().to_numpy()
    text_ids = offsets_to_row_indices(sample.texts)
    is_mostly_new = np.bincount(text_ids, is_new - 0.5) >= 0
    has_letters = pc.binary_length(sample.vocabulary).to_numpy() > 0
    return is_new & is_mostly_new[text_ids] & has_letters[sample.codes]


def _select_toxic_candidates(
    sample: _TrainingSample, toxic_mask: np.ndarray, clean_mask: np.ndarray
) -> np.ndarray:
    """Return the top-scoring word of each toxic sentence, with at least one per toxic text."""
    vocab_size = len(sample.vocabulary)
    counts = [
        np.bincount(sample.codes[mask], minlength=vocab_size)
        for mask in (toxic_mask, clean_mask)
    ]
    scores = np.where(
        toxic_mask,
        _compute_toxicity_scores(sample.vocabulary, *counts)[sample.codes],
        -1,
    )
    _, sentence_argmax = argmax_per_bag(scores, sample.sentences)
    _, text_argmax = argmax_per_bag(scores, sample.texts)
    significant = sentence_argmax[scores[sentence_argmax] > np.log(vocab_size)]
    return sample.codes[np.union1d(significant, text_argmax[toxic_mask[text_argmax]])]


def _compute_toxicity_scores(
    vocabulary: pa.StringArray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by the log-likelihood ratio of its stem most associated with toxic texts."""
    odds = toxic_counts.sum() / clean_counts.sum()
    prior = odds / (1 + odds)
    max_llr = np.zeros(len(vocabulary))
    terminated_words = pc.binary_join_element_wise(vocabulary, "$", "")
    for length in _STEM_LENGTHS:
        _, stems = dictionary_encode_words(
            pc.utf8_slice_codeunits(terminated_words, 0, length)
        )
        n_toxic = np.bincount(stems, toxic_counts) + 1e-9
        n_clean = np.bincount(stems, clean_counts) + 1e-9
        total = n_toxic + n_clean
        llr = n_toxic * np.log(n_toxic / total / prior) + n_clean * np.log(
            n_clean / total / (1 - prior)
        )
        max_llr = np.maximum(
            max_llr, np.where(n_toxic > _STEM_EXCESS * odds * n_clean, llr, 0)[stems]
        )
    return np.where(toxic_counts > _WORD_EXCESS * odds * clean_counts, max_llr, 0)


def _fit_kernel_machine(
    sample: _TrainingSample,
    toxic_candidates: np.ndarray,
    clean_mask: np.ndarray,
    num_landmarks: int,
    rng: np.random.Generator,
) -> KernelMachine:
    vocabulary = sample.vocabulary
    per_class = max(1, num_landmarks // 2)
    toxic_counts = np.bincount(toxic_candidates, minlength=len(vocabulary))
    clean_counts = np.bincount(sample.codes[clean_mask], minlength=len(vocabulary))
    positives = _top_k_codes(
        np.flatnonzero(toxic_counts), toxic_counts, _TOXIC_WORDS * num_landmarks
    )
    obfuscated = _generate_obfuscated_insults(
        vocabulary.take(positives[:per_class]), toxic_counts[positives[:per_class]], rng
    )
    negatives = rng.permutation(np.flatnonzero(clean_counts))[
        : _CLEAN_WORDS * num_landmarks
    ]
    hard_negatives = negatives
    for round_no in range(1, _TRAINING_ROUNDS + 1):
        feature_map = NystroemFeatureMap(
            vocabulary.take(
                np.union1d(positives[:per_class], hard_negatives[:per_class])
            )
        )
        words = pa.concat_arrays(
            [vocabulary.take(negatives), vocabulary.take(positives), obfuscated]
        )
        counts = np.concatenate(
            [clean_counts[negatives], toxic_counts[positives], np.ones(len(obfuscated))]
        )
        is_toxic = np.arange(len(words)) >= len(negatives)
        coefficients = fit_linear(
            feature_map.coordinates(words), is_toxic, _MACHINE_COST * np.sqrt(counts)
        )
        classifier = feature_map.machine(coefficients)
        if round_no < _TRAINING_ROUNDS:
            hard_negatives = _mine_hard_negatives(
                sample, clean_mask, classifier, _CLEAN_WORDS * num_landmarks
            )
            negatives = np.union1d(negatives, hard_negatives)
    return classifier


def _mine_hard_negatives(
    sample: _TrainingSample, clean_mask: np.ndarray, classifier: KernelMachine, k: int
) -> np.ndarray:
    """Take the highest-margin word of each clean sentence and return the top ``k`` of those."""
    clean_codes = np.unique(sample.codes[clean_mask])
    margins = np.zeros(len(sample.vocabulary))
    margins[clean_codes] = classifier.margins(sample.vocabulary.take(clean_codes))
    _, max_indices = argmax_per_bag(
        np.where(clean_mask, margins[sample.codes], -np.inf), sample.sentences
    )
    return _top_k_codes(
        np.unique(sample.codes[max_indices[clean_mask[max_indices]]]), margins, k
    )


def _top_k_codes(codes: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return codes[np.argsort(-values[codes], kind="stable")[:k]]


def _generate_obfuscated_insults(
    insults: pa.StringArray, counts: np.ndarray, rng: np.random.Generator
) -> pa.StringArray:
    """Generate variants of insults seen more than once, each with one random letter inserted."""
    variants = []
    for word, count in zip(insults.to_pylist(), counts):
        for i in range(min(count - 1, _NUM_OBFUSCATIONS)):
            pos = 1 + i % max(len(word) - 1, 1)
            variants.append(
                word[:pos] + string.ascii_lowercase[rng.integers(26)] + word[pos:]
            )
    return pa.array(variants, pa.string())
