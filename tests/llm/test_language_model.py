"""Test the language model against raw counts, Chinese restaurant formulas and held-out text."""

import math
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from skylag.llm import grid
from skylag.llm.blocks import pack, unpack
from skylag.llm.language_model import PitmanYorModel
from skylag.llm.language_model.counts import read_cell, read_slice
from skylag.llm.language_model.seating import PARENT_STRENGTH, sample_table_counts
from skylag.llm.queries import language_model_scores
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, read_rows
from tests.support import assert_rows_equal

# Skewed data: one bigram accounts for a third of all tokens, so its grid cell needs several tasks.
TRAINING_ROWS = EDGE_CASE_ROWS + [
    (100 + i, "ha " * 1000 + prose(50, i)) for i in range(20)
]
UNSEEN_ROWS = [(200, "never seen ha ha KA lo"), (201, prose(300, seed=201))]


def tokens(text):
    return [
        *re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")),
        "",
    ]


def pairs(text):
    return pairwise(["", *tokens(text)])


def laplace_smoothed_stats(text, counts):
    denominator = counts.total() + len(counts) + 1
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        math.fsum(math.log10((n + 1) / denominator) for n in token_counts),
    )


class ReferenceSeating:
    """One stored Chinese restaurant process sample, loaded as dicts of customer and table counts."""

    def __init__(self, model, seating):
        self.prior = model.prior
        self.strength = seating.totals.strength
        slices = model.counts.vocabulary.collect()
        words_by_slice = {
            row.slice: read_slice(row.block)[0].to_pylist() for row in slices
        }
        tables_by_cell = {
            row.cell: unpack(row.block)[0] for row in seating.cells.collect()
        }
        self.dishes, self.parent = {}, {}
        for row in model.counts.pairs.collect():
            context_vocab, token_vocab = (
                words_by_slice[slice_id]
                for slice_id in divmod(row.cell, model.counts.side)
            )
            singles = read_cell(row.singles)
            repeats = read_cell(row.repeats)
            for u, w, *dish_counts in [
                *zip(*singles, singles[2]),
                *zip(*repeats, tables_by_cell[row.cell]),
            ]:
                self.dishes[context_vocab[u], token_vocab[w]] = dish_counts
        for row in seating.slices.collect():
            self.parent |= dict(
                zip(words_by_slice[row.slice], zip(*unpack(row.block)[1:]))
            )
        self.customers = Counter()
        self.tables = Counter()
        self.sent = Counter()
        for (context, token), (customers, tables) in self.dishes.items():
            self.customers[context] += customers
            self.tables[context] += tables
            self.sent[token] += tables
        self.parent_totals = np.sum(list(self.parent.values()), axis=0)

    def probability(self, context, token):
        def predictive_probability(dish_counts, totals, discount, strength, base_prob):
            discounted_count = dish_counts[0] - discount * dish_counts[1]
            return (
                discounted_count + (strength + discount * totals[1]) * base_prob
            ) / (strength + totals[0])

        prior, dish_counts = self.prior, self.parent.get(token, (0, 0))
        base_prob = 1 / (len(self.parent) + 1)
        base_prob = predictive_probability(
            dish_counts,
            self.parent_totals,
            prior.parent_discount,
            PARENT_STRENGTH,
            base_prob,
        )
        dish_counts = self.dishes.get((context, token), (0, 0))
        totals = self.customers[context], self.tables[context]
        return predictive_probability(
            dish_counts, totals, prior.discount, self.strength, base_prob
        )


@pytest.fixture(scope="module")
def model(spark):
    return PitmanYorModel.fit(
        documents(spark, TRAINING_ROWS), burn_in=0, samples=2, cell_bytes=50_000
    )


@pytest.fixture(scope="module")
def seatings(model):
    return [ReferenceSeating(model, seating) for seating in model.seatings]


def test_customer_counts_match_bigram_counts_and_child_table_counts(model, seatings):
    expected = Counter(bigram for _, text in TRAINING_ROWS for bigram in pairs(text))
    assert model.counts.side == 3 and model.train_tokens == expected.total()
    for seating in seatings:
        assert {
            bigram: counts[0] for bigram, counts in seating.dishes.items()
        } == expected
        assert {
            word: counts[0] for word, counts in seating.parent.items()
        } == seating.sent
        all_counts = [*seating.dishes.values(), *seating.parent.values()]
        assert all(1 <= tables <= customers for customers, tables in all_counts)
    assert seatings[0].dishes != seatings[1].dishes


@pytest.mark.parametrize("context", ["", "ha", "word", "unknown"])
def test_probabilities_sum_to_one(seatings, context):
    vocabulary = [*seatings[0].parent, "unknown"]
    assert sum(
        seatings[0].probability(context, token) for token in vocabulary
    ) == pytest.approx(1)


def test_scores_use_probabilities_averaged_over_samples(spark, model, seatings):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    expected = []
    for doc_id, text in TRAINING_ROWS + UNSEEN_ROWS:
        probs = [
            sum(s.probability(*bigram) for s in seatings) / 2 for bigram in pairs(text)
        ]
        score = math.fsum(map(math.log10, probs))
        perplexity = 10 ** (-score / len(probs))
        expected.append(
            (doc_id, *laplace_smoothed_stats(text, counts), score, perplexity)
        )
    assert model._servers(0)[1] > model.counts.side**2
    assert_rows_equal(
        model.score(documents(spark, TRAINING_ROWS + UNSEEN_ROWS, partitions=7)),
        expected,
    )


def test_indirect_grid_routing_matches_direct_scores(spark, model, monkeypatch):
    docs_df = documents(spark, TRAINING_ROWS, partitions=5)
    expected = model.score(docs_df).collect()
    monkeypatch.setattr(grid, "MAX_DIRECT_SIDE", 1)
    indirect_model = PitmanYorModel.fit(
        docs_df, burn_in=0, samples=2, cell_bytes=50_000
    )
    assert not indirect_model.counts.grid.directly
    assert_rows_equal(indirect_model.score(docs_df), expected)


def test_large_corpus_increases_parallelism_without_changing_scores(spark, model):
    text = prose(2000, seed=300)
    (baseline_row,) = model.score(documents(spark, [(0, text)])).collect()
    assert model._servers(100 * len(text))[1] == 3 * model._servers(0)[1]
    large_df = documents(spark, [(doc_id, text) for doc_id in range(100)], partitions=6)
    assert_rows_equal(
        model.score(large_df), [(doc_id, *baseline_row[1:]) for doc_id in range(100)]
    )


def test_handles_empty_input(spark, model, no_documents):
    assert model.score(no_documents).isEmpty()
    empty_model = PitmanYorModel.fit(no_documents, burn_in=0, samples=1)
    assert_rows_equal(
        empty_model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


@pytest.mark.parametrize("customers", [2, 9, 64, 65, 1000])
@pytest.mark.parametrize("rate, discount", [(0.3, 0.5), (8.0, 0.8), (300.0, 0.7)])
def test_sampled_table_counts_follow_stirling_weights(customers, rate, discount):
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_weights = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            [*existing_table_weights, -np.inf], [-np.inf, *(log_weights + np.log(rate))]
        )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    tables = np.arange(1, customers + 1)
    mean = probs @ tables
    sampler_args = np.full(20_000, customers), np.full(20_000, rate)
    samples = sample_table_counts(*sampler_args, discount, np.random.default_rng(0))
    is_exact = customers <= 64
    assert samples.mean() == pytest.approx(mean, rel=0.02 if is_exact else 0.1)
    assert samples.std() == pytest.approx(
        (probs @ (tables - mean) ** 2) ** 0.5, rel=0.25
    )


def test_block_serialization_round_trips():
    arrays = [
        np.arange(9)[::2],
        np.zeros(0, np.uint8),
        np.array([True]),
        np.array([0.5], "<f4"),
    ]
    assert [(a.dtype, a.tolist()) for a in unpack(pack(*arrays))] == [
        (a.dtype, a.tolist()) for a in arrays
    ]


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        t for doc_id, text in rows if doc_id not in held_out_ids for t in tokens(text)
    )
    scores_by_id = {
        row.doc_id: row for row in language_model_scores(spark, sample_dir).collect()
    }
    assert len(scores_by_id) == len(rows)
    for doc_id, text in rows:
        num_tokens, num_in_vocab, base_score = laplace_smoothed_stats(text, counts)
        expected = (
            doc_id in held_out_ids,
            num_tokens,
            num_in_vocab,
            counts.total(),
            pytest.approx(base_score),
        )
        assert scores_by_id[doc_id][1:6] == expected
    assert (
        sum(
            scores_by_id[doc_id].score - scores_by_id[doc_id].base_score
            for doc_id in held_out_ids
        )
        > 0
    )
