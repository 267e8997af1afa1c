"""Gibbs sampling of seating arrangements in a hierarchical Chinese restaurant process (CRP).

In CRP terms, each context is a restaurant, the tokens that follow it are its customers, and word
types are dishes. Each table contributes one customer to a shared parent restaurant, whose own
tables draw their dishes from a uniform base distribution. Predictions depend on the seating only
through the table count per dish, so that count is sampled directly rather than per customer.

Two sets of auxiliary variables make the dishes conditionally independent, so all cells can be
resampled in parallel: a gamma variable per restaurant, and the parent's word distribution. Given
these, the probability that ``c`` customers occupy ``t`` tables is proportional to
``S(c, t) * rate ** t``, where ``S`` is the generalized Stirling number for the discount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from skylag.llm.arrays import sum_by_index
from skylag.llm.blocks import reduce_blocks, pack, route_blocks, unpack
from skylag.llm.language_model.counts import (
    NgramCounts,
    read_cell,
    read_slice,
    replicate_slices_to_cells,
)
from skylag.llm.tasks import Columns
from skylag.plans.lineage import materialize

PARENT_STRENGTH = 1.0

# Candidate values for the context strength (concentration) parameter, under a uniform prior.
_STRENGTH_GRID = np.geomspace(1 / 4, 2**20, 45)
_TABULATED_CUSTOMERS = 64
_SEATING_SCHEMA = "slice int, cell int, block binary, sums array<double>"
# Ids of the independent random streams within a sweep.
_PACES, _WEIGHTS, _CELL, _PARENT, _GLOBAL = range(5)


@dataclass(frozen=True)
class Prior:
    """Fixed hyperparameters. ``dishes`` is the vocabulary size plus one for the unknown token."""

    discount: float
    parent_discount: float
    dishes: int
    seed: int

    def random(
        self, sweep: int, stream_id: int, partition_id: int = 0
    ) -> np.random.Generator:
        """Return a seeded generator whose draws are reproducible across tasks and retries."""
        return np.random.default_rng([self.seed, sweep, stream_id, partition_id])


@dataclass(frozen=True)
class SweepTotals:
    """Global statistics and sampled parameters of one sweep, shared by all cells."""

    sweep: int
    strength: float
    parent_customers: float
    parent_tables: float
    parent_pace: float
    seated_weight: float
    spare_weight: float


@dataclass(frozen=True)
class Seating:
    """The sampler state after one sweep, stored as a materialized DataFrame.

    A ``slice`` row holds three counts per word: the tables in the word's own restaurant, and its
    customers and tables in the parent. A ``cell`` row holds the table counts of the cell's repeated
    bigrams; a bigram seen only once always has exactly one table.
    """

    rows: DataFrame
    totals: SweepTotals

    @property
    def slices(self) -> DataFrame:
        """The rows holding per-slice counts."""
        return self.rows.filter("slice IS NOT NULL")

    @property
    def cells(self) -> DataFrame:
        """The rows holding per-cell table counts."""
        return self.rows.filter("cell IS NOT NULL")


def sample_seatings(
    counts: NgramCounts, prior: Prior, burn_in: int, samples: int
) -> list[Seating]:
    """Initialize one table per dish, discard ``burn_in`` sweeps and return the next ``samples``."""
    initial_seating = _update_seating(
        counts, prior, _init_table_counts(counts), None, None
    )
    chain = [initial_seating]
    for _ in range(burn_in + samples):
        extra_tables_df = _resample_table_counts(counts, prior, chain[-1])
        chain.append(
            _update_seating(
                counts, prior, extra_tables_df, initial_seating, chain[-1].totals
            )
        )
    return chain[1 + burn_in :]


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count ``t`` for each dish, with weight ``S(customers, t) * rate ** t``.

    Sampling is exact for up to 64 customers. Larger counts use a binomial matched to the mean and
    variance of the saddle-point approximation, whose error shrinks as the customer count grows.
    """
    tables = np.ones(len(customers), np.int64)
    log_rates = np.log(np.maximum(rates, 1e-300))
    log_stirling = np.zeros(1)
    pending = np.flatnonzero(customers > 1)
    for num_seated in range(1, _TABULATED_CUSTOMERS):
        log_existing_weights = log_stirling + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_weights, -np.inf), np.append(-np.inf, log_stirling)
        )
        matches_count = customers[pending] == num_seated + 1
        dish_indices = pending[matches_count]
        pending = pending[~matches_count]
        log_weights = (
            log_stirling[:, None]
            + np.arange(num_seated + 1)[:, None] * log_rates[dish_indices]
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dish_indices] += (
            cum_weights < cum_weights[-1] * rng.random(len(dish_indices))
        ).sum(axis=0)
    tables[pending] += _sample_extra_tables(
        customers[pending] - 1, log_rates[pending], discount, rng
    )
    return tables


def _sample_extra_tables(
    extra_customers: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first, using a saddle-point approximation.

    The saddle point ``z`` solves ``extra_customers = rate * z * (1 - z) ** (discount - 1)``.
    """
    log_odds = np.zeros(len(extra_customers))
    step = 256.0
    for _ in range(40):
        log_expected = log_rates + log_odds - discount * np.logaddexp(0, log_odds)
        log_odds += np.where(log_expected < np.log(extra_customers), step, -step)
        step /= 2
    mean = (
        np.exp(log_rates) / discount * -np.expm1(-discount * np.logaddexp(0, log_odds))
    )
    mean_minus_variance = extra_customers / (1 + (1 - discount) * np.exp(log_odds))
    trials = np.ceil(
        np.clip(mean**2 / mean_minus_variance, np.maximum(mean, 1), extra_customers)
    )
    return rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))


def _init_table_counts(counts: NgramCounts) -> DataFrame:
    """Build the initial table count blocks, with one table per distinct bigram."""
    side = counts.side

    def init_cell(
        cell: int, named_blocks: dict, _blocks: Iterator
    ) -> Iterator[Columns]:
        column_parts = zip(
            read_cell(named_blocks["singles"]), read_cell(named_blocks["repeats"])
        )
        contexts, tokens, customers = map(np.concatenate, column_parts)
        yield _build_table_count_blocks(
            cell, side, contexts, tokens, np.ones_like(customers), kept=[]
        )

    shuffle_inputs = [
        route_blocks(counts.pairs, "cell", name, name)
        for name in ("singles", "repeats")
    ]
    return reduce_blocks(shuffle_inputs, side**2, init_cell, "slice int, block binary")


def _resample_table_counts(
    counts: NgramCounts, prior: Prior, prev_seating: Seating
) -> DataFrame:
    """Resample each repeated bigram's table count and emit the number of tables beyond the first."""
    side = counts.side
    prev_totals = prev_seating.totals

    def resample_cell(
        cell: int, named_blocks: dict, _blocks: Iterator
    ) -> Iterator[Columns]:
        row, column = divmod(cell, side)
        shapes = (
            prev_totals.strength / prior.discount
            + unpack(named_blocks["row seating"])[0]
        )
        aux_gammas = prior.random(prev_totals.sweep, _PACES, row).gamma(shapes)
        weights = _sample_dish_weights(
            prior,
            prev_totals.sweep,
            column,
            *unpack(named_blocks["column seating"])[1:],
        )
        parent_probs = weights + prev_totals.spare_weight / prior.dishes
        parent_probs /= prev_totals.seated_weight + prev_totals.spare_weight
        contexts, tokens, customers = read_cell(named_blocks["repeats"])
        rates = prior.discount * aux_gammas[contexts] * parent_probs[tokens]
        rng = prior.random(prev_totals.sweep, _CELL, cell)
        tables = sample_table_counts(customers, rates, prior.discount, rng)
        yield _build_table_count_blocks(
            cell, side, contexts, tokens, tables - 1, kept=[np.array([cell]), tables]
        )

    shuffle_inputs = [route_blocks(counts.pairs, "cell", "repeats", "repeats")]
    shuffle_inputs += replicate_slices_to_cells(prev_seating.slices, side, "seating")
    return reduce_blocks(
        shuffle_inputs, side**2, resample_cell, "slice int, block binary"
    )


def _build_table_count_blocks(
    cell: int,
    side: int,
    contexts: np.ndarray,
    tokens: np.ndarray,
    tables: np.ndarray,
    kept: list,
) -> Columns:
    """Sum table counts by context for the row's slice and by token for the column's slice.

    The ``kept`` arrays are appended to the row's block so that they are stored with the seating.
    """
    empty = np.zeros(0, np.int64)
    by_context = sum_by_index(contexts, tables)
    by_token = sum_by_index(tokens, tables)
    return {
        "slice": list(divmod(cell, side)),
        "block": [pack(by_context, empty, *kept), pack(empty, by_token)],
    }


def _update_seating(
    counts: NgramCounts,
    prior: Prior,
    table_counts_df: DataFrame,
    initial_seating: Seating | None,
    prev_totals: SweepTotals | None,
) -> Seating:
    """Add the table counts to the initial seating, then resample the parent and the sweep totals."""
    sweep = prev_totals.sweep + 1 if prev_totals else 0
    parent_rate = (
        prior.parent_discount * prev_totals.parent_pace / prior.dishes
        if prev_totals
        else 0.0
    )

    def update_slice(
        slice_id: int, named_blocks: dict, blocks: Iterator[bytes]
    ) -> Iterator[Columns]:
        # Every token has exactly one successor, so a word's count is also its customer count.
        customers = read_slice(named_blocks["words"])[1]
        zero_counts = np.zeros((2, len(customers)), np.int64)
        tables, parent_customers, *_ = (
            unpack(named_blocks["opening"])
            if "opening" in named_blocks
            else zero_counts
        )
        for block in blocks:
            by_context, by_token, *cell_state = unpack(block)
            tables[: len(by_context)] += by_context
            parent_customers[: len(by_token)] += by_token
            if cell_state:
                yield {
                    "slice": [None],
                    "cell": cell_state[0],
                    "block": [pack(cell_state[1])],
                    "sums": [None],
                }
        rates = np.full(len(tables), parent_rate)
        rng = prior.random(sweep, _PARENT, slice_id)
        parent_tables = sample_table_counts(
            parent_customers, rates, prior.parent_discount, rng
        )
        weights = _sample_dish_weights(
            prior, sweep, slice_id, parent_customers, parent_tables
        )
        log_likelihood = _compute_strength_log_likelihood(
            customers, tables, prior.discount
        )
        yield {
            "slice": [slice_id],
            "cell": [None],
            "block": [pack(tables, parent_customers, parent_tables)],
            "sums": [
                np.array(
                    [
                        parent_customers.sum(),
                        parent_tables.sum(),
                        weights.sum(),
                        *log_likelihood,
                    ]
                )
            ],
        }

    shuffle_inputs = [
        route_blocks(table_counts_df, "slice", "block"),
        route_blocks(counts.vocabulary, "slice", "block", "words"),
    ]
    shuffle_inputs += (
        [route_blocks(initial_seating.slices, "slice", "block", "opening")]
        if initial_seating
        else []
    )
    seating_df = materialize(
        reduce_blocks(shuffle_inputs, counts.side, update_slice, _SEATING_SCHEMA),
        "seating",
    )
    # Safe to collect: one small row per slice, or a few thousand rows for a 100 TB corpus.
    slice_sums = sorted(
        seating_df.filter("slice IS NOT NULL").select("slice", "sums").collect()
    )
    return Seating(
        seating_df,
        _sample_totals(prior, sweep, np.sum([row.sums for row in slice_sums], axis=0)),
    )


def _sample_totals(prior: Prior, sweep: int, sums: np.ndarray) -> SweepTotals:
    (customers, tables, seated_weight), log_likelihood = sums[:3], sums[3:]
    rng = prior.random(sweep, _GLOBAL)
    return SweepTotals(
        sweep=sweep,
        strength=_STRENGTH_GRID[
            np.argmax(log_likelihood + rng.gumbel(size=len(log_likelihood)))
        ],
        parent_customers=customers,
        parent_tables=tables,
        parent_pace=rng.gamma(PARENT_STRENGTH / prior.parent_discount + tables),
        seated_weight=seated_weight,
        spare_weight=rng.gamma(PARENT_STRENGTH + prior.parent_discount * tables),
    )


def _sample_dish_weights(
    prior: Prior, sweep: int, slice_id: int, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Sample one slice of the unnormalized Dirichlet weights for the parent's tables.

    The weight of unoccupied tables, ``spare_weight``, is spread uniformly over all dishes.
    """
    shapes = customers - prior.parent_discount * tables
    return prior.random(sweep, _WEIGHTS, slice_id).gamma(shapes)


def _compute_strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute each candidate strength's log-likelihood from the customer and table counts."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lengths, multiplicities = np.unique(lengths, return_counts=True)
        return (
            log_gamma(bases[:, None] + lengths) - log_gamma(bases)[:, None]
        ) @ multiplicities

    return sum_log_rising_factorials(
        _STRENGTH_GRID / discount, tables
    ) - sum_log_rising_factorials(_STRENGTH_GRID, customers)
