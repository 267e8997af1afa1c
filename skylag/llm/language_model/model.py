"""Fit the model and score texts using predictive probabilities averaged over Gibbs samples."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skylag.llm.blocks import reduce_blocks, route_blocks, unpack
from skylag.llm.corpus import select_id_and_text, sanitized_text
from skylag.llm.grid import ROUTED_BLOCK_SCHEMA, ShuffleGrid, KeyedSums
from skylag.llm.language_model.counts import (
    COUNT_STATS,
    NgramCounts,
    iter_indexed_bigrams,
    read_cell,
    read_slice,
    replicate_slices_to_cells,
)
from skylag.llm.language_model.pairs import BOUNDARY, BigramBatch, encode_bigram_keys
from skylag.llm.language_model.seating import (
    PARENT_STRENGTH,
    Prior,
    Seating,
    SweepTotals,
    sample_seatings,
)
from skylag.llm.tasks import Columns, map_batches

# Maximum number of skewed cells that can each be split across several tasks, largest first.
_SHARED_CELLS = 1000
_DOCUMENTS_PER_TASK = 100_000
_SUM_COLUMNS = ("n_tokens", "n_known", "ends", "unigram_score", "score")


@dataclass(frozen=True)
class PitmanYorModel:
    """A full-vocabulary bigram model, stored in materialized tables rather than in one process.

    Text is split on ASCII whitespace, A-Z is lowercased, and each text gets one end-of-text token.
    """

    counts: NgramCounts
    prior: Prior
    seatings: list[Seating]
    train_tokens: int
    cell_bytes: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        burn_in: int = 3,
        samples: int = 3,
        seed: int = 0,
        cell_bytes: int = 32 << 20,
    ) -> PitmanYorModel:
        """Train on all rows, including duplicates. A null text counts as one end-of-text token.

        Discounts are estimated from the number of bigrams and words seen once and twice. The context
        strength is sampled along with the seating. Each task handles about ``cell_bytes`` of text.
        """
        if samples < 1 or burn_in < 0:
            raise ValueError("at least one sweep must be kept")
        counts = NgramCounts.of(
            documents.select(sanitized_text().alias("text")), cell_bytes
        )
        word_stats = _sum_count_stats(counts.vocabulary)
        bigram_stats = _sum_count_stats(counts.pairs)
        prior = Prior(
            _estimate_discount(bigram_stats),
            _estimate_discount(word_stats),
            word_stats.kinds + 1,
            seed,
        )
        seatings = sample_seatings(counts, prior, burn_in, samples)
        return cls(counts, prior, seatings, word_stats.total, cell_bytes)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

        ``score`` is the text's log10 probability; ``unigram_score`` is a unigram baseline with add-one
        smoothing. Out-of-vocabulary words map to one unknown token, so no text has zero probability.
        A model trained on empty input has only that token and scores every text 0.
        """
        grid = self.counts.grid
        prior = self.prior
        train_tokens = self.train_tokens
        totals = [seating.totals for seating in self.seatings]
        num_documents, total_bytes = documents.selectExpr(
            "count(*)", "nvl(sum(octet_length(text)), 0)"
        ).first()
        document_grid = ShuffleGrid.of(num_documents / _DOCUMENTS_PER_TASK)

        def route_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for bigrams in BigramBatch.in_texts(batches):
                yield from grid.address(bigrams)

        def score_bigrams(
            _receiver: int, named_blocks: dict, blocks: Iterator[bytes]
        ) -> Iterator[Columns]:
            for sums in _CellModel(
                named_blocks, prior, totals, train_tokens
            ).partial_sums(blocks):
                yield from document_grid.address(sums)

        key_cols = F.isnull("doc_id").alias("nameless"), F.xxhash64("text").alias(
            "text_hash"
        )
        keyed_df = select_id_and_text(documents, *key_cols).fillna(0)
        task_ids, num_tasks = self._servers(total_bytes)
        salted_task_id = F.get(task_ids, F.spark_partition_id() % F.size(task_ids))
        bigram_blocks_df = grid.mail(
            map_batches(keyed_df, route_bigrams, ROUTED_BLOCK_SCHEMA), BigramBatch
        )
        shuffle_inputs = [bigram_blocks_df.withColumn("receiver", salted_task_id)]
        shuffle_inputs += [
            model_df.withColumn("receiver", F.explode(task_ids))
            for model_df in self._parts()
        ]
        return _aggregate_document_scores(
            reduce_blocks(
                shuffle_inputs, num_tasks, score_bigrams, ROUTED_BLOCK_SCHEMA
            ),
            document_grid,
        )

    def _parts(self) -> list[DataFrame]:
        """Return the model's blocks, routed to the cells that need them for scoring."""
        side = self.counts.side
        bigrams_df = self.counts.pairs
        model_dfs = [
            route_blocks(bigrams_df, "cell", name, name)
            for name in ("singles", "repeats")
        ]
        model_dfs += replicate_slices_to_cells(self.counts.vocabulary, side, "words")
        for seating in self.seatings:
            model_dfs += replicate_slices_to_cells(
                seating.slices, side, f"seating {seating.totals.sweep}"
            )
            model_dfs.append(
                route_blocks(
                    seating.cells, "cell", "block", f"tables {seating.totals.sweep}"
                )
            )
        return model_dfs

    def _servers(self, input_bytes: int) -> tuple[Column, int]:
        """Return the task ids for the cell in the ``receiver`` column, and the total task count.

        A single very frequent bigram can heavily skew its cell. Skewed cells get extra tasks in
        proportion to their share of the training tokens. All task counts are scaled up if the
        input to score is several times larger than the grid was sized for.
        """
        num_tasks = self.counts.side**2
        mean_cell_tokens = self.train_tokens / num_tasks
        skewed_cells_df = self.counts.pairs.filter(
            F.col("total") > 2 * mean_cell_tokens
        ).select("cell", "total")
        extra_task_entries = []
        for cell, total in skewed_cells_df.orderBy(F.desc("total"), "cell").take(
            _SHARED_CELLS
        ):
            first_task_id = num_tasks
            num_tasks = num_tasks + int(total / mean_cell_tokens) - 1
            extra_task_entries += [
                F.lit(cell),
                F.sequence(F.lit(first_task_id), F.lit(num_tasks - 1)),
            ]
        base_task_ids = F.array("receiver")
        extra_task_ids = (
            F.try_element_at(F.create_map(*extra_task_entries), "receiver")
            if extra_task_entries
            else F.array()
        )
        task_ids = F.coalesce(F.concat(base_task_ids, extra_task_ids), base_task_ids)
        scale = max(1, round(input_bytes / self.counts.side**2 / self.cell_bytes))
        scaled_task_ids = F.transform(
            task_ids, lambda n: F.sequence(n * scale, (n + 1) * scale - 1)
        )
        return F.flatten(scaled_task_ids), num_tasks * scale


class _CellModel:
    """The probabilities for one cell. The last entry of each per-word array is for unknown words."""

    def __init__(
        self,
        named_blocks: dict,
        prior: Prior,
        samples: list[SweepTotals],
        train_tokens: int,
    ) -> None:
        self._row_words, context_counts = read_slice(named_blocks["row words"])
        self._column_words, token_counts = read_slice(named_blocks["column words"])
        self._unigram = np.log10(
            (np.append(token_counts, 0) + 1) / (train_tokens + prior.dishes)
        )
        self._backoffs, self._parents = [], []
        context_counts = np.append(context_counts, 0)
        single_contexts, single_tokens, _ = read_cell(named_blocks["singles"])
        contexts, tokens, counts = read_cell(named_blocks["repeats"])
        single_probs = np.zeros(len(context_counts))
        repeat_probs = np.zeros(len(counts))
        for totals in samples:
            scale = 1 / (totals.strength + context_counts) / len(samples)
            (tables,) = unpack(named_blocks[f"tables {totals.sweep}"])
            single_probs += (1 - prior.discount) * scale
            repeat_probs += (counts - prior.discount * tables) * scale[contexts]
            context_tables = np.append(
                unpack(named_blocks[f"row seating {totals.sweep}"])[0], 0
            )
            self._backoffs.append(
                (totals.strength + prior.discount * context_tables) * scale
            )
            self._parents.append(
                _compute_parent_probabilities(
                    named_blocks[f"column seating {totals.sweep}"], prior, totals
                )
            )
        keys = np.append(
            encode_bigram_keys(single_contexts, single_tokens),
            encode_bigram_keys(contexts, tokens),
        )
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._seated = np.append(
            np.append(single_probs[single_contexts], repeat_probs)[order], 0
        )

    def partial_sums(self, blocks: Iterator[bytes]) -> Iterator[KeyedSums]:
        """Yield this cell's contribution to each document's ``_SUM_COLUMNS``."""
        for bigrams, contexts, tokens in iter_indexed_bigrams(
            blocks, self._row_words, self._column_words
        ):
            is_end = bigrams.tokens == pc.index(bigrams.words, BOUNDARY).as_py()
            counts = [
                np.bincount(bigrams.owner, mask) for mask in (None, tokens >= 0, is_end)
            ]
            scores = self._unigram[tokens], np.log10(
                self._probabilities(contexts, tokens)
            )
            sums = [count.astype(np.int64) for count in counts]
            yield KeyedSums(
                bigrams.tags,
                sums + [np.bincount(bigrams.owner, score) for score in scores],
            )

    def _probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | context): the discounted bigram term plus the backoff to the parent."""
        keys = encode_bigram_keys(contexts, tokens)
        positions = np.searchsorted(self._keys, keys)
        probs = np.where(self._keys[positions] == keys, self._seated[positions], 0)
        for backoff, parent_probs in zip(self._backoffs, self._parents):
            probs += backoff[contexts] * parent_probs[tokens]
        return probs


def _compute_parent_probabilities(
    seating_block: bytes, prior: Prior, totals: SweepTotals
) -> np.ndarray:
    _, customers, tables = unpack(seating_block)
    discounted_counts = np.append(customers - prior.parent_discount * tables, 0)
    base_mass = (
        PARENT_STRENGTH + prior.parent_discount * totals.parent_tables
    ) / prior.dishes
    return (discounted_counts + base_mass) / (PARENT_STRENGTH + totals.parent_customers)


def _aggregate_document_scores(
    partial_sums_df: DataFrame, grid: ShuffleGrid
) -> DataFrame:
    """Sum scores by document key, then restore duplicate rows using the end-of-text token count."""

    def to_columns(keyed_sums: KeyedSums) -> Columns:
        doc_ids, is_null_id, _ = keyed_sums.keys
        return {"doc_id": pa.array(doc_ids, mask=is_null_id)} | dict(
            zip(_SUM_COLUMNS, keyed_sums.sums)
        )

    counts_schema = "doc_id long, n_tokens long, n_known long, ends long"
    sums_df = grid.add_up(
        partial_sums_df,
        to_columns,
        f"{counts_schema}, unigram_score double, score double",
    )
    return sums_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "ends"))
    ).selectExpr(
        "doc_id",
        "n_tokens div ends AS n_tokens",
        "n_known div ends AS n_known",
        "unigram_score / ends AS unigram_score",
        "score / ends AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _sum_count_stats(counts_df: DataFrame) -> Row:
    return counts_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in COUNT_STATS)
    ).first()


def _estimate_discount(stats: Row) -> float:
    """Return the leave-one-out discount estimate, clamped to [0.1, 0.9]."""
    return min(max(stats.once / max(stats.once + 2 * stats.twice, 1), 0.1), 0.9)
