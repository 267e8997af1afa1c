"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from skylag.llm import corpus
from skylag.llm.near_dedup import (
    CirculantMinHash,
    Similarity,
    buckets,
    drop_near_duplicates,
    find_near_duplicates,
)
from skylag.llm.near_dedup.components import find_roots
from skylag.llm.near_dedup.signatures import fold_sketch, parity_sketch
from skylag.llm.queries import near_duplicates
from tests.llm.samples import EDGE_CASE_ROWS, counted, documents, read_rows

GROUPING_COLUMNS = ("doc_id", "n_shingles", "component_id")
# A two-value shingle universe puts all texts in one LSH bucket, so recall is not probabilistic.
SINGLE_BUCKET_MINHASH = CirculantMinHash(bands=1, band_rows=1, universe_bits=1)


def shingles(text, width):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_components(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    result = near_duplicates(spark, sample_dir).collect()
    expected = brute_force_components(
        read_rows(sample_dir, "documents", "doc_id", "text"), width=2
    )
    assert Counter(row[:3] for row in result) == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark, without_broadcast):
    rows = [(1, make_numbered_words(0, 104)), (2, make_numbered_words(0, 84).upper())]
    rows += [(3, make_numbered_words(200, 304)), (4, make_numbered_words(200, 283))]
    rows += [
        (50 - step, make_numbered_words(1000 + 10 * step, 1104 + 10 * step))
        for step in range(12)
    ]
    actual = counted(find_near_duplicates(documents(spark, rows)), *GROUPING_COLUMNS)
    assert actual == brute_force_components(rows, width=5)
    assert {component for *_, component in actual} == {1, 3, 4, 39}


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_skewed_bucket_matches_brute_force_with_bounded_edge_count(
    spark, monkeypatch, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(0)
    shared_prefix = make_numbered_words(0, 60)
    texts = [
        f"{shared_prefix} {make_numbered_words(100 * n, 100 * n + rng.randint(4, 40))}"
        for n in range(1, 200)
    ]
    for cluster in range(1, 9):
        for _ in range(15):
            words = make_numbered_words(
                -300 * cluster, -300 * cluster + 16 * cluster
            ).split()
            texts.append(" ".join(word for word in words if rng.random() > 0.05))
    rng.shuffle(texts)
    rows, edge_counts = list(enumerate(texts)), []

    def find_roots_spy(edges_df):
        edge_counts.append(edges_df.count())
        return find_roots(edges_df)

    monkeypatch.setattr(buckets, "find_roots", find_roots_spy)
    result_df = find_near_duplicates(
        documents(spark, rows), Similarity(2), SINGLE_BUCKET_MINHASH, tile=16
    )
    assert counted(result_df, *GROUPING_COLUMNS) == brute_force_components(
        rows, width=2
    )
    assert len(edge_counts) > 1 and sum(edge_counts) < 5 * len(rows)


def test_handles_edge_case_rows(odd_documents, no_documents):
    expected = Counter(
        (doc_id, len(shingles(text, 5)), doc_id) for doc_id, text in EDGE_CASE_ROWS
    )
    assert counted(find_near_duplicates(odd_documents), *GROUPING_COLUMNS) == expected
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert counted(deduplicated_df, "doc_id", "text") == Counter(set(EDGE_CASE_ROWS))
    assert drop_near_duplicates(no_documents).isEmpty()


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 1 << 10])
def test_find_roots_handles_chain_and_star_graphs(spark, monkeypatch, bytes_per_task):
    monkeypatch.setattr(corpus, "_LEAST_BYTES_PER_TASK", bytes_per_task)
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7001),
    ]
    roots = find_roots(
        spark.createDataFrame(list(map(sorted, edges)), "low long, high long")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
    assert dict(roots.frame.collect()) == expected | {7001: 7000}


@pytest.mark.parametrize("common, jaccard", [(100, 100 / 800), (300, 0.5), (400, 0.8)])
def test_circulant_minhash_collision_rates_match_independent_hashes(common, jaccard):
    minhash, matches = CirculantMinHash(), []
    for hashes in np.random.default_rng(0).integers(0, 2**64, (200, 900), np.uint64):
        left = hashes[:450]
        right = hashes[450 - common :][:450]
        matches.append(minhash.signature(left) == minhash.signature(right))
    assert np.mean(matches) == pytest.approx(jaccard, abs=0.01)
    assert np.reshape(matches, (-1, 5)).all(axis=1).mean() == pytest.approx(
        jaccard**5, abs=0.02
    )


def test_sketch_hamming_distance_is_lower_bound_on_symmetric_difference():
    for hashes in np.random.default_rng(1).integers(0, 2**64, (100, 140), np.uint64):
        small = parity_sketch(hashes[:120])
        large = parity_sketch(hashes[5:])
        width = len(small)
        differing_bits = np.bitwise_count(
            fold_sketch(small, width) ^ fold_sketch(large, width)
        )
        assert len(large) == 2 * len(small) and 12 <= differing_bits.sum() <= 25
