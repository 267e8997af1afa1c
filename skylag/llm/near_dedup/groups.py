"""Group near-duplicate documents and select one representative per group."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.corpus import filter_by_row_keys, row_key, sanitized_text
from skylag.llm.near_dedup.buckets import cluster_shingle_sets
from skylag.llm.near_dedup.components import with_root
from skylag.llm.near_dedup.signatures import (
    SIGNATURE_SCHEMA,
    CirculantMinHash,
    Similarity,
    compute_signatures,
)
from skylag.llm.tasks import map_texts
from skylag.operators.skew import salted_join
from skylag.plans.lineage import materialize


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
    *,
    tile: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest id in the row's connected component, with null ids sorted last.
    Exactly one row with that id is marked ``kept``, even if the input has duplicate rows. Texts
    that are null or have no words match nothing and are always kept. Identical shingle sets are
    deduplicated before the search. ``tile`` is the number of sets on each side of a task's
    pairwise comparison; it does not affect the result.
    """
    texts = documents.select(row_key().alias("row_key"), sanitized_text().alias("text"))
    # Broadcast a copy without cached permutations; each worker generates them once for all its tasks.
    minhash_bc = documents.sparkSession.sparkContext.broadcast(replace(minhash))
    signatures = map_texts(
        texts,
        lambda chunk: compute_signatures(chunk, similarity, minhash_bc.value),
        SIGNATURE_SCHEMA,
    )
    rows = materialize(
        signatures.withColumn("row_no", F.monotonically_increasing_id()), "signatures"
    )
    sort_key_sql = "struct(row_key.doc_id IS NULL AS nameless, row_key.doc_id, row_key.text_hash, row_no)"
    rows = rows.withColumn("claim", F.expr(sort_key_sql))

    first_per_set = (
        rows.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("claim").alias("claim"))
    )
    distinct_sets = materialize(
        rows.join(first_per_set.select("claim.row_no"), "row_no").withColumnRenamed(
            "row_no", "node"
        ),
        "distinct-sets",
    )
    roots = cluster_shingle_sets(distinct_sets, texts, similarity, tile)
    set_roots = with_root(distinct_sets.select("node", "set_key", "claim"), roots)
    representatives = set_roots.groupBy("root").agg(F.min("claim").alias("keeper"))
    set_representatives = salted_join(
        set_roots.select("set_key", "root"),
        representatives,
        ["root"],
        spread_by="set_key",
    )
    representative = F.coalesce("keeper", "claim")
    return salted_join(
        rows, set_representatives, ["set_key"], spread_by="row_no", how="left"
    ).select(
        "row_key.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["row_no"] == F.col("row_no")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return each row that ``find_near_duplicates`` keeps exactly once, with all its columns."""
    return filter_by_row_keys(
        documents, find_near_duplicates(documents, **options).filter("kept")
    )
