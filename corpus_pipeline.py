"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the columns of ``documents``, including any extra columns regardless of
name. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.corpus import load_table
from skylag.llm.exact_dedup import drop_exact_duplicates
from skylag.llm.near_dedup import drop_near_duplicates
from skylag.llm.pii import redact_pii
from skylag.llm.queries import pack_for_training, toxicity_detector
from skylag.plans.lineage import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity detector trained on the labels in ``sf_dir``.

    Null or empty text is scored as fully clean, and duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    return toxicity_detector(spark, sf_dir).drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace.

    Keeps the longest document, breaking ties by smallest id (nulls last). Null, empty and blank
    texts are treated as equal, and duplicate rows are collapsed into one.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle similarity.

    Keeps the smallest id (nulls last). Text that is null or has no words never matches another
    document. Duplicate rows are collapsed into one.
    """
    return drop_near_duplicates(docs)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII with placeholders such as ``[EMAIL]``, leaving rows without PII unchanged.

    No rows are dropped, and null text stays null. A non-null ``n_chars`` is adjusted by the change
    in text length.
    """
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = redact_pii(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ids a position in a training sequence.

    Null or empty text is encoded as just the EOS token. All rows are packed, including duplicates.
    """
    return pack_for_training(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("pii", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = load_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
