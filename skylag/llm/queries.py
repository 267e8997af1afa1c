"""Queries that run each corpus operator with production settings on a data directory.

Large outputs, such as token ids, are reduced to checksums so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import pii
from skylag.llm.bpe import encode_documents
from skylag.llm.corpus import in_fold, load_table
from skylag.llm.exact_dedup import find_exact_duplicates
from skylag.llm.language_id import LanguageIdentifier
from skylag.llm.language_model import PitmanYorModel
from skylag.llm.near_dedup import Similarity, find_near_duplicates
from skylag.llm.neighbours import PostingIndex
from skylag.llm.packing import pack_documents
from skylag.llm.token_store import TokenStore
from skylag.llm.tokenization import resolve_tokenizer_path
from skylag.llm.toxicity import REJECT_FROM, ToxicityDetector
from skylag.plans.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096
NUM_NEIGHBOURS = 5

# Each model holds out one fold of the documents for evaluation, specified as
# (number of folds, held-out fold index).
LANGUAGE_FOLD = (3, 1)
LANGUAGE_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (4, 2)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self, of embeddings with an id divisible by 50."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return PostingIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), NUM_NEIGHBOURS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence types."""
    spans_df = pii.detect_pii(load_table(spark, data_dir, "documents"))
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training folds."""
    documents = load_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_FOLD)
    predictions_df = LanguageIdentifier.fit(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under Pitman-Yor and add-one unigram models."""
    documents = load_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = PitmanYorModel.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, up to whitespace."""
    duplicates_df = find_exact_duplicates(load_table(spark, data_dir, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = pack_for_training(load_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset and checksum."""
    store = TokenStore.write(
        load_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=END_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on two-word shingles."""
    documents = load_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, Similarity(shingle_words=2)).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded text."""
    documents = load_table(spark, data_dir, "documents")
    encoded_df = encode_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    scored_df = toxicity_detector(spark, data_dir).score(
        load_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), "score", predicted
    )


def toxicity_detector(spark: SparkSession, data_dir: str) -> ToxicityDetector:
    """Fit a toxicity detector on the labels in ``data_dir``, excluding the held-out fold."""
    labels = load_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    return ToxicityDetector.fit(load_table(spark, data_dir, "documents"), labels)


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the production tokenizer and sequence length."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    return pack_documents(
        documents, tokenizer_path, capacity=SEQUENCE_LENGTH, end_id=END_ID
    )
