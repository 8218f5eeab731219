"""The text operators as jobs over a folder of tables, each a function of (session, folder).

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id,
text), ``conversations.parquet`` (conv_id, turn, role, text) and
``embeddings.parquet`` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    chat,
    decontamination,
    line_dedup,
    near_dedup,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    secrets,
    toxicity,
    whitening,
)
from salesmart.llm.spans import count_of, listed, merge_spans
from salesmart.llm.tables import read_table


def tokenizer_path(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a quarter of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_classifier(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words and test items that repeat word for word in them."""
    found = decontamination.repeated_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with its next best segmentations."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), tokenizer_path())


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places and counts of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(merge_spans(F.col("known"), F.col("others"))).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with one line left of each group of equal or similar lines."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places and counts of secrets in every document."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(merge_spans(F.col("known"), F.col("others"))).alias("spans"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once for each participant, as training text with masks."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model that never saw a quarter of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_classifier(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = quality.score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's leading principal components, scaled to unit variance."""
    return whitening.whiten_embeddings(read_table(spark, folder, "embeddings"))
