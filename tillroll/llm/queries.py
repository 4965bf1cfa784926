"""The corpus operators applied to whole tables, with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    credentials,
    katz,
    labelled,
    line_dedup,
    near_duplicates,
    phrase_index,
    pseudonyms,
    quality_classifier,
    quality_rules,
    token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, to plan the packing of training sequences."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer())


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the form of readable text."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").selectExpr("doc_id", "quality label")
    return quality_rules.judge(documents, quality_rules.fit(documents, labels))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document; a quarter of the documents is held out of training."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").selectExpr("doc_id", "quality label")
    model = quality_classifier.train_held_out(documents, labels)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return quality_classifier.score(rows, model, ("doc_id",)).select(
        "doc_id", quality_classifier.held_out().alias("held_out"), "score",
        (F.col("score") >= quality_classifier.GOOD).cast("int").alias("predicted"),
    )


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in documents; each document is a repository that its source owns."""
    documents = _table(spark, folder, "documents")
    return credentials.scan(documents.selectExpr("doc_id", "text", "doc_id repository", "source owner"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without personal numbers and addresses.

    The key comes from the environment variable PSEUDONYM_KEY. Without it a fresh key
    is drawn, which links the values within this result only.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonyms.replace_personal_data(_table(spark, folder, "documents"), key)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    index = phrase_index.build_index(_table(spark, folder, "documents"))
    matches = phrase_index.search(index, _table(spark, folder, "benchmark"))
    return phrase_index.contamination(matches).drop("row_key")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less the passages that earlier documents have."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    found = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "class_size")


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer())
    return bpe.decode(encoded, _tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is by a word-pair model; a tenth of the texts is held out of training."""
    rows = _table(spark, folder, "documents").select(
        "doc_id", "text", (labelled.fold("doc_id", 10) != 0).alias("training")
    )
    return katz.score(rows, order=2)
