"""Turns raw documents into training data: five stages, each stored before the next.

A stage takes the session, the documents that the last one kept and the folder of the
other tables (``labels`` and ``benchmark``). All but the last return the columns of the
documents, whatever their names. Null texts count as empty, repeated rows and rows without
an id are treated like others, and no documents give none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, frames, line_dedup, near_duplicates, phrase_index, quality_classifier


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").selectExpr("doc_id", "quality label")
    model = quality_classifier.train_held_out(docs, labels)
    scored = quality_classifier.score(docs, model, tuple(docs.columns), "_score")
    return scored.where(F.col("_score") >= quality_classifier.GOOD).drop("_score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages that an earlier document has; ``n_chars`` follows the text."""
    rows = line_dedup.drop_repeated_lines(docs, count=None)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return phrase_index.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode(bpe.encode(docs, path), path)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = frames.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
