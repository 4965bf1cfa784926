"""Quality rules: fixed limits on a document's form, then boosted trees over it."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import boosting, labelled, statistics
from tillroll.llm import textbytes as tb

#: More symbols, repeated lines or repeated words never make a document better.
MONOTONE = {"symbols": -1, "repeated_lines": -1, "repeated_words": -1, "distinct_words": 1}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = (
    "doc_id bigint, " + ", ".join(f"{name} bigint" for name in COUNTS)
    + ", base_failed boolean, kept boolean, tree_score double"
)


def fit(documents: DataFrame, labels: DataFrame, limit: int = 20_000) -> boosting.Forest | None:
    """Fits the trees on at most ``limit`` labelled documents; None if there are none.

    ``labels`` has doc_id and label (1: good, 0: bad).
    """
    rows, good = labelled.sample(documents, labels, limit)
    signs = np.array([MONOTONE.get(name, 0) for name in statistics.SHARES])
    return boosting.fit(rows, good, signs) if len(rows) else None


def _judge(texts: tb.Texts, forest: boosting.Forest | None, least: float) -> pa.RecordBatch:
    counts = statistics.count(texts)
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    score = np.ones(len(texts)) if forest is None else forest.predict(statistics.shares(counts))
    return pa.RecordBatch.from_arrays(
        [texts.column("doc_id"), *(pa.array(counts[name], pa.int64()) for name in COUNTS),
         pa.array(failed), pa.array(~failed & (score >= least)), pa.array(score)],
        ["doc_id", *COUNTS, "base_failed", "kept", "tree_score"],
    )


def judge(documents: DataFrame, forest: boosting.Forest | None, least: float = 0.5) -> DataFrame:
    """Counts, rule result and verdict for every document; one pass, no shuffle.

    A null or empty text has no words and fails the rules. Repeated rows and null
    ids are judged row by row. Without a forest the rules alone decide.
    """
    return tb.map_texts(
        documents.selectExpr("cast(doc_id as bigint) doc_id", "text"),
        partial(_judge, forest=forest, least=least), SCHEMA,
    )
