"""A bounded training sample: the form of labelled documents, brought to the driver."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import statistics
from tillroll.llm import textbytes as tb


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _features(texts: tb.Texts, keep: tuple[str, ...]) -> pa.RecordBatch:
    values = statistics.shares(statistics.count(texts))
    return pa.RecordBatch.from_arrays(
        [*(texts.column(name) for name in keep), *(pa.array(column) for column in values.T)],
        [*keep, *statistics.SHARES],
    )


def sample(documents: DataFrame, labels: DataFrame | None, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``limit`` documents, chosen by a hash of their id.

    ``labels`` has doc_id and label; without it, any documents are taken and all
    labels are 0. Rows with a null id or label are not used.
    """
    rows = documents.where("doc_id is not null").select("doc_id", "text")
    order = F.xxhash64("doc_id", F.lit(11))
    if labels is None:
        chosen = rows.select("doc_id").distinct().orderBy(order).limit(limit)
        chosen = chosen.withColumn("label", F.lit(0))
    else:
        named = labels.where("doc_id is not null and label is not null")
        chosen = named.groupBy("doc_id").agg(F.min("label").alias("label"))
        chosen = chosen.orderBy(order).limit(limit)
    # at most `limit` pairs of numbers, so they may be sent to every task
    picked = rows.join(F.broadcast(chosen.withColumn("label", F.col("label").cast("int"))), "doc_id")
    schema = "label int, " + ", ".join(f"{name} double" for name in statistics.SHARES)
    found = tb.map_texts(
        picked.select("label", "text"), partial(_features, keep=("label",)), schema
    ).toArrow()
    features = np.column_stack([np.asarray(found[name]) for name in statistics.SHARES])
    return features, np.asarray(found["label"], np.int64)
