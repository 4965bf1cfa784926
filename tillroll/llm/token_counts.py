"""Counts the tokens of documents without keeping any token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import textbytes as tb
from tillroll.llm import units

SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"


def _pieces(texts: tb.Texts, limit: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``limit`` at most, cut at safe places; a part is never broken."""
    if len(texts.data) <= limit:
        yield 0, len(texts.data)
        return
    starts = np.append(units.cut(texts.data, texts.offsets).starts, len(texts.data))
    at = 0
    while at < len(starts) - 1:
        last = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
        yield int(starts[at]), int(starts[last])
        at = last


def _count(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    tokenizer = units.load(path)
    for batch in batches:
        for texts in tb.texts_of(batch):
            counts = np.zeros(len(texts), np.int64)
            for start, end in _pieces(texts, tb.BLOCK_BYTES):
                data, offsets = texts.data[start:end], np.clip(texts.offsets, start, end) - start
                spans = units.cut(data, offsets)
                parts, _, place = units.distinct(data, spans)
                found = tokenizer.encode_batch_fast(parts, add_special_tokens=False)
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                counts += tb.row_sums(lengths[place], spans.row, len(texts))
            yield pa.RecordBatch.from_arrays(
                [texts.column("doc_id"), pa.array(np.diff(texts.offsets)), pa.array(counts),
                 pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens are more than ``limit``.

    Batches hold about equal bytes, long texts are cut at safe places, and each
    distinct part of a batch is encoded once. A null or empty text has 0 tokens.
    Every row gives one row, repeated ones and null ids too.
    """
    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        partial(_count, path=tokenizer_path, limit=limit), SCHEMA
    )
