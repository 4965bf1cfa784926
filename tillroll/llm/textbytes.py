"""Splits and hashes the words of many texts at once.

Texts arrive as Arrow string arrays, whose values lie end to end in one UTF-8
buffer. Words are found and hashed on that buffer with numpy, so no Python
object is made per word. A hash is 64 bits wide and depends only on the bytes
of its span: equal spans have equal hashes everywhere, and among n distinct
spans two differing ones share a hash with a chance of about n * n / 2 ** 65.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Hashing a run takes some forty times its bytes, in each worker of an executor.
BLOCK_BYTES = 1 << 20
#: Text that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)
NOT_NEWLINE = _BYTES != 10

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: np.ndarray | None = None


class Texts(NamedTuple):
    """Rows of a table whose texts lie end to end in one buffer."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))


class Spans(NamedTuple):
    """Start (inclusive) and end (exclusive) of spans in a buffer, and each one's row."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def texts_of(rows: pa.RecordBatch, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cuts a batch into runs of rows with at most ``block_bytes`` of text, or one row."""
    index = rows.schema.get_field_index("text")
    ends = np.cumsum(
        np.asarray(pc.fill_null(pc.binary_length(rows.column(index)), 0), np.int64)
    )
    first = 0
    while first < rows.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        part = rows.slice(first, last - first)
        yield Texts(part, *buffer_of(part.column(index)))
        first = last


def split(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Spans:
    """Longest runs of bytes for which ``word_bytes`` is true; none crosses a text's end."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][full]] = inside[offsets[:-1][full]]
    ends[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(ends) + 1, rows_of(starts, offsets))


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places from each start on, ``lengths`` of them, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def string_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Texts that lie end to end in ``data``, each up to its end, without another copy."""
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data))


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(np.searchsorted(starts, offsets))
    return np.repeat(np.arange(len(offsets) - 1), counts)


def _power_tables(size: int) -> np.ndarray:
    """Powers of the hash's base, and of its inverse modulo 2 ** 64.

    Tables for the usual runs are kept; those for one very long text are not.
    """
    global _powers
    if _powers is not None and size <= _powers.shape[1]:
        return _powers
    tables = np.empty((2, max(size, BLOCK_BYTES + 1)), np.uint64)
    tables[:, 0] = 1
    tables[0, 1:] = _BASE
    tables[1, 1:] = pow(_BASE, -1, 2**64)
    np.cumprod(tables, axis=1, dtype=np.uint64, out=tables)
    if tables.shape[1] == BLOCK_BYTES + 1:
        _powers = tables
    return tables


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[spans.ends] - sums[spans.starts]) * down[spans.starts])


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values, in order; fewer values give none."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values from each start up to its end, in order."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def earlier_equal(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    found = np.zeros(len(keys), bool)
    found[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return found


def row_sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, values, rows).astype(np.int64)


def small_batches(spark: SparkSession) -> None:
    """Lets Spark send texts to Python in batches of a few megabytes.

    Spark holds each batch several times, and so does Python; its own limit is 64 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _apply(
    batches: Iterator[pa.RecordBatch], function: Callable[[Texts], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texts_of(batch):
            yield function(texts)


def map_texts(rows: DataFrame, function: Callable[[Texts], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies ``function`` to runs of rows; the column ``text`` holds their texts."""
    small_batches(rows.sparkSession)
    return rows.mapInArrow(partial(_apply, function=function), schema)
