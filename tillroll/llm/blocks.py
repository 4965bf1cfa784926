"""Documents as blocks of numbered words, and questions about words asked once per block.

A block holds the documents of some megabytes of text: its distinct words, and for each
document the numbers of its words in order. What depends on the whole corpus, such as a
word's count, is asked for the distinct words only. Questions go to buckets by ranges of
the words' hashes, which hold about equal numbers of words however often each occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb

TEXT_BYTES = 8 << 20
#: So many frequent words of a block get its lowest numbers, which compress best.
FREQUENT = 4096
#: Distinct words of all blocks that one bucket answers for, about.
BUCKET_KEYS = 500_000

BLOCKS = (
    "block bigint, doc_ids array<bigint>, flags array<boolean>, sizes binary, places binary, "
    "frequent binary, n_keys bigint, keys binary, words binary"
)


class Rows(NamedTuple):
    """What a block keeps of a run of rows besides its words."""

    first: int
    doc_ids: list[int | None]
    flags: list[bool | None]
    text_bytes: int


class Part(NamedTuple):
    """Words of one run of texts: a hash for each, how many each text has, and optionally
    the distinct hashes with the bytes that they stand for."""

    hashes: np.ndarray
    sizes: np.ndarray
    distinct: np.ndarray | None = None
    words: list[bytes] | None = None


def pack(values: np.ndarray) -> bytes:
    """Compresses numbers byte by byte: high bytes, mostly zero, lie together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    if not count:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(packed[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def _order(first: np.ndarray, count: int) -> np.ndarray:
    """The words by number: the frequent ones, then all others by hash."""
    return np.concatenate([first, np.delete(np.arange(count), first)]).astype(np.int64)


def places_of(row: dict) -> np.ndarray:
    """For each word of a block in order, its place among the sorted distinct hashes."""
    return _order(unpack(row["frequent"], np.uint32), row["n_keys"])[unpack(row["places"], np.uint32)]


def read_blocks(batches: Iterator[pa.RecordBatch], read: Callable[[tb.Texts], Part]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[Rows, Part]] = []
    known: dict[int, bytes] = {}

    def block() -> pa.RecordBatch:
        hashes = np.concatenate([part.hashes for _, part in held])
        keys, places = np.unique(hashes, return_inverse=True)
        first = np.argsort(-np.bincount(places), kind="stable")[:FREQUENT]
        numbers = np.empty(len(keys), np.uint32)
        numbers[_order(first, len(keys))] = np.arange(len(keys))
        # rows that come in another order when read again make another block
        digest = int.from_bytes(hashlib.blake2b(hashes, digest_size=8).digest(), "little", signed=True)
        words = b"\xff".join(map(known.__getitem__, keys.tolist())) if known else None
        values = [
            held[0][0].first ^ digest,
            [key for rows, _ in held for key in rows.doc_ids],
            [flag for rows, _ in held for flag in rows.flags],
            pack(np.concatenate([part.sizes for _, part in held]).astype(np.uint64)),
            pack(numbers[places]), pack(first.astype(np.uint32)), len(keys), pack_sorted(keys), words,
        ]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary(),
                 pa.int64(), pa.binary(), pa.binary()]
        names = ["block", "doc_ids", "flags", "sizes", "places", "frequent", "n_keys", "keys", "words"]
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(values, kinds, strict=True)], names
        )

    for batch in batches:
        for texts in tb.texts_of(batch):
            # plain values: any column or slice of a batch would keep all its texts in memory
            rows = Rows(
                texts.column("block")[0].as_py(), texts.column("doc_id").to_pylist(),
                texts.column("flag").to_pylist(), int(texts.offsets[-1]),
            )
            part = read(texts)
            if part.words is not None:
                known.update(zip(part.distinct.tolist(), part.words, strict=True))
            held.append((rows, part._replace(distinct=None, words=None)))
            if sum(rows.text_bytes for rows, _ in held) >= TEXT_BYTES:
                yield block()
                held.clear()
                known.clear()
    if held:
        yield block()


def numbered(documents: DataFrame) -> DataFrame:
    """The rows that ``read_blocks`` takes, from ``documents`` (doc_id, text, flag)."""
    return documents.select(
        F.monotonically_increasing_id().alias("block"), F.col("doc_id").cast("bigint").alias("doc_id"), "text", "flag"
    )


def build(documents: DataFrame, read: Callable[[tb.Texts], Part]) -> DataFrame:
    return numbered(documents).mapInArrow(partial(read_blocks, read=read), BLOCKS)


def bucket_count(keys: int) -> int:
    return int(keys // BUCKET_KEYS) + 1


def bucket_ends(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range of the sorted ``keys`` ends, the start first."""
    bounds = np.array([(2**64 * k // buckets) for k in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)])).astype(np.int64)
