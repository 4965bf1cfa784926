"""Encodes documents with byte-level BPE, each distinct word once, and decodes them.

Texts are split into words where the tokenizer always begins a new piece. The distinct
words of all documents form a table with their ids; the ids then return to each place
where a word stands.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import blocks, units
from tillroll.llm import textbytes as tb

#: Words of a block whose ids are put in place at once.
RUN = 1 << 17
#: Text that brings one more distinct word to a block, about; it sets the number of buckets.
BYTES_PER_WORD = 64

ASKED = "bucket int, block bigint, words binary"
ANSWERED = "block bigint, bucket int, lengths binary, ids binary"
ENCODED = "doc_id bigint, n_tokens bigint, ids binary"


def _read(texts: tb.Texts, with_words: bool) -> blocks.Part:
    spans = units.cut(texts.data, texts.offsets)
    hashes = tb.hash_spans(texts.data, spans)
    if not with_words:
        return blocks.Part(hashes, np.bincount(spans.row, minlength=len(texts)))
    distinct, first = np.unique(hashes, return_index=True)
    raw = texts.data.tobytes()
    pairs = zip(spans.starts[first].tolist(), spans.ends[first].tolist(), strict=True)
    return blocks.Part(hashes, np.bincount(spans.row, minlength=len(texts)), distinct, [raw[a:b] for a, b in pairs])


def _squeeze(words: list[bytes]) -> bytes:
    return blocks.pack(np.frombuffer(b"\xff".join(words), np.uint8))


def _ask(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks.read_blocks(batches, partial(_read, with_words=True)):
        for row in batch.select(["block", "n_keys", "keys", "words"]).to_pylist():
            if not row["n_keys"]:
                continue
            words = row["words"].split(b"\xff")
            ends = blocks.bucket_ends(blocks.unpack_sorted(row["keys"]), buckets)
            parts = [_squeeze(words[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), pa.array([row["block"]] * buckets, pa.int64()), pa.array(parts, pa.binary())],
                ["bucket", "block", "words"],
            ).filter(pa.array(np.diff(ends) > 0))


def _encode(asked: pa.Table, path: str) -> pa.Table:
    """Encodes each distinct word of a bucket once and answers every block."""
    tokenizer = units.load(path)
    rows = [blocks.unpack(part, np.uint8).tobytes().split(b"\xff") for part in asked["words"].to_pylist()]
    table = {word: place for place, word in enumerate(dict.fromkeys(word for row in rows for word in row))}
    words, lengths, ids = list(table), [], []
    for start in range(0, len(words), 10_000):
        found = tokenizer.encode_batch_fast([w.decode() for w in words[start : start + 10_000]], add_special_tokens=False)
        own = [encoding.ids for encoding in found]
        lengths.append(np.fromiter(map(len, own), np.uint32, len(own)))
        ids.append(np.fromiter((i for each in own for i in each), np.uint32))
    lengths, ids = np.concatenate(lengths), np.concatenate(ids)
    answers = []
    for row in rows:
        places = np.fromiter(map(table.__getitem__, row), np.int64, len(row))
        answers.append((blocks.pack(lengths[places]), blocks.pack(_take(ids, lengths, places))))
    return pa.table({
        "block": asked["block"], "bucket": asked["bucket"],
        "lengths": pa.array([a for a, _ in answers], pa.binary()), "ids": pa.array([b for _, b in answers], pa.binary()),
    })


def _take(values: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The runs of ``values`` at ``places``, end to end; run k has ``lengths[k]`` values."""
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    own = lengths[places].astype(np.int64)
    shift = starts[places] - (np.cumsum(own) - own)
    return values[np.repeat(shift, own) + np.arange(own.sum())]


def _join(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Puts the words' ids in the place of each word of a block."""
    if not len(block):
        raise ValueError("the documents came in another order when read again; store them first")
    row, order = block.to_pylist()[0], np.argsort(np.asarray(answers["bucket"]))
    parts = answers.select(["lengths", "ids"]).take(order).to_pylist()
    lengths = np.concatenate([np.zeros(0, np.uint32), *(blocks.unpack(part["lengths"], np.uint32) for part in parts)])
    ids = np.concatenate([np.zeros(0, np.uint32), *(blocks.unpack(part["ids"], np.uint32) for part in parts)])
    if len(lengths) != row["n_keys"]:
        raise ValueError("the documents came in another order when read again; store them first")
    places, sizes = blocks.places_of(row), blocks.unpack(row["sizes"], np.uint64)
    upto = np.concatenate(([0], np.cumsum(lengths[places], dtype=np.int64)))
    ends = upto[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]
    runs = (_take(ids, lengths, places[start : start + RUN]) for start in range(0, len(places), RUN))
    data = pa.py_buffer(b"".join(run.astype("<u4", copy=False) for run in runs))
    offsets = pa.py_buffer((4 * ends).astype(np.int32).tobytes())
    return pa.table({
        "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": pa.array(np.diff(ends)),
        "ids": pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data]),
    })


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and ids of every row; ids are little-endian 32-bit numbers.

    The ids are those that the tokenizer gives for the whole text. A null or empty text
    has none. Repeated rows and null ids are encoded like all others.
    """
    rows = documents.withColumn("flag", F.lit(False))
    # Texts are read twice, for their distinct words and for the words' places; storing the
    # places in between would cost more disk than the text itself.
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    asked = blocks.numbered(rows).mapInArrow(
        partial(_ask, buckets=blocks.bucket_count(size // BYTES_PER_WORD)), ASKED
    )

    def encode_bucket(words: pa.Table) -> pa.Table:
        return _encode(words, tokenizer_path)

    answers = asked.groupBy("bucket").applyInArrow(encode_bucket, ANSWERED)
    texts = blocks.build(rows, partial(_read, with_words=False)).select(
        "block", "doc_ids", "sizes", "places", "frequent", "n_keys"
    )
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_join, ENCODED)


def pieces(tokenizer_path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    with open(tokenizer_path, encoding="utf-8") as file:
        stated = json.load(file)
    # visible bytes stand for themselves; the others, for the letters from U+0100 on
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    vocabulary = {number: bytes(map(letters.__getitem__, piece)) for piece, number in stated["model"]["vocab"].items()}
    vocabulary |= {token["id"]: token["content"].encode() for token in stated["added_tokens"]}
    return [vocabulary.get(number, b"") for number in range(max(vocabulary) + 1)]


def _decode(batches: Iterator[pa.RecordBatch], table: list[bytes]) -> Iterator[pa.RecordBatch]:
    data, lengths = np.frombuffer(b"".join(table), np.uint8), np.array([*map(len, table)], np.uint32)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [
                _take(data, lengths, np.frombuffer(ids, "<u4")).tobytes().decode("utf-8", "replace")
                for ids in part.column("ids").to_pylist()
            ]
            yield part.append_column("text", pa.array(texts, pa.string()))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds the text that the ids stand for.

    The table from id to piece has one row per vocabulary entry and is joined in each task.
    """
    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(partial(_decode, table=pieces(tokenizer_path)), f"{schema}, text string")
