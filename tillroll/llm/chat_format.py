"""Writes conversations as training texts with marked turns, and reads them back.

A turn becomes ``<|turn|>role<|text|>text<|end|>`` and a line break. A control string inside
a role or text, of this template or another, gets a backslash after its first character, so
no text can open or close a turn; reading back takes the backslash out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>\n"
#: A conversation with more text goes on in further rows; each holds whole turns.
PART_BYTES = 64 << 20

#: The character that opens a control string, earlier escapes, then the rest of the string.
CONTROL = r"(?:<\\*(?=(\||/?s>|</?SYS>>))|\[\\*(?=(/?INST\])))"
_CONTROL = re.compile(CONTROL.encode())
_ESCAPED = re.compile(CONTROL.replace(r"\\*", r"\\*\\"))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)

FORMATTED = (
    "conv_id bigint, part int, n_turns bigint, text string, loss array<struct<start: bigint, `end`: bigint>>"
)
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


class Field(NamedTuple):
    """One column of texts, end to end, and the places that get a backslash."""

    data: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray


def _field(texts: pa.Array) -> Field:
    data, offsets = tb.buffer_of(texts)
    found = [(m.start(), m.end(), m.end(m.lastindex)) for m in _CONTROL.finditer(data.tobytes())]
    starts, places, ends = np.array(found, np.int64).reshape(-1, 3).T
    # what looks like a control string may begin in one text and end in the next
    whole = np.searchsorted(offsets, starts, "right") == np.searchsorted(offsets, ends - 1, "right")
    return Field(data, offsets, places[whole])


def _begins(ids: pa.Array) -> np.ndarray:
    """Where a conversation begins among rows in order; null ids are one conversation."""
    known, values = np.asarray(ids.is_valid()), np.asarray(ids.fill_null(0))
    return np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (known[1:] != known[:-1])))


def assemble(turns: pa.RecordBatch, first_part: int, trained: str) -> pa.RecordBatch:
    """One row per conversation. ``first_part`` numbers the part that the first one continues.

    The lengths of all marks, roles and texts give the place of each in one buffer, to which
    their bytes are then copied column by column.
    """
    ids, roles, texts = (turns.column(name) for name in ("conv_id", "role", "text"))
    fields, count = [_field(roles), _field(texts)], len(ids)
    sizes = np.empty((count, 5), np.int64)
    sizes[:, ::2] = len(TURN), len(TEXT), len(END)
    for column, field in zip((1, 3), fields, strict=True):
        sizes[:, column] = np.diff(field.offsets) + np.diff(np.searchsorted(field.escapes, field.offsets))
    ends = np.cumsum(sizes).reshape(-1, 5)
    starts = ends - sizes
    # bytes that nothing is copied to are those of the escapes
    out = np.full(int(ends[-1, -1]), ord("\\"), np.uint8)
    for column, mark in zip((0, 2, 4), (TURN, TEXT, END), strict=True):
        out[starts[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for column, (data, offsets, escapes) in zip((1, 3), fields, strict=True):
        pieces = np.unique(np.concatenate((offsets[:-1], escapes)))
        pieces = pieces[pieces < len(data)]
        row = np.searchsorted(offsets, pieces, "right") - 1
        added = np.searchsorted(escapes, pieces, "right") - np.searchsorted(escapes, offsets[row])
        moved = starts[row, column] + pieces - offsets[row] + added
        out[tb.places(moved, np.diff(np.append(pieces, len(data))))] = data

    first = _begins(ids)
    last = np.append(first[1:], count) - 1
    characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    learnt = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(roles, trained), False)))
    owner = np.searchsorted(first, learnt, "right") - 1
    begin = characters[starts[first[owner], 0]]
    spans = pa.StructArray.from_arrays(
        [pa.array(characters[place[learnt, 3]] - begin) for place in (starts, ends)], ["start", "end"]
    )
    held = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(first)))))
    parts = np.zeros(len(first), np.int32)
    parts[0] = first_part
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), pa.array(parts), pa.array(last - first + 1),
         tb.string_array(out, ends[last, -1]), pa.ListArray.from_arrays(pa.array(held, pa.int32()), spans)],
        ["conv_id", "part", "n_turns", "text", "loss"],
    )


def _format(batches: Iterator[pa.RecordBatch], trained: str, part_bytes: int) -> Iterator[pa.RecordBatch]:
    held, part = None, 0
    for batch in batches:
        for texts in tb.texts_of(batch):
            held = texts.rows if held is None else pa.concat_batches([held, texts.rows])
            # the last conversation may go on in the rows to come
            begin = int(_begins(held.column("conv_id"))[-1])
            if begin:
                yield assemble(held.slice(0, begin), part, trained)
                held, part = held.slice(begin), 0
            if held.num_rows > 1 and held.nbytes > part_bytes:
                yield assemble(held.slice(0, held.num_rows - 1), part, trained)
                held, part = held.slice(held.num_rows - 1), part + 1
    if held is not None:
        yield assemble(held, part, trained)


def format_conversations(turns: DataFrame, trained: str = "assistant", part_bytes: int = PART_BYTES) -> DataFrame:
    """Every conversation as one text, and which of its characters a model learns from.

    ``turns`` has conv_id, turn, role and text; other columns are not passed on. Turns lie in
    the order of ``turn``, null first, equal ones by role and text. Null roles and texts are
    empty, and repeated rows stay. Turns without a conv_id form one conversation. ``loss`` has
    the character ranges of the texts whose role is ``trained``. A conversation is one
    sequence, so one task writes it, in parts of about ``part_bytes`` that follow each other.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(partial(_format, trained=trained, part_bytes=part_bytes), FORMATTED)


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: match[0][:-1], text)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The role and text of every turn of a formatted text."""
    for role, said in _TURN.findall(text):
        yield _unescape(role), _unescape(said)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row() -> dict:
        return {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": said.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": learnt.hexdigest(), "formatted_chars": n_chars}

    names = ("conv_id", "part", "text", "loss")
    schema = pa.schema([(name, pa.string() if name.endswith("sha256") else pa.int64()) for name in (
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")])
    started = False
    for batch in batches:
        done = []
        for number in range(batch.num_rows):
            key, part, text, loss = (batch.column(name)[number].as_py() for name in names)
            if part == 0:
                if started:
                    done.append(row())
                started, conv_id, n_turns, loss_chars, n_chars = True, key, 0, 0, 0
                said, learnt = hashlib.sha256(), hashlib.sha256()
            for role, words in read_turns(text):
                said.update(f"{role}\n{words}\n".encode())
                n_turns += 1
            for span in loss:
                words = _unescape(text[span["start"] : span["end"]])
                learnt.update(words.encode())
                loss_chars += len(words)
            n_chars += len(text)
        yield pa.RecordBatch.from_pylist(done, schema)
    if started:
        yield pa.RecordBatch.from_pylist([row()], schema)


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in each formatted conversation: turns and learnt text, as digests.

    The parts of a conversation must follow each other, as ``format_conversations`` and a
    table sorted by conv_id and part have them.
    """
    return formatted.mapInArrow(_digest, DIGESTS)
