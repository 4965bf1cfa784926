"""Deletes passages that an earlier document already has, by aligning pairs of documents.

Two documents are compared if they share a rare sequence of lines: whole neighbouring
lines that together reach the least number of words worth deleting. Short lines that
thousands of documents share never link documents by themselves. Each sequence links its
documents to the earliest one only, so a passage in n documents gives n - 1 pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import frames
from tillroll.llm import textbytes as tb
from tillroll.llm.phrase_index import row_key

LINES = "row_key bigint, doc_id bigint, hashes array<bigint>, words array<bigint>, sequences array<bigint>"
BLOCKS = "row_key bigint, blocks array<struct<first: bigint, last: bigint>>"


def _lines(texts: tb.Texts, least: int) -> pa.RecordBatch:
    data, offsets = texts.data, texts.offsets
    breaks = np.flatnonzero(data == 10)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, offsets)) + 1)
    first = np.searchsorted(owner, np.arange(len(texts)))
    starts = np.empty(len(owner), np.int64)
    at_text = np.zeros(len(owner), bool)
    at_text[first] = True
    starts[at_text], starts[~at_text] = offsets[:-1], breaks + 1
    ends = np.append(starts[1:] - 1, len(data))
    ends[np.append(first[1:], len(owner)) - 1] = offsets[1:]
    hashes = tb.hash_spans(data, tb.Spans(starts, ends, owner))
    begun = tb.split(data, offsets, tb.NON_SPACE).starts
    words = np.searchsorted(begun, ends) - np.searchsorted(begun, starts)

    # sequences leave out blank lines: from each line on, up to the least number of words
    full = np.flatnonzero(words)
    total = np.concatenate(([0], np.cumsum(words[full])))
    upto = np.searchsorted(total, total[:-1] + least)
    fits = upto <= np.searchsorted(full, np.append(first[1:], len(owner)))[owner[full]]
    keys = tb.hash_ranges(hashes[full], np.flatnonzero(fits), upto[fits])

    def lists(values: np.ndarray, rows: np.ndarray) -> pa.Array:
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))

    return pa.RecordBatch.from_arrays(
        [texts.column("row_key"), texts.column("doc_id"), lists(hashes, owner),
         lists(words.astype(np.int64), owner), lists(keys, owner[full][fits])],
        ["row_key", "doc_id", "hashes", "words", "sequences"],
    )


def _rising(values: list[int]) -> list[int]:
    """Places of a longest strictly rising subsequence (patience sorting)."""
    tops, at, before = [], [], []
    for place, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(at[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            at.append(place)
        else:
            tops[pile], at[pile] = value, place
    found, place = [], at[-1] if at else -1
    while place >= 0:
        found.append(place)
        place = before[place]
    return found[::-1]


def _runs(lines: list[int], words: dict[int, int], least: int) -> Iterator[tuple[int, int, int]]:
    """From each line on, the shortest run of ``least`` words: first line, end and hash.

    Runs hold only lines that ``words`` knows.
    """
    end = total = 0
    for start, line in enumerate(lines):
        if end < start:
            end, total = start, 0
        while total < least and end < len(lines) and lines[end] in words:
            total += words[lines[end]]
            end += 1
        if total >= least:
            yield start, end, hash(tuple(lines[start:end]))
        if end > start:
            total -= words[line]


def common_blocks(earlier: list[int], later: list[int], words: list[int], least: int) -> list[tuple[int, int]]:
    """Line ranges of ``later`` that stand in ``earlier`` too and have ``least`` words.

    Blank lines (``words`` has the words of each later line) don't part a block. Lines that
    stand once in both documents anchor the alignment, as in a patience diff, and blocks
    grow from the anchors. What the alignment leaves out, passages that moved or that the
    later document repeats, is found by its first ``least`` words. Lines that are frequent
    in both documents are never paired one by one.
    """
    blank = {line for line, count in zip(later, words, strict=True) if not count}
    kept = [place for place, count in enumerate(words) if count]
    b = [later[place] for place in kept]
    a = [line for line in earlier if line not in blank]
    where, times_earlier = {line: place for place, line in enumerate(a)}, Counter(a)
    free, blocks = [line in where for line in b], []

    def take(place: int, other: int) -> tuple[int, int, bool]:
        """The open lines around a pair of equal lines that are equal too, and if they are a block."""
        start, end = place, place + 1
        while start and free[start - 1] and other - (place - start) > 0 and (
            b[start - 1] == a[other - (place - start) - 1]
        ):
            start -= 1
        while end < len(b) and free[end] and other + end - place < len(a) and b[end] == a[other + end - place]:
            end += 1
        enough = sum(words[kept[k]] for k in range(start, end)) >= least
        if enough:
            free[start:end] = [False] * (end - start)
            blocks.append((kept[start], kept[end - 1]))
        return start, end, enough

    found = True
    while found:
        times = Counter(line for line, open_ in zip(b, free, strict=True) if open_)
        anchors = [
            (place, where[line]) for place, (line, open_) in enumerate(zip(b, free, strict=True))
            if open_ and times[line] == times_earlier[line] == 1
        ]
        found, seen, diagonal = False, 0, None
        for place, other in (anchors[k] for k in _rising([other for _, other in anchors])):
            if free[place] and (place - other != diagonal or place >= seen):
                _, seen, enough = take(place, other)
                diagonal, found = place - other, found or enough

    counts = {line: words[place] for line, place in zip(b, kept, strict=True)}
    first: dict[int, int] = {}
    for start, _, run in _runs(a, counts, least):
        first.setdefault(run, start)
    closed = -1  # the last line before ``end`` that is part of a block
    checked = 0
    for start, end, run in _runs(b, counts, least):
        for place in range(max(checked, start), end):
            closed = closed if free[place] else place
        checked = max(checked, end)
        if closed < start and run in first:
            closed = max(closed, take(start, first[run])[1] - 1)
            checked = max(checked, closed + 1)
    return sorted(blocks)


def _align(batches, least: int):
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("earlier", "hashes", "words")]
        found = [common_blocks(*row, least) for row in zip(*columns, strict=True)]
        blocks = [[{"first": a, "last": b} for a, b in own] for own in found]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(blocks, kind)], ["row_key", "blocks"])


def repeated_blocks(documents: DataFrame, least: int = 50) -> DataFrame:
    """For each document with passages of ``least`` words from earlier ones: their lines.

    Earlier means a lower doc_id; null ids come last. Rows that share id and text are one
    document here: ``row_key`` stands for both.
    """
    rows = documents.select(row_key().alias("row_key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    lines = frames.store(tb.map_texts(rows, partial(_lines, least=least), LINES), "lines")
    shared = lines.select("row_key", "doc_id", F.explode(F.array_distinct("sequences")).alias("sequence"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key"))
    earliest = shared.groupBy("sequence").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = frames.join_uneven(
        shared.drop("doc_id"), earliest.selectExpr("sequence", "first.row_key first_key"), "sequence"
    )
    pairs = frames.store(pairs.where("row_key != first_key").select("row_key", "first_key").distinct(), "line-pairs")
    single = lines.dropDuplicates(["row_key"])
    both = frames.join_uneven(pairs, single.selectExpr("row_key first_key", "hashes earlier"), "first_key")
    both = both.join(single.select("row_key", "hashes", "words"), "row_key")
    found = both.select("row_key", "earlier", "hashes", "words").mapInArrow(partial(_align, least=least), BLOCKS)
    # a document has at most as many pairs as lines
    return found.where(F.size("blocks") > 0).groupBy("row_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("blocks")))).alias("blocks")
    )


def drop_repeated_lines(documents: DataFrame, least: int = 50, count: str | None = "n_dropped") -> DataFrame:
    """All rows and columns, with a text less the lines that earlier documents have.

    A document that is a copy keeps its row and has an empty text. Null texts stay null.
    The column ``count``, if named, has the number of lines deleted.
    """
    blocks = repeated_blocks(documents, least).withColumnsRenamed({"row_key": "_row_key", "blocks": "_blocks"})
    joined = documents.withColumn("_row_key", row_key()).join(blocks, "_row_key", "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, place: ~F.exists(
        "_blocks", lambda block: (block["first"] <= place) & (place <= block["last"])
    ))
    text = F.when(F.col("_blocks").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    dropped = F.when(F.col("_blocks").isNull(), 0).otherwise(F.size(lines) - F.size("_kept"))
    return joined.withColumn("_kept", F.when(F.col("_blocks").isNotNull(), kept)).select(
        *(text.alias("text") if name == "text" else F.col(f"`{name}`") for name in documents.columns),
        *([dropped.alias(count)] if count else []),
    )
