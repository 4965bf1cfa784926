"""Finds stretches of words that repeat with one period, and removes the repeats.

Suffixes that begin with the same words form classes. Uniting the classes by decreasing
common prefix brings together, at a prefix of l words, the positions whose texts agree for
exactly l words. Two positions of a class with no other one between them, d words apart and
agreeing for l >= d words, lie in a run of period d that reaches to the end of the agreement.
"""

from __future__ import annotations

from bisect import bisect, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb

SCHEMA = (
    "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
)


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Suffixes of ``words`` in an order that keeps equal beginnings together.

    The last word must occur once. Ranks by the first 1, 2, 4, ... words are refined until
    all suffixes differ.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    reach, count = 1, len(words)
    while rank.max() + 1 < count:
        after = np.zeros(count, np.int64)
        after[:-reach] = rank[reach:] + 1
        rank = np.unique(rank * (count + 1) + after, return_inverse=True)[1]
        reach *= 2
    order = np.empty(count, np.int64)
    order[rank] = np.arange(count)
    return order


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """Words that each suffix shares with the one before it in ``order``."""
    place = [0] * len(order)
    for at, start in enumerate(order):
        place[start] = at
    shared, size = [0] * len(order), 0
    for start, at in enumerate(place):
        if at == 0:
            size = 0
            continue
        other = order[at - 1]
        # each suffix ends in a word of its own, so the comparison stops before the end
        while words[start + size] == words[other + size]:
            size += 1
        shared[at] = size
        size = max(0, size - 1)
    return shared


def _unite(large: list[int], small: list[int]):
    """Moves sorted ``small`` into sorted ``large``; pairs that become neighbours by it."""
    last = len(small) - 1
    for k, place in enumerate(small):
        at = bisect(large, place)
        if at and (k == 0 or small[k - 1] < large[at - 1]):
            yield large[at - 1], place
        if at < len(large) and (k == last or small[k + 1] > large[at]):
            yield place, large[at]
    if len(small) < 32:
        for place in small:
            insort(large, place)
    else:
        large.extend(small)
        large.sort()


def runs_of(words: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run; the last word must occur once."""
    order = suffix_order(words).tolist()
    words = words.tolist()
    shared = common_prefixes(words, order)
    least = least_agreement(least_words, least_repeats)
    joins = [at for at, size in enumerate(shared) if size >= least]
    joins.sort(key=shared.__getitem__, reverse=True)
    parent, members, found = {}, {}, []

    def root(place: int) -> int:
        while parent.get(place, place) != place:
            parent[place] = place = parent.get(parent[place], parent[place])
        return place

    for at in joins:
        size, a, b = shared[at], root(order[at - 1]), root(order[at])
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        for first, second in _unite(large, small):
            period = second - first
            # a run is taken at its first word, where the period cannot begin earlier
            if ((least_repeats - 1) * period <= size and period + size >= least_words
                    and (first == 0 or words[first - 1] != words[second - 1])):
                found.append((first, period + size, period))
        parent[b], members[a] = a, large
    return found


def least_agreement(least_words: int, least_repeats: int) -> int:
    """The fewest words on which a run agrees with itself, one period on."""
    return min(max(least_words - q, (least_repeats - 1) * q) for q in range(1, least_words + 1))


def may_repeat(hashes: np.ndarray, row: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows that can hold a run; all others are left out without a loss.

    In a run of period q, all windows but the last find themselves again within q words. So
    a stretch of windows that are found again holds a run only if they are found as near as
    the stretch is long.
    """
    size = least_agreement(least_words, least_repeats)
    windows = tb.hash_runs(hashes, size)
    count = len(windows)
    whole = row[:count] == row[size - 1 :]
    keys = windows ^ tb.mix(row[:count].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    gap = np.full(count, len(hashes) + 1)
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    gap[order[again]] = order[again + 1] - order[again]
    near = whole & (gap <= len(hashes))
    for _ in range(3):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], near, [0]))))
        lengths = edges[1::2] - edges[::2]
        inside = tb.places(edges[::2], lengths)
        near[inside] = gap[inside] * (least_repeats - 1) <= np.repeat(lengths, lengths) + size - 1
    return np.unique(row[:count][near])


def _collapse(texts: tb.Texts, least_words: int, least_repeats: int) -> pa.RecordBatch:
    words = tb.split(texts.data, texts.offsets, tb.NON_SPACE)
    hashes, counts = tb.hash_spans(texts.data, words), np.bincount(words.row, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    runs = [[] for _ in range(len(texts))]
    repeats = np.zeros(len(hashes) + 1, np.int64)
    for row in may_repeat(hashes, words.row, least_words, least_repeats).tolist():
        own = np.unique(hashes[firsts[row] : firsts[row] + counts[row]], return_inverse=True)[1]
        for start, length, period in sorted(runs_of(np.append(own, len(own)), least_words, least_repeats),
                                            key=lambda run: (run[0], run[2])):
            runs[row].append({"start": start, "length": length, "period": period})
            repeats[firsts[row] + start + period] += 1
            repeats[firsts[row] + start + length] -= 1
    kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
    # each kept word is copied with the byte behind it, which then becomes a space
    sizes = words.ends[kept] - words.starts[kept] + 1
    data = np.append(texts.data, np.uint8(32))[tb.places(words.starts[kept], sizes)]
    spaces = np.cumsum(sizes) - 1
    data[spaces] = 32
    last = np.flatnonzero(np.diff(np.append(words.row[kept], len(texts))))
    data = np.delete(data, spaces[last])
    ends = np.cumsum(np.bincount(words.row[kept], sizes, len(texts)).astype(np.int64)
                     - np.isin(np.arange(len(texts)), words.row[kept[last]]))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [texts.column("doc_id"), pa.array(counts), pa.array(runs, kind), tb.string_array(data, ends)],
        ["doc_id", "n_words", "runs", "text"],
    )


def collapse_runs(documents: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each.

    A word is a run of characters other than ASCII white space. A run is a stretch of at
    least ``least_words`` words that holds its least period ``least_repeats`` times or more
    and that no neighbouring word prolongs. ``text`` has the words outside repeats, joined
    by one space. A null text has no words. Every row gives one row, also repeated rows and
    null ids; other columns are not passed on.
    """
    if least_words < 2 or least_repeats < 2:
        raise ValueError("a run has at least two words and holds its period twice")
    rows = documents.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return tb.map_texts(rows, partial(_collapse, least_words=least_words, least_repeats=least_repeats), SCHEMA)


def digests(collapsed: DataFrame) -> DataFrame:
    """The longest run of each document, and digests of all its runs and of what is left."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")
    )))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rows = collapsed.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return rows.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
