"""A positional inverted index over documents, and exact and near phrase search in it.

The index is split by documents: each row covers a few megabytes of text and holds,
for every word there, the sorted positions where it stands. Building needs no shuffle,
no word is too frequent for one task, and a search visits all parts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import frames
from tillroll.llm import textbytes as tb

#: Unused positions between documents: no match with less slack than half can cross them.
GAP = 64
#: Text of the phrases that are sent to the tasks at once; more text is searched in turns.
QUERY_BYTES = 2 << 20

INDEX = (
    "part bigint, row_keys array<bigint>, doc_ids array<bigint>, counts array<bigint>, "
    "terms binary, term_ends binary, positions binary"
)
MATCHES = (
    "part bigint, place int, row_key bigint, doc_id bigint, n_words bigint, "
    "hits array<struct<start: bigint, `end`: bigint>>, items array<string>, near_items array<string>"
)


class Phrases(NamedTuple):
    """Windows over the phrases' words: term numbers, filled up with -1."""

    terms: np.ndarray
    windows: np.ndarray
    item: np.ndarray
    items: list[str | None]


def _index(texts: tb.Texts) -> pa.RecordBatch:
    data = tb.LOWER[texts.data]
    words = tb.split(data, texts.offsets, tb.ALPHANUMERIC)
    hashes = tb.hash_spans(data, words)
    order = np.argsort(hashes, kind="stable")
    ends = np.flatnonzero(np.append(np.diff(hashes[order]) != 0, len(order) > 0)) + 1
    positions = (np.arange(len(hashes)) + words.row * GAP)[order].astype(np.uint32)
    counts = np.bincount(words.row, minlength=len(texts))

    def whole(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [texts.column("part").slice(0, 1), whole(texts.column("row_key")), whole(texts.column("doc_id")),
         whole(pa.array(counts, pa.int64())), pa.array([hashes[order][ends - 1].tobytes()], pa.binary()),
         pa.array([ends.astype(np.uint32).tobytes()], pa.binary()), pa.array([positions.tobytes()], pa.binary())],
        ["part", "row_keys", "doc_ids", "counts", "terms", "term_ends", "positions"],
    )


def build_index(documents: DataFrame) -> DataFrame:
    """Stores the positions of all words of all texts, lower-cased; null texts have none."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("part"), row_key().alias("row_key"),
        F.col("doc_id").cast("bigint").alias("doc_id"), "text",
    )
    return frames.store(tb.map_texts(rows, _index, INDEX), "phrase-index")


def row_key() -> Column:
    """Stands for a document's id and text; rows that share both are copies."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def read_phrases(items: pa.Table, length: int) -> Phrases:
    """Windows of ``length`` words; an item of fewer words is one window."""
    items = items.combine_chunks()
    windows, owners, names = [], [], []
    for batch in items.to_batches():
        for texts in tb.texts_of(batch):
            data = tb.LOWER[texts.data]
            words = tb.split(data, texts.offsets, tb.ALPHANUMERIC)
            hashes, ends = tb.hash_spans(data, words), np.searchsorted(words.starts, texts.offsets)
            for place, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                own = hashes[start:end]
                if len(own):
                    cut = np.lib.stride_tricks.sliding_window_view(own, min(length, len(own)))
                    windows.extend(cut)
                    owners.extend([len(names) + place] * len(cut))
            names.extend(texts.column("item_id").to_pylist())
    terms = np.unique(np.concatenate(windows)) if windows else np.zeros(0, np.uint64)
    table = np.full((len(windows), length), -1)
    for row, window in zip(table, windows, strict=True):
        row[: len(window)] = np.searchsorted(terms, window)
    table, first = np.unique(np.column_stack([owners, table]) if windows else np.zeros((0, length + 1), int),
                             axis=0, return_index=True)
    return Phrases(terms, table[:, 1:], table[:, 0], names)


def find(
    windows: np.ndarray, lists: list[np.ndarray], slack: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window with a match: its number, where it starts, and which starts are exact.

    ``lists`` has the positions of each term. The rarest term's list, moved back by the
    term's place in the window, gives the possible starts; every other list, from rare to
    frequent, keeps those with an occurrence at most ``slack`` words from its due place.
    """
    sizes = np.array([*map(len, lists), np.iinfo(np.int64).max])
    for number in np.flatnonzero((sizes[windows] > 0).all(axis=1)):
        window = windows[number]
        places = np.argsort(sizes[window], kind="stable")[: int((window >= 0).sum())]
        starts = lists[window[places[0]]].astype(np.int64) - places[0]
        exact = np.ones(len(starts), bool)
        for place in places[1:]:
            held, due = lists[window[place]], starts + place
            after = np.searchsorted(held, due)
            off = np.minimum(
                np.abs(held[np.minimum(after, len(held) - 1)].astype(np.int64) - due),
                np.abs(held[np.maximum(after - 1, 0)].astype(np.int64) - due),
            )
            near = off <= slack
            starts, exact = starts[near], (exact & (off == 0))[near]
            if not len(starts):
                break
        if len(starts):
            yield int(number), starts, exact


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1).to_pylist()[0]
            counts = np.array(part["counts"], np.int64)
            terms = np.frombuffer(part["terms"], np.uint64)
            ends = np.concatenate(([0], np.frombuffer(part["term_ends"], np.uint32)))
            positions = np.frombuffer(part["positions"], np.uint32)
            at = np.searchsorted(terms, phrases.terms)
            known = np.zeros(len(at), bool)
            inside = at < len(terms)
            known[inside] = terms[at[inside]] == phrases.terms[inside]
            lists = [positions[ends[k] : ends[k + 1]] if ok else positions[:0]
                     for k, ok in zip(at.tolist(), known.tolist(), strict=True)]
            firsts = np.cumsum(counts) - counts + np.arange(len(counts)) * GAP
            edges = np.zeros(int(counts.sum()) + len(counts) * GAP + 1, np.int32)
            items = [set() for _ in counts]
            near_items = [set() for _ in counts]
            for number, starts, exact in find(phrases.windows, lists, slack):
                name = phrases.items[phrases.item[number]]
                size = int((phrases.windows[number] >= 0).sum())
                edges_at = np.unique(starts[exact])
                edges[edges_at] += 1
                edges[edges_at + size] -= 1
                if name is None:
                    continue
                # a near match may begin up to `slack` words before its document
                for own, found in ((items, edges_at), (near_items, starts + slack)):
                    for row in np.unique(np.searchsorted(firsts, found, "right") - 1):
                        own[row].add(name)
            turns = np.diff(np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8))
            begins, stops = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
            owner = np.searchsorted(firsts, begins, "right") - 1
            hits = [[] for _ in counts]
            for row, start, end in zip(owner.tolist(), begins - firsts[owner], stops - firsts[owner], strict=True):
                hits[row].append({"start": int(start), "end": int(end)})
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["part"]] * n, pa.int64()), pa.array(range(n), pa.int32()),
                 pa.array(part["row_keys"], pa.int64()), pa.array(part["doc_ids"], pa.int64()),
                 pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(map(sorted, items), pa.list_(pa.string())),
                 pa.array(map(sorted, near_items), pa.list_(pa.string()))],
                ["part", "place", "row_key", "doc_id", "n_words", "hits", "items", "near_items"],
            )


def search(index: DataFrame, items: DataFrame, length: int = 13, slack: int = 2) -> DataFrame:
    """One row per indexed document, with the words and items found in it.

    ``items`` has item_id and text. ``hits`` are the document's words inside exact
    occurrences of any window; ``items`` and ``near_items`` name those with an exact
    or a near occurrence. An item without words is never found; one without an id hits
    words but is not named. Any amount of items is searched, a bounded part at a time.
    """
    if not 0 <= slack < GAP // 2:
        raise ValueError(f"slack must be at least 0 and below {GAP // 2}")
    asked = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    turns = int(size // QUERY_BYTES) + 1
    found = []
    for turn in range(turns):
        phrases = read_phrases(
            asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).toArrow(), length
        )
        found.append(index.mapInArrow(partial(_search, phrases=phrases, slack=slack), MATCHES))
    if turns == 1:
        return found[0]
    return reduce(DataFrame.unionAll, found).groupBy("part", "place", "row_key", "doc_id", "n_words").agg(*(
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in ("hits", "items", "near_items")
    ))


def contamination(matches: DataFrame, share: float = 0.05) -> DataFrame:
    """Words hit and items found per document; contaminated from ``share`` of its words."""
    covered = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto")),
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], hit["end"]).alias("upto"),
        ),
        lambda done: done["n"],
    )
    return matches.withColumn("n_hit", covered).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.ceil(F.col("n_words") * F.lit(share).cast("decimal(9,6)"))))
        .alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"), "row_key",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """All rows but those that hold too much of the items."""
    found = contamination(search(build_index(documents), items)).where("contaminated")
    found = frames.store(found.select(F.col("row_key").alias("_row_key")).distinct(), "contaminated")
    return documents.withColumn("_row_key", row_key()).join(found, "_row_key", "left_anti").drop("_row_key")
