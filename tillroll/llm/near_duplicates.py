"""Groups documents whose five-word shingles are nearly the same.

Shingles are weighted by how often the text has them and how rare their words are in the
corpus. Consistent weighted samples of the shingles agree between two texts with the
chance of their weighted Jaccard similarity. Samples are joined in bands; texts that share
a band are candidates, and their similarity is then computed in full.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import frames
from tillroll.llm import textbytes as tb
from tillroll.llm.phrase_index import row_key

WORDS = 5
#: Texts that are 0.8 alike share one of these bands with a chance of 0.9994.
BANDS, BAND_SAMPLES = 14, 4
#: Words in fewer than this share of the documents count as equally rare. At most
#: (distinct words per document) / RARE words are more frequent; only those are sent out.
RARE = 1 / 1000
#: Shingles whose frequency is sent to every task at most; of the others it is joined.
LISTED = 1 << 18

SIGNATURES = "row_key bigint, doc_id bigint, content binary, bands array<bigint>"

_draws = np.random.default_rng(5)
_FACTORS = _draws.integers(1, 2**63, BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _draws.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_VALUE = np.log(_draws.gamma(2, 1, 1 << 16)).astype(np.float32)


class Rarity(NamedTuple):
    """Inverse document frequencies of the frequent words, and of all others."""

    words: np.ndarray
    weights: np.ndarray
    rare: float

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return _look_up(hashes, self.words, self.weights, self.rare)


class Listed(NamedTuple):
    """The numbers of texts that have the frequent shingles; ``whole`` if all others are in one."""

    shingles: np.ndarray
    counts: np.ndarray
    whole: bool


class Shingles(NamedTuple):
    """The distinct shingles of each text in row order, and their weights."""

    row: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


def _look_up(hashes: np.ndarray, keys: np.ndarray, values: np.ndarray, other: float) -> np.ndarray:
    """The value of each hash in the sorted ``keys``, or ``other``."""
    found = np.full(len(hashes), other, values.dtype)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        found[known] = values[at[known]]
    return found


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = tb.LOWER[data]
    words = tb.split(data, offsets, tb.ALPHANUMERIC)
    return tb.hash_spans(data, words), words.row


def _document_counts(texts: tb.Texts) -> pa.RecordBatch:
    hashes, row = _words(texts.data, texts.offsets)
    once = ~tb.earlier_equal(hashes ^ tb.mix(row.astype(np.uint64)))
    words, counts = np.unique(hashes[once], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def word_rarity(documents: DataFrame) -> Rarity:
    """1 + ln(documents / documents with the word), from counts over all documents."""
    total = max(1, documents.count())
    counts = tb.map_texts(documents.select("text"), _document_counts, "word bigint, n bigint")
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > total * RARE).toArrow()
    words = np.asarray(frequent["word"], np.int64).view(np.uint64)
    order = np.argsort(words)
    weights = 1 + np.log(total / np.asarray(frequent["n"], np.float64))
    return Rarity(words[order], weights[order].astype(np.float32), 1 + float(np.log(min(total, 1 / RARE))))


def shingles(hashes: np.ndarray, row: np.ndarray, rows: int, rarity: Rarity) -> Shingles:
    """A text of fewer than five words, but not none, has one shingle of them all."""
    counts = np.bincount(row, minlength=rows)
    firsts = np.cumsum(counts) - counts
    sums = np.concatenate(([0], np.cumsum(rarity.of(hashes), dtype=np.float64)))
    number = np.maximum(counts - WORDS + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(rows), number)
    starts = firsts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    sizes = np.minimum(WORDS, counts[owner])
    keys = tb.hash_ranges(hashes, starts, starts + sizes)
    weights = (sums[starts + sizes] - sums[starts]) / np.maximum(sizes, 1)
    _, first, times = np.unique(
        keys ^ tb.mix(owner.astype(np.uint64)), return_index=True, return_counts=True
    )
    order = np.argsort(first)
    first, times = first[order], times[order]
    return Shingles(owner[first], keys[first], (weights[first] * times).astype(np.float32))


def sample(found: Shingles, rows: int) -> np.ndarray:
    """Improved consistent weighted sampling: one number per text and sample.

    Each sample draws a step, an offset and a value for every shingle from its hash alone.
    The weight's logarithm is rounded down on that grid, and the least value, scaled by the
    rounded weight, wins. The number stands for the shingle and its rounded weight.
    """
    counts = np.bincount(found.row, minlength=rows)
    full = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[full]
    log_weights = np.log(found.weights)
    samples = np.zeros((rows, len(_FACTORS)), np.uint64)
    for place, factor in enumerate(_FACTORS if len(full) else ()):
        drawn = found.hashes * factor
        drawn ^= drawn >> np.uint64(32)
        parts = drawn.view(np.uint16).reshape(-1, 4)
        step, offset = _STEP[parts[:, 0]], parts[:, 1] * np.float32(1 / 65536)
        grid = np.floor(log_weights / step + offset)
        value = _LOG_VALUE[parts[:, 2]] - step * (grid - offset + 1)
        # floats as integers of the same order, above bits that name shingle and weight
        bits = value.view(np.int32)
        ranked = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
        named = (drawn + grid.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        samples[full, place] = np.minimum.reduceat(
            (ranked.view(np.uint64) << np.uint64(32)) | named, starts
        ) & np.uint64(0xFFFFFFFF)
    return samples


def _sign(texts: tb.Texts, rarity: Rarity) -> pa.RecordBatch:
    hashes, row = _words(texts.data, texts.offsets)
    samples = sample(shingles(hashes, row, len(texts), rarity), len(texts)).reshape(len(texts), BANDS, BAND_SAMPLES)
    bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        bands = tb.mix(bands * np.uint64(0x9E3779B97F4A7C15) + samples[:, :, k])
    ends = np.cumsum(np.bincount(row, minlength=len(texts)))
    starts = np.concatenate(([0], ends[:-1]))
    content = np.column_stack([tb.hash_ranges(hashes, starts, ends), tb.hash_ranges(tb.mix(~hashes), starts, ends)])
    full = ends > starts
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(full * BANDS))), pa.int32()), pa.array(bands[full].ravel().view(np.int64))
    )
    return pa.RecordBatch.from_arrays(
        [texts.column("row_key"), texts.column("doc_id"), pa.array([key.tobytes() for key in content]), lists],
        ["row_key", "doc_id", "content", "bands"],
    )


def similarity(first: pa.Array, second: pa.Array, rarity: Rarity) -> np.ndarray:
    """Weighted Jaccard similarity of two texts, row by row; 1 if both are without words."""
    rows, sides = len(first), []
    for texts in (first, second):
        found = shingles(*_words(*tb.buffer_of(texts)), rows, rarity)
        keys = found.hashes ^ tb.mix(found.row.astype(np.uint64))
        order = np.argsort(keys)
        sides.append((keys[order], found.row[order], found.weights[order].astype(np.float64)))
    (a, row, weights), (b, other_row, other) = sides
    _, at, at_other = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(row[at], np.minimum(weights[at], other[at_other]), rows)
    whole = np.bincount(row, weights, rows) + np.bincount(other_row, other, rows) - shared
    return np.where(whole > 0, shared / np.maximum(whole, 1e-9), 1.0)


def _verify(batches, rarity: Rarity, least: float):
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            alike = similarity(part.column("text_a"), part.column("text_b"), rarity) >= least
            yield part.select(["a", "b"]).filter(pa.array(alike))


def _texts(documents: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text behind each content in ``wanted``."""
    needed = frames.store(texts.select("content", "row_key").join(wanted, "content"), "compared")
    # how many texts are compared grows with the corpus, so they are never sent to every task
    held = documents.select(row_key().alias("row_key"), "text").join(needed.hint("merge"), "row_key")
    return frames.store(held.dropDuplicates(["content"]).select("content", "text"), "texts")


def verified(documents: DataFrame, texts: DataFrame, pairs: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """The stored pairs (a, b) whose texts are at least ``least`` alike in full."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "content")
    held = _texts(documents, texts, wanted)
    both = frames.join_uneven(pairs, held.selectExpr("content b", "text text_b"), "b")
    both = both.join(held.selectExpr("content a", "text text_a"), "a").select("a", "b", "text_a", "text_b")
    found = both.mapInArrow(partial(_verify, rarity=rarity, least=least), "a binary, b binary")
    return frames.store(found, "alike")


def central_pairs(texts: DataFrame) -> DataFrame:
    """Texts that share a band, each paired with two of them, drawn anew per band.

    Rows grow with the number of texts in a band, not with its square, and up to three texts
    are paired in full.
    """
    members = frames.store(texts.select("content", F.explode("bands").alias("band")), "bands")
    order = F.struct(F.xxhash64("content", "band").alias("rank"), "content")
    centres = members.groupBy("band").agg(
        F.min(order)["content"].alias("first"), F.max(order)["content"].alias("second"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    near = frames.join_uneven(members, centres, "band").select(
        F.col("content").alias("a"), F.explode(F.array("first", "second")).alias("b")
    ).where("a != b")
    pairs = near.groupBy(F.least("a", "b"), F.greatest("a", "b")).agg(F.min(F.struct("a", "b")).alias("pair"))
    return frames.store(pairs.select("pair.*"), "pairs")


def _shingle_counts(texts: tb.Texts, rarity: Rarity) -> pa.RecordBatch:
    found = shingles(*_words(texts.data, texts.offsets), len(texts), rarity)
    keys, counts = np.unique(found.hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["shingle", "n"])


def listed_shingles(shared: DataFrame) -> Listed:
    """All shingles of several texts, or the most frequent ones where there are too many."""
    distinct, total = shared.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    whole = distinct <= LISTED
    # fewer than LISTED shingles can be in more texts than this
    found = (shared if whole else shared.where(F.col("n") > total / LISTED)).select("shingle", "n").toArrow()
    keys = np.asarray(found["shingle"], np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Listed(keys[order], np.asarray(found["n"], np.int64)[order], whole)


def _rarest_shingles(texts: tb.Texts, rarity: Rarity, listed: Listed, least: float) -> pa.RecordBatch:
    """The listed shingles among the rarest of each text, and those not listed, if any are shared.

    ``after`` is the weight from a shingle on, in order of frequency; shingles that are not
    listed come first, and have an ``n`` of 0.
    """
    found = shingles(*_words(texts.data, texts.offsets), len(texts), rarity)
    n, hashes = _look_up(found.hashes, listed.shingles, listed.counts, 0), found.hashes.view(np.int64)
    order = np.lexsort((hashes, n, found.row))
    n, row, weights = n[order], found.row[order], found.weights[order].astype(np.float64)
    sums = np.concatenate(([0], np.cumsum(weights)))
    ends = np.cumsum(np.bincount(row, minlength=len(texts)))
    starts = np.concatenate(([0], ends[:-1]))
    whole = (sums[ends] - sums[starts])[row]
    after = whole * (1 + 1e-6) - (sums[:-1] - sums[starts][row])
    kept = np.where(n > 0, after >= least * whole, not listed.whole)
    columns = [hashes[order], n, weights, whole, after]
    return pa.RecordBatch.from_arrays(
        [texts.column("content").take(pa.array(row[kept])), *(pa.array(column[kept]) for column in columns)],
        ["content", "shingle", "n", "weight", "whole", "after"],
    )


def rarest_shingles(held: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """The shingles of each text that it can't lack if another text is ``least`` alike.

    They are the first ones in order of frequency, without those that no other text has.
    """
    counts = tb.map_texts(held.select("text"), partial(_shingle_counts, rarity=rarity), "shingle bigint, n bigint")
    shared = frames.store(counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1"), "shared-shingles")
    listed = listed_shingles(shared)
    rows = frames.store(tb.map_texts(
        held, partial(_rarest_shingles, rarity=rarity, listed=listed, least=least),
        "content binary, shingle bigint, n bigint, weight double, whole double, after double",
    ), "shingles")
    found = rows.where("n > 0")
    if not listed.whole:
        others = frames.join_uneven(rows.where("n = 0").drop("n", "after"), shared, "shingle", "left")
        others = others.withColumn("n", F.coalesce("n", F.lit(1)))
        before = F.sum("weight").over(Window.partitionBy("content").orderBy("n", "shingle")) - F.col("weight")
        others = others.withColumn("after", F.col("whole") * (1 + 1e-6) - before)
        found = found.unionByName(others.where((F.col("n") > 1) & (F.col("after") >= least * F.col("whole"))))
    return found.select("content", "shingle", "whole", "after")


def crowded_pairs(documents: DataFrame, texts: DataFrame, groups: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """Pairs that can be ``least`` alike among texts whose band holds several groups still.

    Two texts that are alike share a shingle among the rarest of each: those that the text can't
    lack, as the others weigh too little. So no pair is lost, and pages that have their
    frame in common, but less than ``least`` of their text, hardly meet. Pairs inside a group
    are left out: of each shingle's texts, those of its largest group meet only the others.
    """
    placed = texts.select("content", "bands").join(groups.withColumnRenamed("node", "content"), "content", "left")
    placed = frames.store(placed.select("content", "bands", F.xxhash64(F.coalesce("root", "content")).alias("root")), "placed")
    members = placed.select("content", "root", F.explode("bands").alias("band"))
    # three texts in a band are paired in full already
    open_bands = members.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    open_bands = frames.store(open_bands.where("n > 3 and low != high").select("band"), "open-bands")
    sizes = placed.groupBy("root").agg(F.count("*").alias("size"))
    crowd = frames.store(members.join(open_bands, "band").select("content", "root").distinct(), "crowd")
    crowd = frames.store(frames.join_uneven(crowd, sizes, "root"), "crowd")

    held = _texts(documents, texts, crowd.select("content"))
    # of two texts, the lighter one needs fewer of its rarest shingles
    needed = rarest_shingles(held, rarity, least).withColumn(
        "few", F.col("after") / F.col("whole") >= 2 * least / (1 + least)
    )
    needed = frames.store(needed.join(crowd, "content"), "needed")
    largest = needed.groupBy("shingle").agg(
        F.max(F.struct("size", "root"))["root"].alias("largest"), F.min("root").alias("low"), F.max("root").alias("high")
    ).where("low != high").drop("low", "high")
    needed = frames.store(frames.join_uneven(needed, largest, "shingle").drop("size"), "needed")
    lighter = needed.where("few").selectExpr("shingle", "largest", "content a", "root root_a", "whole whole_a", "after after_a")
    other = needed.selectExpr("shingle", "root = largest inside", "content b", "root root_b", "whole whole_b", "after after_b")
    met = lighter.where("root_a != largest").join(other, "shingle").union(
        lighter.where("root_a = largest").join(other.where("not inside"), "shingle")
    )
    # at the first shingle that both have, they share no more than what follows it
    enough = F.least("after_a", "after_b") >= least / (1 + least) * (F.col("whole_a") + F.col("whole_b"))
    met = met.where("root_a != root_b and whole_a <= whole_b * 1.000001").where(enough)
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return frames.store(pairs.distinct(), "crowded-pairs")


def similar_pairs(documents: DataFrame, texts: DataFrame, rarity: Rarity, least: float) -> DataFrame:
    """Links between different texts that are at least ``least`` alike.

    ``texts`` has one row per distinct text. Texts that share a band are first compared with
    two of them. Where a band then holds several groups, all texts of different groups that
    can be alike are compared.
    """
    links = verified(documents, texts, central_pairs(texts), rarity, least)
    pairs = crowded_pairs(documents, texts, frames.components(links), rarity, least)
    return links.union(verified(documents, texts, pairs, rarity, least))


def near_duplicate_classes(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of every document: the lowest doc_id among its near copies, and their number.

    Texts with the same words are always of one class, also texts without any. Chains of
    near copies form one class. Null ids come last, so a class has a null id only if all its
    documents do. ``row_key`` stands for id and text; ``class_key`` is that of the document
    to keep.
    """
    rarity = word_rarity(documents)
    rows = documents.select(row_key().alias("row_key"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = frames.store(tb.map_texts(rows, partial(_sign, rarity=rarity), SIGNATURES), "signatures")
    keep = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    texts = signed.groupBy("content").agg(
        F.min(keep).alias("keep"), F.min("bands").alias("bands"), F.count("*").alias("n")
    )
    texts = frames.store(texts.withColumn("row_key", F.col("keep.row_key")), "distinct-texts")
    groups = frames.components(similar_pairs(documents, texts, rarity, least))
    linked = texts.select("content", "keep", "n").join(groups.withColumnRenamed("node", "content"), "content", "left")
    linked = frames.store(linked.withColumn("root", F.coalesce("root", "content")), "linked")
    classes = linked.groupBy("root").agg(F.min("keep").alias("kept"), F.sum("n").alias("class_size"))
    of_text = frames.store(frames.join_uneven(linked.select("content", "root"), classes, "root").drop("root"), "classes")
    return frames.join_uneven(signed.drop("bands"), of_text, "content").select(
        "doc_id", F.col("kept.doc_id").alias("class_id"), "class_size", "row_key",
        F.col("kept.row_key").alias("class_key"),
    )


def drop_near_duplicates(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of each class, the one with the lowest id; of repeated rows, one."""
    classes = near_duplicate_classes(documents, least).where("row_key = class_key")
    kept = frames.store(classes.select(F.col("row_key").alias("_row_key")).distinct(), "kept")
    rows = documents.withColumn("_row_key", row_key()).join(kept, "_row_key")
    return rows.dropDuplicates(["_row_key"]).drop("_row_key")
