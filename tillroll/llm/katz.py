"""Scores texts with a word model of any order that backs off to shorter contexts (Katz).

Counts are discounted by the Good-Turing estimate; what that frees in a context goes to
the words never seen after it, in proportion to their probability in the context less its
first word, and so on down to single words. Counts are merged by hash ranges and stored as
tables partitioned by order; the backoff weights are stored with one row per context.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import blocks, frames
from tillroll.llm import textbytes as tb

#: The hash of the mark that ends a text; it is also the context of a text's first word.
END = np.uint64(1)
#: Counts up to this one are discounted by Good-Turing.
RELIABLE = 5
#: What a greater count loses, so that every context has something left for unseen words.
LOSS = 0.1
#: The additive share in the plain word model that scores are compared with.
ADDED = 0.1

ASKED = "level int, bucket int, block bigint, keys binary, counts binary"
COUNTED = "level int, bucket int, block bigint, keys binary, counts binary, sums array<bigint>"
SCORED = (
    "contexts array<bigint>, taken array<double>, lower array<double>, "
    "texts array<struct<doc_id: bigint, held_out: boolean, n_tokens: bigint, n_known: bigint, "
    "base_score: double, seen_score: double, backoffs: map<bigint, int>>>"
)


class Level(NamedTuple):
    """Totals of one order: tokens, distinct entries, and discounts of the counts 0 to RELIABLE."""

    tokens: int
    types: int
    kept: np.ndarray

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        small = np.minimum(counts, RELIABLE)
        return np.where(counts > RELIABLE, counts - LOSS, counts * self.kept[small])


def _read(texts: tb.Texts) -> blocks.Part:
    data = tb.LOWER[texts.data]
    words = tb.split(data, texts.offsets, tb.NON_SPACE)
    sizes = np.bincount(words.row, minlength=len(texts))
    hashes = np.insert(tb.hash_spans(data, words), np.cumsum(sizes), END)
    return blocks.Part(hashes, sizes + 1)


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct words, its tokens' places among them, its text sizes, and which
    tokens are for training."""
    keys, places = blocks.unpack_sorted(row["keys"]), blocks.places_of(row)
    sizes = blocks.unpack(row["sizes"], np.uint64).astype(np.int64)
    return keys, places, sizes, np.repeat(np.array(row["flags"], bool), sizes)


class Grams(NamedTuple):
    """A block's word sequences of one length: their sorted distinct hashes, and for each
    token the place of the sequence that ends there (-1: its text has too few words before
    it) and the place of that sequence's context among the sequences one word shorter."""

    keys: np.ndarray
    at: np.ndarray
    context: np.ndarray


def _sequences(keys: np.ndarray, places: np.ndarray, sizes: np.ndarray, order: int) -> Iterator[Grams]:
    """Sequences of 1 to ``order`` words. The end mark stands before a text's first word."""
    yield (last := Grams(keys, places, np.full(len(places), -1)))
    before = np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for length in range(2, order + 1):
        # the token before a text's first word is the end mark of the text before it
        context = np.concatenate((np.searchsorted(keys, [END]), last.at[:-1])) if len(places) else places
        context = np.where(before >= length - 2, context, -1)
        whole = np.flatnonzero(context >= 0)
        hashes = tb.mix(last.keys[context[whole]] * np.uint64(0x9E3779B97F4A7C15) + keys[places[whole]])
        found, own = np.unique(hashes, return_inverse=True)
        at = np.full(len(places), -1)
        at[whole] = own
        yield (last := Grams(found, at, context))


def _ask(batches: Iterator[pa.RecordBatch], buckets: int, order: int) -> Iterator[pa.RecordBatch]:
    """Sends a block's distinct sequences, with their counts in its training texts, to the
    buckets that they fall into."""
    for batch in batches:
        for row in batch.to_pylist():
            keys, places, sizes, training = _tokens(row)
            for level, grams in enumerate(_sequences(keys, places, sizes, order), 1):
                counted = grams.at[training & (grams.at >= 0)]
                counts = np.bincount(counted, minlength=len(grams.keys)).astype(np.uint64)
                ends = blocks.bucket_ends(grams.keys, buckets)
                own = np.flatnonzero(np.diff(ends))
                spans = list(zip(ends[own].tolist(), ends[own + 1].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([level] * len(own), pa.int32()), pa.array(own, pa.int32()),
                     pa.array([row["block"]] * len(own), pa.int64()),
                     pa.array([blocks.pack_sorted(grams.keys[a:b]) for a, b in spans], pa.binary()),
                     pa.array([blocks.pack(counts[a:b]) for a, b in spans], pa.binary())],
                    ["level", "bucket", "block", "keys", "counts"],
                )


def _count(asked: pa.Table) -> pa.Table:
    """Adds up the counts of a bucket. One row, without a block, is its part of the stored
    table; the others answer each block with 2 * count, plus 1 in the one block that is to
    speak for the entry."""
    keys = [blocks.unpack_sorted(part) for part in asked["keys"].to_pylist()]
    counts = [blocks.unpack(part, np.uint64) for part in asked["counts"].to_pylist()]
    found, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(at, np.concatenate(counts), len(found)).astype(np.uint64)
    answers = total[at] * np.uint64(2)
    answers[first] += np.uint64(1)
    ends = np.cumsum([0, *map(len, keys)])
    known = total > 0
    sums = [int(total.sum()), int(known.sum()), *np.bincount(np.minimum(total, RELIABLE + 2).astype(int), minlength=RELIABLE + 3)[1:-1].tolist()]
    n = len(keys)
    return pa.table({
        "level": pa.array([asked["level"][0].as_py()] * (n + 1), pa.int32()),
        "bucket": pa.array([asked["bucket"][0].as_py()] * (n + 1), pa.int32()),
        "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
        "keys": pa.array([None] * n + [blocks.pack_sorted(found[known])], pa.binary()),
        "counts": pa.array([*(blocks.pack(answers[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)),
                            blocks.pack(total[known])], pa.binary()),
        "sums": pa.array([None] * n + [sums], pa.list_(pa.int64())),
    })


def discounts(times: np.ndarray) -> np.ndarray:
    """What part of a count is kept, for counts 0 to RELIABLE.

    ``times[r - 1]`` is how many entries occur r times, up to RELIABLE + 1. Where the
    estimate is of no use, as in small corpora, a count loses half an occurrence.
    """
    times, kept = np.asarray(times, float), np.zeros(RELIABLE + 1)
    far = (RELIABLE + 1) * times[RELIABLE] / times[0] if times[0] else 1.0
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * times[r] / (r * times[r - 1]) if times[r - 1] else 0.0
        value = (turing - far) / (1 - far) if far != 1 else 0.0
        kept[r] = value if 0 < value < 1 else (r - 0.5) / r
    return kept


def word_probability(counts: np.ndarray, words: Level) -> np.ndarray:
    """Discounted share of a word; all unknown words together have what is left."""
    return np.where(counts > 0, words.discounted(counts) / max(words.tokens, 1), 0.0)


def _score(block: pa.Table, answers: pa.Table, levels: list[Level], unknown: float) -> pa.Table:
    row = block.to_pylist()[0]
    keys, places, sizes, _ = _tokens(row)
    answered: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in levels]
    for part in sorted(answers.select(["level", "bucket", "counts"]).to_pylist(), key=lambda part: part["bucket"]):
        answered[part["level"] - 1].append(blocks.unpack(part["counts"], np.uint64))

    text = np.repeat(np.arange(len(sizes)), sizes)
    sums, backed = [], []
    for level, grams, parts in zip(levels, _sequences(keys, places, sizes, len(levels)), answered, strict=True):
        answer = np.concatenate(parts)
        counts = (answer >> np.uint64(1)).astype(np.int64)
        if level is levels[0]:
            chance = word_probability(counts, level)
            chance[counts == 0] = unknown
            logs = np.log10(chance)[places]
            base = np.log10((counts + ADDED) / (level.tokens + ADDED * (level.types + 1)))[places]
            known = counts[places] > 0
        else:
            whole = np.flatnonzero(grams.at >= 0)
            first = np.zeros(len(grams.keys), np.int64)
            first[grams.at[whole]] = whole
            context = grams.context[first]
            chance = level.discounted(counts) / np.maximum(shorter_counts[context], 1)
            # what the words seen after each context take, and would take one word shorter
            told = np.flatnonzero(((answer & np.uint64(1)) > 0) & (counts > 0))
            own = context[told]
            named = np.flatnonzero(np.bincount(own, minlength=len(shorter.keys)))
            taken = np.bincount(own, chance[told], len(shorter.keys))[named]
            lower = np.bincount(own, shorter_chance[shorter.at[first[told]]], len(shorter.keys))[named]
            sums.append((shorter.keys[named].view(np.int64), taken, lower))
            # a sequence that was seen decides; otherwise the shorter one does, by its context's weight
            seen = counts[grams.at[whole]] > 0
            logs[whole[seen]] = np.log10(chance[grams.at[whole[seen]]])
            decided = np.zeros(len(places), bool)
            decided[whole[seen]] = True
            back = whole[~seen & (shorter_counts[grams.context[whole]] > 0)]
            backed = [(at[~decided[at]], contexts[~decided[at]]) for at, contexts in backed]
            backed.append((back, shorter.keys[grams.context[back]].view(np.int64)))
        shorter, shorter_counts, shorter_chance = grams, counts, chance
    backoffs: list[dict[int, int]] = [{} for _ in sizes]
    for at, contexts in backed:
        for place, context in zip(text[at].tolist(), contexts.tolist(), strict=True):
            backoffs[place][context] = backoffs[place].get(context, 0) + 1
    columns = [
        row["doc_ids"], [not flag for flag in row["flags"]], sizes.tolist(),
        tb.row_sums(known, text, len(sizes)).tolist(),
        np.bincount(text, base, len(sizes)).tolist(), np.bincount(text, logs, len(sizes)).tolist(),
        [list(own.items()) for own in backoffs],
    ]
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "seen_score", "backoffs"]
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.map_(pa.int64(), pa.int32())]
    texts = pa.StructArray.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)],
        fields=[pa.field(name, kind) for name, kind in zip(names, kinds, strict=True)],
    )
    told_sums = [np.concatenate([np.zeros(0, kind), *(own[k] for own in sums)]) for k, kind in enumerate((np.int64, float, float))]
    lists = [*map(pa.array, told_sums), texts]
    return pa.table({
        name: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for name, values in zip(("contexts", "taken", "lower", "texts"), lists, strict=True)
    })


def score(documents: DataFrame, order: int = 2) -> DataFrame:
    """log10 probabilities of all texts, learnt from those whose ``training`` is true.

    A word's probability depends on the ``order`` - 1 words before it. Each further word
    adds about as much temporary storage as the text itself takes, or more.
    ``documents`` has doc_id, text and training (null: false). A text is its words in lower
    case and an end mark; a null text, the end mark alone. For every context, the
    probabilities of all known words and of one unknown word add up to 1. Repeated rows and
    null ids are scored, and learnt from, row by row.
    """
    flagged = documents.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("flag"))
    table = frames.store(blocks.build(flagged, _read), "model-blocks")
    keys = table.agg(F.coalesce(F.sum("n_keys"), F.lit(0))).first()[0]
    # a block has several times as many sequences of each greater length as words
    buckets = blocks.bucket_count(6 * max(order - 1, 1) * keys)
    asked = table.drop("words").mapInArrow(partial(_ask, buckets=buckets, order=order), ASKED)
    counted = frames.store(
        asked.groupBy("level", "bucket").applyInArrow(_count, COUNTED), "ngrams", partition_by="level"
    )
    sums = [F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(RELIABLE + 3)]
    found = {row[0]: row[1:] for row in counted.where("block is null").groupBy("level").agg(*sums).collect()}
    levels = [
        Level(own[0], own[1], discounts(np.array(own[2:])))
        for own in (found.get(level, (0,) * (RELIABLE + 3)) for level in range(1, order + 1))
    ]
    words = levels[0]
    unknown = _left(counted, words)

    def score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score(block, answers, levels, unknown)

    answers = counted.where("block is not null").select("block", "level", "bucket", "counts")
    scored = frames.store(
        table.drop("words").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_block, SCORED),
        "scores",
    )
    weights = backoff_weights(scored)
    texts = frames.store(
        scored.select(F.inline("texts")).withColumn("row_id", F.monotonically_increasing_id()), "text-scores"
    )
    backed = frames.store(texts.select("row_id", F.explode("backoffs").alias("context", "times")), "backoffs")
    added = frames.join_uneven(backed, weights, "context").groupBy("row_id").agg(
        F.sum(F.col("times") * F.log10("weight")).alias("backoff_score")
    )
    return texts.join(added, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        "base_score", (F.col("seen_score") + F.coalesce("backoff_score", F.lit(0.0))).alias("score"),
    )


def _discounted_sum(batches: Iterator[pa.RecordBatch], words: Level) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [float(words.discounted(blocks.unpack(part, np.uint64).astype(np.int64)).sum())
                for part in batch.column("counts").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.float64())], ["kept"])


def _left(counted: DataFrame, words: Level) -> float:
    """The probability of an unknown word: what discounting took from the known ones."""
    table = counted.where("level = 1 and block is null").select("counts")
    kept = table.mapInArrow(partial(_discounted_sum, words=words), "kept double").agg(F.sum("kept")).first()[0]
    return 1 - (kept or 0.0) / words.tokens if words.tokens else 1.0


def backoff_weights(scored: DataFrame) -> DataFrame:
    """One row per context: the weight that makes its probabilities add up to 1."""
    sums = scored.select(F.inline(F.arrays_zip("contexts", "taken", "lower")))
    return frames.store(
        sums.groupBy(F.col("contexts").alias("context")).agg(
            ((1 - F.sum("taken")) / (1 - F.sum("lower"))).alias("weight")
        ), "backoff-weights",
    )
