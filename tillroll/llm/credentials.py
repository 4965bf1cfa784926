"""Finds credentials and tells copied examples from what looks live.

Values that many owners hold are examples from manuals or test data. A value that
stays with one owner, however many of the owner's repositories repeat it, may still
open something.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import frames
from tillroll.llm import textbytes as tb

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "random")
_BYTES = np.arange(256)
_HEX = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 102))
_TOKEN = np.array([chr(b).isalnum() or chr(b) in "+/_-" for b in range(128)] + [False] * 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
RANDOM_LENGTH, RANDOM_BITS = 24, 3.5

FOUND = (
    "row_id bigint, doc_id bigint, repository string, owner string, n_assign bigint, n_access bigint, "
    "n_hex bigint, base_sha256 string, candidates array<struct<start: bigint, kind: int, `end`: bigint, "
    "value: bigint>>"
)
_CANDIDATE = pa.struct([
    ("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())
])


def _bits(value: bytes) -> float:
    """Entropy of the bytes, in bits per byte."""
    counts = np.bincount(np.frombuffer(value, np.uint8))
    share = counts[counts > 0] / len(value)
    return float(-(share * np.log2(share)).sum())


def _long_runs(texts: tb.Texts, table: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    runs = tb.split(texts.data, texts.offsets, table)
    long = np.flatnonzero(runs.ends - runs.starts >= least)
    return list(zip(*(part[long].tolist() for part in (runs.row, runs.starts, runs.ends)), strict=True))


def _find(texts: tb.Texts) -> pa.RecordBatch:
    raw, offsets = texts.data.tobytes(), texts.offsets.tolist()
    found: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(texts))]

    def add(row: int, kind: int, start: int, end: int, value: bytes) -> None:
        digest = hashlib.blake2b(value, digest_size=8).digest()
        found[row].append((start, kind, end, int.from_bytes(digest, "big", signed=True)))

    for row, (start, end) in enumerate(zip(offsets, offsets[1:], strict=False)):
        for match in ASSIGN.finditer(raw, start, end):
            if len(match[2]) >= 6:
                add(row, 0, *match.span(), match[2])
        for match in ACCESS.finditer(raw, start, end):
            if len(match[0]) >= 20:
                add(row, 1, *match.span(), match[0])
    for row, start, end in _long_runs(texts, _HEX, 24):
        add(row, 2, start, end, raw[start:end])
    for row, start, end in _long_runs(texts, _TOKEN, RANDOM_LENGTH):
        apart = all(end <= a or b <= start for a, _, b, _ in found[row])
        mixed = _DIGIT[texts.data[start:end]].any() and re.search(rb"[A-Za-z]", raw[start:end])
        if apart and mixed and _bits(raw[start:end]) >= RANDOM_BITS:
            add(row, 3, start, end, raw[start:end])

    # offsets in characters: bytes that continue one don't count
    characters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80))) if any(found) else None
    for row, spans in enumerate(found):
        first = characters[offsets[row]] if spans else 0
        found[row] = sorted(
            (int(characters[a] - first), kind, int(characters[b] - first), value)
            for a, kind, b, value in spans
        )
    base = [[span for span in spans if span[1] < 3] for spans in found]
    counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
    digests = [
        hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in spans).encode()).hexdigest()
        for spans in base
    ]
    names = ["start", "kind", "end", "value"]
    spans = pa.array([[dict(zip(names, s, strict=True)) for s in own] for own in found], pa.list_(_CANDIDATE))
    kept = ["row_id", "doc_id", "repository", "owner"]
    return pa.RecordBatch.from_arrays(
        [*map(texts.column, kept), *counts, pa.array(digests), spans],
        [*kept, "n_assign", "n_access", "n_hex", "base_sha256", "candidates"],
    )


def scan(documents: DataFrame, most_owners: int = 2) -> DataFrame:
    """Credentials of every document, and how many of them look live.

    ``documents`` has doc_id, text, repository and owner. A value held by more than
    ``most_owners`` owners counts as a copied example. Spans of the three fixed patterns
    are always reported; long random-looking tokens only if they look live. A null text has
    no spans, and a null owner or repository counts as one of its own. Each row gives one.
    """
    found = frames.store(
        tb.map_texts(
            documents.selectExpr(
                "monotonically_increasing_id() row_id", "cast(doc_id as bigint) doc_id", "text",
                "coalesce(cast(repository as string), '') repository", "coalesce(cast(owner as string), '') owner",
            ),
            _find, FOUND,
        ),
        "credentials",
    )
    spans = frames.store(
        found.where(F.size("candidates") > 0).select("row_id", "repository", "owner", F.inline("candidates")),
        "credential-spans",
    )
    # one row for each value and owner first, so that no value's rows meet in one task
    held = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    held = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    held = held.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    judged = frames.join_uneven(spans.drop("owner", "repository"), held, "value")
    live = F.col("owners") <= most_owners
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    told = judged.where((F.col("kind") < 3) | live).groupBy("row_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(
                    "start", "kind", F.concat_ws(":", kind, "start", "end").alias("told")
                ))),
                lambda span: span["told"],
            ), ","
        ).alias("spans"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"),
        F.max("repositories").alias("most_repositories"),
    )
    return found.drop("candidates", "repository", "owner").join(told, "row_id", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce("spans", F.lit("")).alias("spans"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_live", "n_copied", "most_repositories")),
    )
