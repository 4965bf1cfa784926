"""Cuts texts where a byte-level tokenizer always begins a new piece.

The split pattern of byte-level BPE starts a piece at a space that a visible
character follows, and keeps a single line break between visible characters as a
piece of its own. Encoding the parts between such cuts one by one gives the same
ids as encoding the whole text, and few of these parts are distinct.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import textbytes as tb

_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
# first bytes of characters that may be white space beyond ASCII are left out
_OPENS = _VISIBLE | ((_BYTES >= 0xC3) & ~np.isin(_BYTES, (0xE1, 0xE2, 0xE3)))


@lru_cache(maxsize=1)
def load(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer that neither pads, truncates nor normalises.

    It runs on one thread: Spark deals out the cores, and each thread would hold memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    pre = stated.get("pre_tokenizer") or {}
    joins = any(t["lstrip"] or t["rstrip"] or any(map(str.isspace, t["content"])) for t in stated["added_tokens"])
    if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or stated.get("normalizer") or joins:
        raise ValueError(f"{path}: only a plain byte-level tokenizer can be split at spaces")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def cut(data: np.ndarray, offsets: np.ndarray) -> tb.Spans:
    """Spans that cover every byte of every text, in order."""
    begins = np.zeros(len(data) + 1, bool)
    last = np.zeros(len(data) + 1, bool)
    last[offsets[1:] - 1] = True
    first = np.zeros(len(data) + 1, bool)
    first[offsets[:-1]] = True
    opened = np.append(_OPENS[data[1:]], False)[: len(data)] & ~last[: len(data)]
    begins[:-1] = (data == 32) & opened
    broken = np.flatnonzero((data == 10) & opened & ~first[:-1])
    broken = broken[_VISIBLE[data[broken - 1]]]
    begins[broken] = begins[broken + 1] = True
    begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    starts = np.flatnonzero(begins[:-1])
    return tb.Spans(starts, np.append(starts[1:], len(data)), tb.rows_of(starts, offsets))


def distinct(data: np.ndarray, spans: tb.Spans) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct parts as text, their hashes, and for each span the place of its part."""
    hashes, first, place = np.unique(
        tb.hash_spans(data, spans), return_index=True, return_inverse=True
    )
    raw = data.tobytes()
    pairs = zip(spans.starts[first].tolist(), spans.ends[first].tolist(), strict=True)
    return [raw[a:b].decode() for a, b in pairs], hashes, place
