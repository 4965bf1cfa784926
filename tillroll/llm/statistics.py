"""Counts that describe a document's form: words, symbols, repeats, letter case."""

from __future__ import annotations

import numpy as np

from tillroll.llm import textbytes as tb

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LETTERS = np.arange(256)
UPPER = (_LETTERS >= 65) & (_LETTERS <= 90)
DIGITS = (_LETTERS >= 48) & (_LETTERS <= 57)
PUNCTUATION = np.isin(_LETTERS, np.frombuffer(b"!?.,;:", np.uint8))

#: Shares that the quality models read, in the order of ``shares``.
SHARES = (
    "log_words", "word_length", "symbols", "repeated_lines", "repeated_words",
    "distinct_words", "upper_case", "digits", "punctuation", "words_per_line",
)


def count(texts: tb.Texts) -> dict[str, np.ndarray]:
    """Counts per text. A word is a run without ASCII white space.

    A line counts as repeated if it has a word and equals an earlier line of the
    text; a word, if it lies in a window of three words that the text holds twice.
    """
    n, data = len(texts), texts.data
    words = tb.split(data, texts.offsets, tb.NON_SPACE)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    own = tb.mix(words.row.astype(np.uint64))
    hashes = tb.hash_spans(data, words)

    lines = tb.split(data, texts.offsets, tb.NOT_NEWLINE)
    held = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    lines = tb.Spans(*(part[held] for part in lines))
    line_keys = tb.hash_spans(data, lines) ^ tb.mix(lines.row.astype(np.uint64))

    windows = tb.hash_runs(hashes, 3)
    whole = np.flatnonzero(words.row[: len(windows)] == words.row[2:][: len(windows)])
    _, which, times = np.unique(
        windows[whole] ^ own[whole], return_inverse=True, return_counts=True
    )
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[whole[times[which] > 1] + k] = True

    def total(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(table[data])))
        return np.diff(sums[texts.offsets])

    return {
        "n_words": np.bincount(words.row, minlength=n),
        "word_chars": tb.row_sums(
            characters[words.ends] - characters[words.starts], words.row, n
        ),
        "n_symbols": total(SYMBOLS),
        "n_dup_lines": tb.row_sums(tb.earlier_equal(line_keys), lines.row, n),
        "n_repeat_words": tb.row_sums(repeated, words.row, n),
        "n_distinct": tb.row_sums(~tb.earlier_equal(hashes ^ own), words.row, n),
        "n_lines": np.bincount(lines.row, minlength=n),
        "n_upper": total(UPPER),
        "n_digits": total(DIGITS),
        "n_punctuation": total(PUNCTUATION),
    }


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of features per text, each finite for every text, empty ones too."""
    words = np.maximum(counts["n_words"], 1)
    letters = np.maximum(counts["word_chars"], 1)
    return np.column_stack([
        np.log1p(counts["n_words"]),
        np.log1p(counts["word_chars"] / words),
        np.minimum(counts["n_symbols"] / words, 5),
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / words,
        # texts repeat more words the longer they are
        counts["n_distinct"] / words ** 0.9,
        counts["n_upper"] / letters,
        counts["n_digits"] / letters,
        np.minimum(counts["n_punctuation"] / words, 5),
        np.log1p(counts["n_words"] / np.maximum(counts["n_lines"], 1)),
    ]).astype(np.float64)
