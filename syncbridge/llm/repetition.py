"""Quality rules: how much of a text repeats itself.

The words of a text become numbers, and one rolling hash per window length
slides over them. A window found before marks its words, and the share of the
text's characters that are marked is held against a limit per length. Short
windows have no such limit, since phrases like "of the" always repeat: there
it is the most frequent window alone whose share counts.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from syncbridge.llm.texts import each_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WHITE_SPACE = "\x20\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Largest share of characters, by window length in words, that may lie in the
# most frequent window, or in windows found earlier in the text.
TOP_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
REPEAT_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
LINE_LIMIT = 0.30
LINE_CHARS_LIMIT = 0.20

MIN_WORDS = 20
BASE_WINDOW = 8
MAX_REPEAT_PERCENT = 30

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, top_share double, repeat_share double, dup_line_share double, kept boolean")

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _spread(ids: np.ndarray) -> np.ndarray:
    """Word numbers as well-mixed 64-bit values."""
    x = (ids.astype(np.uint64) + np.uint64(1)) * _BASE
    x ^= x >> np.uint64(32)
    x *= _MIX
    return x ^ (x >> np.uint64(29))


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that begins at one of ``starts``."""
    edge = np.zeros(n_words + 1, np.int32)
    edge[starts] += 1
    np.subtract.at(edge, starts + length, 1)
    return np.cumsum(edge[:-1]) > 0


def measure(text: str) -> tuple:
    """The values of :data:`FIELDS` for one text."""
    words = WORD.findall(text)
    n_words = len(words)
    n_symbols = sum(map(text.count, SYMBOLS))
    if not n_words:
        return 0, 0, n_symbols, 0, 0, True, 0.0, 0.0, 0.0, False
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    seen_lines: set[str] = set()
    n_lines = n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if line and WORD.search(line):
            n_lines += 1
            if line in seen_lines:
                n_dup_lines += 1
                dup_line_chars += len(line)
            seen_lines.add(line)

    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, n_words)
    values = _spread(ids)
    ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, n_words))))
    top_share = repeat_share = 0.0
    n_repeat_words = 0
    over = False
    hashes = values
    for length in range(2, max(REPEAT_LIMITS) + 1):
        if n_words < length:
            break
        hashes = hashes[:-1] * _BASE + values[length - 1:]  # the window grows by the next word
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        same = ordered[1:] == ordered[:-1]
        if not same.any():
            break  # then no longer window repeats either
        later = order[1:][same]
        if length in TOP_LIMITS:
            begins = np.flatnonzero(np.concatenate(([True], ~same)))
            counts = np.diff(np.append(begins, len(ordered)))
            first = order[begins]
            chars = (ends[first + length] - ends[first]) * counts * (counts > 1)
            share = min(1.0, float(chars.max()) / word_chars)
            top_share, over = max(top_share, share), over or share > TOP_LIMITS[length]
        else:
            inside = _covered(np.sort(later), length, n_words)
            share = float(np.diff(ends)[inside].sum()) / word_chars
            repeat_share, over = max(repeat_share, share), over or share > REPEAT_LIMITS[length]
        if length == BASE_WINDOW:
            every = np.union1d(later, order[:-1][same])
            n_repeat_words = int(_covered(every, length, n_words).sum())
    line_share = n_dup_lines / n_lines
    # One repeated line says little about a text of three lines.
    over = over or (n_dup_lines > 1 and line_share > LINE_LIMIT) or dup_line_chars / len(text) > LINE_CHARS_LIMIT
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
            top_share, repeat_share, line_share, not (base_failed or over))


def repetition_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, shares and the verdict ``kept`` for every document.

    ``base_failed`` says that the text is shorter than 20 words or that more
    than 30 % of its words stand in eight-word windows found twice or more. A
    null, empty or blank text has no words and is not kept. Equal rows get
    equal results.
    """
    return each_text(docs, lambda: measure, FIELDS, id_col=id_col, text_col=text_col)


def without_repetitive(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The documents that the rules keep, with all their columns, in one pass without a shuffle."""
    import pyarrow as pa

    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            mask = [measure(text.as_py() or "")[-1] for text in batch.column(at)]
            yield batch.filter(pa.array(mask, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
