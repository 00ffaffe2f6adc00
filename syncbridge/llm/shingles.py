"""Sets of word shingles and their MinHash signatures, computed for many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
HASHES = 128

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_draw = np.random.default_rng(20)
_BYTES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, *range(9, 14)]] = False
_FACTORS = _draw.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_powers: dict[int, np.ndarray] = {}


def powers(factor: int, count: int) -> np.ndarray:
    """1, factor, factor**2 and so on, modulo 2**64; the longest list asked for is kept."""
    if len(known := _powers.get(factor, ())) < count:
        steps = np.full(max(count, 1 << 20), factor, np.uint64)
        steps[0] = 1
        known = _powers[factor] = np.multiply.accumulate(steps)
    return known[:count]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without copying, and where each text begins and the last ends; nulls are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[borders[0]:borders[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, borders - borders[0]


def shingle_sets(text: np.ndarray, borders: np.ndarray) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct runs of five words.

    A text of fewer words has one hash for all of them, a text without words none.
    """
    inside = _WORD_BYTE[text]
    fresh = np.ones(len(text) + 1, bool)  # a word begins here unless the byte before belongs to it
    fresh[1:] = ~np.append(inside, False)[:-1]
    fresh[borders] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    stops = np.append(~inside, True)
    stops[borders] = True
    ends_at = np.flatnonzero(stops)
    ends = ends_at[np.searchsorted(ends_at, starts, side="right")]
    totals = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTES[text] * powers(_STEP, len(text)), out=totals[1:])
    words = mixed((totals[ends] - totals[starts]) * powers(_BACK, len(text) + 1)[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, borders)  # the first word of each text
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs = runs * np.uint64(_STEP) + words[k:k + len(runs)]
    runs = mixed(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a:b - WORDS + 1]))
        elif b > a:
            few = np.array([b - a], np.uint64)
            for i in range(a, b):
                few = few * np.uint64(_STEP) + words[i:i + 1]
            sets.append(mixed(few))
        else:
            sets.append(runs[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of :data:`HASHES` MinHash values per set; none of the sets may be empty."""
    if not sets:
        return np.zeros((0, HASHES), np.uint32)
    begins = np.concatenate(([0], np.cumsum([len(s) for s in sets[:-1]]))).astype(np.int64)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), HASHES), np.uint32)
    for i in range(HASHES):
        out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], begins)
    return out
