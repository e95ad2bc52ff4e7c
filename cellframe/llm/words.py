"""Words of texts: column expressions, and 64-bit word hashes for Arrow batches.

A word is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Bytes hashed at once; bounds the memory of one step, whatever the text's length.
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Odd factors that make a sum of word hashes depend on the words' order.
ORDER = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True
_NOT_LETTER = np.zeros(256, dtype=bool)
_NOT_LETTER[:128] = [not chr(b).isalpha() for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def word_list(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE_RUN)
    return F.filter(parts, lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    trimmed = F.trim(F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES)))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, " +"))).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(n, 2).bit_length()
    if size not in _powers:
        _powers.clear()
        ups, downs = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        ups[0] = downs[0] = 1
        _powers[size] = np.multiply.accumulate(ups), np.multiply.accumulate(downs)
    return _powers[size]


def _hash_block(data: np.ndarray, cuts: np.ndarray, breaks: np.ndarray,
                prefixes: tuple[int, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word starts and hashes of one block; ``cuts`` are text starts, where a word ends too."""
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    ups, downs = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * ups[:len(data)], out=sums[1:])
    ends = [end] + [np.minimum(start + k, end) for k in prefixes]
    return start, [mix((sums[e] - sums[start]) * downs[start]) for e in ends]


def word_hashes(texts: pa.Array, lower: bool = True, letters_only: bool = False,
                prefixes: tuple[int, ...] = ()) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order; one array per text, empty for null.

    ``lower`` folds A-Z.  ``letters_only`` also ends words at ASCII characters that are no letters.
    ``prefixes`` adds rows with the hashes of each word's first bytes; the result is then 2-d.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    breaks = _NOT_LETTER if letters_only else _IS_SPACE
    empty = np.zeros((1 + len(prefixes), 0), dtype=np.uint64)

    def hashed(lo: int, hi: int, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block = data[lo:hi]
        start, rows = _hash_block(_LOWER[block] if lower else block, cuts - lo, breaks, prefixes)
        return start + lo, np.stack(rows)

    i = 0
    while i < len(texts):
        lo = bounds[i]
        j = max(i + 1, int(np.searchsorted(bounds, lo + BLOCK_BYTES, side="right")) - 1)
        hi = bounds[j]
        if hi - lo <= BLOCK_BYTES:
            start, rows = hashed(lo, hi, bounds[i:j]) if hi > lo else (np.zeros(0, np.int64), empty)
            edges = np.searchsorted(start, bounds[i:j + 1])
            for a, b in zip(edges[:-1], edges[1:]):
                yield rows[:, a:b] if prefixes else rows[0, a:b]
        else:  # one long text: in pieces that end between words
            pieces = []
            while lo < hi:
                to = min(lo + BLOCK_BYTES, hi)
                while to < hi and not breaks[data[to]]:
                    to += 1
                pieces.append(hashed(lo, to, np.array([lo]))[1])
                lo = to
            rows = np.concatenate(pieces, axis=1)
            yield rows if prefixes else rows[0]
        i = j


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one shingle."""
    n = len(words)
    if n == 0:
        return words
    k = min(n, length)
    total = np.full(n - k + 1, k, dtype=np.uint64)
    for j in range(k):
        total += words[j:n - k + 1 + j] * ORDER[j]
    return np.unique(mix(total))
