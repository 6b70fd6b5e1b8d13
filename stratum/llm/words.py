"""Words of Arrow text columns as flat numpy arrays.

A batch of texts is one buffer of UTF-8 bytes with an offset per row. Words are
found and hashed on that buffer, all rows at once, so no Python object is made
for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. A longer text is handled alone, and whole.
PIECE_BYTES = 1 << 21


def _lowered(separators: bytes) -> np.ndarray:
    """For each byte its form in words: A-Z lowered, separators 0."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but the white space of ASCII.
SPACED = _lowered(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _lowered(bytes(c for c in range(128) if not chr(c).isalnum()))

_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C17  # odd, so that powers of it can be divided out again
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    data: np.ndarray  # the texts' bytes in their form in words
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # the first word of each row, and the number of words at the end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (NULL: empty) and the offset of each, one more at the end."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole rows with up to ``size`` bytes of text (one row may have more), and where each begins."""
    _, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """All words of ``texts`` under a byte table such as ``SPACED``."""
    raw, at = text_bytes(texts)
    data = table[raw]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < len(data))]  # a text's end also ends its last word
    begins[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same for equal words anywhere."""
    up, down = _power(len(words.data) + 1)
    total = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[words.data] * up[: len(words.data)], out=total[1:])
    return mixed((total[words.end] - total[words.start]) * down[words.start])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words; runs may cross from one text into the next."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        total *= np.uint64(_BASE)
        total += hashes[i : len(hashes) - n + 1 + i]
    return mixed(total)


def runs_inside(first: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each word on belong to one text."""
    count = np.diff(first)
    left = np.repeat(first[1:], count) - np.arange(first[-1])
    return (left >= n)[: max(0, first[-1] - n + 1)]
