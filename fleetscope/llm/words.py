"""Array-at-a-time word and shingle hashing of Arrow text columns, and a bounded memo.

Words are found and hashed on the UTF-8 bytes of a whole batch at once, so a
corpus costs a few array passes per byte and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
#: Multiplier of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Texts are worked on in slices of about this many bytes, which bounds the arrays of a task.
SLICE_BYTES = 4 << 20


def _separators(chars: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(chars)] = False
    return table


#: Bytes that belong to words when only blanks (space, tab to carriage return) separate them.
BLANK_SEPARATED = _separators(bytes([0x20, *range(0x09, 0x0E)]))
#: Bytes that belong to words when every ASCII character but letters and digits separates them.
ALPHANUMERIC = _separators(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Memo(dict):
    """A dictionary that fills itself from ``make(key)`` and starts over when it is full.

    Very long keys are worked out anew each time instead of being kept.
    """

    def __init__(self, make, most: int = 400_000, longest: int = 80):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(n: int, base: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, made anew for each slice: kept ones would fill every worker's memory."""
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows of about ``most`` text bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, row offsets into them); a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, in_word: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of every word with A-Z lower-cased, first word of every row plus the total)."""
    raw, offsets = text_bytes(texts)
    n = len(raw)
    if not n:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    inside = in_word[raw]
    fresh = np.zeros(n + 1, bool)  # a row begins here
    fresh[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | fresh[1:n]
    ends = np.empty(n, bool)  # the last byte of a word
    ends[-1] = inside[-1]
    ends[:-1] = inside[:-1] & (~inside[1:] | fresh[1:n])
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, _U)
    np.cumsum((_LOWER[raw].astype(_U) + _U(1)) * _powers(n, _BASE), out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * _powers(n, _INVERSE)[first])
    return hashes, np.searchsorted(first, offsets).astype(np.int64)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``size`` words inside a row, first shingle of every row plus the total).

    A row with fewer words, but one at least, has its whole word sequence as its only shingle.
    """
    factors = mix(np.arange(1, size + 1, dtype=_U)) | _U(1)
    counts = np.diff(rows)
    n = len(words)
    runs = np.zeros(n, _U)
    for j in range(min(size, n)):
        runs[:n - j] += words[j:] * factors[j]
    kept = np.zeros(n, bool)
    full = np.maximum(counts - size + 1, 0)
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, rows[:-1], full > 0)
    np.add.at(edge, rows[:-1] + full, -(full > 0).astype(np.int64))
    kept = np.cumsum(edge[:n]) > 0
    for r in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = rows[r], rows[r + 1]
        runs[a] = (words[a:b] * factors[:b - a]).sum(dtype=_U) + _U(int(b - a))
        kept[a] = True
    per_row = np.where(counts > 0, np.maximum(full, 1), 0)
    return mix(runs[kept]), np.concatenate([[0], np.cumsum(per_row)])
