"""Finds benchmark items that leaked into documents, verbatim or nearly so.

Words are lower-cased runs of letters and digits.  For every item,
windows of its size slide over each document.  A window's SimHash fingerprint
is looked up in a multi-index: fingerprints are cut into blocks, and since the
allowed distance is spread over the blocks, any item within ``RADIUS`` bits
has a block within ``RADIUS // BLOCKS`` bits, under which it is filed.  The
exact similarity of the shingle counts of window and item then decides: the sum of
smaller counts over the sum of larger ones.  Windows that do not hold enough
shingles of the benchmark to reach the threshold at all get no fingerprint.

Shingles have five words; a shorter item is one shingle.  A document shorter
than an item is one window.  Null and empty texts and items match nothing;
repeated rows and equal items each give their own matches.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.words import ALPHANUMERIC, mix, shingle_hashes, slices, word_hashes

SHINGLE = 5
RADIUS, BLOCKS = 15, 4
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 4000


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHash of each row of summed bit votes."""
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def votes(shingles: np.ndarray) -> np.ndarray:
    """A vote of +1 or -1 for each of the 64 bits, a row for each shingle."""
    bits = np.unpackbits(np.ascontiguousarray(mix(shingles)).view(np.uint8)).reshape(-1, 64)
    return bits.astype(np.int32) * 2 - 1


def count_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of smaller over sum of larger counts of the values of both arrays."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(where[:len(a)], minlength=len(values))
    right = np.bincount(where[len(a):], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class ItemIndex:
    """Items of one shingle length: their shingles, fingerprints and the multi-index over these."""

    def __init__(self, items: list[tuple[int, np.ndarray]], size: int, threshold: float):
        self.size, self.threshold = size, threshold
        self.ids = np.array([i for i, _ in items])
        self.shingles = [s for _, s in items]
        self.lengths = np.fromiter(map(len, self.shingles), np.int64, len(items))
        self.known = np.unique(np.concatenate(self.shingles))
        self.present = np.zeros(1 << 20, bool)  # a first, coarse look at the shingles
        self.present[self.known & np.uint64((1 << 20) - 1)] = True
        self.prints = fingerprints(np.stack([votes(s).sum(axis=0) for s in self.shingles]))
        near = [0] + [sum(1 << b for b in bits) for n in range(1, RADIUS // BLOCKS + 1)
                      for bits in combinations(range(64 // BLOCKS), n)]
        parts = self.prints.view(np.uint16).reshape(-1, BLOCKS)
        self.blocks = []
        for b in range(BLOCKS):
            keys = (parts[:, b, None] ^ np.array(near, np.uint16)).ravel()
            order = np.argsort(keys, kind="stable")
            self.blocks.append((keys[order], (order // len(near)).astype(np.int32)))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (place in ``prints``, item) pairs whose fingerprints differ in ``RADIUS`` bits at most."""
        parts, pairs = prints.view(np.uint16).reshape(-1, BLOCKS), []
        for b, (keys, items) in enumerate(self.blocks):
            low, high = np.searchsorted(keys, parts[:, b], "left"), np.searchsorted(keys, parts[:, b], "right")
            place = np.repeat(np.arange(len(prints)), high - low)
            entry = np.arange(len(place)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            pairs.append(place * len(self.ids) + items[entry + low[place]])
        place, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        close = np.bitwise_count(prints[place] ^ self.prints[item]) <= RADIUS
        return place[close], item[close]

    def search(self, words: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """(row, item id, first word, number of words, similarity) of the best window for each row and item."""
        counts = np.diff(rows)
        shingles, ends = shingle_hashes(words, rows, self.size)
        hits = self.present[shingles & np.uint64((1 << 20) - 1)]
        hits[hits] = np.isin(shingles[hits], self.known)
        found = []
        per_row = np.add.reduceat(np.append(hits, False), ends[:-1]) * (np.diff(ends) > 0)
        least = self.threshold / (1 + self.threshold)
        for row in np.flatnonzero((per_row > 0) & (counts >= self.size)):
            own = shingles[ends[row]:ends[row + 1]]
            before = np.concatenate([[0], np.cumsum(hits[ends[row]:ends[row + 1]])])
            best: dict[int, tuple[float, int, int]] = {}
            summed = None
            for length in np.unique(self.lengths):
                wide = min(int(length), len(own))
                starts = np.flatnonzero(before[wide:] - before[:-wide] >= least * (wide + length) - 1e-9)
                if not len(starts):
                    continue
                if summed is None:
                    summed = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(votes(own), axis=0, dtype=np.int32)])
                place, item = self.within_radius(fingerprints(summed[starts + wide] - summed[starts]))
                fits = self.lengths[item] == length
                for start, i in zip(starts[place[fits]].tolist(), item[fits].tolist()):
                    likeness = count_similarity(own[start:start + wide], self.shingles[i])
                    if likeness >= self.threshold and (likeness, -start) > best.get(i, (0.0, 0, 0))[:2]:
                        best[i] = likeness, -start, wide
            found += [(int(row), int(self.ids[i]), -start, wide + self.size - 1, likeness)
                      for i, (likeness, start, wide) in sorted(best.items())]
        return found


def index_items(items: list[tuple[int, str | None]], threshold: float) -> list[ItemIndex]:
    """An index for each shingle length among the items."""
    words, rows = word_hashes(pc.utf8_lower(pa.array([t for _, t in items], pa.string())), ALPHANUMERIC)
    by_size: dict[int, list] = {}
    for (key, _), a, b in zip(items, rows[:-1], rows[1:]):
        if b > a:
            size = min(SHINGLE, int(b - a))
            by_size.setdefault(size, []).append((key, shingle_hashes(words[a:b], np.array([0, b - a]), size)[0]))
    return [ItemIndex(group, size, threshold) for size, group in sorted(by_size.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every (document, item) pair of which a window is at least ``threshold`` similar to the item.

    Returns ``key``, ``item_key``, ``first_word`` and ``n_words`` of the best window, and its ``similarity``.
    """
    items = benchmark.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    out = None
    for part in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(sorted((r.id, r.text) for r in chosen if r.text and r.id is not None))

        def scan(batches, shared=shared):
            indexes = index_items(shared.value, threshold)
            for whole in batches:
                for batch in slices(whole, "text"):
                    words, ends = word_hashes(pc.utf8_lower(batch.column("text")), ALPHANUMERIC)
                    found = [f for index in indexes for f in index.search(words, ends)] if len(words) else []
                    row, item, first, size, likeness = zip(*found) if found else ((),) * 5
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                         pa.array(first, pa.int32()), pa.array(size, pa.int32()), pa.array(likeness, pa.float64())],
                        [key, item_key, "first_word", "n_words", "similarity"])

        kind = rows.schema["id"].dataType.simpleString()
        leaks = rows.mapInArrow(scan, f"`{key}` {kind}, `{item_key}` long, first_word int, n_words int, similarity double")
        out = leaks if out is None else out.unionByName(leaks)
    return out
