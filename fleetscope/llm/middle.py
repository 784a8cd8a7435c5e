"""Fill-in-the-middle training texts: each text cut in three and put in another order.

The two cuts fall between units (lines or sentences), chosen by a hash of the
row's key.  A wavelet matrix over the character classes of a whole batch
counts unit ends and characters before any byte; bisection on these counts
finds both cuts of all texts side by side.

Null and empty texts, and texts that hold a marker themselves, stay as they
are (form ``plain``; a null text becomes empty).  A null key counts as an empty
one.  Texts with equal keys and unit counts are cut alike, so repeated rows give
repeated results.  A column that has the name of a new one is replaced.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.words import slices, text_bytes

#: Classes of the bytes of a text: a character counts by its first byte.
OTHER, CONTINUED, LINE_END, SENTENCE_END = range(4)
_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[0x80:0xC0] = CONTINUED
_CLASS[ord("\n")] = LINE_END
_CLASS[list(b".!?")] = SENTENCE_END
#: The classes that end each kind of unit; what follows the last end is one more unit.
UNITS = {"line": (LINE_END,), "sentence": (LINE_END, SENTENCE_END)}


class Markers(NamedTuple):
    """Strings that stand before the parts of a rearranged text."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """A marker's first character may occur nowhere else in them, so that none can begin inside another."""
        if not all(self) or len(set(self)) < 3 or any(m[0] in other[1:] for m in self for other in self):
            raise ValueError(f"markers cannot be told apart inside a text: {tuple(self)}")


class WaveletMatrix:
    """Counts of each code before any place of a sequence, in two bits of memory a place and bit of the codes."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (codes >> shift & 1).astype(bool)
            packed = np.zeros((len(codes) // 64 + 1) * 8, np.uint8)
            packed[:-(-len(codes) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((shift, words, before, len(codes) - int(before[-1])))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How often ``code`` stands before each place of ``at``."""
        at = np.append(at, 0)  # the last one follows the beginning of the sequence
        for shift, words, before, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            at = zeros + ones if code >> shift & 1 else at - ones
        return at[:-1] - at[-1]


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray, unit: str) -> dict[str, pa.Array]:
    """Three parts of every text, cut after ``first`` and ``second`` modulo (units + 1) units, smaller cut first."""
    raw, offsets = text_bytes(texts)
    classes = _CLASS[raw]
    matrix = WaveletMatrix(classes, 2)
    start, end = offsets[:-1], offsets[1:]

    def ends_before(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in UNITS[unit])

    earlier = ends_before(start)
    closed = np.isin(classes[end[end > start] - 1], UNITS[unit])
    units = ends_before(end) - earlier
    units[end > start] += ~closed
    chosen = np.sort([first % (units + 1), second % (units + 1)], axis=0)

    def after(count: np.ndarray) -> np.ndarray:
        """The first place of every text that has ``count`` unit ends before it, or else the text's end."""
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = ends_before(middle) - earlier >= count
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low

    cuts = np.stack([start, after(chosen[0]), after(chosen[1])], axis=1)
    characters = np.diff(cuts - matrix.rank(CONTINUED, cuts.ravel()).reshape(cuts.shape), axis=1)
    bounds = np.append(cuts.ravel(), offsets[-1])
    parts = pa.LargeStringArray.from_buffers(3 * len(start), pa.py_buffer(bounds), pa.py_buffer(raw))
    part = lambda i: parts.take(pa.array(np.arange(i, len(parts), 3))).cast(pa.string())
    return {"prefix": part(0), "middle": part(1), "suffix": part(2), "n_units": pa.array(units, pa.int64()),
            "prefix_chars": pa.array(characters[:, 0], pa.int64()),
            "middle_chars": pa.array(characters[:, 1], pa.int64())}


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "line", seed: int = 7,
                   rate: int = 100, suffix_first: int = 50, markers: Markers = Markers()) -> DataFrame:
    """``docs`` with each text rearranged for fill-in-the-middle training.

    ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent of
    these with the suffix in front.  Added columns: ``n_units``; ``form``
    (``plain``, ``psm`` for prefix-suffix-middle or ``spm``); ``prefix_chars``
    and ``middle_chars``, null for plain texts; ``output``.
    """
    markers.check()
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {sorted(UNITS)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = reduce(or_, [F.contains(whole, F.lit(m)) for m in markers], (whole == "") | (draw(2) % 100 >= rate))
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")

    added = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    kept = [f for f in docs.schema.fields if f.name not in added]
    rows = docs.select(whole.alias("__text"), draw(0).alias("__first"), draw(1).alias("__second"),
                       form.alias("__form"), *[docs[f.name].alias(f"__kept{i}") for i, f in enumerate(kept)])
    names = ["prefix", "middle", "suffix", "n_units", "prefix_chars", "middle_chars"]

    def cut(batches):
        for whole_batch in batches:
            for batch in slices(whole_batch, "__text"):
                parts = cut_texts(batch.column("__text"), batch.column("__first").to_numpy(),
                                  batch.column("__second").to_numpy(), unit)
                rest = batch.columns[3:]
                yield pa.RecordBatch.from_arrays([parts[n] for n in names] + rest, names + batch.schema.names[3:])

    types = [T.StringType()] * 3 + [T.LongType()] * 3
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)] + rows.schema.fields[3:])
    parts = rows.mapInArrow(cut, schema)
    made = lambda *order: F.concat(*[x for name in order for x in (F.lit(getattr(markers, name)), F.col(name))])
    is_plain = F.col("__form") == "plain"
    return parts.select(
        *[F.col(f"__kept{i}").alias(f.name) for i, f in enumerate(kept)], "n_units", F.col("__form").alias("form"),
        *[F.when(~is_plain, F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")],
        F.when(is_plain, F.concat("prefix", "middle", "suffix"))
        .when(F.col("__form") == "spm", made("suffix", "prefix", "middle"))
        .otherwise(made("prefix", "suffix", "middle")).alias("output"))


def restored_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` made ``output`` and ``form`` of."""
    marks = "|".join("\\Q" + m + "\\E" for m in markers)
    parts = F.split(output, marks, -1)
    put = lambda *places: F.concat(*[F.get(parts, F.lit(i)) for i in places])
    return F.when(form == "plain", output).when(form == "spm", put(2, 3, 1)).otherwise(put(1, 3, 2))
