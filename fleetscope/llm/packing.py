"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all other documents stay whole.
Pieces above a third of the capacity are matched first: at most two of them
share a sequence, each with the longest partner that fits.  Shorter pieces then
go, longest first, to the sequence with the smallest gap that holds them.

Pieces of equal length are alike for this plan, so it is made from the number
of pieces of each length: at most ``capacity`` numbers reach the driver, however
large the corpus is.  Each piece then finds its place by its number among the
pieces of its length.

A null or empty text is one piece that holds only the end token.  Repeated rows
are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.bpe import WordBpe
from fleetscope.llm.words import slices

#: Pieces of one length are numbered in this many independent parts, as one length may be that of most pieces.
PARTS = 1024


def token_pieces(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(key, ``piece`` from 0, ``start``, ``length``, ``token_ids``) of every document.

    ``start`` counts the document's ids before the piece; ``token_ids`` holds
    little-endian unsigned 32-bit ids.  ``definition`` is the content of a
    ``tokenizers`` vocabulary file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        model = WordBpe(shared.value, packed=True)
        for whole in batches:
            for batch in slices(whole, "text"):
                lines = [ids + end for ids in model.encode(batch.column("text").to_pylist())]
                sizes = np.fromiter(map(len, lines), np.int64, len(lines)) // 4
                count = -(-sizes // capacity)
                row = np.repeat(np.arange(len(lines)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                bounds = np.concatenate([[0], np.cumsum(4 * length)])
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(bounds), pa.py_buffer(b"".join(lines))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), ids.cast(pa.binary())],
                    ["key", "piece", "start", "length", "token_ids"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("token_ids", T.BinaryType())])
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of every length go, given the number of pieces of each length.

    A row (length, first, count, each, sequence, place) says: of the pieces of
    that length, ``count`` from number ``first`` on go to the sequences from
    ``sequence`` on, ``each`` of them side by side in one sequence, the first
    of them at ``place``.
    """
    plan, numbered, sequences = [], dict.fromkeys(counts, 0), 0
    left = {length: n for length, n in counts.items() if n}
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of (first sequence, number of sequences)
    open_gaps: list[int] = []

    def put(length: int, n: int, each: int, sequence: int, place: int) -> None:
        plan.append((length, numbered[length], n, each, sequence, place))
        numbered[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(open_gaps, gap)
            gaps.setdefault(gap, []).append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        partner = bisect_right(large, min(longest, capacity - longest)) - 1
        if partner >= 0 and large[partner] == longest and left[longest] == 1:
            partner -= 1
        if partner < 0:
            other, n = 0, left[longest]
            put(longest, n, 1, sequences, 0)
        elif large[partner] == longest:
            other, n = longest, left[longest] // 2
            put(longest, 2 * n, 2, sequences, 0)
        else:
            other = large[partner]
            n = min(left[longest], left[other])
            put(longest, n, 1, sequences, 0)
            put(other, n, 1, sequences, longest)
        leave(capacity - longest - other, sequences, n)
        sequences += n
        for length in {longest, other} - {0}:
            if not left[length]:
                large.remove(length)

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                new = -(-left[length] // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = open_gaps[at]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            put(length, filled * each, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, filled)
            leave(gap, sequence + filled, n - filled)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 4096, key: str = "key") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in as few sequences as the matching finds.

    ``pieces`` is read three times, so it should be a stored table.
    """
    part = F.pmod(F.xxhash64(key, "piece"), F.lit(PARTS)).alias("part")
    sizes = pieces.groupBy("length", part).agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if any(length > capacity for length in counts):
        raise ValueError(f"a piece is longer than a sequence of {capacity} tokens")
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first long, count long, each long, sequence long, place long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy(key, "piece", F.xxhash64("token_ids"))
    numbered = (pieces.withColumn("part", part).withColumn("number", F.row_number().over(order) - 1)
                .join(before, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")))
    # the plan has a few rows a length, at any size of the corpus
    here = F.col("number") - F.col("first")
    placed = numbered.alias("p").join(F.broadcast(plan.alias("q")), (F.col("p.length") == F.col("q.length"))
                                      & (here >= 0) & (here < F.col("count")))
    return placed.select(*[f"p.{c}" for c in pieces.columns],
                         (F.col("sequence") + F.floor(here / F.col("each"))).alias("sequence_id"),
                         (F.col("place") + here % F.col("each") * F.col("p.length")).alias("offset"))


def pack_documents(docs: DataFrame, definition: str, folder: str, key: str = "doc_id", text: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its token ids, sequence and place there.

    The pieces are stored below ``folder``, so that texts are encoded once.
    """
    spark = docs.sparkSession
    token_pieces(docs, definition, key, text, capacity, end_id).write.parquet(f"{folder}/pieces")
    packed = pack_pieces(spark.read.parquet(f"{folder}/pieces"), capacity)
    return packed.withColumnRenamed("key", key)


def filled_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: (``sequence_id``, ``length``, ``token_ids``), pieces joined in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"]))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("token_ids"))
            .select("sequence_id", "length", "token_ids"))
