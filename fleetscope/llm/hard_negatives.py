"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Each anchor's positives are its best rows of the same label.  A negative is
hard for a positive when its inner product with the anchor lies between two
percentages of the positive's; the best of them are returned.

Both searches are vertical scans.  A block of vectors is held dimension by
dimension; an anchor reads the dimensions in which its own components are
largest first.  What the unread dimensions can still add lies between the sums
of their smallest and largest contributions in the block, and rows that these
bounds rule out leave the candidates, until the rest is known exactly.

Rows with a null label, a null vector or a null or non-finite component take no
part.  Ties go to the smaller id.  Of anchors with equal ids the one with the
smallest label and vector stands; other rows with equal ids each count.  Rows
with the anchor's id are neither its positives nor its negatives, and vectors
of another length than the anchor's are not compared with it.  Positives with a
negative score have no hard negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import work_root

#: Dimensions read between two looks at the bounds.
STRIDE = 8


class ColumnBlock:
    """Vectors held by dimension, with the smallest and largest component of each."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray,
             needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(rows, exact products) of those rows of the bitmap ``alive`` that ``needed`` never ruled out.

        ``needed(least, most)`` marks the rows that still matter, given bounds of their products.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        rest = np.zeros((2, len(order) + 1))  # least and most that the dimensions from each on can add
        rest[0, :-1] = np.cumsum(ends.min(axis=0)[::-1])[::-1]
        rest[1, :-1] = np.cumsum(ends.max(axis=0)[::-1])[::-1]
        rows = np.flatnonzero(alive)
        sums = np.zeros(len(rows))
        for start in range(0, len(order), STRIDE):
            read = order[start:start + STRIDE]
            sums += anchor[read] @ self.columns[np.ix_(read, rows)]
            done = start + len(read)
            keep = needed(sums + rest[0, done], sums + rest[1, done])
            rows, sums = rows[keep], sums[keep]
            if not len(rows):
                break
        return rows, sums


def kth_best(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` largest scores, best first, smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:k]


def score_windows(positives: np.ndarray, low: int, high: int) -> np.ndarray:
    """The smallest and largest whole score between ``low`` and ``high`` per cent of each positive's, as two rows."""
    return np.stack([-(-low * positives // 100), high * positives // 100])


def search_positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, block: ColumnBlock, k: int,
                     low: int, high: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    alive = (labels == anchor["label"]) & (ids != anchor["id"])
    rows, scores = block.scan(anchor["v"], alive, lambda least, most: most >= kth_best(least, k))
    best = best_rows(ids[rows], scores, k)
    yield 0, ids[rows][best], scores[best]


def search_negatives(anchor: dict, ids: np.ndarray, labels: np.ndarray, block: ColumnBlock, k: int,
                     low: int, high: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    bottom, top = score_windows(np.array(anchor["scores"], np.int64), low, high)
    windows = [(b, t) for b, t in sorted(set(zip(bottom.tolist(), top.tolist()))) if b <= t]

    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(least), bool)
        for b, t in windows:
            inside = least[(least >= b) & (most <= t)]
            wanted |= (least <= t) & (most >= max(b, kth_best(inside, k)))
        return wanted

    rows, scores = block.scan(anchor["v"], (labels != anchor["label"]) & (ids != anchor["id"]), needed)
    for place, (b, t) in enumerate(zip(bottom, top)):
        inside = np.flatnonzero((scores >= b) & (scores <= t))
        best = inside[best_rows(ids[rows][inside], scores[inside], k)]
        yield place, ids[rows][best], scores[best]


def _by_block(rows: DataFrame, anchors: DataFrame, search, k: int, low: int, high: int,
              blocks: int, anchor_blocks: int) -> DataFrame:
    """The results of ``search`` for every anchor in every block: (anchor_id, place, found, score)."""
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], F.size("v").alias("size"), deal(anchor_blocks, 1).alias("ab"), every(blocks).alias("vb"))
    others = rows.select("*", F.size("v").alias("size"), deal(blocks, 2).alias("vb"), every(anchor_blocks).alias("ab"))
    names = ["anchor_id", "place", "found", "score"]
    schema = pa.schema([(n, pa.int64()) for n in names])

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(table.num_rows, -1)

    def task(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows or not left["size"][0].as_py():
            return schema.empty_table()
        ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
        block = ColumnBlock(matrix(right))
        parts = []
        for row, v in zip(left.drop_columns(["v"]).to_pylist(), matrix(left)):
            for place, found, scores in search(row | {"v": v}, ids, labels, block, k, low, high):
                parts.append((np.full(len(found), row["id"]), np.full(len(found), place), found,
                              np.rint(scores).astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*parts)], schema=schema)

    keys = ["ab", "vb", "size"]
    return asked.groupBy(keys).cogroup(others.groupBy(keys)).applyInArrow(task, ", ".join(f"{n} long" for n in names))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        block_rows: int = 4096) -> DataFrame:
    """The best ``negatives`` rows that score between ``low`` and ``high`` per cent of each positive of each anchor.

    Components must be whole numbers small enough for exact products in double
    precision.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    work_root(vectors.sparkSession)  # where checkpoints go
    usable = F.expr(f"`{label}` is not null and `{vector}` is not null and forall(`{vector}`, x -> x is not null "
                    f"and not isnan(x) and abs(x) < double('Infinity'))")
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"),
                                        F.col(vector).cast("array<double>").alias("v"),
                                        F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, anchor_blocks = max(1, -(-total // block_rows)), max(1, -(-asking // block_rows))
    anchors = (rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("r"))
               .select("id", "r.label", "r.v"))
    rows = rows.drop("asks")

    def best(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = best(_by_block(rows, anchors, search_positives, positives, low, high, blocks, anchor_blocks), positives)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "found", "score"))).alias("near"))
    near = near.select(F.col("anchor_id").alias("id"), F.col("near.found").alias("positives"),
                       F.col("near.score").alias("scores")).checkpoint()
    hard = best(_by_block(rows, anchors.join(near.select("id", "scores"), "id"), search_negatives, negatives, low, high,
                          blocks, anchor_blocks), negatives)
    return (hard.join(near, hard["anchor_id"] == near["id"])
            .select("anchor_id", F.get("positives", F.col("place").cast("int")).alias("positive_id"), "rank",
                    F.col("found").alias("negative_id"), F.get("scores", F.col("place").cast("int")).alias("positive_score"),
                    F.col("score").alias("negative_score")))
