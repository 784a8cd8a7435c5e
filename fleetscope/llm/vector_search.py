"""Exact search for the largest inner products with dual cover trees.

Queries and vectors are dealt into blocks; every pair of a query block and a
vector block is one task's work.  Both blocks become cover trees: a node has a
centre, a covering radius and children of about half that radius.  The two
trees are descended together, the most promising node pairs first.  A pair is
pruned when the best inner product that its radii allow stays below the worst
kth score of the queries in it.  The blocks' answers are merged per query.

Ties go to the smaller id.  A query never finds the row with its own id.
Vectors that are null or hold a null or non-finite component take no part, a
query with fewer than k others gets them all, and vectors of another length
than a query are not compared with it.  Of rows with equal ids each counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 48  # rows that a node may hold without children


class CoverTree:
    """Nested nodes over the rows of a matrix; node arrays are indexed by node number."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.norms = np.sqrt((points ** 2).sum(axis=1))
        self.centres: list[np.ndarray] = []
        self.radius: list[float] = []
        self.norm: list[float] = []  # largest norm below the node
        self.rows: list[np.ndarray] = []
        self.children: list[list[int]] = []
        if len(points):
            self._grow(np.arange(len(points)), points.mean(axis=0))

    def _grow(self, rows: np.ndarray, centre: np.ndarray) -> int:
        """Add nodes for ``rows`` without recursion, so that deep trees are no matter."""
        waiting = [(rows, centre, -1)]
        while waiting:
            rows, centre, parent = waiting.pop()
            node = len(self.rows)
            away = np.sqrt(((self.points[rows] - centre) ** 2).sum(axis=1))
            self.centres.append(centre)
            self.radius.append(float(away.max()))
            self.norm.append(float(self.norms[rows].max()))
            self.rows.append(rows)
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if len(rows) <= LEAF or self.radius[node] == 0:
                continue
            # a net of centres, each farther from the others than half the radius, covers all rows
            nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
            picked, at = [], int(away.argmax())
            while len(picked) < 16 and (not picked or nearest[at] > self.radius[node] / 2):
                gap = np.sqrt(((self.points[rows] - self.points[rows[at]]) ** 2).sum(axis=1))
                owner[gap < nearest] = len(picked)
                nearest = np.minimum(nearest, gap)
                picked.append(at)
                at = int(nearest.argmax())
            waiting += [(rows[owner == i], self.points[rows[p]], node) for i, p in enumerate(picked)]
        return 0


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of each query's k best rows in one block, best first; missing ones have score -inf."""
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(vectors):
        return scores, found
    left, right = CoverTree(queries), CoverTree(vectors)

    def bound(q: int, v: int) -> float:
        reach = left.radius[q] * right.norm[v] + float(np.linalg.norm(left.centres[q])) * right.radius[v]
        return float(left.centres[q] @ right.centres[v]) + reach * (1 + 1e-9) + 1e-6

    waiting = [(0, 0, bound(0, 0))]
    while waiting:
        q, v, most = waiting.pop()
        rows = left.rows[q]
        if most < scores[rows, -1].min():  # equal scores may still win by their id
            continue
        if not left.children[q] and not right.children[v]:
            others = right.rows[v]
            new = queries[rows] @ vectors[others].T
            new[query_ids[rows][:, None] == ids[others]] = -np.inf
            every = np.hstack([scores[rows], new])
            names = np.hstack([found[rows], np.broadcast_to(ids[others], new.shape)])
            names = np.where(np.isneginf(every), np.iinfo(np.int64).max, names)
            order = np.lexsort((names, -every), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(every, order, 1)
            found[rows] = np.take_along_axis(names, order, 1)
            continue
        # open the wider node
        open_left = left.children[q] and (not right.children[v] or left.radius[q] > right.radius[v])
        pairs = [(c, v) for c in left.children[q]] if open_left else [(q, c) for c in right.children[v]]
        waiting += sorted(((a, b, bound(a, b)) for a, b in pairs), key=lambda x: x[2])
    return scores, found


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", block_rows: int = 8192) -> DataFrame:
    """The ``k`` largest inner products of every row that ``is_query`` marks with all other rows.

    Components must be whole numbers small enough for exact products in double
    precision.  Returns ``query_id``, ``rank`` from 1, the found row's id under
    the name of ``key``, and ``score`` (long).
    """
    usable = F.expr(f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) "
                    f"and abs(x) < double('Infinity'))")
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>")
                                        .alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-total // block_rows)), max(1, -(-asking // block_rows))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("v").alias("size")
    questions = rows.where("asks").select("id", "v", size, deal(query_blocks, 1).alias("qb"), every(blocks).alias("vb"))
    answers = rows.select("id", "v", size, deal(blocks, 2).alias("vb"), every(query_blocks).alias("qb"))

    def search(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or others.empty:
            return pd.DataFrame({"query_id": [], "found": [], "score": []}).astype("int64")
        ids = asked["id"].to_numpy()
        scores, found = search_block(ids, np.stack(asked["v"]), others["id"].to_numpy(), np.stack(others["v"]), k)
        real = ~np.isneginf(scores)
        return pd.DataFrame({"query_id": np.repeat(ids, real.sum(axis=1)), "found": found[real],
                             "score": np.rint(scores[real]).astype(np.int64)})

    by_block = ["qb", "vb", "size"]
    best = questions.groupBy(by_block).cogroup(answers.groupBy(by_block)).applyInPandas(
        search, "query_id long, found long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score"))
