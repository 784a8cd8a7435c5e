"""Finds documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

The join is exact and returns connected classes instead of pairs:

1. Equal sets become one.
2. Sets that can be similar meet.  When all sets list their shingles in one
   order, two linked sets share a shingle among the first few of either, since
   neither has enough others to link them.  Shingles that many documents share
   come last in this order.  Sets that meet are joined into families if their
   sizes and the parities of their shingle counts leave room for a link, which
   keeps common passages from joining families.
3. A family is searched with a signature tree.  Its leaves are sets, each with
   a bitmap of its shingles; inner nodes hold the bitmaps of their leaves
   combined by OR, and ranges of set sizes.  The tree is descended against
   itself.  A pair of nodes is pruned when the bits they share allow too small
   an overlap, when the sizes are too different, or when all its leaves are in one
   class already.  Leaves that remain are compared exactly.

Large families are searched in blocks of bounded size, first within blocks,
then between those that are not yet in one class.

A text with fewer words than an n-gram has its whole word sequence as its only
shingle.  Null, empty and blank texts have no shingles and link with nothing.
Rows with equal keys count as one document that has several texts.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.llm.words import mix, shingle_hashes, slices, word_hashes
from fleetscope.session import run_folder

FANOUT = 8
FOUND = "id long, class long"  # a set and the first one of its class
#: Shingles (8 bytes each) and sets that one task searches at once.
BLOCK_SHINGLES, BLOCK_SETS = 1 << 20, 4000
#: Shingles in more than this share of the documents come last in the order of shingles.
COMMON_SHARE = 0.002
SLOT_BITS = 22
#: Bits of the filter that keeps texts without a family from being moved.
FILTER_BITS = 1 << 26
BITMAP_BITS = 1 << 15  # of one value of Spark's bitmap functions


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of every text, ascending."""
    shingles, ends = shingle_hashes(*word_hashes(texts), size)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        own = np.sort(shingles[a:b])
        out.append(own[np.append(True, own[1:] != own[:-1])] if b - a > 1 else own)
    return out


def first_shingles(own: np.ndarray, common: np.ndarray, threshold: Fraction) -> np.ndarray:
    """The shingles under which a set files itself: the first ones, in an order that is the same for all sets.

    A linked set holds at least ``threshold`` of the shingles.  One more than
    may be missing are filed, so one of them at least is shared.  Sets too
    small to link with any but their equals file none.
    """
    n, above, below = len(own), threshold.numerator, threshold.denominator
    if n * (below - above) < above:
        return own[:0]
    last = common[own >> np.uint64(64 - SLOT_BITS)]
    return np.concatenate([own[~last], own[last]])[:n + 1 + -above * n // below]


class Classes:
    """Union-find over places in a list; a class is named by its smallest place."""

    def __init__(self, names: np.ndarray):
        _, first, back = np.unique(names, return_index=True, return_inverse=True)
        self.parent = first[back].tolist()

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.find(i), self.find(j)))
        self.parent[j] = i

    def all(self) -> np.ndarray:
        return np.array([self.find(i) for i in range(len(self.parent))])


class SignatureTree:
    """OR-combined bitmaps and size ranges over a list of sets; level 0 holds the sets themselves."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        bits = 1 << min(14, max(8, int(4 * np.median(sizes)).bit_length()))
        maps = np.zeros((len(sets), bits), bool)
        for row, own in zip(maps, sets):
            row[own & np.uint64(bits - 1)] = True
        maps = np.packbits(maps, axis=1).view(np.uint64)
        spare = sizes - np.bitwise_count(maps).sum(axis=1)  # shingles that share a bit with another
        self.levels = [(maps, sizes, sizes, spare)]
        while len(maps) > FANOUT:
            at = np.arange(0, len(maps), FANOUT)
            _, low, high, spare = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, at)
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(spare, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, t: float) -> np.ndarray:
        """Which pairs of nodes can hold a pair of sets with similarity ``t``."""
        maps, low, high, spare = self.levels[level]
        fits = (low[b] * t <= high[a] + 1e-6) & (low[a] * t <= high[b] + 1e-6)
        at = np.flatnonzero(fits)
        shared = np.bitwise_count(maps[a[at]] & maps[b[at]]).sum(axis=1, dtype=np.int64)
        most = shared + np.minimum(spare[a[at]], spare[b[at]])
        fits[at] = most + 1e-6 >= t / (1 + t) * (low[a[at]] + low[b[at]])
        return fits


def link_sets(sets: list[np.ndarray], names: np.ndarray, threshold: Fraction) -> np.ndarray:
    """The class of every set, given those known so far (equal ``names``), as the place of its first set."""
    if len(sets) < 2:
        return np.arange(len(sets))
    order = np.lexsort((np.fromiter(map(len, sets), np.int64, len(sets)), np.array([s[0] for s in sets])))
    ordered = [sets[i] for i in order]
    classes, tree, t = Classes(names[order]), SignatureTree(ordered), float(threshold)
    top = len(tree.levels) - 1
    a, b = np.triu_indices(len(tree.levels[top][0]))
    waiting = [(top, a, b)]
    while waiting:
        level, a, b = waiting.pop()
        now = classes.all()
        step = np.arange(0, len(sets), FANOUT ** level)
        low, high = np.minimum.reduceat(now, step), np.maximum.reduceat(now, step)
        open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[open_], b[open_]
        fits = tree.possible(level, a, b, t)
        a, b = a[fits], b[fits]
        if level == 0:
            for i, j in zip(a.tolist(), b.tolist()):
                if classes.find(i) != classes.find(j):
                    both = len(np.intersect1d(ordered[i], ordered[j], assume_unique=True))
                    either = len(ordered[i]) + len(ordered[j]) - both
                    if both * threshold.denominator >= threshold.numerator * either:
                        classes.join(i, j)
            continue
        below, child = len(tree.levels[level - 1][0]), np.arange(FANOUT)
        # small portions, nearest neighbours first, so that classes found early prune later pairs
        near = np.argsort(b - a, kind="stable")[::-1]
        for part in np.array_split(near, -(-len(near) // 256)) if len(near) else ():
            x = (a[part, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
            y = (b[part, None, None] * FANOUT + child + 0 * child[:, None]).ravel()
            real = (x < below) & (y < below) & ((x < y) if level == 1 else (x <= y))
            waiting.append((level - 1, x[real], y[real]))
    place = np.empty(len(sets), np.int64)
    place[order] = order[classes.all()]
    return place


def _search(threshold: Fraction, size: int):
    """A grouped-map function: the class of every text in each family of a group."""

    def search(table: pa.Table) -> pa.Table:
        family, ids = table["family"].to_numpy(), table["id"].to_numpy()
        names = table["class"].to_numpy()
        sets = [own for batch in table.select(["text"]).to_batches() for part in slices(batch, "text")
                for own in shingle_sets(part.column("text"), size)]
        order = np.lexsort((ids, family))
        order = order[np.fromiter(map(len, sets), np.int64, len(sets))[order] > 0]
        out = ids.copy()
        for rows in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            # the family's rows ascend by id, yet a class may begin anywhere in the tree's order
            place = link_sets([sets[i] for i in rows], names[rows], threshold)
            smallest = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(smallest, place, ids[rows])
            out[rows] = smallest[place]
        return pa.table({"id": ids, "class": out})

    return search


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again, so that later steps read only their columns."""
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def survey(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Size and digest of every document's set, and the hash slots of common shingles.

    A slot is common if a share of ``COMMON_SHARE`` of the documents fall into
    it.  The slots decide how fast the join is, never what it finds.
    """
    def read(batches):
        counts, rows = np.zeros(1 << SLOT_BITS, np.int32), 0
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = shingle_sets(batch.column("text"), size)
                for own in sets:
                    counts[own >> np.uint64(64 - SLOT_BITS)] += 1
                rows += len(sets)
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                        for f in (lambda s: s, lambda s: mix(s ^ np.uint64(0x2545F491)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(list(map(len, sets)), pa.int64()), *map(pa.array, sums),
                     pa.array([parities(s).tobytes() for s in sets], pa.binary()), pa.nulls(len(sets), pa.int64())],
                    ["id", "n", "d1", "d2", "odd", "slot"])
        often = np.flatnonzero(counts >= max(4, COMMON_SHARE * rows / 2))
        none = pa.nulls(len(often), pa.int64())
        yield pa.RecordBatch.from_arrays([none, pa.array(counts[often].astype(np.int64)), none, none,
                                          pa.nulls(len(often), pa.binary()), pa.array(often)],
                                         ["id", "n", "d1", "d2", "odd", "slot"])

    both = _stored(docs.mapInArrow(read, "id long, n long, d1 long, d2 long, odd binary, slot long"), "shingle-sets")
    sizes = both.where("slot is null").drop("slot")
    often = both.where("slot is not null").groupBy("slot").agg(F.sum("n").alias("n"))
    common = np.zeros(1 << SLOT_BITS, bool)
    common[[r.slot for r in often.where(F.col("n") >= max(8, COMMON_SHARE * sizes.count())).collect()]] = True
    return sizes, common


def distinct_sets(sizes: DataFrame) -> DataFrame:
    """One row for all documents with equal sets, with the first of them."""
    return sizes.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"), F.first("odd").alias("odd"))


def file_sets(docs: DataFrame, size: int, threshold: Fraction, common: np.ndarray) -> DataFrame:
    """(shingle, d1) for the first shingles of every set; d1 is the set's digest, so equal sets file as one."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(common))

    def read(batches):
        marks = np.unpackbits(shared.value).astype(bool)
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = {int(own.sum(dtype=np.uint64)): own for own in shingle_sets(batch.column("text"), size)}
                filed = [first_shingles(own, marks, threshold) for own in sets.values()]
                digests = np.repeat(np.array(list(sets), np.uint64), list(map(len, filed)))
                filed = np.concatenate([*filed, np.zeros(0, np.uint64)])
                yield pa.RecordBatch.from_arrays([pa.array(filed.view(np.int64)), pa.array(digests.view(np.int64))],
                                                 ["shingle", "d1"])

    return docs.select("text").mapInArrow(read, "shingle long, d1 long")


def parities(own: np.ndarray) -> np.ndarray:
    """Bits that tell which cells of the hash range hold an odd number of shingles, with a cell or two to a shingle."""
    cells = 1 << max(6, len(own).bit_length())
    odd = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def folded(odd: np.ndarray, width: int) -> np.ndarray:
    """The parities of every row with cells combined until ``width`` words are left."""
    return np.bitwise_xor.reduce(odd.reshape(len(odd), -1, width), axis=1)


def may_link(n: int, odd: np.ndarray, sizes: np.ndarray, others: np.ndarray, t: float) -> np.ndarray:
    """Which other sets leave room for similarity ``t``, by their parities.

    A cell whose parity differs holds a shingle that only one of the two sets has.
    """
    width = min(len(odd), others.shape[1])
    differ = np.bitwise_count(folded(others, width) ^ folded(odd[None], width)).sum(axis=1, dtype=np.int64)
    return differ <= (1 - t) / (1 + t) * (sizes + n) + 1e-6


def meet(classes: list[int], sizes: np.ndarray, odd: list[bytes], t: float) -> list[tuple[int, int]]:
    """Pairs of classes to join, so that all sets which may be linked are in one class."""
    names, open_ = np.array(classes), np.ones(len(classes), bool)
    if (names == names[0]).all():
        return []
    widths = np.array([len(b) // 8 for b in odd])
    # sets of like size, whose parities have the same width
    alike = [(rows, np.stack([np.frombuffer(odd[i], np.uint64) for i in rows]))
             for rows in (np.flatnonzero(widths == w) for w in np.unique(widths))]
    out = []
    for first in range(len(names)):
        if not open_[first]:
            continue
        waiting = np.flatnonzero(names == names[first]).tolist()
        open_[waiting] = False
        while waiting:
            x = waiting.pop()
            reached = []
            for rows, bits in alike:
                fits = open_[rows] & (np.minimum(sizes[rows], sizes[x]) >= t * np.maximum(sizes[rows], sizes[x]) - 1e-6)
                if fits.any():
                    others = rows[fits]
                    near = may_link(sizes[x], np.frombuffer(odd[x], np.uint64), sizes[others], bits[fits], t)
                    reached += names[others[near]].tolist()
            if reached:
                out += [(int(names[x]), y) for y in set(reached)]
                taken = np.flatnonzero(open_ & np.isin(names, reached))
                open_[taken] = False
                waiting += taken.tolist()
    return out


def meeting_pairs(entries: DataFrame, equal: DataFrame, t: float) -> DataFrame:
    """Pairs (a, b) that connect all sets which share a filed shingle and may be linked.

    Shingles that one set alone has filed are left out first.  Near copies
    share most of their shingles, and mostly with the same sets: shingles with the
    same sets become one before anything is looked up.  A clash of their
    digests would only let more sets meet.
    """
    sharing = Window.partitionBy("shingle")
    met = (entries.repartition("shingle").distinct()
           .withColumns({"sets": F.count("*").over(sharing), "others": F.bit_xor(F.xxhash64("d1")).over(sharing)}))
    met = _stored(met.where("sets > 1").select(F.xxhash64("sets", "others").alias("meeting"), "d1").distinct(), "meetings")
    looked = (met.join(equal.select("d1", "first", "n", "odd"), "d1").select("meeting", "first", "n", "odd")
              .repartition("meeting").sortWithinPartitions("meeting", "first"))

    def connect(batches):
        parent: dict[int, int] = {}

        def find(i: int) -> int:
            while parent.setdefault(i, i) != i:
                parent[i] = i = parent[parent[i]]
            return i

        def join(rows: list[tuple[int, int, bytes]]) -> None:
            if len(rows) > 1:
                ids, sizes, odd = zip(*rows)
                for pair in meet([find(i) for i in ids], np.array(sizes), odd, t):
                    a, b = sorted(map(find, pair))
                    parent[b] = a

        meeting, rows = None, []
        for batch in batches:
            for m, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if m != meeting:
                    join(rows)
                    meeting, rows = m, []
                rows.append(row)
        join(rows)
        pairs = [(a, i) for i in list(parent) if (a := find(i)) != i]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return looked.mapInArrow(connect, "a long, b long")


def texts_of(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with their texts.

    Most texts have no family.  A filter of fixed size over the members' ids
    drops nearly all of those before texts are moved; the join drops the rest.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    maps = members.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / BITMAP_BITS).alias("map")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits"))
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        bits[row["map"]] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    def keep(batches):
        for batch in batches:
            at = batch.column("slot").to_numpy()
            yield batch.select(["id", "text"]).filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return rows.withColumn("slot", slot).mapInArrow(keep, "id long, text string").join(members, "id")


def similar_classes(docs: DataFrame, size: int = 5, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
                    block_shingles: int = BLOCK_SHINGLES, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Every row's ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links."""
    limit = Fraction(str(threshold))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sizes, common = survey(rows, size)
    equal = distinct_sets(sizes)
    families = connected_components(meeting_pairs(file_sets(rows, size, limit, common), equal, float(limit)))

    # of equal sets one is searched, and families of one set need no search
    members = families.join(equal, F.col("node") == F.col("first")).select(
        F.col("node").alias("id"), F.col("component").alias("family"), "n")
    weights = members.groupBy("family").agg(F.sum("n").alias("weight"), F.count("*").alias("sets")).where("sets > 1")
    weights = weights.withColumn("blocks", F.greatest(F.ceil(F.col("weight") / block_shingles),
                                                      F.ceil(F.col("sets") / block_sets)))
    members = members.select("family", "id").distinct().join(weights, "family").select(
        "id", "family", "blocks", F.col("id").alias("class")).checkpoint()
    bins = max(1, -(-(weights.agg(F.sum("weight")).first()[0] or 0) // block_shingles))

    search = _search(limit, size)
    # small families share tasks
    links = texts_of(rows, members.where("blocks = 1")).groupBy(F.pmod(F.xxhash64("family"), F.lit(bins))).applyInArrow(search, FOUND)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.unionByName(_link_blocks(_stored(texts_of(rows, large), "large-families"), search))
    copies = sizes.join(equal, ["n", "d1", "d2"]).select(F.col("first").alias("a"), F.col("id").alias("b"))
    classes = connected_components(copies.unionByName(links.select(F.col("class").alias("a"), F.col("id").alias("b"))))
    return sizes.join(classes, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _link_blocks(sets: DataFrame, search) -> DataFrame:
    """Links inside families that take several blocks."""
    sets = sets.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    inside = sets.groupBy("family", "block").applyInArrow(search, FOUND).checkpoint()
    # one set stands for each class so far: most classes that span blocks join here
    leaders = sets.join(inside.where("id = class").select("id"), "id", "left_semi")
    fewer = F.pmod(F.xxhash64("id"), F.ceil(F.sqrt("blocks")))
    across = leaders.groupBy("family", fewer).applyInArrow(search, FOUND)
    links = inside.unionByName(across).checkpoint()
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("class").alias("b")))
    named = sets.drop("class").join(classes, F.col("id") == F.col("node"), "left").withColumn(
        "class", F.coalesce("component", "id")).drop("node", "component")
    state = named.groupBy("family", "block").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    left, right = state.alias("l"), state.alias("r")
    pairs = left.join(right, F.expr("l.family = r.family and l.block < r.block and not (l.low = l.high and r.low = r.high "
                                    "and l.low = r.low)")).selectExpr("l.family as family", "l.block as first", "r.block as second")
    # every set goes to the pairs that its block is part of
    sides = pairs.selectExpr("family", "first as block", "first", "second").unionByName(
        pairs.selectExpr("family", "second as block", "first", "second"))
    between = named.join(sides, ["family", "block"]).groupBy("family", "first", "second").applyInArrow(search, FOUND)
    return links.unionByName(between)
