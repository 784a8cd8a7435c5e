"""Byte-pair encoding of whole texts and decoding of token ids.

The vocabulary file is a ``tokenizers`` JSON file of the word-end kind, whose
rules drop blanks, cut the text into pieces and spell them in bytes.  Merging
keeps a segment tree over the ranks of adjacent pairs: the root names the
leftmost pair of lowest rank, a merge changes three leaves in logarithmic
time, and the piece is done when no pair can merge.

Null and empty texts have no tokens.  Strings of special tokens inside a text
become their ids.  Rows keep all other columns; results do not depend on the
order or repetition of rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetscope.llm.words import slices

_NEVER = 1 << 62
#: Symbols of the words that are merged side by side.
BATCH_PLACES = 1 << 19
#: So many words of a batch, or fewer, are merged one by one.
FEW_ROWS = 4
_LATIN = [chr(i) for i in range(256)]
_LETTERS = "".join(c for c in _LATIN if c.isalpha())
_NUMBERS = "".join(c for c in _LATIN if c.isnumeric())
#: The pieces of lower-case text below U+0100, as the file's rules cut them.
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\t-\r \x85\xa0{_LETTERS}{_NUMBERS}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PairMerger:
    """Merges the symbols of many words side by side, each word under its own segment tree."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        """``merges``: (left id, right id, id of both together), best rank first."""
        table = np.array(merges, np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        self.rank = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.rank], table[:, 2]

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        """(rank, merged id) of every pair."""
        return dict(zip(self.keys.tolist(), zip(self.rank.tolist(), self.merged[self.rank].tolist())))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank[at], _NEVER)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """The rows of ``symbols`` (-1: none) after every merge; -1 where a symbol went into its left neighbour.

        A row has a power of two of places.  Leaf i of its tree is the rank of
        the pair that begins at place i, followed by i itself, so that the root
        is the leftmost pair of lowest rank.
        """
        count, width = symbols.shape
        symbols = np.hstack([symbols, np.full((count, 1), -1)])  # the place behind the last stands for no neighbour
        tree = np.full((count, 2 * width), _NEVER)
        place = np.arange(width)
        ranks = self._ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(ranks < _NEVER, ranks * width + place, _NEVER)
        level = width
        while level > 1:
            level //= 2
            np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2], out=tree[:, level:2 * level])
        after = np.tile(np.append(place + 1, width), (count, 1))
        before = np.tile(np.append(place - 1, width), (count, 1))
        before[:, 0] = width
        row = np.flatnonzero(tree[:, 1] < _NEVER)
        while len(row) > FEW_ROWS:
            root = tree[row, 1]
            here = root % width
            gone = after[row, here]
            behind, ahead = before[row, here], after[row, gone]
            symbols[row, here] = together = self.merged[root // width]
            symbols[row, gone] = -1
            after[row, here] = ahead
            before[row, ahead] = here
            ranks = self._ranks(together, symbols[row, ahead])
            tree[row, width + gone] = _NEVER
            tree[row, width + here] = np.where(ranks < _NEVER, ranks * width + here, _NEVER)
            ranks = self._ranks(symbols[row, behind], together)
            leaf = np.minimum(behind, width - 1)  # no pair begins at the last place
            tree[row, width + leaf] = np.where(ranks < _NEVER, ranks * width + leaf, _NEVER)
            for node in (width + gone, width + here, width + leaf):
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            row = row[tree[row, 1] < _NEVER]
        for r in row:
            symbols[r] = self._merge_row(symbols[r].tolist(), tree[r].tolist(), after[r].tolist(), before[r].tolist())
        return symbols[:, :-1]

    def _merge_row(self, symbols: list[int], tree: list[int], after: list[int], before: list[int]) -> list[int]:
        """The same merges for a single word, one at a time; a very long word has a batch to itself."""
        width, none = len(tree) // 2, (_NEVER, -1)
        while tree[1] < _NEVER:
            here = tree[1] % width
            gone, behind = after[here], before[here]
            ahead = after[gone]
            together = self.pairs[symbols[here] << 32 | symbols[gone]][1]
            symbols[here], symbols[gone] = together, -1
            after[here], before[ahead] = ahead, here
            changed = [(gone, _NEVER)]
            for place, left, right in ((here, together, symbols[ahead]), (behind, symbols[behind], together)):
                rank = self.pairs.get(left << 32 | right, none)[0] if left >= 0 and right >= 0 else _NEVER
                if place < width:
                    changed.append((place, rank * width + place if rank < _NEVER else _NEVER))
            for place, leaf in changed:
                node = width + place
                tree[node] = leaf
                while node > 1:
                    node >>= 1
                    least = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == least:
                        break
                    tree[node] = least
        return symbols


class WordBpe:
    """Encoder and decoder of one vocabulary file.

    Outside the Latin-1 range the file's own normalizer and pre-tokenizer cut
    the text, so characters are classed as everywhere else the file is used.
    ``packed`` makes the encoder write ids as little-endian unsigned 32-bit
    numbers instead of a line of decimals.
    """

    def __init__(self, definition: str, packed: bool = False, most_words: int = 600_000):
        self.definition, model = definition, json.loads(definition)
        self.vocab = vocab = model["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.merger = PairMerger([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        end = model["model"]["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.byte_ids = np.array([[vocab[letters[b] + e] for b in range(256)] for e in ("", end)])
        self.bytes_of = {c: b for b, c in letters.items()}
        self.special = {t["content"]: str(t["id"]) for t in model["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.packed = packed
        self.words: dict[str, str | bytes] = {}  # the written ids of each known word
        self.most_words = most_words
        self.special_ids = {s: self._written(np.array([int(i)]), [1])[0] for s, i in self.special.items()}

    @cached_property
    def token_of(self) -> dict[str, str]:
        return {str(i): t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}

    @cached_property
    def cutter(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def _learn(self, words: Collection[str]) -> None:
        """Encode new words, those of like length together."""
        words, spelled = list(words), [w.encode() for w in words]
        lengths = np.fromiter(map(len, spelled), np.int64, len(words))
        widths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        order = np.argsort(widths, kind="stable")
        for level in np.unique(widths).tolist():
            width, group = 1 << level, order[widths[order] == level]
            for start in range(0, len(group), step := max(1, BATCH_PLACES // width)):
                part = group[start:start + step]
                here, size = part.tolist(), lengths[part]
                symbols = np.full((len(part), width), -1)
                raw = np.frombuffer(b"".join(map(spelled.__getitem__, here)), np.uint8)
                symbols[np.arange(width) < size[:, None]] = self.byte_ids[0][raw]
                symbols[np.arange(len(part)), size - 1] = self.byte_ids[1][raw[np.cumsum(size) - 1]]
                merged = self.merger.merge(symbols)
                ends = np.cumsum((merged >= 0).sum(axis=1)).tolist()
                self.words.update(zip(map(words.__getitem__, here), self._written(merged[merged >= 0], ends)))

    def _written(self, ids: np.ndarray, ends: list[int]) -> list[str | bytes]:
        """Runs of ids that end before each of ``ends``, each as the encoder writes it."""
        spans = zip([0, *ends], ends)
        if self.packed:
            raw = ids.astype("<u4").tobytes()
            return [raw[4 * a:4 * b] for a, b in spans]
        digits = list(map(str, ids.tolist()))
        return [" ".join(digits[a:b]) for a, b in spans]

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or max(text) < "\u0100":
            return _PIECES.findall(text.lower())
        cut = self.cutter.pre_tokenizer.pre_tokenize_str(self.cutter.normalizer.normalize_str(text))
        return [bytes(map(self.bytes_of.__getitem__, piece)).decode() for piece, _ in cut]

    def encode(self, texts: list[str | None]) -> list[str | bytes]:
        """The ids of every text: in decimal, joined by one space, or packed."""
        cut = []
        for text in texts:
            if text and self.specials is not None and any(s in text for s in self.special):
                cut.append([(p, None) if p in self.special else ("", self._pieces(p))
                            for p in self.specials.split(text) if p])
            else:
                cut.append([("", self._pieces(text))] if text else [])
        if len(self.words) > self.most_words:
            self.words.clear()
        self._learn(set().union(*[pieces for parts in cut for _, pieces in parts if pieces]) - self.words.keys())
        known, gap = self.words.__getitem__, b"" if self.packed else " "
        return [gap.join(filter(None, [self.special_ids[s] if s else gap.join(map(known, pieces)) for s, pieces in parts]))
                for parts in cut]

    def decode(self, ids: str) -> str:
        """The tokens of a line of ids, joined by one space as the vocabulary names no other decoder."""
        return " ".join(map(self.token_of.__getitem__, ids.split()))


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """``docs`` with a line of token ids, their number (``n_tokens``) and the text decoded from them.

    ``definition`` is the content of the vocabulary file.  A column of ``docs``
    that has the name of a new one is replaced.
    """
    added = [(ids, T.StringType()), ("n_tokens", T.LongType()), (decoded, T.StringType())]
    kept = [f for f in docs.schema.fields if f.name not in {n for n, _ in added}]
    source = docs.schema.fieldNames().index(text)
    rows = docs.select(*[docs[f.name] for f in kept], docs[docs.columns[source]].alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def convert(batches):
        model = WordBpe(shared.value)  # freed with the task: workers live on and may need the memory for other work
        for whole in batches:
            for batch in slices(whole, "__text"):
                lines = model.encode(batch.column("__text").to_pylist())
                columns = [batch.column(i) for i in range(len(kept))]
                columns += [pa.array(lines, pa.string()),
                            pa.array([line.count(" ") + 1 if line else 0 for line in lines], pa.int64()),
                            pa.array([model.decode(line) for line in lines], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [n for n, _ in added])

    schema = T.StructType(kept + [T.StructField(n, t) for n, t in added])
    return rows.mapInArrow(convert, schema)
