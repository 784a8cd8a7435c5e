"""Language identification of whole texts with a linear-chain conditional random field.

Every word of a text gets a language label.  Affix, character n-gram and
lexicon features score each word by itself, learned transitions score the
switch from one word's language to the next one's, and forward-backward gives
the probability of each label at each word.  A text's language is the one
with the largest summed probability, its score that sum's share of the words;
``segments`` lists the runs of words in one language, which matters for
code-switched text.

The field is fitted on a bounded sample: ``most_texts`` texts of each
language, ``PASSAGE`` words from inside each.  Half of the training passages
join two texts, so that the transitions learn what a switch looks like.

Null texts and texts without a letter are ``und`` with score 0 and no
segments.  Repeated rows get equal results, ties go to the first language in
alphabetical order, and an empty table gives an empty result.  Without any
labelled text every result is ``und``.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.samples import per_class_sample
from fleetscope.llm.words import slices

UNDETERMINED = "und"
BUCKET_BITS = 16  # logarithm of the number of slots for character features
PASSAGE = 24  # words of each text that training looks at
LEXICON = 400  # most frequent training words that are features of their own
LABELLED_BYTES = 2 << 20  # bytes of text that are labelled together
WORDS_AT_ONCE = 10_000  # new words whose features are held in memory together


def letters_of(word: str) -> str:
    """The lower-case letters of a word, without marks, digits and signs."""
    word = word.strip(".,").lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def passage_of(text: str) -> list[str]:
    """The words in the middle of a text that training looks at."""
    words = [w for w in map(letters_of, text.split()) if w]
    start = max(0, len(words) // 2 - PASSAGE // 2)
    return words[start:start + PASSAGE]


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(feature slots of all words, the word that each belongs to).

    Features are the runs of one to four characters of ``<word>``, those that
    touch a bracket being affixes, and a word of the lexicon itself.
    """
    codes = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), sizes)
    slots, owners, run = [], [], np.zeros(len(codes), np.uint64)
    for n in range(1, 5):
        run = run[:len(codes) - n + 1] * np.uint64(1_000_003) + codes[n - 1:]
        inside = owner[n - 1:] == owner[:len(run)]
        slots.append((run[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        owners.append(owner[:len(run)][inside])
    frequent = [(i, lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    slots.append(np.array([(1 << BUCKET_BITS) + k for _, k in frequent], np.int64))
    owners.append(np.array([i for i, _ in frequent], np.int64))
    return np.concatenate(slots), np.concatenate(owners)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Label probabilities of every word of many texts.

    ``scores``: word scores of all texts one after another; ``transitions``:
    score of label j after label i; ``lengths``: words of each text.  Step t
    treats the t-th words of all texts that have one, side by side.
    """
    potential = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max()).astype(potential.dtype)
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")  # texts with more than t words
    forward = np.empty_like(potential)
    state = None
    for t in range(longest):
        at = first[:active[t]] + t
        state = potential[at] if state is None else (state[:active[t]] @ move) * potential[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    back = np.ones((len(lengths), potential.shape[1]), potential.dtype)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        both = forward[at] * back[:n]
        forward[at] = both / both.sum(axis=1, keepdims=True)
        ahead = (potential[at] * back[:n]) @ move.T
        back[:n] = ahead / ahead.sum(axis=1, keepdims=True)
    return forward


def _pair_expectations(scores, transitions, texts: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(label probabilities, summed probabilities of neighbouring label pairs) of texts of equal length."""
    labels = scores.shape[1]
    marginal = forward_backward(scores, transitions, np.full(texts, length)).reshape(texts, length, labels)
    # given the marginals of single words, pairs follow from one pass of messages
    potential = np.exp(scores - scores.max(axis=1, keepdims=True)).reshape(texts, length, labels)
    move = np.exp(transitions - transitions.max())
    alpha = np.empty_like(potential)
    beta = np.ones_like(potential)
    alpha[:, 0] = potential[:, 0]
    for t in range(1, length):
        alpha[:, t] = (alpha[:, t - 1] @ move) * potential[:, t]
        alpha[:, t] /= alpha[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        beta[:, t] = (beta[:, t + 1] * potential[:, t + 1]) @ move.T
        beta[:, t] /= beta[:, t].sum(axis=1, keepdims=True)
    pairs = alpha[:, :-1, :, None] * move * (beta[:, 1:] * potential[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return marginal.reshape(-1, labels), pairs.sum(axis=(0, 1))


class LanguageField:
    """The fitted field: feature weights, transition scores, lexicon and labels."""

    def __init__(self, labels: list[str], weights: np.ndarray, transitions: np.ndarray, lexicon: dict[str, int]):
        self.labels, self.weights, self.transitions, self.lexicon = labels, weights, transitions, lexicon

    @classmethod
    def fit(cls, texts: list[tuple[str, str]], rounds: int = 40, step: float = 0.15) -> LanguageField:
        """Fit on (text, language) pairs by gradient ascent on the likelihood of all word labels."""
        labels = sorted({lang for _, lang in texts})
        n, buckets = len(labels), (1 << BUCKET_BITS) + LEXICON
        if not labels:
            return cls([], np.zeros((buckets, 0), np.float32), np.zeros((0, 0), np.float32), {})
        passages = []
        for text, lang in texts:
            words = passage_of(text)
            if words:
                passages.append((labels.index(lang), (words * PASSAGE)[:PASSAGE]))
        half = PASSAGE // 2
        gold = np.repeat([[lang] for lang, _ in passages], PASSAGE, axis=1)
        order = np.random.default_rng(0).permutation(len(passages))
        for a, b in zip(order[:len(order) // 2], order[len(order) // 2:]):
            passages[a][1][half:] = passages[b][1][half:]
            gold[a, half:] = gold[b, 0]
        words = [w for _, passage in passages for w in passage]
        lexicon = {w: i for i, (w, _) in enumerate(Counter(words).most_common(LEXICON))}
        known = {w: i for i, w in enumerate(dict.fromkeys(words))}
        word_of = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        slots, owner = word_features(list(known), lexicon)
        truth = np.eye(n)[gold.ravel()]
        true_pairs = np.zeros((n, n))
        np.add.at(true_pairs, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
        weights, moves = np.zeros((buckets, n)), np.zeros((n, n))
        seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)

        def summed(into: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
            return np.stack([np.bincount(into, values[:, k], size) for k in range(n)], 1)

        for _ in range(rounds):
            scores = summed(owner, weights[slots], len(known))[word_of]
            marginal, pairs = _pair_expectations(scores, moves, len(passages), PASSAGE)
            by_word = summed(word_of, truth - marginal, len(known))
            slope = summed(slots, by_word[owner], buckets) - 1e-2 * weights
            seen_w += slope ** 2
            weights += step * slope / np.sqrt(seen_w)
            slope = true_pairs - pairs - 1e-2 * moves
            seen_m += slope ** 2
            moves += step * slope / np.sqrt(seen_m)
        return cls(labels, weights.astype(np.float32), moves.astype(np.float32), lexicon)

    def word_scores(self, words: list[str]) -> np.ndarray:
        slots, owner = word_features(words, self.lexicon)
        values = self.weights[slots]
        return np.stack([np.bincount(owner, values[:, k], len(words)) for k in range(len(self.labels))],
                        1).astype(np.float32)


class _Labeller:
    """Applies a field to batches, remembering the scores of words met before."""

    def __init__(self, field: LanguageField, most: int = 300_000):
        self.field, self.most = field, most
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1, len(field.labels)), np.float32)  # row 0: no letters

    def _learn(self, chunks: set[str]) -> None:
        new = sorted(chunks - self.known.keys())
        words = list(map(letters_of, new))
        rows = {w: i for i, w in enumerate(filter(None, dict.fromkeys(words)), len(self.scores))}
        fresh = list(rows)
        self.scores = np.vstack([self.scores, *(self.field.word_scores(fresh[i:i + WORDS_AT_ONCE])
                                                for i in range(0, len(fresh), WORDS_AT_ONCE))])
        self.known.update(zip(new, (rows.get(w, 0) for w in words)))

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(label probabilities of every word that has letters, number of such words of each text)."""
        cut = [t.split() if t else [] for t in texts]
        if len(self.known) > self.most:
            self.__init__(self.field, self.most)
        self._learn(set().union(*cut))
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64)
        ends = np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))
        before = np.concatenate([[0], np.cumsum(found > 0)])
        lengths = np.diff(before[np.concatenate([[0], ends])])
        return forward_backward(self.scores[found[found > 0]], self.field.transitions, lengths), lengths


def fit_language_field(docs: DataFrame, text: str = "text", lang: str = "lang", most_texts: int = 400) -> LanguageField:
    """The field learned from ``most_texts`` different texts of every language in ``docs``."""
    usable = docs.where(F.col(text).rlike(r"\p{L}")).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def passages(batches):
        for batch in batches:
            texts = [" ".join(passage_of(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("lang")], ["text", "lang"])

    sample = per_class_sample(usable, "lang", F.col("text"), most_texts).select("text", "lang")
    rows = sample.mapInArrow(passages, sample.schema).collect()
    return LanguageField.fit(sorted((r.text, r.lang) for r in rows))


SEGMENTS = T.ArrayType(T.StructType([T.StructField("first_word", T.IntegerType()),
                                     T.StructField("last_word", T.IntegerType()),
                                     T.StructField("lang", T.StringType())]))


def identify_languages(docs: DataFrame, field: LanguageField, text: str = "text",
                       segments: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and, if asked for, ``segments``; columns of these names are replaced.

    Word numbers in ``segments`` count, from 0, the blank-separated words that hold a letter.
    """
    added = [("lang_pred", T.StringType()), ("score", T.DoubleType())] + [("segments", SEGMENTS)] * segments
    kept = [f for f in docs.schema.fields if f.name not in {n for n, _ in added}]
    rows = docs.select(*[docs[f.name] for f in kept], docs[text].alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = [f.name for f in kept] + [n for n, _ in added]

    def convert(batches):
        labeller = _Labeller(shared.value)
        labels = np.array([*shared.value.labels, UNDETERMINED], object)
        for whole in batches:
            for batch in slices(whole, "__text", LABELLED_BYTES):
                texts = batch.column("__text").to_pylist()
                n = len(labels) - 1
                if n:
                    marginal, lengths = labeller.label(texts)
                else:
                    marginal, lengths = np.zeros((0, 1)), np.zeros(len(texts), np.int64)
                sums = np.zeros((len(texts), max(n, 1)))
                some = np.flatnonzero(lengths)
                firsts = np.cumsum(lengths) - lengths
                if len(some):
                    sums[some] = np.add.reduceat(marginal.astype(np.float64), firsts[some])
                best = np.where(lengths > 0, sums.argmax(axis=1), n)
                score = np.minimum(1.0, sums.max(axis=1) / np.maximum(lengths, 1))
                columns = [batch.column(i) for i in range(len(kept))]
                columns += [pa.array(labels[best], pa.string()), pa.array(score)]
                if segments:
                    columns.append(_runs(marginal.argmax(axis=1) if len(marginal) else np.zeros(0, np.int64),
                                         lengths, labels))
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(convert, T.StructType(kept + [T.StructField(n, t) for n, t in added]))


def _runs(word_labels: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> pa.Array:
    """Runs of equal labels inside each text as an Arrow list of structs."""
    total = int(lengths.sum())
    begins = np.ones(total, bool)
    begins[1:] = word_labels[1:] != word_labels[:-1]
    firsts = np.cumsum(lengths) - lengths
    begins[firsts[lengths > 0]] = True
    start = np.flatnonzero(begins)
    stop = np.append(start[1:], total)[:len(start)]
    owner_first = np.repeat(firsts, lengths)[start] if total else start
    runs = pa.StructArray.from_arrays(
        [pa.array((start - owner_first).astype(np.int32)), pa.array((stop - 1 - owner_first).astype(np.int32)),
         pa.array(labels[word_labels[start]], pa.string())], ["first_word", "last_word", "lang"])
    offsets = np.searchsorted(start, np.append(firsts, total))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), runs)
