"""Personal data in texts: fixed formats first, then identifiers found by the company they keep.

E-mail addresses, IPv4 addresses, payment cards and phone numbers are matched
by their formats.  These finds are the seeds of a bootstrap: the words before a
seed are a lexical pattern ("phone: ", "card no. "), and patterns and the
identifiers that follow them form a graph.  In every round a pattern's
confidence is the share of its identifiers that are known, an identifier's
that of its patterns together; confident identifiers become known and vouch
for further patterns.  So "phone: 0171 5550123" is found although its format alone proves
nothing, and so is the same number wherever else it stands.

Tokens with five digits or more belong to the graph from the start.  All other
tokens join it behind patterns that would be confident without them: they
count in the pattern's size, and those that look like an identifier, such as
"anna(at)example.org", are marked there.

Offsets count code points, ends are exclusive.  Null and empty texts have no
finds.  Repeated rows each have their own.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs this many different known identifiers and this share of known ones to vouch for others.
LEAST_KNOWN, LEAST_SHARE = 5, 0.5
LONGEST = 64  # characters up to which a value without a format is kept; a digest stands for longer ones
#: Such an identifier has five letters or digits, and a digit or a sign that does not occur in words.
IDENTIFIER = r"^(?=(?:[^\p{L}\p{N}]*[\p{L}\p{N}]){5}).*[^\p{L}\p{M}'’-]"

_IDENTIFIER = regex.compile(IDENTIFIER)
#: Writes a digest in letters alone, so that it does not look like an identifier.
_IN_LETTERS = str.maketrans("0123456789", "ghijklmnop")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a run of digits that fails at its first digit fails at the others too
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")
_UNKNOWN = re.compile(r"[^\s]*[^\W_](?: [0-9][^\s]*[^\W_])*")
#: The last word with the signs behind it, and the word before that.
_BEFORE = re.compile(r"(?:(?<![^\W_])([^\W\d_]{1,24} {1,2}))?(?<![^\W_])([^\W\d_]{1,24})([^\w]{1,4})\Z")


def luhn_valid(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything that a format proves, by start, then kind."""
    found, at = [], text.find("@")
    free = 0  # no later match begins before this
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
            free = match.end()
        at = text.find("@", max(free, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn_valid(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.findall(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _lower(text: str) -> str:
    """``text`` in lower case, with every character at its old place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def patterns_before(text: str, start: int) -> list[str]:
    """The lexical patterns that end at ``start``."""
    before = _BEFORE.search(text[max(0, start - 54):start])
    if not before:
        return []
    earlier, word, signs = before.groups()
    # a single word says enough only when a sign ties it to what follows
    return [_lower(p) for p in [word + signs] * (not signs.isspace()) + [f"{earlier}{word}{signs}"] * bool(earlier)]


def stand_in(value: str) -> str:
    """``value``, or a digest of a long one, which looks like an identifier just when the value does."""
    if len(value) <= LONGEST:
        return value
    digest = hashlib.sha256(value.encode()).hexdigest()
    return "#" + digest if _IDENTIFIER.search(value) else "x" + digest.translate(_IN_LETTERS)


def mentions(text: str, seeds: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds and other digit-bearing tokens with the words before them; the others also without any."""
    out, taken = [], sorted((a, b) for _, a, b in seeds)
    spots = [(a, b, kind) for kind, a, b in seeds]
    at, i, digit = 0, 0, _DIGITS.search(text)
    while digit:
        start = digit.start()
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i < len(taken) and taken[i][0] <= start:
            at = taken[i][1]
        else:
            while start > at and not text[start - 1].isspace() and text[start - 1] not in "=:\"'(":
                start -= 1
            match = _UNKNOWN.match(text, start, taken[i][0] if i < len(taken) else len(text))
            at = max(match.end() if match else 0, digit.end())
            if match and len(_DIGITS.findall(match.group())) >= 5:
                spots.append((start, match.end(), None))
        digit = _DIGITS.search(text, at)
    for start, end, kind in spots:
        out += [{"start": start, "end": end, "kind": kind, "value": stand_in(text[start:end]), "pattern": p}
                for p in patterns_before(text, start) or [None] * (kind is None)]
    return out


def followers(text: str, patterns: list[str]) -> list[dict]:
    """Tokens of any kind, other than seeds, that stand behind one of ``patterns``."""
    low, spots = _lower(text), []
    for pattern in patterns:
        at = low.find(pattern)
        while at >= 0:
            if pattern in patterns_before(text, at + len(pattern)):
                spots.append((at + len(pattern), pattern))
            at = low.find(pattern, at + 1)
    if not spots:
        return []
    taken = sorted((a, b) for _, a, b in find_formats(text))
    starts, ends = [a for a, _ in taken] + [len(text)], [0, *accumulate((b for _, b in taken), max)]
    out = []
    for start, pattern in spots:
        i = bisect_left(starts, start)
        match = _UNKNOWN.match(text, start, starts[i]) if i < len(starts) and ends[i] <= start else None
        if match:
            out.append({"start": start, "end": match.end(), "kind": None, "value": stand_in(match.group()),
                        "pattern": pattern})
    return out


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
_MENTION = pa.struct([*_SPAN, pa.field("value", pa.string()), pa.field("pattern", pa.string())])
SPANS = "array<struct<start int, end int, kind string>>"
MENTIONS = "array<struct<start int, end int, kind string, value string, pattern string>>"


def discover(edges: DataFrame, more: Callable[[list[str]], DataFrame] | None = None,
             most_rounds: int = 100) -> DataFrame:
    """(value, kind) of identifiers without a format that confident patterns vouch for.

    ``edges``: distinct (pattern, value, kind), with a null kind for unknown values.
    ``more`` gives the (pattern, value) that ``edges`` lacks for a list of
    patterns; it is asked once for every pattern that seems confident.
    Rounds go on until one finds nothing new.
    """
    known = edges.where("kind is not null").select("value", "kind").distinct()
    of_pattern = edges.select("pattern", "value").distinct()
    found, asked = known.limit(0), set()

    def confident_patterns() -> DataFrame:
        sizes = of_pattern.groupBy("pattern").agg(F.count("*").alias("size"))
        return (of_pattern.join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("known"))
                .where(F.col("known") >= LEAST_KNOWN).join(sizes, "pattern")
                .withColumn("share", F.col("known") / F.col("size")).where(F.col("share") >= LEAST_SHARE)).checkpoint()

    for _ in range(most_rounds):
        confident = confident_patterns()
        unasked = sorted({r.pattern for r in confident.select("pattern").collect()} - asked) if more else []
        if unasked:
            asked.update(unasked)
            of_pattern = of_pattern.unionByName(more(unasked).select("pattern", "value")).distinct().checkpoint()
            confident = confident_patterns()
        doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-9), 1 - F.col("share")))))
        new = (of_pattern.where(F.col("value").rlike(IDENTIFIER))
               .join(confident, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("confidence"))
               .where(F.col("confidence") >= LEAST_SHARE).groupBy("value")
               .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
               .join(known.select("value"), "value", "left_anti").checkpoint())
        if new.isEmpty():
            return found
        found = found.unionByName(new)
        known = known.unionByName(new)
    raise RuntimeError(f"identifiers were still found after {most_rounds} rounds")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` with ``base`` (finds by format) and ``discovered`` (finds by context), both by start."""
    kind_of_key = docs.schema[key].dataType

    def scan(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                base, near = [], []
                for content in batch.column("text").to_pylist():
                    seeds = find_formats(content or "")
                    base.append([{"kind": k, "start": a, "end": b} for k, a, b in seeds])
                    near.append(mentions(content or "", seeds))
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("digest"), batch.column("id"),
                                                  pa.array(base, pa.list_(_SPAN)), pa.array(near, pa.list_(_MENTION))],
                                                 ["row", "digest", "id", "base", "mentions"])

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", kind_of_key)])
    # equal texts have equal finds, so a digest tells which rows a later scan speaks of
    texts = docs.select(F.md5(text).alias("digest"), F.col(key).alias("id"), F.col(text).alias("text"))
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "*")
    scanned = rows.mapInArrow(scan, f"row long, digest string, id {schema['id'].dataType.simpleString()}, "
                                    f"base {SPANS}, mentions {MENTIONS}").checkpoint()
    each = scanned.select("row", F.inline("mentions"))
    behind = []

    def more(patterns: list[str]) -> DataFrame:
        def follow(batches):
            for whole in batches:
                for batch in slices(whole, "text"):
                    near = [followers(content or "", patterns) for content in batch.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(near, pa.list_(_MENTION))],
                                                     ["digest", "mentions"])

        behind.append(texts.select("digest", "text").mapInArrow(follow, f"digest string, mentions {MENTIONS}")
                      .select("digest", F.inline("mentions")).distinct().checkpoint())
        return behind[-1]

    discovered = discover(each.where("pattern is not null").select("pattern", "value", "kind").distinct(), more)
    spans = F.sort_array(F.collect_set(F.struct("start", "end", "kind")))
    none = F.expr(f"cast(array() as {SPANS})")
    by_row = each.where("kind is null").drop("kind").join(discovered, "value").groupBy("row").agg(spans.alias("listed"))
    out = scanned.join(by_row, "row", "left").withColumn("discovered", F.coalesce("listed", none))
    for places in behind:
        by_text = places.drop("kind").join(discovered, "value").groupBy("digest").agg(spans.alias("followed"))
        out = out.join(by_text, "digest", "left").withColumn("discovered", F.sort_array(F.array_union(
            "discovered", F.coalesce("followed", none)))).drop("followed")
    return out.select(F.col("id").alias(key), "base", "discovered")


def span_line(spans: str) -> str:
    """SQL for ``kind:start:end`` of a sorted span array, joined by commas."""
    return f"concat_ws(',', transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)))"
