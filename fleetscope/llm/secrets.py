"""Finds credentials in texts and removes false alarms with a random forest.

Candidates are long tokens that hold a digit, and every value assigned to a
credential's name, whatever its length and signs.  Each is described by its
length, its character transitions, how much of it ordinary words cover, the
path of its document and the words beside it; a random forest trained on
labelled findings then tells credentials from hashes, card numbers and other
long tokens.  Everything runs as DataFrame expressions and Spark ML.

Null and empty texts have no candidates.  A token that occurs several times is
judged at each place.  Repeated rows give repeated findings.  If the labelled
findings all have one label, every finding gets it; without any, probability
0.5.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.samples import per_class_sample

NEAR = 40  # characters beside a candidate that are looked at
DICTIONARY_WORDS = 2000  # most frequent words beside candidates that count as ordinary
MOST_LABELLED = 5000  # labelled findings of each label that the forest is trained on

SECRET_WORDS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|credential|auth|bearer|private)"
#: A credential's name, perhaps with an ending and a type, and the sign that assigns a value to it.
ASSIGNMENT = (SECRET_WORDS + r"""(key|[0-9]{1,3}|[_-]\w{0,20})?[\\"'\]]{0,3}(\s{0,2}:\s{0,2}\w{1,20})?"""
              r"""\s{0,20}[:=][=>]?\s{0,20}(\"{3}|'{3}|\\?["'`])?""")
#: A quoted value ends at its own quote, any other at a blank, closing signs or the next assignment.
ASSIGNED_VALUE = (
    r"""(?<=[:=>\s"'`])(?!["'`\\]|(?<!["'`])\s|(?<=[:=])[=>])(?<=[:=>]\s{0,20}(\"{3}|'{3}|\\?["'`])?)"""
    rf"""(?<={ASSIGNMENT})"""
    r"""((?<=(?<escaped>\\["']))[^\n]+?(?=\k<escaped>)"""
    # a quote without an end is given up at the next one that opens, or long lines would be searched over and over
    r"""|(?<=(?<quote>["'`]))((?![:=][=>]?\s{0,20}\k<quote>\w)[^\n])+?(?<!(?<!\\)\\)(?=\k<quote>(?!\w))"""
    r"""|[^\s"'`]\S*?(?=[.,;)\]}>"'`]{0,8}(\s|\z)|[&;,][\w.-]{1,40}=))""")
#: A token of at least twelve characters with a digit; it begins where the token does.
LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
CANDIDATE = f"{ASSIGNED_VALUE}|{LONG_TOKEN}"
#: Values that stand for a credential without being one: types, empty values, variables, calls, masks.
STAND_IN = (r"(?i)^(str|string|text|null|nil|none|true|false|undefined|required|optional|changeme|[x*.]+|<[^>]*>|"
            r"\$\{?\w+\}?|\{\{.*\}\}|%\w+%|[a-z_][\w.]*[(\[].*)$")
HARMLESS_WORDS = r"(?i)(sha-?\d*|md5|commit|checksum|digest|uuid|version|isbn|order|card|phone|example|invoice)"
TEST_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/|\.lock|\.min\.)"
#: Prefixes that key issuers reserve for their credentials.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^xox[abprs]-|^[sr]k_live_|^AIza[A-Za-z0-9_-]{35}$"

FEATURES = ("length", "transitions", "digit_share", "upper_share", "distinct_share", "hex", "vowel_turns", "coverage",
            "test_path", "assigned", "quoted", "secret_word", "harmless_word", "stand_in", "in_sentence")


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """Every candidate: ``key``, ``path``, ``start`` and ``end`` (code points), ``value``, and the text beside it."""
    place = F.col(path).cast("string") if path else F.lit(None).cast("string")
    rows = docs.select(F.col(key), place.alias("path"), F.col(text).alias("__text")).where(
        F.col("__text").rlike(CANDIDATE))
    # what lies between the candidates gives both their neighbours and their places
    parts = rows.select(key, "path", F.regexp_extract_all("__text", F.lit(CANDIDATE), 0).alias("values"),
                        F.split("__text", CANDIDATE, -1).alias("gaps"))
    each = parts.select(key, "path", "values", F.transform("gaps", lambda g: F.length(g)).alias("sizes"),
                        F.transform("gaps", lambda g: F.right(g, F.lit(NEAR))).alias("before"),
                        F.transform("gaps", lambda g: F.left(g, F.lit(NEAR))).alias("after"))
    starts = F.expr("""aggregate(sequence(0, size(values) - 1), named_struct('at', 0, 'starts', cast(array() as array<int>)),
        (a, i) -> named_struct('at', a.at + sizes[i] + length(values[i]), 'starts', array_append(a.starts, a.at + sizes[i])),
        a -> a.starts)""")
    found = each.withColumn("starts", starts).select(
        key, "path", "before", "after", "starts", F.posexplode("values").alias("i", "value"))
    return found.select(key, "path", F.expr("starts[i]").alias("start"),
                        F.expr("starts[i] + length(value)").alias("end"), "value",
                        F.expr("before[i]").alias("before"), F.expr("after[i + 1]").alias("after"))


def _count(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)).cast("double")


def frequent_words(candidates: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters or more beside the candidates."""
    words = candidates.select(F.explode(F.regexp_extract_all(F.lower(F.concat("before", F.lit(" "), "after")),
                                                             F.lit(r"\b[a-z]{4,}\b"), 0)).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most)
    return [r.word for r in top.collect()]


def _in_sentence() -> Column:
    """Whether the value is a plain word without quotes and further words follow, as in "password: must be long"."""
    return (F.col("value").rlike("^[A-Za-z]?[a-z]*$") & ~F.col("before").rlike("[\"'`]$")
            & F.col("after").rlike("^,? [a-z]+[ .,]"))


def describe(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """``candidates`` with the forest's features."""
    value, size = F.col("value"), F.length("value").cast("double")
    runs = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{4,}"), 0)
    ordinary = F.filter(runs, lambda w: F.array_contains(F.lit(dictionary), w)) if dictionary else F.array()
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return candidates.withColumns({
        "length": size,
        "transitions": _count(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") / size,
        "digit_share": _count(value, "[0-9]") / size,
        "upper_share": _count(value, "[A-Z]") / size,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
        "hex": flag(value.rlike("^[0-9a-f]+$")),
        "vowel_turns": _count(value, "(?i)[aeiou][b-df-hj-np-tv-z]") / size,
        "coverage": F.aggregate(ordinary, F.lit(0), lambda a, w: a + F.length(w)) / size,
        "test_path": flag(F.col("path").rlike(TEST_PATHS)),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        "quoted": flag(F.col("before").rlike("[\"']$")),
        "secret_word": flag(F.col("before").rlike(SECRET_WORDS + r"\W{0,6}$")),
        "harmless_word": flag(F.col("before").rlike(HARMLESS_WORDS + r"\W{0,6}$")),
        "stand_in": flag(value.rlike(STAND_IN)),
        "in_sentence": flag(_in_sentence()),
    })


def label_by_format(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``label`` 1 or 0 where the format settles the matter, else null.

    Issued prefixes and values assigned to a credential's name are secrets;
    plain numbers and tokens called a checksum, version or the like are not,
    nor are stand-ins and words of a sentence.  A bare word without quotes
    settles nothing.
    """
    value, before = F.col("value"), F.col("before")
    assigned = before.rlike(ASSIGNMENT + "$") & (before.rlike("[\"'`]$") | value.rlike("[^A-Za-z]"))
    harmless = value.rlike("^[0-9-]+$") | before.rlike(HARMLESS_WORDS + r"\W{0,6}$")
    return candidates.withColumn("label", F.when(value.rlike(ISSUED), 1).when(value.rlike(STAND_IN) | _in_sentence(), 0)
                                 .when(assigned, 1).when(harmless, 0))


def judge(candidates: DataFrame, labelled: DataFrame, trees: int = 20, depth: int = 6) -> DataFrame:
    """``candidates`` with the ``probability`` that each is a secret, learned from ``labelled`` findings.

    ``labelled`` has the columns of ``candidates`` and a 0/1 ``label``; null labels are left out.
    """
    dictionary = frequent_words(candidates)
    usable = labelled.where("label is not null")
    order = F.concat_ws("\n", "value", "before", "after")
    sample = per_class_sample(describe(usable, dictionary).select(*FEATURES, "label", order.alias("place")), "label",
                              F.col("place"), MOST_LABELLED).checkpoint()
    labels = [r.label for r in sample.select("label").distinct().collect()]
    described = describe(candidates, dictionary)
    if len(labels) < 2:
        probability = F.lit(float(labels[0]) if labels else 0.5)
        return described.drop(*FEATURES).withColumn("probability", probability)
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, probabilityCol="chances").fit(
        gather.transform(sample))
    judged = forest.transform(gather.transform(described))
    return judged.select(*candidates.columns, vector_to_array("chances")[1].alias("probability"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None,
                 labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate in ``docs`` with its ``probability`` and the verdict ``is_secret``.

    Without ``labelled`` findings the forest learns from those whose format settles their label.
    """
    candidates = find_candidates(docs, key, text, path).checkpoint()
    judged = judge(candidates, label_by_format(candidates) if labelled is None else labelled)
    return judged.withColumn("is_secret", F.col("probability") >= 0.5)


def redact(docs: DataFrame, secrets: DataFrame, key: str = "doc_id", text: str = "text",
           mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; ``secrets`` holds ``key``, ``start`` and ``end``."""
    spans = secrets.groupBy(key).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("__spans"))
    kept = F.transform(F.sequence(F.lit(0), F.size("__spans")), lambda i: F.substring(
        F.col(text), F.coalesce(F.get("__spans", i - 1)["end"], F.lit(0)) + 1,
        F.coalesce(F.get("__spans", i)["start"], F.length(text)) - F.coalesce(F.get("__spans", i - 1)["end"], F.lit(0))))
    clean = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(F.array_join(kept, mark))
    return docs.join(spans, key, "left").withColumn(text, clean).select(docs.columns)
