"""Language, quality, tokens, leaks, near copies, personal data and secrets on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import bpe, decontaminate, jobs, language, ngram_join, personal_data, quality, secrets
from fleetscope.llm.samples import per_class_sample
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, extra string"
ODD = [None, "", "  \n\t", "1234 !!", "x", "Σίσυφος İstanbul 一二三 ½ é", "a" * 30_000, "word " * 20_000]


def docs(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "src", "kept") for i, t in enumerate(texts)], DOCS)


def words(seed, n, stock=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(stock)}x" for _ in range(n))


# ---------------------------------------------------------------- language

SENTENCES = {"en": "the house and the garden are where they should be with this weather",
             "de": "das haus und der garten sind dort wo sie bei diesem wetter sein sollten",
             "fr": "la maison et le jardin sont exactement comme ils doivent avec ce temps"}


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)
    return language.LanguageField.fit(
        [(" ".join(rng.sample(s.split(), 9)), lang) for lang, s in SENTENCES.items() for _ in range(30)])


def test_code_switched_words_get_their_languages(spark, field):
    mixed = SENTENCES["en"] + " " + SENTENCES["de"]
    row = language.identify_languages(docs(spark, [mixed]), field).first()
    runs = [(s.first_word, s.last_word, s.lang) for s in row.segments]
    assert [r[2] for r in runs] == ["en", "de"]
    assert abs(runs[0][1] - 12) <= 1 and runs[-1][1] == len(mixed.split()) - 1 and 0.4 < row.score < 0.7


def test_odd_texts_have_a_language_or_none(spark, field):
    rows = language.identify_languages(docs(spark, ODD).withColumn("score", F.lit("old")), field).collect()
    assert [r.lang_pred == "und" for r in rows] == [True] * 4 + [False] * 4
    assert all(0 <= r.score <= 1 and r.extra == "kept" for r in rows) and rows[0].segments == []
    assert language.identify_languages(docs(spark, ODD).limit(0), field).count() == 0


def test_without_labels_every_language_is_undetermined(spark):
    empty = language.fit_language_field(docs(spark, ["some text"]))
    assert language.identify_languages(docs(spark, ["some text"]), empty).first().lang_pred == "und"


def test_held_out_languages(spark):
    found = jobs.language_id(spark, data_dir("sf0.01")).where("held_out")
    truth = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


# ---------------------------------------------------------------- quality

def test_held_out_quality(spark):
    found = jobs.quality_scores(spark, data_dir("sf0.01")).where("held_out")
    truth = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.9


def test_quality_of_odd_texts_and_labels(spark):
    table = docs(spark, ODD)
    for labels, expected in (([], {0.5}), ([(4, 1)], {1.0}), ([(4, 0), (5, None)], {0.0})):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        model = quality.fit_quality_model(table, known)
        assert {r.score for r in quality.score_quality(table, model).collect()} == expected


# ---------------------------------------------------------------- tokens

def test_tokens_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    texts = ODD + ["it's <|endoftext|> done", "A\x1cB\x85C"] + [
        "".join(chr(rng.choice([rng.randrange(32, 256), rng.randrange(0x250, 0x3000)])) for _ in range(60))
        for _ in range(200)]
    with open(path, encoding="utf-8") as f:
        coded = bpe.encode_and_decode(docs(spark, texts), f.read()).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    for text, row in zip(texts, coded):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


# ---------------------------------------------------------------- leaks

def test_leaks_with_one_changed_word_and_short_items(spark):
    item = words(5, 60)
    changed = item.split()
    changed[30] = "other"
    texts = [words(6, 80) + " " + item + " end", words(7, 40) + "\n" + " ".join(changed).upper(), words(8, 200),
             " ".join(item.split()[:58]), "just Two words here", *ODD]
    items = spark.createDataFrame([(1, item), (2, "two words"), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs(spark, texts), items).collect()}
    assert set(found) == {(0, 1), (1, 1), (3, 1), (4, 2)}
    assert found[0, 1].first_word == 80 and found[0, 1].similarity == 1 and found[1, 1].similarity > 0.8


# ---------------------------------------------------------------- near copies

def brute_classes(texts, size, threshold):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    name = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 10 * len(a & sets[j]) >= round(10 * threshold) * len(a | sets[j]):
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if n == old else n for n in name]
    return [(i, len(s), name[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size,threshold,blocks", [(3, 0.9, {}), (5, 0.8, {}),
                                                   (3, 0.9, {"block_shingles": 400, "block_sets": 5})])
def test_classes_match_all_pairs(spark, size, threshold, blocks):
    rng = random.Random(size)
    texts = list(ODD[:7])
    for base in range(12):
        root = words(base, rng.choice([4, 12, 25, 60, 150])).split()
        for _ in range(rng.randrange(1, 14)):
            copy = list(root)
            for _ in range(rng.randrange(0, 1 + len(root) // 25)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(9999)}"
            texts.append(" ".join(copy[rng.randrange(2):]))
    found = ngram_join.similar_classes(docs(spark, texts), size, threshold, **blocks)
    assert sorted(map(tuple, found.collect())) == brute_classes(texts, size, threshold)


def test_documents_with_a_common_passage_do_not_meet(spark):
    passage = words(999, 12)
    rows = docs(spark, [f"{words(i, 150)} {passage}" for i in range(320)] + [words(0, 150)]).selectExpr("doc_id as id", "text")
    sizes, common = ngram_join.survey(rows, 5)
    filed = ngram_join.file_sets(rows, 5, Fraction("0.7"), common & False)
    pairs = ngram_join.meeting_pairs(filed, ngram_join.distinct_sets(sizes), 0.7)
    assert [tuple(r) for r in pairs.collect()] == [(0, 320)]


def test_classes_of_an_empty_table(spark):
    assert ngram_join.similar_classes(docs(spark, ["x"]).limit(0)).count() == 0


# ---------------------------------------------------------------- personal data and secrets; all values are made up

def test_context_finds_identifiers_without_a_format(spark):
    known = [f"{words(i, 5)} phone: +1 (555) 010-{1000 + i} {words(i + 50, 5)}" for i in range(12)]
    texts = known + ["my phone: 0171 5550123 please", "version: 0171 5550123 please", *ODD]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, texts)).collect()}
    assert [len(rows[i].base) for i in range(12)] == [1] * 12
    assert [(s.kind, texts[12][s.start:s.end]) for s in rows[12].discovered] == [("phone", "0171 5550123")]
    assert len(rows) == len(texts) and not rows[14].base and not rows[14].discovered


def test_found_identifiers_are_marked_without_a_context_too(spark):
    known = [f"{words(i, 5)} phone: +1 (555) 010-{1000 + i} {words(i + 50, 5)}" for i in range(12)]
    places = ["my phone: 0171 5550123 please", "0171 5550123 begins", "call 0171 5550123",
              "numbers 0171 5550199, 0171 5550123"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, known + places)).collect()}
    for i, text in enumerate(places, 12):
        at = text.index("0171 5550123")
        assert [tuple(s) for s in rows[i].discovered] == [(at, at + 12, "phone")]


def test_contexts_reach_identifiers_without_digits_and_count_plain_words(spark):
    known = [f"{words(i, 5)} {name}: {'abcdefgh'[i]}nna@example.org {words(i + 50, 5)}"
             for i in range(8) for name in ("mail", "note")]
    texts = ["his Mail: anna(at)example.org", "his note: bert(at)example.org", "mail: none"]
    texts += [f"note: {a}{b}ord" for a in "abcd" for b in "efgh"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, known + texts)).collect()}
    assert {i: [tuple(s) for s in r.discovered] for i, r in rows.items() if r.discovered} == {16: [(10, 29, "email")]}


def test_identifiers_of_any_length_are_found(spark):
    known = [f"{words(i, 5)} phone: +1 (555) 010-{1000 + i} {words(i + 50, 5)}" for i in range(12)]
    long = "n" + "0123456789" * 20
    texts = [f"my phone: {long} please", f"{long} begins", "phone: " + "w" * 300]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs(spark, known + texts)).collect()}
    assert {i: [tuple(s) for s in r.discovered] for i, r in rows.items() if r.discovered} == {
        12: [(10, 211, "phone")], 13: [(0, 201, "phone")]}
    same = [personal_data.stand_in(x) for x in ("a1b2c3", "a" * 65, "1" * 65)]
    assert same[0] == "a1b2c3" and [bool(re.search("[^a-z]", x)) for x in same[1:]] == [False, True]


def test_long_chains_of_patterns_are_followed_to_their_end(spark):
    number = lambda step, i: f"0171 55{step}00{i}"
    # every pattern holds a seed, the five numbers of the pattern before and five new ones
    edges = [(f"p{step}: ", "+1 555 010 1000", "phone") for step in range(6)]
    edges += [(f"p{step}: ", number(step + k, i), None if step + k else "phone")
              for step in range(6) for k in (0, 1) for i in range(5)]
    found = personal_data.discover(spark.createDataFrame(edges, "pattern string, value string, kind string"))
    assert {r.value for r in found.collect()} == {number(step, i) for step in range(1, 7) for i in range(5)}


def test_formats_on_edges():
    found = personal_data.find_formats
    assert found("a@b a.b@c.de, 1.2.3.4 1.2.3.400, 4111 1111 1111 1111 +49 (30) 123456") == [
        ("email", 4, 12), ("ip", 14, 21), ("card", 33, 52), ("phone", 53, 68)]
    assert found("") == [] and found("1." * 5000 + "0" * 9000) is not None


def test_secrets_are_told_from_numbers_and_redacted(spark):
    rng = random.Random(9)
    made = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n - 1)) + "7"
    texts = [f'{words(i, 4)} token = "{made(40)}" {words(i, 3)}' for i in range(15)]
    texts += [f"{words(i, 4)} order {rng.randrange(10 ** 15, 10 ** 16)} {words(i, 3)}" for i in range(15)]
    texts += ODD[:6]
    table = docs(spark, texts)
    found = secrets.find_secrets(table, path="source")
    assert {r.doc_id for r in found.where("is_secret").collect()} == set(range(15))
    assert found.where(~F.col("value").rlike("[0-9]")).count() == 0
    clean = {r.doc_id: r for r in secrets.redact(table, found.where("is_secret")).collect()}
    assert clean[3].text == re.sub('"[0-9a-f]{40}"', '"[SECRET]"', texts[3]) and clean[20].text == texts[20]
    assert secrets.find_secrets(table.limit(0)).count() == 0


def test_assigned_values_of_any_length_and_signs_are_secrets(spark):
    # all credentials are made up for this test
    texts = ['password = "hunter2"', 'password = "correct-horse-battery"', 'DB_PASSWORD="S3cr3t!Pass#9"',
             'DB_PASSWORD=S3cr3t!Pass#9, next', '{"password": "a b c", "user": "bob"}', r'{\"token\": \"hunter2\"}',
             "login?lang=en&password=hunter2&user=x", r'pwd = "ab\"cd" x']
    values = ["hunter2", "correct-horse-battery", "S3cr3t!Pass#9", "S3cr3t!Pass#9", "a b c", "hunter2", "hunter2",
              r'ab\"cd']
    plain = ["the password: must be at least eight long", 'password="",user="bob"', "password = ${DB_PASSWORD}",
             *[f"order {10 ** 15 + i} {words(i, 3)}" for i in range(8)]]
    table = docs(spark, texts + plain)
    found = secrets.find_secrets(table).where("is_secret").checkpoint()
    assert [r.value for r in found.orderBy("doc_id").collect()] == values
    clean = [r.text for r in secrets.redact(table, found).orderBy("doc_id").collect()]
    assert clean == [t.replace(v, "[SECRET]") for t, v in zip(texts, values)] + plain


def test_open_quotes_do_not_slow_the_search(spark):
    # made up for this test; every quote opens and none closes
    table = docs(spark, ["token='ab " * 100_000, "token='abc='; x", "token='a b' token='cd"])
    started = time.monotonic()
    found = secrets.find_candidates(table.where("doc_id > 0")).orderBy("doc_id", "start").collect()
    assert [r.value for r in found] == ["abc=", "a b", "cd"]
    warm = time.monotonic()
    assert secrets.find_candidates(table.where("doc_id = 0")).count() == 100_000
    assert time.monotonic() - warm < 20 + warm - started


# ---------------------------------------------------------------- training samples

def test_copies_take_no_places_in_a_sample(spark):
    rows = spark.range(50).select(F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    first = rows.orderBy(F.xxhash64("text")).limit(1)
    copied = rows.unionByName(first.crossJoin(spark.range(100)).drop("id"))
    chosen = [r.text for r in per_class_sample(copied, "lang", F.col("text"), 20).collect()]
    assert len(chosen) == len(set(chosen)) == 20
    assert set(chosen) == {r.text for r in rows.orderBy(F.xxhash64("text")).limit(20).collect()}
