"""Fill-in-the-middle texts, packed sequences and hard negatives against plain loops on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import hard_negatives, jobs, middle, packing

DOCS = "doc_id long, text string, form string, extra string"
ODD = [None, "", "\n", "\n\n\nx", "one line", "ends\n", "a\nb\nc", "ü–\n€ 😀\r\nz. Why? So!\n", "has <S> inside\nx",
       "< P><\n<S\n>", "x" * 200_000, "line\n" * 30_000, "a\nb\nc"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "old", "kept") for i, t in enumerate(texts)], DOCS)


# ---------------------------------------------------------------- fill in the middle

def test_ranks_count_codes_before_any_place():
    codes = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = middle.WaveletMatrix(codes, 2), np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for code in range(4):
        assert matrix.rank(code, at).tolist() == [int((codes[:i] == code).sum()) for i in at]
    assert middle.WaveletMatrix(codes[:0], 2).rank(3, np.array([0])).tolist() == [0]


def rearranged(doc_id, text):
    """(units, form, prefix and middle length, output) by the plain rule."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted([h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_between_lines_and_can_be_restored(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("ab é\n") for _ in range(rng.randrange(60))) for _ in range(300)]
    moved = middle.fill_in_middle(docs(spark, texts)).withColumn(
        "restored", middle.restored_text(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in moved.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(i, text)
        assert r.restored == (text or "") and r.extra == "kept"


def test_sentences_rates_and_markers(spark):
    table = docs(spark, ["One. Two? Three!\nFour"] * 200)
    assert {r.n_units for r in middle.fill_in_middle(table, unit="sentence").collect()} == {5}
    forms = [r.form for r in middle.fill_in_middle(table, rate=30, suffix_first=0).collect()]
    assert set(forms) == {"plain", "psm"} and 30 <= forms.count("psm") <= 90
    assert middle.fill_in_middle(table.limit(0)).count() == 0
    keyless = middle.fill_in_middle(table.limit(1).withColumn("doc_id", F.lit(None).cast("long"))).first()
    assert keyless.doc_id is None and keyless.form in ("psm", "spm")
    with pytest.raises(ValueError):
        middle.fill_in_middle(table, markers=middle.Markers("|a|", "|b|", "|c|"))


# ---------------------------------------------------------------- packing

@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=80))
def test_a_plan_gives_every_piece_room_of_its_own(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    numbers, filled = defaultdict(set), defaultdict(list)
    for length, first, count, each, sequence, place in packing.plan_sequences(counts, 60):
        for i in range(count):
            assert first + i not in numbers[length]
            numbers[length].add(first + i)
            filled[sequence + i // each].append((place + i % each * length, length))
    assert {n: len(x) for n, x in numbers.items()} == counts
    for parts in filled.values():
        end = 0
        for place, length in sorted(parts):
            assert place == end
            end += length
        assert end <= 60
    assert len(filled) <= 1 + sum(lengths) * 3 // 120 + sum(3 * n > 60 for n in lengths)


def test_a_plan_matches_large_pieces_and_fills_their_gaps():
    # 70+30 and 60+40 of 100 fit exactly; 45 and 35 share one sequence with both tens
    plan = packing.plan_sequences({70: 1, 30: 1, 60: 1, 40: 1, 45: 1, 35: 1, 10: 2}, 100)
    assert max(s + (n - 1) // each for _, _, n, each, s, _ in plan) == 2
    # the plan does not grow with the number of pieces
    counts = {n: 10 ** 9 + n for n in range(1, 4097)}
    assert len(packing.plan_sequences(counts, 4096)) < 60_000


def test_packed_tokens_are_those_of_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    texts = ODD + ["some words of a text " * n for n in range(0, 300, 7)]
    folder = spark.conf.get("spark.sql.warehouse.dir") + "/packing-test"
    packed = packing.pack_documents(docs(spark, texts), definition, folder, capacity=500)
    rows = packed.orderBy("doc_id", "piece").collect()
    found = defaultdict(bytes)
    for r in rows:
        assert r.start == len(found[r.doc_id]) // 4 and r.length == len(r.token_ids) // 4 <= 500
        found[r.doc_id] += r.token_ids
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {r.sequence_id: r for r in packing.filled_sequences(packed).collect()}
    assert sum(s.length for s in sequences.values()) == sum(r.length for r in rows)
    for r in rows:
        s = sequences[r.sequence_id]
        assert len(s.token_ids) == 4 * s.length <= 2000
        assert s.token_ids[4 * r.offset:4 * (r.offset + r.length)] == r.token_ids
    assert len(sequences) <= 1 + sum(r.length for r in rows) / 500 * 1.02


def test_packing_of_repeated_rows_and_of_nothing(spark):
    ids = b"\1\0\0\0" * 3
    pieces = spark.createDataFrame([(1, 0, 0, 3, ids)] * 5, "key long, piece int, start long, length long, token_ids binary")
    rows = packing.pack_pieces(pieces, 7).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5 and len({r.sequence_id for r in rows}) == 3
    assert packing.pack_pieces(pieces.limit(0), 7).count() == 0
    with pytest.raises(ValueError):
        packing.pack_pieces(pieces, 2)


# ---------------------------------------------------------------- hard negatives

def mined(rows, positives=5, negatives=3):
    """Hard negatives by comparing every anchor with every row."""
    usable = [(i, x, v) for i, x, v, _ in rows if x is not None and v is not None and all(c is not None and abs(c) < 1e9 for c in v)]
    out = []
    for a, label, v in usable:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(v, w)), i, x) for i, x, w in usable if i != a and len(w) == len(v))
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            hard = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [10_000, 60])
def test_hard_negatives_equal_those_of_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (4, 20))
    rows = [(i, int(rng.integers(3)), (centres[rng.integers(4)] + rng.integers(-9, 9, 20)).astype(float).tolist(), "x")
            for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2], "copy") for i in range(60)]  # ties
    rows += [(500, None, [1.0] * 20, "x"), (510, 1, None, "x"), (520, 1, [None] * 20, "x"), (530, 1, [float("nan")] * 20, "x"),
             (540, 1, [3.0, 4.0], "x"), (541, 1, [3.0, 4.0], "x"), (542, 2, [2.0, 4.0], "x"), (550, 2, [0.0] * 20, "x"), (560, 1, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, rank string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == mined(rows)


def test_hard_negatives_of_text_labels_and_of_nothing(spark):
    table = spark.createDataFrame([(0, "a", [10.0]), (1, "a", [10.0]), (2, "b", [8.0]), (3, "b", [-1.0])],
                                  "vec_id long, label string, embedding array<double>")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 100, 80)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_jobs_cover_their_tables(spark, tmp_path):
    docs(spark, ODD).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.middle_round_trip(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD)}
    packed = jobs.packed_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(len(ODD)))
    assert next(r.ids_crc32 for r in packed if r.doc_id == 0) == zlib.crc32(b"\1\0\0\0")
