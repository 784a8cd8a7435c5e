"""URL rules, WARC archives and vector search on small made-up rows."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import url_rules, vector_search, warc
from fleetscope.llm.url_rules import Rule


def test_longest_rule_wins_on_host_and_subdomains(spark):
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("block", "shop.net", "/*/cart")]
    cases = {"https://Blog.Example.org/es/4?q=/x": ("blog.example.org", "/es/4", "example.org/es/", "block"),
             "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
             "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
             "http://example.org": ("example.org", "", None, "allow"),
             "http://shop.net/a/b/carts": ("shop.net", "/a/b/carts", "shop.net/*/cart", "block"),
             "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, rule string")
    for r in url_rules.judge_urls(pages, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é<p>" * 40_000
    html = [None, "", "short", "short", long, long, "b" * 99, "b" * 99, "c" * 100, "c" * 100, "c" * 100]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x\r\n", h, 0) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, size int")
    archives = warc.write_archives(pages, str(tmp_path / "warc"))
    rows = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert sorted(rows) == list(range(len(html)))
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = html.index(h) if len(data) >= 100 else i
        assert rows[i].payload_digest == hashlib.sha256(data).hexdigest() and rows[i].payload_bytes == len(data)
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert rows[i].payload is None if first != i else bytes(rows[i].payload) == data
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_damaged_archives_are_refused():
    class Kept(io.BytesIO):
        def close(self):
            pass

    stream = Kept()
    writer = warc.ArchiveWriter(stream)
    payload = b"payload"
    record = warc.build_record(7, "http://a.example/", payload, 7, hashlib.sha256(payload).hexdigest(), None)
    writer.add(record)
    writer.close()
    data = stream.getvalue()
    assert [warc.parse_record(r)["record_id"] for r in warc.read_records(io.BytesIO(data))] == [7]
    with pytest.raises(warc.WarcError):
        list(warc.read_records(io.BytesIO(data[:-3])))
    for broken in (record.replace(b"payload\r\n", b"paylord\r\n"), record[:-1], record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(warc.WarcError):
            warc.parse_record(broken)


@pytest.mark.parametrize("block_rows", [8192, 60])
def test_top_products_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(4)
    data = rng.integers(-40, 40, (300, 6))
    data[100:140] = data[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(1000, None), (1001, [float("nan")] * 6), (1002, [1.0, None] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_by_product(table, F.col("vec_id") % 50 == 0, block_rows=block_rows).collect()
    expected = []
    for q in range(0, 300, 50):
        scores = data @ data[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    few = vector_search.nearest_by_product(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert vector_search.nearest_by_product(table.limit(0), F.lit(True)).count() == 0
