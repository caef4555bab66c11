"""Vectors, pages, archives, URL rules and shards against brute force."""

import hashlib
import random

import numpy as np

from clickfold.llm.html_text import extract_text, parse, site_templates, text_of
from clickfold.llm.sharding import cut_into_shards, document_order, hilbert_index, text_bytes
from clickfold.llm.url_filters import RULES, judge_urls, rule_table
from clickfold.llm.vector_search import top_k_inner_product
from clickfold.llm.web_archive import find_captures, read_records, url_key, write_archives


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-900, 900, (400, 16))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (900, None), (901, [1, None])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k_inner_product(table, table.vec_id % 10 == 0, 5).collect()}
    want = set()
    for q in range(0, 400, 10):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert top_k_inner_product(table.limit(0), table.vec_id > 0).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    path = cells[np.argsort(hilbert_index(cells, 3))]
    assert np.abs(np.diff(path, axis=0)).sum(axis=1).tolist() == [1] * 511


def test_shards_are_even_and_keep_every_row(spark):
    rows = [(i % 90, None if i % 9 == 0 else "x" * (i % 50), None if i % 7 == 0 else "en", "s", i) for i in range(101)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot long")
    placed = cut_into_shards(documents, document_order(text_bytes()), 7).collect()
    sizes = [sorted(r.slot for r in placed if r.shard == s) for s in range(7)]
    assert all(x == list(range(len(x))) and len(x) in (14, 15) for x in sizes) and len(placed) == 101
    assert cut_into_shards(documents.limit(0), document_order(text_bytes()), 7).count() == 0


def test_main_text_without_templates(spark):
    def page(i):
        body = f"<h1>Title {i}</h1><p>First &amp; <b>second {i}<br>third</p><div class='box'>Sign up now</div><ul><li>One<li>Two</ul>"
        return f"<head><title>T</title></head><nav>Menu</nav><div class='top x'>All our sites</div><article>{body}</article><footer>F</footer>"

    rows = [(i, "http://a.example/", "a.example", page(i)) for i in range(10)] + [(90, None, "", None), (91, "u", "", "<p>Alone</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, html string")
    got = {r.page_id: r.text for r in extract_text(pages, site_templates(pages)).collect()}
    assert got == {i: f"Title {i} First & second {i} third One Two" for i in range(10)} | {90: "", 91: "Alone"}


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(4)
    shared = "é" * 600
    rows = [(i, f"http://h{rng.randrange(9)}.example/p{i % 40}?q=1", shared if i % 3 == 0 else f"{i} " + "x" * rng.randrange(2000)) for i in range(700)]
    rows += [(800, None, None), (801, "no scheme", ""), (802, "http://Ü.example/\r\nX: y", "<p>")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc")
    directory = write_archives(pages, folder)
    captures = find_captures(pages.select(url_key(pages.url).alias("key")), directory, folder)
    records = {r.page_id: r for r in read_records(captures, folder).collect()}
    assert len(records) == captures.count() == len(rows)
    for i, url, html in rows:
        data, r = (html or "").encode(), records[i]
        assert (r.payload_bytes, r.payload_digest, r.url) == (len(data), hashlib.sha1(data).hexdigest(), url or "")
        revisit = html == shared and i != 699
        assert (r.record_type, r.refers_to) == (("revisit", 699) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == data


def test_longest_url_rule_decides(spark):
    urls = ["http://a.example.net/en/x", "http://EXAMPLE.net/fr", "http://example.com/de/?q", "http://x.org/fr/", "http://anet/", "http://net", None, "x"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.rule, r.verdict) for r in judge_urls(table, rule_table(spark, RULES)).collect()}
    assert got == {urls[0]: ("example.net/en/", "allow"), urls[1]: ("net/", "block"), urls[2]: ("example.com/de/", "block"), urls[3]: ("org/fr/", "allow")}


def test_names_inside_an_article_do_not_delete_its_text():
    page = ("<div id='site-header'>Site</div><article><div class='article-header'><h1>Title</h1></div><h2 id='related-work'>Related work</h2>"
            "<section id='search-methods'>Methods</section><div class='box share'>Share this</div></article>")
    assert text_of(parse(page), set()) == "Title Related work Methods"


def test_only_blocks_part_words():
    page = ("<article><p>long<wbr>word, a<script>x()</script>b, i<img src='x'>j and <span class='notice'>this notice</span></p>"
            "<ul><li>One<li>Two</ul>line<br>line</article>")
    assert text_of(parse(page), set()) == "longword, ab, ij and this notice One Two line line"


def test_pages_may_have_a_column_named_template(spark):
    pages = spark.createDataFrame([(1, "u", "h", "<p>Text</p>", 5)], "page_id long, url string, host string, html string, template int")
    assert [r.text for r in extract_text(pages, site_templates(pages)).collect()] == ["Text"]
    assert extract_text(pages.limit(0), site_templates(pages.limit(0))).collect() == []
