"""Page text, archives, grades and quotations on made-up rows."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import grade_model, quotations, site_templates, web_archive

PAGES = "page_id long, url string, html string, text string"


def _page(body):
    return f"<!DOCTYPE html><html><head><title>T</title></head><body>{body}</body></html>"


def test_article_without_what_surrounds_it(spark):
    full = _page(
        "<header>Site</header><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><header><h1>A &amp; B</h1></header><p>One  <b>two</b>\n three<br>four<p>Five<div class=ad>Buy</div>"
        "<script>var t='</p>';</script><section id=comments><p>Nice!</p></section></article>"
        "<aside>Side</aside><form><p>Name</p></form><footer>End</footer>"
    )
    odd = [full, None, "", "plain &lt;text&gt;", "<p>open <b>tags", "<article><p>x</article", full]
    docs = spark.createDataFrame([(i, "http://a.example/x", h, "clashes") for i, h in enumerate(odd)], PAGES)
    got = [r.text for r in site_templates.extract(docs).orderBy("page_id").collect()]
    assert got == ["A & B\n\nOne two three four\n\nFive", "", "", "plain <text>", "open tags", "x", "A & B\n\nOne two three four\n\nFive"]
    assert site_templates.extract(docs.limit(0)).count() == 0


def test_elements_that_a_site_repeats_go(spark):
    rows = [(i, f"http://a.example/{i}", _page(f"<div>Our offers today</div><div><p>Article number {i} is this one.</p></div>"), "") for i in range(9)]
    rows += [(i, f"http://b.example/{i}", _page("<div><p>The same article each time.</p></div>"), "") for i in range(10, 19)]
    got = {r.page_id: r.text for r in site_templates.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Article number {i} is this one." for i in range(9)} | {i: "The same article each time." for i in range(10, 19)}


def test_repeated_text_longer_than_the_article_goes(spark):
    notice = "This made-up notice says at length what readers may do with the pages of this site. " * 5
    rows = [(i, f"http://a.example/{i}", _page(f"<div>{notice}</div><div><p>Article number {i}.</p></div>"), "") for i in range(9)]
    got = {r.page_id: r.text for r in site_templates.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Article number {i}." for i in range(9)}


def test_main_part_is_the_longest():
    # Made-up pages.
    story, cards = "<p>The long story of the page.</p><p>It goes on.</p>", "<article>Card 1</article><article>Card 2</article>"
    want = "The long story of the page.\n\nIt goes on."
    for body in (f"<main>{story}{cards}</main>", f"<div>{story}</div>{cards}", f"<main>Hello</main><div>{story}</div>{cards}"):
        assert site_templates.main_part(site_templates.Page(_page(body)).blocks).removeprefix("Hello\n\n") == want
    headed = f"<div>Offers</div><main><header><h1>Headline</h1></header><article>{story}</article></main>"
    assert site_templates.main_part(site_templates.Page(_page(headed)).blocks) == f"Headline\n\n{want}"


def test_articles_in_frames_and_beside_long_text():
    # Made-up pages.
    story = "<p>The story of the page, told at some length.</p><p>It goes on.</p>"
    want = "The story of the page, told at some length.\n\nIt goes on."
    menu = "<nav>Menu</nav><div class='ad ad-300x250'>Buy this now</div>"
    for body in (
        f"<div class='layout with-sidebar'>{menu}<article>{story}</article><div class=sidebar>Links</div></div>",
        f"<div class=sidebar-layout><div class='page-wrapper sidebar'>{menu}<article>{story}</article></div></div>",
        f"<form action=/>{menu}<article>{story}</article></form>",
        f"<form action=/>{menu}<div>{story}</div></form>",
        f"<article>{story}</article><div>{'Words beside the only article. ' * 9}</div>",
        f"<article>{story}</article><section id=comments><article class=comment>{'I do not agree. ' * 9}</article></section>",
        f"<article>{story}</article><aside><article>{'Another story. ' * 9}</article></aside>",
    ):
        assert site_templates.main_part(site_templates.Page(_page(body)).blocks) == want, body
    inner = "<h2 id='social-policy'>Policy</h2><section class='related-work'><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p></section>"
    assert site_templates.main_part(site_templates.Page(_page(f"<article>{inner}</article>")).blocks) == "Policy\n\nLet x=2 hold."


def test_deep_nesting_takes_linear_time():
    n = 20_000
    page = site_templates.Page("<div>" * n + "deep" + "</div>" * n)
    assert page.blocks == [(n, "deep", 0)] and len(page.elements) == n


def test_repeated_text_on_few_pages_of_a_large_host_goes(spark):
    rows = [(i, f"http://a.example/{i}", _page(("<div>Section news</div>" if i < 6 else "") + f"<div><p>Article number {i}.</p></div>"), "") for i in range(700)]
    got = {r.page_id: r.text for r in site_templates.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Article number {i}." for i in range(700)}


def test_archives_round_trip(spark):
    page = _page("x" * 200)
    rows = [(5, "http://www.a.example/p?q=1", page), (3, "https://a.example/ü\tx", page), (9, None, None), (10, "not a url", "short"), (11, "http://[bad", "short"), (12, "http://b.example", page)]
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in web_archive.read_records(web_archive.captures(index)).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers_to = 3 if html == page and page_id != 3 else None
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), sha256(data).hexdigest(), refers_to)
        assert row.record_type == ("response" if refers_to is None else "revisit")
        assert row.payload == (data if refers_to is None else None)
    found = web_archive.captures(index, ["http://www.a.example/p?q=1", "http://missing.example/"]).collect()
    assert [r.page_id for r in found] == [5]


def test_archived_pages_without_an_id(spark):
    rows = [(None, None, "y" * 200), (4, "http://a.example", "y" * 200), (None, "http://a.example", "z" * 200), (None, None, "z" * 200)]
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    records = web_archive.read_records(web_archive.captures(index))
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in records.collect())
    assert got == [(0, "response", 0), (0, "response", 0), (0, "revisit", 4), (4, "response", 0)]
    assert records.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert web_archive.read_records(web_archive.captures(index.limit(0))).count() == 0


def test_grades_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rated = docs.withColumn("grade", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1))
    held_out = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0
    model = grade_model.fit(docs.select("doc_id", "text"), rated.filter(~held_out).select("doc_id", "grade"), n_grades=3)
    tested = grade_model.grade(rated.filter(held_out), model, least=2).join(rated.select("doc_id", "grade"), "doc_id").collect()
    assert sum(r.kept == (r.grade == 2) for r in tested) / len(tested) > 0.95
    assert all(0 <= r.expected_grade <= 2 for r in tested)
    untrained = grade_model.fit(docs, rated.limit(0), n_grades=3)
    assert not untrained.weights.any()


def test_grades_with_repeats_and_nulls(spark):
    # Made-up ratings: texts with "bad" are worse.
    texts = [None, "", "bad words " * 3, "good words " * 3, "good words " * 20_000] * 6
    docs = spark.createDataFrame([(i // 2, text, 9) for i, text in enumerate(texts)], "doc_id long, text string, grade int")
    ratings = spark.createDataFrame([(i, i % 3 if i else None) for i in range(15)] * 2, "doc_id long, grade int")
    model = grade_model.fit(docs, ratings, n_grades=3, sample=10, steps=5)
    assert np.isfinite(model.weights).all() and (np.diff(model.thresholds) >= 0).all()
    assert grade_model.grade(docs, model, least=2).count() == len(texts)
    assert grade_model.grade(docs.limit(0), model, least=2).count() == 0


def test_conversations_without_quotes(spark):
    # Made-up mail turns.
    rows = [
        ("m1", "Shall we meet?"),
        ("m2", "Yes, at noon.\n> Shall we   MEET?"),
        ("m3", "Noon it is.\n> Yes, at noon.\n> > Shall we meet?"),
        ("m4", "No time.\n>Shall we meet?"),
        ("m5", None),
        ("m6", "Who said so?\n> Words nobody wrote"),
        ("m7", "tick\n> tock"),
        ("m8", "tock\n> tick"),
    ]
    got = {r.message_id: tuple(r) for r in quotations.conversations(spark.createDataFrame(rows, "message_id string, text string")).collect()}
    assert got["m3"] == ("m1", 2, "m3", "m2", "Noon it is.")
    assert got["m4"] == ("m1", 1, "m4", "m1", "No time.") and got["m1"] == ("m1", 0, "m1", None, "Shall we meet?")
    assert got["m5"] == ("m5", 0, "m5", None, "") and got["m6"][3] is None
    assert got["m7"][0] == got["m8"][0] == "m7" and got["m7"][1] is None
    assert len(got) == len(rows)


def test_long_threads_and_circles_with_replies(spark):
    # Made-up mail turns: a thread of 40 replies in mixed id order, and a reply to a circle.
    name = {i: f"t{i * 17 % 41:02d}" for i in range(41)}
    rows = [(name[i], f"turn {i}" + (f"\n> turn {i - 1}" if i else "")) for i in range(41)]
    rows += [("x3", "one\n> two"), ("x2", "two\n> one"), ("x1", "three\n> two")]
    got = {r.message_id: r for r in quotations.conversations(spark.createDataFrame(rows, "message_id string, text string")).collect()}
    assert [got[name[i]].position for i in range(41)] == list(range(41))
    assert {got[name[i]].conversation_id for i in range(41)} == {name[0]}
    assert {(got[m].conversation_id, got[m].position) for m in ("x1", "x2", "x3")} == {("x1", None)}


def test_replies_that_quote_parts(spark, monkeypatch):
    # Made-up mail turns.
    rows = [
        ("a1", "Where do we meet?\n\nAnd who brings the map?"),
        ("a2", "I do.\n\n> And who brings the map?"),
        ("a3", "At the gate.\n> Where do we meet?\nThanks!\n> I do.\n>> And who brings the map?"),
        ("a4", "Late.\n> A lost mail.\n> > At the gate.\n> > Thanks!"),
        ("b1", "Is it on?"),
        ("b2", "Yes.\n> Is it on?"),
        ("c1", "Is it late?"),
        ("c2", "Yes.\n> Is it late?"),
        ("c3", "Pity.\n> Yes.\n> > Is it late?"),
        ("c4", "Yes.\n> Yes."),
    ]
    want = {"a1": None, "a2": "a1", "a3": "a2", "a4": "a3", "b1": None, "b2": "b1", "c1": None, "c2": "c1", "c3": "c2", "c4": "b2"}
    for many in (quotations.MANY, 1, 0):
        monkeypatch.setattr(quotations, "MANY", many)
        got = {r.message_id: r.reply_to for r in quotations.conversations(spark.createDataFrame(rows, "message_id string, text string")).collect()}
        assert got == want
