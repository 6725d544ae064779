"""Archives as an exact round trip, and main text of made-up pages."""

from __future__ import annotations

import hashlib
import time

from tablecraft.llm import warc
from tablecraft.llm.html import extract_text, main_text
from tablecraft.sources.sinks import new_warehouse

SCHEMA = "page_id long, url string, html string, digest string, shard string"


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 20_000)
    long = "<p>été</p>\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(i, f"http://a.example/{i} x\n", long if i % 3 else f"{i}" * 600) for i in range(40)]
    pages += [(100, None, None), (101, "u", ""), (102, "u", "short"), (103, "u", "short"), (None, "u", long), (200, "u", "z" * 1000), (200, "u", "z" * 1000)]
    frame = spark.createDataFrame([(*p, "clash", "clash") for p in pages], SCHEMA)
    folder = new_warehouse(spark, "warc-test")
    manifest = warc.write_archives(frame, folder).collect()
    assert sum(f["records"] for f in manifest) == len(pages) and len(manifest) > 3
    records = warc.read_archives(spark, folder).collect()
    key = lambda r: (r[0] is not None, r[0] or 0)
    payload = {i: (h or "").encode() for i, _, h in pages}
    assert sorted((r["page_id"] for r in records), key=lambda i: (i is not None, i or 0)) == sorted((p[0] for p in pages), key=lambda i: (i is not None, i or 0))
    newest = max(i for i, _, h in pages if i is not None and h == long)
    for r in sorted(records, key=key):
        body = payload[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        if body == long.encode() and r["page_id"] not in (None, newest):
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", newest, None)
        elif r["page_id"] != 200:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, body)
    assert sorted(r["record_type"] for r in records if r["page_id"] == 200) == ["response", "revisit"]
    again = new_warehouse(spark, "warc-test")
    assert sorted(warc.write_archives(frame.repartition(5), again).collect()) == sorted(manifest)


def test_archives_of_no_pages(spark):
    folder = new_warehouse(spark, "warc-test")
    assert warc.write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert warc.read_archives(spark, folder).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><!-- <p>no</p> -->
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A title</h1><p>First&nbsp;&amp; <b>bold<br>text</b> &lt;b&gt;.<p>1 < 2 &eacute;
<script>var t="</p>";</script><div class="ad">Buy</div><aside>More</aside><p>Short.</p>
<form><input><button>Go</button></form><section id="comments"><article><p>Nice post</p></article></section></article>
<div class=sidebar><p>Other</p></div><footer>&copy; X</footer></body></html>"""


def test_main_text_of_an_article():
    assert extract_text(PAGE) == "A title First & bold text <b>. 1 < 2 é Short."


def test_unmarked_pages_use_length_links_and_neighbours():
    prose = "It was the end of the day and they had to go on with the work that is left for us in the morning. " * 3
    links = '<div><a href="/a">One thing</a> <a href="/b">Another thing</a></div>'
    page = f"<body>{links}<h2>Heading</h2><div>{prose}</div><div>Yes.</div><div>{prose}</div>{links}<div>{links}tiny</div></body>"
    assert extract_text(page) == f"Heading {prose.strip()} Yes. {prose.strip()}"
    assert extract_text("Just a line") == "Just a line"


def test_an_article_element_is_only_one_sign():
    prose = "It was the end of the day and they had to go on with the work that is left for us in the morning. " * 3
    links = "<ul><li><a href=/a>One thing</a></li><li><a href=/b>Another thing</a></li></ul>"
    teaser = "<article><h3><a href=/c>Other story</a></h3></article>"
    assert extract_text(f"<body><div>{prose}</div><div>{links}</div>{teaser}{links}</body>") == prose.strip()
    article = f"<article><h1><a href=/>Title</a></h1><p>{prose}</p><p>Yes.</p><p>{prose}</p>{links}<p>Tags</p>{links}</article><div>Top</div>"
    assert extract_text(article) == f"Title {prose.strip()} Yes. {prose.strip()}"
    lines = "".join(f"<p>Line {i} of a poem</p>" for i in range(9))
    assert extract_text(f"<main>{links}{lines}{links}</main>") == " ".join(f"Line {i} of a poem" for i in range(9))


def test_elements_around_a_whole_article_are_no_asides():
    prose = ("It was the end of the day and they had to go on with the work that is left for us in the morning. " * 3).strip()
    nav, foot = "<nav><a href=/>Home</a></nav>", "<footer>Some firm</footer>"
    for start in ("<form id=aspnetForm>", "<div class='with-sidebar'>", "<div class='post comments-open'>", "<div class=widget>", "<div class=sidebar>"):
        for story in (f"<article><p>{prose}</p></article>", f"<div><p>{prose}</p></div>", f"<main><p>{prose}</p></main>"):
            assert extract_text(f"<body>{start}{nav}{story}{foot}") == prose, (start, story)
    assert extract_text(f"<nav><a href=/>Home</a><article><p>{prose}</p></article>{foot}") == prose
    assert extract_text(f"<article><p>{prose}</p><div class=notice><p>{prose}</p></div></article>") == f"{prose} {prose}"
    rest = f"<div id=comments><article><p>{prose}</p></article></div><div class=site-footer><p>{prose}</p></div>"
    assert extract_text(f"<main><article><p>{prose}</p><p>{prose}</p></article>{rest}</main>") == f"{prose} {prose}"


def test_drawings_end_at_their_own_tag_and_formulas_stay():
    page = "<article><p>One <svg class='i'/> two <svg><text>no</text></svg>three <math/>four <math><mi>x</mi><mo>=</mo><mn>1</mn>" \
        "<annotation>x=1</annotation></math><span aria-hidden=true>x=1</span> five.</p></article>"
    assert extract_text(page) == "One two three four x=1 five."


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "<", "<p", "<script>never closed", "<article>" + "<div>" * 3000 + "deep", "<article><p>" + "word " * 50_000]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
    found = dict(rows.select("page_id", main_text("html")).collect())
    assert [found[i] for i in (0, 1, 4)] == ["", "", ""]
    assert found[5] == "deep" and found[6] == ("word " * 50_000).strip()
    assert rows.limit(0).select(main_text("html")).count() == 0


def test_short_paragraphs_in_any_language_without_an_article():
    # made-up stories of six short paragraphs between two bars of links
    sentences = {
        "ru": "Вчера вечером жители посёлка собрались у реки и долго спорили о новом мосте",
        "zh": "昨天晚上村民们聚集在河边长时间讨论新桥的位置以及明年春天开工的计划",
        "ar": "اجتمع سكان القرية مساء أمس قرب النهر وناقشوا طويلا مكان الجسر الجديد قبل الشتاء",
        "it": "Ieri sera gli abitanti si sono riuniti vicino al fiume per discutere il nuovo ponte",
        "en": "Last night the people of the village met at the river and talked about the bridge",
    }
    for text in sentences.values():
        story = [f"{text} {n}." for n in range(6)]
        bar = "<div>" + "".join(f"<a href='/{n}'>{text[:12]} {n}</a> " for n in range(8)) + "</div>"
        page = f"<html><body>{bar}<div>" + "".join(f"<p>{p}</p>" for p in story) + f"</div>{bar}</body></html>"
        assert extract_text(page) == " ".join(story)


def test_time_grows_with_the_number_of_unmatched_tags():
    def seconds(count: int) -> float:
        page = "<b><div>" + "<i>" * count + "text</b><h2></u>" * count
        start = time.perf_counter()
        extract_text(page)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 40 * seconds(4000)
