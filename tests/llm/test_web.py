"""Page text, archives and URL verdicts over small rows."""

import hashlib
import random
import time
from collections import Counter, defaultdict

import pytest

from ranklake.llm import html_text, url_filter, warc
from tests.llm.conftest import prose

PAGE = "page_id bigint, url string, html string, host string, digest string"


def _page(i: int) -> str:
    return f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li>Home<li>About</ul></nav><div class="cookie-notice">We use <b>cookies</b></div>
<article><header><h1>Title {i}</h1></header><p>One &amp; {i}<br>two&nbsp;x <i>thr</i>ee<p>Share this page</p>
<script>var t="</p>";</script><section id="comments"><p>Nice {i}</p></section><div>{prose(i, 5)}</div></article>
<aside>More</aside><form><p>Mail</p></form><footer>&copy; us</footer>"""


def test_main_text_without_template(spark):
    rows = [(i, f"https://a.example.org/{i}", _page(i), "x", None) for i in range(8)]
    rows += [(20, None, None, None, None), (21, "https://b.example.org", "", None, None), (None, "", "<p>a<p>b < c", None, None)]
    rows += [(22, "https://c.example.org/", "<article><p>" * 3000 + "deep", None, None), rows[0]]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, PAGE)).collect()}
    for i in range(8):  # "Share this page" is on every page of the host
        assert found[i] == f"Title {i}\n\nOne & {i} two x three\n\n{prose(i, 5)}"
    assert (found[20], found[21], found[None], found[22]) == ("", "", "a\n\nb < c", "deep")


def test_article_on_many_pages_of_a_host_stays(spark):
    def page(i: int, article: int) -> str:
        return f"""<html><body><div class="ad">{prose(i, 4)}</div><article><h1>Title {article}</h1><p>{prose(article, 9)}</p>
<p>Share this page</p></article></body></html>"""

    # On one host all pages have the same article; on the other, half of them.
    rows = [(i, f"https://a.example.org/{i}", page(i, 500), "x", None) for i in range(8)]
    rows += [(i, f"https://b.example.org/{i}", page(i, max(i, 107)), "x", None) for i in range(100, 116)]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, PAGE)).collect()}
    assert {found[i] for i in range(8)} == {f"Title 500\n\n{prose(500, 9)}\n\nShare this page"}
    for i in range(100, 116):
        assert found[i] == f"Title {max(i, 107)}\n\n{prose(max(i, 107), 9)}"


def _template_expected(pages, min_pages=5, min_share=0.5):
    """The template's texts at their places, from every token's whole occurrence vector."""
    vectors, inside = defaultdict(set), set()
    for page in pages:
        found = list(html_text.blocks(page))
        article = tuple(block.text for block in html_text.main_blocks(found))
        for token, count in Counter((block.place, block.text) for block in found).items():
            vectors[token].add((article, count))
        inside |= {(block.place, block.text) for block in found if block.article}
    classes, most = defaultdict(list), max(map(len, vectors.values()))
    for token, vector in vectors.items():
        if len(vector) >= max(min_pages, min_share * most):
            classes[frozenset(vector)].append(token)
    valid = [(len(vector), tokens) for vector, tokens in classes.items() if any(not text for _, text in tokens)]
    return {t for pages, tokens in valid for t in tokens if t[1] and (t not in inside or pages == most)}


def test_templates_equal_those_of_whole_occurrence_vectors(spark):
    rng, rows, expected = random.Random(7), [], {}
    for host in "abcd":
        pages = []
        for i in range(16):
            # Parts that come and go together share a vector; those drawn alone rarely do.
            framed, offer, shared = i % 4 > 0, rng.random() < 0.7, rng.random() < 0.8
            pages.append(
                "<body><div><p>Our site</div>" + "<section><p>Top stories<p>Weather</section>" * framed
                + "<table><tr><td>Offer</table>" * offer + f"<article><h1>Title {host} {i}</h1><p>Share this page"
                + "<p>A passage of many articles" * shared + f"<p>{prose(i, 3)}</article>" + "<ul><li>Imprint</ul>" * framed
            )
        pages += pages[:3]
        rows += [(host, page) for page in pages]
        expected[host] = {html_text.token(*token) for token in _template_expected(pages)}
        assert len(expected[host]) >= 5
    found = html_text.templates(spark.createDataFrame(rows, "host string, html string")).collect()
    assert {r.host: set(r.template) for r in found} == expected


def test_page_alone_keeps_its_texts():
    assert "Share this page" in html_text.main_text(_page(1), set())


@pytest.mark.parametrize(
    "page",
    [
        '<html class="no-cookies cookie"><body class="has-sidebar"><p>Long story</p><div class="sidebar">More</div>',
        '<main class="content-sidebar-wrap"><p>Long story</p><div class="related">More</div></main>',
        '<article class="post comments-open"><p>Long story</p><section id="comments"><article>Nice one</article></section></article>',
        '<div class="with-sidebar"><article><p>Long story</p></article><div class="sidebar">More</div></div>',
        '<main><div class="has-sidebar"><article>Long story</article></div><div class="related"><article>More</article></div></main>',
    ],
)
def test_names_around_the_article_do_not_hide_it(page):
    assert html_text.main_text(page, set()) == "Long story"


def test_text_after_a_self_closed_svg_stays():
    page = '<p>One <svg class="a>b" /> two</p><svg width="1"><text>no</text></svg><p>three</p><svg/><p>four'
    assert html_text.main_text(page, set()) == "One two\n\nthree\n\nfour"


def test_paragraph_that_many_articles_share_stays(spark):
    def page(i: int) -> str:
        shared = "<section><p>The same story so far</p></section>" if i % 3 else ""
        frame = "<ul><li>Most read</ul>" if i % 4 else ""
        return f"<body>{frame}<article><p>{prose(i, 9)}</p>{shared}<div>Share this page</div></article></body>"

    rows = [(i, f"https://a.example.org/{i}", page(i), "x", None) for i in range(24)]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, PAGE)).collect()}
    assert found == {i: prose(i, 9) + "\n\nThe same story so far" * (i % 3 > 0) for i in range(24)}


@pytest.mark.parametrize(
    "page, text",
    [
        ('<p title="x>Hello</p>', "Hello"),
        ("<title-card>Intro</title-card><p>Body text</p>", "Intro\n\nBody text"),
        ('<article><section id="social-history"><p>Then</p></section><div class="related-work">Now</div></article>', "Then\n\nNow"),
        ('<p>One <span class="advert">Buy now</span> two</p>', "One two"),
        ('<p>One</p><div class="alert">Notice!</div><div id="responses">Nice</div><div class="related-posts">More</div>', "One"),
        ("<p>1 < 2 <3<p>a <b unclosed", "1 < 2 <3\n\na <b unclosed"),
        ("<p>One<!-- two<p>three", "One"),
    ],
)
def test_markup_of_all_kinds(page, text):
    assert html_text.main_text(page, set()) == text


@pytest.mark.parametrize("part", ["a<", "<!", "<a ", "<p title='", "<b unclosed text ", "<!-- x", "</div>x"])
def test_long_odd_pages_take_little_time(part):
    start = time.perf_counter()
    html_text.main_text("<p>" + part * (1_000_000 // len(part)), set())
    assert time.perf_counter() - start < 5


@pytest.fixture
def archives(spark, tmp_path):
    return warc.Archives(spark, str(tmp_path / "archives"))


def test_archives_give_back_every_payload(spark, archives):
    long = "é" * 600
    rows = [(1, "http://a/ b\n", long, None, None), (2, None, long, None, None), (3, "http://c/é", "short", None, None)]
    rows += [(4, "d", "short", None, None), (5, "e", None, None, None), (None, "f", long, None, None), (6, "g", "a\r\n\r\nb", "h", "i")]
    pages = spark.createDataFrame(rows, PAGE)
    index = archives.write(pages)
    found = {r.record_id: r for r in archives.read(index).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, *_ in rows:
        record, payload = found[page_id if page_id is None else str(page_id)], (html or "").encode()
        revisit = html == long and page_id != 2
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("2" if revisit else None)
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert revisit or bytes(record.payload) == payload
    chosen = archives.read(index.where("url = 'g'")).collect()
    assert [r.record_id for r in chosen] == ["6"]


def test_empty_tables(spark, archives):
    none = spark.createDataFrame([], PAGE)
    assert archives.read(archives.write(none)).count() == 0
    assert html_text.extract(none).count() == 0
    assert url_filter.judge(none, []).count() == 0


RULES = [url_filter.Rule.parse(*rule) for rule in (("allow", "org/"), ("block", "b.org/x"), ("block", "com/bad/"))]


def test_rules_and_model(spark):
    urls = {
        "http://A.B.org/x?y": ("a.b.org", "/x", "b.org/x", "block"),
        "http://b.org": ("b.org", "", None, None),
        "http://xb.org/x#z": ("xb.org", "/x", "org/", "allow"),
        "//b.org/x": ("", "", None, None),
        "u://c.com/bad/://org/": ("c.com", "/bad/://org/", "com/bad/", "block"),
        None: ("", "", None, None),
    }
    known = [(f"http://h{i}.com/{'bad' if i % 2 else 'good'}/{i}", "block" if i % 2 else "allow") for i in range(200)]
    labelled = spark.createDataFrame(known, "url string, verdict string")
    rows = [(i, url, None, "x", None) for i, url in enumerate(urls)] + [
        (90, "http://z.net/bad/", *[None] * 3),
        (91, "http://z.net/good/", *[None] * 3),
    ]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, PAGE), RULES, labelled).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert (found[90].verdict, found[91].verdict) == ("block", "allow")


def test_very_long_urls_are_judged(spark):
    rows = [(i, f"http://h{i}.com/{'x' * 100_000 * (i % 2)}", *[None] * 3) for i in range(4)]
    labelled = spark.createDataFrame([("http://a.com/x", "block"), ("http://b.com/", "allow")], "url string, verdict string")
    start = time.perf_counter()
    found = url_filter.judge(spark.createDataFrame(rows, PAGE), [], labelled).collect()
    assert time.perf_counter() - start < 30
    assert {len(r.path) for r in found} == {1, 100_001}
