"""Web pages: text, language and block lists, on small pages made up for the test."""

import datetime as dt

import pytest

from gamelens.llm import extraction, language_id, url_filter
from gamelens.llm.markup import Page

PAGE = """<!DOCTYPE html><html lang="{lang}"><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">{nav}</a></li></ul></nav><div class="top"><b>Our shop</b></div>
<div class="story"><h1>{title}</h1><p>{text}<br><p>Fish &amp;
  chips &#233;</div><div class="comments"><p>{nav} was here</p></div><footer>&copy; us</footer></body></html>"""


def test_text_of_pages_without_an_article_element(spark):
    pages = [(i, "http://a.example.com/x", PAGE.format(lang="en", nav=f"n{i}", title=f"Title {i}", text=f"Long text {i} " * 20))
             for i in range(6)]
    odd = [(10, None, None), (11, "not an address", ""), (12, "http://b.example.com", "no markup  at all"),
           (13, "http://c.example.com", "<main><p>a<p>b</main><aside>c</aside>"), (14, "http://d.example.com", "<p title='x>y" * 50)]
    rows = spark.createDataFrame([(*p, "x") for p in pages + odd], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in extraction.extract_text(rows).collect()}
    for i in range(6):
        assert found[i] == f"Title {i}\n" + " ".join([f"Long text {i}"] * 20) + "\nFish & chips é"
    assert (found[10], found[11], found[12], found[13]) == ("", "", "no markup at all", "a\nb")


@pytest.mark.parametrize("html, text", [
    ("<p hidden>a</p><p>b</p>", "b"),
    ("<p>a</p><p style='color: red; display: none'>b</p>", "a"),
    ("<p title='a hidden gem'>a</p><p class=x hidden>b", "a"),
    ("<div class='post-header'><h1>a</h1></div><div class='page-header'>b</div>", "a"),
    ("<article><div class='header'>a</div><div class='header ad'>b</div></article>", "a"),
    ("<div>" * 9_000 + "a<nav>b</nav>c", "a\nc")], ids=range(6))
def test_what_lies_around_an_article(html, text):
    page = Page(html)
    assert len(extraction.match(page, page)) == len(page.symbols)
    assert extraction.main_text(page, 0) == text


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><h1>{title}</h1><p>{text}</p></body></html>",
    "<head><link rel=x href=y>{title}<p>{text}</p>",
    "<body><form action='x.aspx'><nav>Home</nav><div><h1>{title}</h1><p>{text}</p></div></form><footer>us</footer></body>",
    "<article class='post category-social'><h1>{title}</h1><p>{text}</p></article><div class=comments><article class='comment'>"
    "Nice {title}</article></div>",
    "<div class='post tag-share'><h1>{title}</h1><p>{text}</p></div><form>Your name</form>",
    "<main><div class='banner-layout'><h1>{title}</h1><p>{text}</p></div><div class=share>Send</div></main>"], ids=range(6))
def test_elements_that_hold_the_article_are_no_surroundings(spark, page):
    pages = [(i, f"http://{'a' if i < 5 else 'b'}.example.com/{i}", page.format(title=f"Title {i}", text=f"Long text {i} " * 20))
             for i in range(6)]
    for r in extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect():
        assert r.text == f"Title {r.page_id}\n" + " ".join([f"Long text {r.page_id}"] * 20)


def test_text_beside_the_largest_block_stays(spark):
    page = "<body><div>Site</div><h2>{0}</h2><article class=n{0}><h1>T{0}</h1><p>lead {0}</p><div class=body><p>{1}</p></div></article>"
    pages = [(i, "http://a.example.com/", page.format(i, f"text {i} " * (60 if i else 1))) for i in range(6)]
    versions = [(10 + i, "http://b.example.com/", f"<article><h1>A</h1><p>{'same ' * 30}</p></article><p>day {i}") for i in range(3)]
    rows = spark.createDataFrame(pages + versions, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_text(rows).collect()}
    for i, _, _ in pages:
        assert found[i].split("\n")[-4:] == [str(i), f"T{i}", f"lead {i}", " ".join([f"text {i}"] * (60 if i else 1))]
    assert {found[i] for i, _, _ in versions} == {"A\n" + " ".join(["same"] * 30)}


def test_what_every_article_of_a_host_repeats_is_template(spark):
    page = ("<body><div>Site</div><article id=post-{0} class='post topic-{2}'><h1>T{0}</h1><p>{1}</p><div class=box>Get our letter</div>"
            "<p>{1}!</p><h4>All rights reserved</h4></article></body>")
    pages = [(i, "http://a.example.com/", page.format(i, f"text {i}", "abcdef"[i])) for i in range(6)]
    pages += [(10 + i, "http://b.example.com/", f"<h1>T{i}</h1><p>{'own words ' * 3}{i}<h4>a quotation</h4>") for i in range(2)]
    found = {r.page_id: r.text for r in extraction.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert found[i] == f"T{i}\ntext {i}\ntext {i}!"
    for i in range(2):
        assert found[10 + i] == f"T{i}\nown words own words own words {i}\na quotation"


def test_language_from_text_markup_and_host(spark):
    docs = spark.createDataFrame([("the house and the garden " * 30, "en"), ("das haus und der garten " * 30, "de"), (None, "de")],
                                 "text string, lang string")
    names, table = language_id.learn_languages(docs)
    german = "<html lang=de><p>das haus und der garten</p>"
    pages = [(i, "http://a.example.de/", german) for i in range(30)] + [
        (40, "http://a.example.de/x", "<p></p>"), (41, "http://b.example.org/", "<p>the house and the garden"),
        (42, None, None), (43, "http://a.example.de/", "<html lang='en'><p>the house and the garden and the house</p>")]
    found = {r.page_id: r.language for r in language_id.identify(
        spark.createDataFrame(pages, "page_id long, url string, html string"), names, table).collect()}
    assert len(found) == 34 and found[0] == "de" and found[40] == "de" and found[41] == "en" and found[43] == "en"


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: dt.datetime(2025, 3, n, 12)
    entries = spark.createDataFrame([
        ("Bad.example", day(5), True), ("bad.example", day(10), False), ("ok.example/ads", day(1), True),
        ("both.example", day(4), True), ("both.example", day(4), False), (None, day(1), True)],
        "pattern string, day timestamp, listed boolean")
    captures = [("http://www.bad.example/x", day(4), False), ("http://www.bad.example/x", day(5), True),
                ("https://bad.example:80", day(9), True), ("http://bad.example", day(10), False),
                ("http://notbad.example", day(6), False), ("http://ok.example/ads/1?q", day(2), True),
                ("http://ok.example/adsense", day(2), False), ("http://both.example", day(6), True),
                (None, day(6), False), ("http://bad.example", None, False), ("http://www.bad.example/x", day(5), True)]
    found = url_filter.judge(spark.createDataFrame(captures, "url string, fetched_at timestamp, pattern boolean"), entries)
    plain = url_filter.judge(spark.createDataFrame(captures, "url string, fetched_at timestamp, expected boolean"), entries)
    assert found.count() == len(captures)
    assert all(r.blocked == r.expected for r in plain.collect())


def plain_match(a, b, x=0, y=0):
    """Size of the largest match of two element trees whose equal neighbours at the ends match as they are."""
    left, right, size = a.children[x], b.children[y], 1
    while left and right and a.symbols[left[0]] == b.symbols[right[0]]:
        size, left, right = size + plain_match(a, b, left[0], right[0]), left[1:], right[1:]
    while left and right and a.symbols[left[-1]] == b.symbols[right[-1]]:
        size, left, right = size + plain_match(a, b, left[-1], right[-1]), left[:-1], right[:-1]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, u in enumerate(left):
        for j, v in enumerate(right):
            same = plain_match(a, b, u, v) if a.symbols[u] == b.symbols[v] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + same)
    return size + best[-1][-1]


def test_alignment_matches_brute_force():
    import random
    rnd = random.Random(1)

    def make(depth):
        return "".join(f"<{t}>x{make(depth - 1) if depth else ''}</{t}>" for t in rnd.choices(["div", "ul", "h2", "table"], k=rnd.randint(0, 5)))

    for _ in range(150):
        a, b = Page(make(2)), Page(make(2))
        pairs = extraction.match(a, b)
        assert len(pairs) == plain_match(a, b)
        assert all(a.symbols[x] == b.symbols[y] for x, y in pairs) and len({x for x, _ in pairs}) == len({y for _, y in pairs}) == len(pairs)
        assert all((a.parents[x], b.parents[y]) in set(pairs) for x, y in pairs if x)


def test_long_shifted_pages_align():
    tags = ["p", "h2", "ul", "table", "pre"]
    a, b = (Page("".join(f"<{tags[(i + k) % 5]}>t</{tags[(i + k) % 5]}>" for i in range(8_000))) for k in (0, 2))
    assert len(extraction.match(a, b)) == 7_999


def test_no_documents_no_language(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.b/", "<p>x</p>")], "page_id long, url string, html string")
    found = language_id.identify(pages, *language_id.learn_languages(docs)).collect()
    assert [(r.page_id, r.language, r.probability) for r in found] == [(1, None, None)]


def test_added_columns_may_have_any_name(spark):
    pages = spark.createDataFrame([(1, "http://a.b/", "<p>x</p>", "h", 2, 3, 4)],
                                  "page_id long, url string, html string, host string, model int, told int, sums int")
    found = extraction.extract_text(pages)
    assert found.columns == [*pages.columns, "text"] and tuple(found.first())[3:] == ("h", 2, 3, 4, "x")
    docs = spark.createDataFrame([("the house", "en"), ("das haus", "de")], "text string, lang string")
    assert language_id.identify(pages, *language_id.learn_languages(docs)).first().sums == 2 + 2
