"""Main text of hand-made pages, and templates counted per host."""

import time

import pytest

from ledgerlint.llm.page_text import extract_main_text, parse_page


def text(page):
    return "\n\n".join(parse_page(page)[0])


def test_article_without_furniture():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
      <article class="post comments-open-x"><header><h2>Title &amp;amp; more</h2></header>
      <p>One<b> bold</b><br>line&nbsp;&eacute;<p>Two <a href="a>b">link</a> <script>var t = "</p>";</script>end
      <div class="ad">Buy</div><form>Name <input></form><ul><li>x<li>y</ul><div id="comments"><p>First!</div></article>
      <aside>More</aside><footer>&copy; Site</footer>"""
    assert text(page) == "Title &amp; more\n\nOne bold line é\n\nTwo link end\n\nx\n\ny"


def test_pages_without_article_or_end():
    assert text("<div><p>a</div></section><div class=menu>m</div><p>b &lt;i&gt;<!-- c") == "a\n\nb <i>"
    assert text("plain < 3 text") == "plain < 3 text"
    assert text(None) == text("") == text("<script>x") == ""
    assert text("<div>" * 3000 + "deep") == "deep"


def test_templates_recur_on_one_host_only(spark):
    page = "<div><div>Call us now</div><div><p>Story {0} of the day</p><p>The end.</p></div></div>"
    rows = [(i, f"https://a.org/{i}", page.format(i), 1) for i in range(20)]
    rows += [(100, "http://b.org/", page.format(1), 1), (101, None, None, 1), (102, "", page.format(2), None)]
    rows += [(200 + i, "http://copies.org/", page.format(7), 1) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert len(got) == len(rows)
    assert got[3] == "Story 3 of the day\n\nThe end."
    assert got[100] == "Call us now\n\nStory 1 of the day\n\nThe end."
    assert got[101] == "" and got[102].startswith("Call")
    assert got[205] == "Call us now\n\nStory 7 of the day\n\nThe end."
    assert extract_main_text(pages.limit(0)).count() == 0


def test_labels_on_any_block_inside_an_article():
    page = """<article><p class="notice">Now closed<p>One</p><p class="ad">Buy</p><ul><li>x<li class="comment"><p>First!</p><p>Second!</p>
      <li>y</ul><h2 id="related-posts">More</h2><blockquote class="quote">Two</blockquote></article>"""
    assert text(page) == "One\n\nx\n\ny\n\nTwo"


def test_names_that_only_contain_a_label_keep_their_text():
    for name in ("share-price-table", "search-results-study", "alert-systems", "roadmap", "commentary"):
        assert text(f'<article><div class="{name}">Text</div><div id="{name}">too</div></article>') == "Text\n\ntoo"
    for name in ("cookie-notice", "cookieBanner", "sidebar left", "main_menu", "share-buttons-2"):
        assert text(f'<article>Text<div class="{name}">not this</div></article>') == "Text"


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<a '\">", "<div>", "<div>a", "<p>a", "<li>a", "<!-", "<script", "<ul><li>", "</p", "<", "</div>", "<b x='"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.perf_counter()
    parse_page(piece * (300_000 // len(piece)))
    parse_page(piece * (300_000 // len(piece)) + ">")
    assert time.perf_counter() - start < 8


def test_a_notice_on_a_tenth_of_a_large_host_goes(spark):
    page = "<div>{0}<div><p>Story {1} of the day</p></div></div>"
    rows = [(i, f"https://a.org/{i}", page.format("<div>Closed on Monday</div>" if i % 10 == 0 else "", i)) for i in range(200)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} of the day" for i in range(200)}
