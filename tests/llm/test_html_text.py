"""Main texts of made-up pages, and the best stretch against all stretches."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest

from corpuslens.llm import html_text

STORY = "<h1>The  title &amp; more</h1><p>First <b>bold</b> words<br>go\n on.<p>Se<i>co</i>nd &#233;t&eacute; 1 &lt; 2.</p><p></p><ul><li>one</li><li>two</li></ul>"
TEXT = "The title & more\nFirst bold words go on.\nSecond été 1 < 2.\none\ntwo"
FURNITURE = ["<nav><ul><li><a href='/x'>Home</a></ul></nav>", '<div class="ad">Buy this now, it is very good and very cheap.</div>', "<!-- a > b -->",
             "<script>var t='</p>';</script>", "<style>p{margin:0}</style>", '<aside><div>More <div>to</div> read</div></aside>',
             '<section id="comments"><p>I read this and liked it a lot, thanks.</p></section>', "<form><p>Your mail</p><input></form>",
             '<div class="cookie-notice">We use cookies.</div>', "<footer>&copy; us</footer>"]
COSTS = {"div": 10.0, "/div": 10.0, "body": 20.0, "/body": 20.0, "p": 0.001, "/p": 0.001, "h1": 0.001, "/h1": 0.001}


@pytest.mark.parametrize("around", ["article", "main", "section"])
@pytest.mark.parametrize("extra", FURNITURE)
def test_furniture_is_left_out(around, extra):
    story = STORY.replace("<p></p>", extra)
    page = f"<!DOCTYPE html><html><head><title>A title</title></head><body><header>Site name</header>{extra}<{around}>{story}</{around}>{extra}</body></html>"
    costs = COSTS | dict.fromkeys(["ul", "/ul", "li", "/li"], 0.001)
    assert html_text.main_text(page, costs) == TEXT


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div class="no-sidebar"', 'div class="sidebar"', "form", 'div data-id="search"'])
@pytest.mark.parametrize("around", ["article", "main"])
def test_wrappers_of_the_main_text_are_kept(wrapper, around):
    page = f"<body><{wrapper}><nav>Home</nav><{around}>{STORY}</{around}><div class='share-buttons'>Share</div></{wrapper.split()[0]}></body>"
    assert html_text.main_text(page, COSTS) == TEXT
    if around == "article":
        assert html_text.main_text(page.replace("<body>", "<body><main>").replace("</body>", "</main></body>"), COSTS) == TEXT


def test_names_that_only_contain_a_name_of_furniture():
    page = ('<article><h2 id="social-impact">Impact</h2><h2 id="search">Search</h2><section id="search-methods"><p>How we searched.</p></section>'
            '<p class="shared related-work">More.</p></article>')
    assert html_text.main_text(page, COSTS) == "Impact\nSearch\nHow we searched.\nMore."


def test_comments_and_teasers_that_are_articles_are_left_out():
    comments = '<div id="comments"><article class="comment-body"><p>I liked it.</p></article><article><p>Me too.</p></article></div>'
    teasers = "<aside><article><p>Read this next.</p></article></aside>"
    for inside in (f"<article>{STORY}</article>{comments}{teasers}", STORY + teasers):
        assert html_text.main_text(f'<body><div class="sidebar"><main>{inside}</main></div></body>', COSTS) == TEXT


def test_quotes_only_count_after_an_equals_sign():
    for page, text in [("<article><p title=it's>First part.</p><p>It's second.</p><p>Third.</p></article>", "First part.\nIt's second.\nThird."),
                       ('<article><p>One <img alt="24" screen"> two</p><p data-x = \'a > b\' class=x>"Three"</p></article>', 'One two\n"Three"'),
                       ('<article><p title="class=ad">Kept</p><p a="b"c" id=\'ad\'>Gone</p><br/>Kept</article>', "Kept\nKept")]:
        assert html_text.main_text(page, COSTS) == text


def test_tags_that_never_end_take_no_time():
    start = time.monotonic()
    for part in ("<b ", "<b x='", '<b x="', "<", "<!", "<script ", "<b ="):
        assert html_text.main_text("<p>word</p>" + part * (1_000_000 // len(part)), COSTS).startswith("word")
        assert html_text.main_text(part * (1_000_000 // len(part)) + "<p>word</p>", COSTS) is not None
    assert time.monotonic() - start < 20
    assert html_text.main_text("<p>a</p><!-- b <i>c</i> d", COSTS) == html_text.main_text("<p>a</p><script>b <i>c</i> d", COSTS) == "a"
    assert html_text.main_text("<p>a</p>b <!-- c", COSTS) == "a\nb"


def test_other_stories_beside_the_article():
    links = "<ul>" + "<li><a href='/x'>Another story to read</a></li>" * 3 + "</ul>"
    teasers = "<article><h2>Other</h2><p>Few words.</p></article>" * 2
    for others in (links, teasers):
        assert html_text.main_text(f"<main><article>{STORY}</article>{others}</main>", COSTS) == TEXT
        assert html_text.main_text(f"<main><h1>Top</h1><article>{STORY}</article>{others}</main>", COSTS) == f"Top\n{TEXT}"
    assert html_text.main_text(f"<main><article>{STORY}</article><p>An own paragraph.</p></main>", COSTS) == f"{TEXT}\nAn own paragraph."


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", "<div><ul><li><a>Home</a></li><li><a>All our news</a></li></ul></div><div>{}</div>", "<section><div>{}</div></section>"])
def test_pages_without_a_main_element_keep_their_whole_text(around):
    prose, cells = "many words in a row " * 12, "<tr>" + "<td>1</td>" * 60 + "</tr>"
    parts = ["<h2>Two words</h2>", f"<p>{prose}</p>", f"<table>{cells}</table>", f"<div><p>{prose}</p></div>", "<div>Short end.</div>", "<ul><li>one</li><li>two</li></ul>"]
    text = "\n".join(["Two words", prose.strip(), *["1"] * 60, prose.strip(), "Short end.", "one", "two"])
    found = html_text.main_text(f"<body>{around.format(''.join(parts))}</body>", COSTS)
    assert found == text
    title = "<h1>Title</h1><div><a>tag</a> <a>other tag</a></div>"
    assert html_text.main_text(f"<body><div>{title}<div><p>{prose}</p></div></div></body>", COSTS) == f"Title\ntag other tag\n{prose.strip()}"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "plain text only"), (4, "u", "<p>never closed <b>bold"), (5, "u", "<nav>open menu <p>and text"), (5, "u", "< 3 & 4 > 2 <a href=\"x"),
            (6, "u", "<article></article>"), (7, "u", "<article><p>" + "long " * 50_000 + "</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages, html_text.fit(pages)).collect()}
    assert found[1] == found[2] == found[6] == "" and found[None] == "plain text only" and found[4] == "never closed bold"
    assert len(found[7]) == 5 * 50_000 - 1
    assert html_text.extract(pages.limit(0), html_text.fit(pages.limit(0))).count() == 0


def test_best_stretch_is_the_best_of_all():
    rng = np.random.default_rng(7)
    for _ in range(200):
        scores = rng.integers(-5, 6, size=12).astype(float).tolist()
        start, end = html_text.best_stretch(scores)
        assert sum(scores[start:end]) == max(0, *(sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13)))


def test_articles_of_the_page_table(spark, root):
    folder = os.path.join(root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in html_text.page_texts(spark, folder).collect():
        inside = re.search("<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        words = html_text.html.unescape(re.sub("<[^>]*>", " ", inside)).split()
        assert r.text.split() == words and r.n_chars == len(r.text)
