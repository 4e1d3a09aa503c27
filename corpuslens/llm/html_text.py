"""The main text of web pages, by the best-scoring stretch of a page.

Words score positive and tags negative. How much a tag costs is learnt from
labelled pages: the more often it stands outside the main text, the more. One pass over the page
finds the stretch with the largest sum, and the element around it is taken as a whole. Menus, adverts, comments and other
furniture are taken out by what their elements say of themselves, wherever they stand.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.batches import steps
from corpuslens.llm.tables import unit_draw
from corpuslens.session import table_path

#: Comments, elements whose content is not text, declarations, and tags with their attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
#: A quote opens a value only right after an equals sign; elsewhere it is a character like others.
ATTRIBUTE = re.compile(r"""([^\s=/>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")

#: Elements that belong to a page's main text as a whole.
MAIN = {"article", "main"}
#: Elements that never hold main text.
FURNITURE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "object"}
#: Furniture that is never laid around a page's main text.
BESIDE = {"nav", "footer", "aside"}
#: Classes, ids and roles of elements that never hold main text. Only whole names count: "has-sidebar" is no sidebar.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disclaimer", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "comment-body", "comment-form", "comment-list", "comments-area", "comments-list",
    "comments-section", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "cookie-popup", "footer-links", "main-menu", "main-nav",
    "main-navigation", "nav-bar", "nav-links", "nav-menu", "newsletter-form", "newsletter-signup", "page-footer", "post-navigation", "related-articles",
    "related-links", "related-posts", "search-bar", "search-box", "search-form", "share-bar", "share-buttons", "share-links", "side-bar", "site-footer",
    "site-nav", "site-navigation", "social-icons", "social-links", "social-media", "social-share", "top-nav", "widget-area"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that don't end a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
WORD_SCORE, OUTSIDE_COST, LEAST_COST = 1.0, 20.0, 0.001


def says_furniture(name: str, attributes: str) -> bool:
    """Whether a class, id or role of an element is a name of furniture. Ids of headings are link targets made from their text."""
    for kind, *values in ATTRIBUTE.findall(attributes):
        if kind.lower() in {"class", "id", "role"} and not (kind.lower() == "id" and name in HEADINGS) and not FURNITURE_NAMES.isdisjoint("".join(values).lower().replace("_", "-").split()):
            return True
    return False


def furniture(tags: list[re.Match]) -> dict[int, int]:
    """First and last tag, by number, of the elements that hold no main text.

    A header inside the main text is its heading. An element around the page's article
    (or main element, if there is no article) is a wrapper, whatever it is called, and so is
    a form around most of the page. If there are several articles, those in the fewest such
    elements count, so comments and teasers that are articles too don't keep their surroundings.
    Elements that are never closed are not furniture.
    """
    opened: dict[str, list[int]] = defaultdict(list)
    ends = {}
    for n, m in enumerate(tags):
        name = (m[3] or "").lower()
        if m[2] and opened[name]:
            ends[opened[name].pop()] = n
        elif name and not m[2] and not m[4].endswith("/"):
            opened[name].append(n)
    found, left, articles = {}, defaultdict(list), []
    inside = around = beside = 0
    for n, m in enumerate(tags):
        name = (m[3] or "").lower()
        for was_beside in left.pop(n, ()):
            around, beside = around - 1, beside - was_beside
        if name in MAIN:
            inside = max(0, inside + (-1 if m[2] else 1))
            if not m[2] and not says_furniture(name, m[4]):
                articles.append(((beside, name == "main", around), n))
        elif n in ends and name not in {"body", "html"} and (
                name in FURNITURE or name == "header" and not inside or m[4] and says_furniture(name, m[4])):
            if name == "form" and 2 * (tags[ends[n]].start() - m.end()) > len(m.string):
                continue
            found[n] = ends[n]
            left[ends[n]].append(name in BESIDE)
            around, beside = around + 1, beside + (name in BESIDE)
    least = min(articles, default=(None, 0))[0]
    kept = [n for key, n in articles if key == least]
    return {a: b for a, b in found.items() if bisect(kept, a) == bisect(kept, b)}


def markup(page: str) -> tuple[list[re.Match], int]:
    """All markup of a page in order, and where its text ends.

    Nothing after the last ">" can be a tag, so no search for the end of one runs through the rest of the
    page. A comment or script that is never closed hides all that follows it.
    """
    last = page.rfind(">") + 1
    tags = list(MARKUP.finditer(page, 0, last))
    if tags and tags[-1].end() == last:
        m = tags[-1]
        if m[1] and not re.search(rf"</{m[1]}\s*>\Z", m[0], re.IGNORECASE) or m[0].startswith("<!--") and not m[0].endswith("-->"):
            return tags, last
    comment = page.find("<!--", last)
    return tags, len(page) if comment < 0 else comment


def parse(page: str) -> tuple[list[tuple[str, str]], list[tuple[int, int]]]:
    """A page as (tag, text) pieces without furniture, and the spans of its main elements, also of those within others.

    A piece is a tag with an empty text, or a stretch of text with an empty tag.
    What is left of furniture is its tag in angle brackets, which costs next to nothing.
    """
    pieces: list[tuple[str, str]] = []
    main, opened = [], []
    at, shown = 0, 0
    tags, end = markup(page)
    hidden = furniture(tags)
    for n, m in enumerate(tags):
        if n < shown:
            continue
        if m.start() > at:
            pieces.append(("", page[at:m.start()]))
        at, name = m.end(), (m[3] or "").lower()
        if not name:
            continue
        if n in hidden:
            pieces.append((f"<{name}>", ""))
            shown, at = hidden[n] + 1, tags[hidden[n]].end()
            continue
        if name in MAIN:
            if not m[2]:
                opened.append(len(pieces))
            elif opened:
                main.append((opened.pop(), len(pieces)))
        pieces.append((f"{m[2]}{name}", ""))
    if at < end:
        pieces.append(("", page[at:end]))
    main += [(start, len(pieces)) for start in opened]
    return pieces, main


def tag_counts(pages: Iterable[str]) -> tuple[Counter, Counter]:
    """How often each tag stands inside and outside the main text, in pages that label it with an element of its own."""
    inside, outside = Counter(), Counter()
    for page in pages:
        pieces, main = parse(page)
        if main:
            for n, (tag, _) in enumerate(pieces):
                if tag and not tag.startswith("<"):
                    (inside if any(a < n < b for a, b in main) else outside)[tag] += 1
    return inside, outside


def tag_costs(inside: Counter, outside: Counter) -> dict[str, float]:
    """What each tag costs: the more, the larger its part outside."""
    return {tag: LEAST_COST + OUTSIDE_COST * outside[tag] / (outside[tag] + inside[tag]) for tag in inside | outside}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum; the first one if several have it."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for n, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, n
        total += score
        if total > best:
            best, found = total, (start, n + 1)
    return found


def surroundings(pieces: list[tuple[str, str]], start: int, end: int) -> tuple[int, int]:
    """The whole element around a stretch that holds most of a page's words.

    It grows to the elements around it unless they add mostly links, as menus do. A text that
    doesn't begin with a heading also grows to the one before it. Without such an element, the page counts.
    """
    around, opened, tags = [], defaultdict(list), Counter()
    counts = []
    for n, (tag, text) in enumerate(pieces):
        tags[tag.strip("/")] = 0 if tag.startswith("/") else 1
        if tag in {"div", "section"}:
            opened[tag].append(n)
        elif tag in {"/div", "/section"} and opened[tag[1:]]:
            first = opened[tag[1:]].pop()
            if first <= start and n + 1 >= end:
                around.append((first, n + 1))
        size = len(text.split())
        counts.append((size, size * tags["a"], size * any(tags[h] for h in HEADINGS)))
    words, linked, headings = ([0, *accumulate(c)] for c in zip(*counts)) if counts else ([0], [0], [0])
    a, b = start, end
    for first, last in [*around, (0, len(pieces))]:
        added = words[last] - words[first] - words[b] + words[a]
        links = linked[last] - linked[first] - linked[b] + linked[a]
        begin = bisect(words, words[a])
        untitled = headings[a] > headings[first] and begin < len(words) and headings[begin] == headings[begin - 1]
        if (a, b) == (start, end) or 2 * (words[b] - words[a]) <= words[-1] or 2 * links < added or untitled:
            a, b = first, last
    return a, b


def own_article(pieces: list[tuple[str, str]], main: list[tuple[int, int]], start: int, end: int) -> tuple[int, int]:
    """The article of a main element, with the title above it, if all else there is a list of other stories.

    The article must hold most of the words, and most of the others must be links or stand in other articles.
    """
    def words(first: int, last: int) -> int:
        return sum(len(text.split()) for _, text in pieces[first:last])

    inner = [(a, b) for a, b in main if start < a and b < end and pieces[a][0] == "article"]
    if pieces[start][0] != "main" or not inner:
        return start, end
    a, b = max(inner, key=lambda span: words(*span))
    title = next((n for n in range(start, a) if pieces[n][0] == "h1"), a)
    others = told = linked = 0
    for n in [*range(start, title), *range(b, end)]:
        tag, text = pieces[n]
        linked = tag == "a" if tag in {"a", "/a"} else linked
        size = len(text.split())
        others += size
        told += size * bool(linked or any(c < n < d for c, d in inner))
    return (title, b) if 2 * told > others and others < words(a, b) else (start, end)


def main_text(page: str, costs: dict[str, float]) -> str:
    """The main text: its blocks in page order, a line each, white space made single.

    The best stretch only tells where the main text is. If it lies in an element for main text, the
    whole element counts, otherwise the whole element around it that holds most of the page's words.
    A tag that no labelled page has costs a tenth of one that always stands outside.
    """
    pieces, main = parse(page)
    unknown = LEAST_COST + OUTSIDE_COST / 10
    scores = [-costs.get(tag, LEAST_COST if tag.strip("/") in INLINE | {"br"} or tag.startswith("<") else unknown) if tag else WORD_SCORE * len(text.split()) for tag, text in pieces]
    start, end = best_stretch(scores)
    shared = {(a, b): min(b, end) - max(a, start) for a, b in main}
    if shared and max(shared.values()) > 0:
        # Of elements within each other, the outermost counts.
        start, end = own_article(pieces, main, *max(shared, key=lambda span: (shared[span], span[1] - span[0])))
    else:
        start, end = surroundings(pieces, start, end)
    blocks, block = [], []
    for tag, text in [*pieces[start:end], ("p", "")]:
        name = tag.strip("/<>")
        if not tag:
            block.append(html.unescape(text))
        elif name == "br":
            block.append(" ")
        elif name not in INLINE:
            if joined := " ".join("".join(block).split()):
                blocks.append(joined)
            block = []
    return "\n".join(blocks)


def extract(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html). Null pages are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            texts = [main_text(page or "", costs) for page in batch.column("html").to_pylist()]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def fit(pages: DataFrame, sample: int = 1000) -> dict[str, float]:
    """Learn tag costs from at most ``sample`` pages with an article or main element, drawn by id. Pages are counted where they are."""
    labelled = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    drawn = labelled.select("page_id").distinct().orderBy(unit_draw(F.lit("pages"), F.col("page_id")), "page_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            inside, outside = tag_counts(batch.column("html").to_pylist())
            tags = sorted(inside | outside)
            yield pa.record_batch({"tag": pa.array(tags, pa.string()), "inside": pa.array([inside[t] for t in tags], pa.int64()),
                                   "outside": pa.array([outside[t] for t in tags], pa.int64())})

    counts = labelled.join(F.broadcast(drawn), "page_id").select("html").mapInArrow(run, "tag string, inside long, outside long")
    rows = counts.groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    return tag_costs(Counter({r.tag: r.inside for r in rows}), Counter({r.tag: r.outside for r in rows}))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    return extract(pages, fit(pages))
