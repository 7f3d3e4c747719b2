"""Main text of web pages, from parser events and the density of text between tags.

The standard library's parser streams events over the page.  Block elements cut the
text into lines, and each line knows how many tags it took and which elements enclose
it.  Elements that never hold an article (navigation, forms, scripts) are left out as they
pass by.

Class, id and role values are names that people chose, so they only raise a suspicion.  An
element named like a menu, a notice or comments is left out if the page keeps its content
without it.  Inside an article, everyday words such as "related" or "discussion" count only
for elements that are mostly links.

Of the remaining lines, the ratio of text to tags is smoothed with a Gaussian kernel,
so short paragraphs between long ones count as content, and lines above the standard
deviation form the content cluster.  The smallest element that encloses the whole cluster
is the article, or the outermost ``article`` or ``main`` element around it, if there is
one.  All lines in it are returned, whatever their own ratio.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import slices
from tidepool.workspace import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody tfoot "
    "thead tr ul".split())
#: Elements that hold no article text wherever they stand.
OUTSIDE = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form frameset head iframe input math menu nav noscript "
    "object option script search select style svg template textarea title video".split())
ARTICLE = frozenset(["article", "main"])
#: Words in class, id and role values that mark reader comments.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: Words there that mark menus, adverts, notices and forms, also inside an article.
OUTSIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads adbox advert advertisement advertising adverts breadcrumb breadcrumbs consent contentinfo cookie cookies gdpr "
    "menu menubar nav navbar navigation newsletter notice notices notification pagination paywall popup promo share sharing "
    "sidebar signup skyscraper social sponsor sponsored subscribe subscription toolbar topbar widget".split())
#: Everyday words that do so outside an article.
EVERYDAY_NAMES = frozenset(
    "alert banner complementary dialog disclaimer discussion feedback footer header login masthead modal overlay promotion "
    "recommended related responses search skip".split())
#: Names that start so tell what the page has beside this element, or that it has none.
BESIDE = ("has", "with", "without", "no", "hide", "show")
#: Elements whose start ends an open element of the same group, as HTML allows leaving out its end tag.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("table ul ol dl select article main section div body".split())
_NAMES = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Line:
    """Text of one block: its enclosing elements, its tags, and how much of it is link text."""

    text: str
    inside: tuple[int, ...]
    tags: int
    linked: int
    kind: str


class LineParser(HTMLParser):
    """Collects the lines of a page that can be article text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.articles: set[int] = set()
        self.roots: set[int] = set()
        self.named: dict[int, set[str]] = {}  # suspicious elements and the words that made them so
        self._open: list[tuple[str, int, bool]] = []  # name, number, and whether its text is left out
        self._in_article = 0  # open article and main elements
        self._in_link = 0
        self._count = 0
        self._text: list[str] = []
        self._tags = 0
        self._linked = 0

    def updatepos(self, i, j):
        """Line numbers of the page are not needed."""
        return j

    def _end_line(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            kind = next((name for name, _, _ in reversed(self._open) if name in BLOCKS), "")
            self.lines.append(Line(text, tuple(n for _, n, _ in self._open), self._tags, self._linked, kind))
        self._text, self._tags, self._linked = [], 0, 0

    def _left_out(self, name: str, attributes: list[tuple[str, str | None]]) -> bool:
        """Whether nobody sees the element's text as part of an article, whatever it is."""
        if name in OUTSIDE or name == "header" and not self._in_article:
            return True
        return name not in ("html", "body") and any(
            key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and value and _HIDDEN.search(value.lower())
            for key, value in attributes)

    def _suspicious(self, name: str, attributes: list[tuple[str, str | None]]) -> set[str]:
        """The words in the element's names that speak against it."""
        if name in ("html", "body"):
            return set()
        names = [part for key, value in attributes if key in ("class", "id", "role") and value for part in value.lower().split()]
        if name in ARTICLE and not self._in_article:
            return COMMENT_NAMES.intersection(word for part in names[:1] for word in _NAMES.findall(part)[:1])
        words = {word for part in names if (found := _NAMES.findall(part)) and found[0] not in BESIDE for word in found}
        return words & (OUTSIDE_NAMES | EVERYDAY_NAMES)

    def _close(self, names, within=()) -> None:
        """End the innermost open element of ``names`` and all in it, unless one of ``within`` is in between."""
        for i in range(len(self._open) - 1, -1, -1):
            name = self._open[i][0]
            if name in names:
                for ended, _, _ in self._open[i:]:
                    self._in_article -= ended in ARTICLE
                    self._in_link -= ended == "a"
                del self._open[i:]
                return
            if name in within:
                return

    def handle_starttag(self, name, attributes):
        if name in BLOCKS:
            self._end_line()
            self._close(("p",), SCOPES)
        if name in SIBLINGS:
            self._close(SIBLINGS[name], SCOPES)
        self._tags += 1
        if name in ("br", "td", "th"):
            self._text.append(" ")
        if name in VOID:
            return
        out = bool(self._open and self._open[-1][2]) or self._left_out(name, attributes)
        self._count += 1
        self._open.append((name, self._count, out))
        if name in ("html", "body"):
            self.roots.add(self._count)
        self._in_link += name == "a"
        words = set() if out else self._suspicious(name, attributes)
        if words:
            self.named[self._count] = words
        if name in ARTICLE:
            self._in_article += 1
            if not out and not words:
                self.articles.add(self._count)

    def handle_startendtag(self, name, attributes):
        self.handle_starttag(name, attributes)
        if name not in VOID and name not in BLOCKS:
            self.handle_endtag(name)

    def handle_endtag(self, name):
        if name in BLOCKS:
            self._end_line()
        self._tags += 1
        self._close((name,))

    def handle_data(self, data):
        if self._open and self._open[-1][2]:
            return
        self._text.append(data)
        if self._in_link:
            self._linked += len("".join(data.split()))

    def finish(self) -> list[Line]:
        """The lines, after the last of the page's text."""
        self.close()
        self._end_line()
        return self.lines


def content_lines(lines: list[Line], sigma: float = 1.0) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio of at least its standard deviation."""
    ratio = np.array([len(line.text) / max(1, line.tags) for line in lines])
    reach = int(3 * sigma)
    kernel = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * sigma**2))
    edges = [ratio[:1]] * reach, [ratio[-1:]] * reach
    smooth = np.convolve(np.concatenate([*edges[0], ratio, *edges[1]]), kernel / kernel.sum(), mode="valid")
    return smooth >= smooth.std()


def _size(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _heart(lines: list[Line], named: dict[int, set[str]], roots: set[int]) -> set[int]:
    """The innermost element with more than half of the text, if there is one below the page's root.

    Text in elements named like menus or comments counts only if there is no other.
    """
    doubtful = {number for number, words in named.items() if words & OUTSIDE_NAMES}
    lines = [line for line in lines if doubtful.isdisjoint(line.inside)] or lines
    sizes = Counter()
    for line in lines:
        for number in line.inside:
            sizes[number] += len(line.text)
    return {max((n for n, size in sizes.items() if 2 * size > _size(lines) and n not in roots), default=0)} - {0}


def without_named(lines: list[Line], named: dict[int, set[str]], articles: set[int], roots: set[int]) -> list[Line]:
    """``lines`` without those in suspicious elements, but for elements that hold the page's content.

    An element holds the content if all articles lie in it.  On a page without articles the
    innermost element with most of the text takes their place.  Where there is none either, an
    element must have more text than all that is beyond suspicion.
    """
    articles = {a for line in lines for a in articles.intersection(line.inside)} or _heart(lines, named, roots)
    named = dict(named)
    for number in sorted(named):  # outer elements first
        inner = [line for line in lines if number in line.inside]
        if not inner:
            continue
        if any(a < number for a in articles.intersection(inner[0].inside)):  # it stands inside an article
            keeps = not named[number] & OUTSIDE_NAMES and 2 * sum(line.linked for line in inner) < _size(inner)
        elif articles:
            keeps = all(number in line.inside for line in lines if not articles.isdisjoint(line.inside))
        else:
            keeps = _size(inner) > _size([line for line in lines if named.keys().isdisjoint(line.inside)])
        if keeps:
            del named[number]
        else:
            lines = [line for line in lines if number not in line.inside]
    return lines


def main_text(page: str | None) -> str:
    """Article text of an HTML page: blocks in page order, joined by a blank line.

    Character references are decoded and white space inside a block becomes one space.
    A null or empty page, and one without article text, gives an empty text.
    """
    if not page:
        return ""
    parser = LineParser()
    parser.feed(page)
    # List items that are nothing but links are a menu, unless they are part of an article.
    lines = [line for line in without_named(parser.finish(), parser.named, parser.articles, parser.roots) if not parser.articles.isdisjoint(line.inside)
             or not (line.kind == "li" and line.linked >= len(line.text.replace(" ", "")))]
    if not lines:
        return ""
    content = content_lines(lines)
    around = set.intersection(*(set(line.inside) for line, good in zip(lines, content, strict=True) if good))
    # Elements are numbered as they open, so the outermost has the lowest number.
    region = min(around & parser.articles, default=max(around, default=None))
    if region is None:
        return "\n\n".join(line.text for line in lines)
    first = next(i for i, line in enumerate(lines) if region in line.inside)
    headed = any(line.kind == "h1" for line in lines if region in line.inside)
    return "\n\n".join(line.text for i, line in enumerate(lines)
                       if region in line.inside or not headed and i < first and line.kind == "h1")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (columns page_id, url and html).

    A null html gives an empty text; other columns are ignored, repeated rows stay repeated.
    An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
