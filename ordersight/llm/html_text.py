"""Main text of web pages by composite text density.

Every block element gets a density: its characters outside links per tag.
The element whose children's densities have the largest sum holds the
article.  The smallest density on the path from it up to the body is the
threshold at which blocks beside that path count as part of the article too.
Elements that are never part of an article (scripts, menus, adverts, comments
and the like) are left out before anything is measured.  A form, or an
element that only its class, id or role speaks against, stays if it turns out
to surround the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from ordersight.llm.rows import small_batches

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div
dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol
p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never article text.
LEFT_OUT = frozenset("""aside button canvas datalist dialog footer head iframe menu nav noscript
object script search select style svg template textarea title video audio""".split())
#: Words in a class, id or role that mark such content.
MARKS = frozenset("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment
comments consent cookie cookies disqus footer header masthead menu modal nav navbar navigation
newsletter notice notices notification pagination pager popup promo promotion related reply replies
respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that make a class name tell what an element has beside or in it.
ABOUT = frozenset("has with without no".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a start tag closes.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
          "tr": ("tr", "td", "th", "caption"), "td": ("td", "th"), "th": ("td", "th"),
          **dict.fromkeys(("thead", "tbody", "tfoot"),
                          ("thead", "tbody", "tfoot", "tr", "td", "th", "caption"))}
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
_LISTS = frozenset("ul ol dl table".split())
_WORD = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """Block elements of a page in page order, and the text directly in each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [-1]
        self.pieces: list[tuple[int, str, bool]] = []
        # Numbers and names of the open elements; those left out have the number -1.
        self.open, self.names = [0], ["html"]
        self.skipped = 0  # place among them of the element being left out
        self.link = 0  # number of open blocks where the current link began
        self.doubtful: set[int] = set()  # blocks that are left out unless they surround the article

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.names[-1] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in BLOCKS:
            self._close_before(tag)
        if not self.skipped:
            if tag == "a":
                self.link = len(self.open)
            elif tag == "br":
                self.pieces.append((self.open[-1], " ", False))
        if tag in VOID:
            return
        if self.skipped:
            if tag in BLOCKS or tag in LEFT_OUT or tag == "span":
                self._open(tag, -1)
        elif self._left_out(tag) or tag == "span" and self._marked(attrs):
            self.skipped = len(self.open)
            self._open(tag, -1)
        elif tag in BLOCKS:
            if tag == "form" or tag not in ("html", "body", "main", "article") and self._marked(attrs):
                self.doubtful.add(len(self.tags))
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self._open(tag, len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # Only drawings have elements that end themselves; elsewhere the slash means nothing.
        if tag != "svg" and "svg" not in self.names:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            if not self.skipped:
                self.link = 0
        elif tag in BLOCKS or tag in LEFT_OUT or tag == "span":
            for at in range(len(self.open) - 1, 0, -1):
                if self.names[at] == tag:
                    self._close(at)
                    break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.pieces.append((self.open[-1], data, bool(self.link)))

    def _left_out(self, tag: str) -> bool:
        if tag == "header":
            return "article" not in self.names and "main" not in self.names
        return tag in LEFT_OUT

    def _marked(self, attrs: list) -> bool:
        """Whether a class, an id or a role names something beside the article."""
        names = [_WORD.findall(name) for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split()]
        return any(not MARKS.isdisjoint(words) and ABOUT.isdisjoint(words) for words in names)

    def _close_before(self, tag: str) -> None:
        closes = CLOSES.get(tag, ())
        for at in range(len(self.open) - 1, 0, -1):
            name = self.names[at]
            if name == "p" or name in closes:
                self._close(at)
            elif name == "span":
                continue
            elif name in _LISTS or name in LEFT_OUT or not closes:
                break

    def _open(self, tag: str, number: int) -> None:
        self.open.append(number)
        self.names.append(tag)

    def _close(self, at: int) -> None:
        del self.open[at:], self.names[at:]
        if self.skipped >= at:
            self.skipped = 0
        if self.link > len(self.open):
            self.link = 0


def _beside_article(page: _Page) -> list[bool]:
    """Which blocks of a page are left out, with all they hold.  A doubtful
    one stays if most of the page's text is in it along with the main heading
    or element, or if it is a form around nearly all text."""
    count, parents = len(page.tags), page.parents
    chars, main = [0] * count, [tag in ("h1", "main") for tag in page.tags]
    for at, data, _ in page.pieces:
        chars[at] += len(data.strip())
    for i in range(count - 1, 0, -1):
        chars[parents[i]] += chars[i]
        main[parents[i]] |= main[i]
    gone = [False] * count
    for i in range(1, count):
        around = main[i] and chars[i] > 0.5 * chars[0] or page.tags[i] == "form" and chars[i] > 0.95 * chars[0]
        gone[i] = gone[parents[i]] or i in page.doubtful and not around
    return gone


def main_text(html: str | None) -> str:
    """Text of the article in ``html``: character references decoded, white
    space inside a block turned into one space, blocks joined by one space.
    Null, empty and text-free pages give an empty string."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    count = len(page.tags)
    parents, gone = page.parents, _beside_article(page)
    pieces = [piece for piece in page.pieces if not gone[piece[0]]]
    blocks = [[] for _ in range(count)]
    chars, links, tags = [0] * count, [0] * count, [int(not g) for g in gone]
    for at, data, link in pieces:
        size = len(data) - data.count(" ") if data.isspace() else len(data)
        chars[at] += size
        links[at] += size * link
    for i in range(count - 1, 0, -1):
        chars[parents[i]] += chars[i]
        links[parents[i]] += links[i]
        tags[parents[i]] += tags[i]
        blocks[parents[i]].append(i)
    density = [(c - l) / max(t, 1) for c, l, t in zip(chars, links, tags)]
    total = [sum(density[c] for c in children) or density[i] for i, children in enumerate(blocks)]
    best = max(range(count), key=lambda i: (total[i], -i))
    path = [best]
    while parents[path[-1]] >= 0:
        path.append(parents[path[-1]])
    threshold = min(density[i] for i in path)
    chosen = [False] * count
    on_path = set(path)
    for i in range(count):
        beside = parents[i] in on_path and i not in on_path
        chosen[i] = i == best or parents[i] >= 0 and chosen[parents[i]] or (
            beside and density[i] >= threshold > 0)
    out, last = [], -1
    for at, data, _ in pieces:
        if chosen[at]:
            out += [" ", data] if at != last else [data]
            last = at
    return " ".join("".join(out).split())


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``,
    read from its column ``html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    rows = small_batches(pages).select("page_id", "url", "html")
    return rows.mapInArrow(run, rows.drop("html").schema.add("text", "string"))
