"""The main text of web pages by tree scoring.

Each paragraph gives points for its length and its commas to the elements around it, fewer the further
out these are, and every element loses the share of its text that is in links. The element with the
most points holds the article; those beside it with enough points of their own belong to it too.
Parts that a page marks as something else (menus, forms, adverts, comments) take no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of an article's text.
DROPPED = set("""applet aside audio button canvas datalist dialog embed fieldset footer form frame frameset head header iframe
    input math menu nav noframes noscript object option script select style svg template textarea title video""".split())
#: Elements that have no content and no end tag.
VOID = set("area base br col embed frame hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split())
#: What a start tag ends if it is open, and the elements that it doesn't look beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "tbody": ({"tr", "td", "th", "thead", "tbody"}, {"table"}), "tfoot": ({"tr", "td", "th", "thead", "tbody"}, {"table"})}
#: Names of classes, ids and roles that mark anything but the article.
OTHER = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|byline|captcha|comments?|cookies?|consent|disqus|disclaimer
    |footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|overlay|pagination|pager|paywall|popup|promo\w*|related
    |replies|share|sharing|sidebar|social|sponsor\w*|subscribe|subscription|teaser|toolbar|widget|complementary|contentinfo|alert|alertdialog
    |search)(?:$|[\s_-])""", re.I | re.X)
#: Elements that hold an article by their own account.
HOLDERS = {"article", "main"}
HEADINGS = {f"h{i}" for i in range(1, 7)}
#: Characters that give a paragraph one point more, and the most points that length gives.
POINT, LONGEST = 100, 3
#: Share of the best element's points that an element beside it needs.
BESIDE = 0.2


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    skipped: bool = False
    parts: list[Element | str] = field(default_factory=list)
    points: float = 0.0
    length: int = 0
    linked: int = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


class Tree(HTMLParser):
    """Builds the elements of a page, ending those whose end tags are missing."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("#page", None)
        self.feed(html)
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def leave(self, tags: set[str], limits: set[str]) -> None:
        """Ends the outermost open element of ``tags`` that is inside the nearest of ``limits``."""
        found, e = None, self.at
        while e.parent and e.tag not in limits:
            if e.tag in tags:
                found = e
            e = e.parent
        if found:
            self.at = found.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.leave({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self.leave(*ENDS[tag])
        if tag == "body" and self.at.tag == "head":
            self.at = self.at.parent
        e = Element(tag, self.at, self.at.skipped or tag in DROPPED or tag not in ("html", "body", "article", "main") and any(
            v is not None and (k in ("class", "id", "role") and OTHER.search(v) is not None or k == "aria-hidden" and v == "true")
            or k == "hidden" for k, v in attrs))
        self.at.parts.append(e)
        if tag not in VOID:
            self.at = e

    def handle_endtag(self, tag: str) -> None:
        e = self.at
        while e.parent and e.tag != tag:
            if e.tag in BLOCKS and tag not in BLOCKS:  # an inline end tag ends nothing outside its block
                return
            e = e.parent
        if e.parent:
            self.at = e.parent

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.at.parts.append(data)


def in_order(top: Element) -> Iterator[tuple[str, Element | str]]:
    """What is in an element, in page order: ("text", text), and ("open" or "close", element)."""
    waiting: list[tuple[str, Element | str]] = [("open", top)]
    while waiting:
        kind, e = waiting.pop()
        yield kind, e
        if kind == "open":
            waiting.append(("close", e))
            waiting += [("text" if isinstance(p, str) else "open", p) for p in reversed(e.parts) if isinstance(p, str) or not p.skipped]


def blocks_of(top: Element) -> Iterator[tuple[Element, str, int]]:
    """The blocks of text in an element: where each begins, its text with single spaces, and how many
    of its characters are in links."""
    text: list[str] = []
    links = linked = 0
    holder = top

    def block() -> Iterator[tuple[Element, str, int]]:
        if whole := " ".join("".join(text).split()):
            yield holder, whole, min(linked, len(whole))

    for kind, e in in_order(top):
        if kind == "text":
            text.append(e)
            linked += len(" ".join(e.split())) if links else 0
        elif e.tag in BLOCKS:
            yield from block()
            text, linked = [], 0
            holder = e if kind == "open" else e.parent or e
        elif e.tag == "br":
            text.append(" ")
        elif e.tag == "a":
            links += 1 if kind == "open" else -1
    yield from block()


def article_elements(root: Element) -> list[Element]:
    """The elements that hold the article, in page order."""
    scored: dict[Element, None] = {}
    for holder, text, linked in blocks_of(root):
        points = 1 + text.count(",") + text.count("،") + text.count("、") + text.count("，") + min(len(text) / POINT, LONGEST)
        e, depth = holder, 0
        while e:
            e.length += len(text)
            e.linked += linked
            if depth or e.tag != "p":
                # The element around the paragraph gets all points, the next one half, then a third of that and less.
                level = depth - (holder.tag == "p")
                e.points += points / (1 if level <= 0 else 2 if level == 1 else 3 * level)
                scored[e] = None
            e, depth = e.parent, depth + 1
    if not scored:
        return []
    best = max(scored, key=Element.score)
    e = best
    while e:  # a page that says where its article begins and ends is taken at its word
        if e.tag in HOLDERS:
            best = e
            break
        e = e.parent
    if not best.parent:
        return [best]
    needed = BESIDE * best.score()
    return [p for p in best.parent.parts if isinstance(p, Element) and not p.skipped and (
        p is best or p.score() >= needed > 0 and (p.tag == best.tag or best.tag not in HOLDERS)
        or p.tag in HEADINGS and best.tag not in HOLDERS or p.tag == "p" and best.tag not in HOLDERS and p.length > POINT and p.linked * 4 < p.length)]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, with an empty line between each two."""
    return "\n\n".join(text for e in article_elements(Tree(html).root) for _, text, _ in blocks_of(e))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out. Character references are decoded; white space inside a block becomes one space. Nothing
    else is dropped or cut. A missing or empty page, or one without text, has an empty text. Markup that
    is broken or cut off is read as far as it goes. Repeated rows each have their text; an empty table
    gives an empty result. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extract, rows.withColumnRenamed("html", "text").schema)
