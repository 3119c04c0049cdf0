"""Main text of web pages, with the pages of a site read side by side.

What belongs to a site rather than to an article looks and reads the same on
page after page. All pages of a host are merged into one style tree: elements
at the same place are one node, and the node keeps count of what was seen
there, layout and text. The entropy of these counts is the node's importance.
What repeats at nodes of low importance is removed from the pages.

A place is a path of tags and classes, with the position among siblings that
are alike. Positions are counted from the first sibling and from the last, as
a site's frame stands both before and after articles of any length; so each
element belongs to two nodes.

Menus, footers, adverts and the like that change from page to page can't be
told that way, but their markup names them; those go first. Names can mislead:
a layout "with sidebar" holds the article too. So no element is dropped that
holds the article or most of the text. Inside an article an element goes only if
all of its name says so ("cookie-notice", but not "related-work"); apart from that
the style tree alone decides there, and it leaves headings alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import bit_filter
from ordersmith.session import materialize

#: Branches are judged on hosts with at least so many different pages.
MIN_PAGES = 5
MIN_IMPORTANCE = 0.2

#: Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head script style noscript template select textarea iframe object svg canvas audio video".split()
)
#: Elements that are no part of the article unless they are around it.
FRAME_TAGS = frozenset("nav footer aside button dialog menu".split())
#: Words in a class, id or role that mark a branch as no part of the article.
DROPPED_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie "
    "cookies consent gdpr notice notices alert newsletter subscribe subscription signup login menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar aside widget related recommended share sharing social comment "
    "comments disqus respond replies footer popup modal overlay pagination pager toolbar search "
    "complementary contentinfo".split()
)
#: Words that say nothing about what an element holds.
NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box card container content entry form group inner item items link links list module "
    "outer panel post posts row section slot text top unit wrap wrapper".split()
)
#: Readers' words, which may be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper are taken for a part of the one around them.
MAX_DEPTH = 256
#: A page's header goes; that of an article holds its title.
HEADER_NAMES = frozenset({"header", "masthead", "topbar"})
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of the kinds listed, unless one of the
#: second kind lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: How surely markup says that an element is no part of the article.
PERHAPS, SURELY = 1, 2
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
_NUMBER = re.compile(r"[0-9]+")


class Element(NamedTuple):
    tag: str
    kind: str  # its tag, class, id and role, without numbers
    position: int  # among siblings of the same kind
    judged: bool  # it is a block, or has a class, an id or a role
    dropped: bool  # it never holds article text, or lies in such an element
    mark: int  # PERHAPS or SURELY no part of the article, or 0
    article: str  # the kind of main element that it lies in, or ""
    above: tuple[int, ...]  # the elements around it, itself included


class Page(HTMLParser):
    """A page's elements, and its texts with the block that each lies in."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", "", 0, False, False, 0, "", (0,))]
        self.articles: dict[int, bool] = {}  # whether their names speak for them
        self.siblings: Counter[tuple[int, str]] = Counter()
        self.open, self.block = [0], 0
        self.too_deep = 0  # elements open beyond MAX_DEPTH
        self.texts: list[tuple[int, int, str]] = []
        self.feed(html or "")
        self.close()
        self._drop_marked()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in BLOCK_TAGS:
            self.block += 1
            self._end_open({"p"}, {"button", "table", "td", "th"})
        if tag in VOID_TAGS:
            return
        if tag in CLOSES:
            self._end_open(*CLOSES[tag])
        if len(self.open) > MAX_DEPTH and tag not in DROPPED_TAGS:
            self.too_deep += 1
            return
        around, values = self.elements[self.open[-1]], dict(attrs)
        label = " ".join(filter(None, (values.get("class"), values.get("id"), values.get("role"))))
        names = {n.lower() for n in _NAME.findall(label)}
        article = around.article
        at, misnamed = len(self.elements), not names.isdisjoint(DROPPED_NAMES)
        if tag in ("article", "main") or "main" == values.get("role"):
            self.articles[at] = not misnamed
            article = "article" if "article" in (tag, article) else "main"
        hidden = "hidden" in values or "display:none" in (values.get("style") or "").replace(" ", "")
        # An article inside another is a comment or a teaser if it is named so.
        by_name = misnamed and (around.article != "article" or tag == "article")
        told = names - NEUTRAL_NAMES
        inside = around.article == "article" and tag not in HEADINGS and told and told <= DROPPED_NAMES
        comments = inside and not told.isdisjoint(COMMENT_NAMES)
        header = not article and (tag == "header" or not names.isdisjoint(HEADER_NAMES))
        surely = hidden or comments or tag in FRAME_TAGS
        mark = SURELY if surely else PERHAPS if by_name or inside or header or tag == "form" else 0
        if tag in ("html", "body"):
            mark = 0
        dropped = around.dropped or tag in DROPPED_TAGS
        kind = f"{tag}.{_NUMBER.sub('0', label)}" if label else tag
        position = self.siblings[self.open[-1], kind]
        self.siblings[self.open[-1], kind] += 1
        judged = tag not in ("html", "body") and (bool(label) or tag in BLOCK_TAGS)
        self.elements.append(Element(tag, kind, position, judged, dropped, mark, article, (*around.above, at)))
        self.open.append(at)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.block += 1
        if self.too_deep and tag not in DROPPED_TAGS:
            self.too_deep -= 1
            return
        self._end_open({tag}, set())

    def _end_open(self, tags: set[str], barrier: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.elements[self.open[depth]].tag
            if found in tags:
                del self.open[depth:]
                return
            if found in barrier:
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not self.elements[element].dropped:
            self.texts.append((element, self.block, data))

    def _drop_marked(self) -> None:
        """Remove the texts of marked elements, but not of those around the
        article, nor of doubtful ones with most of its text. Links don't count as
        text, else a long menu would outweigh a short article."""
        size, unmarked = [0] * len(self.elements), [0] * len(self.elements)
        for element, _, text in self.texts:
            above, n = self.elements[element].above, len(text.strip())
            if not n or any(self.elements[at].tag == "a" for at in above):
                continue
            clear = True  # of marks between the text and the element
            for at in reversed(above):
                size[at] += n
                if clear:
                    unmarked[at] += n
                    clear = not self.elements[at].mark
        main = 0
        if self.articles and 2 * unmarked[0] <= size[0]:
            main = max(self.articles, key=lambda at: (self.articles[at], unmarked[at]))
        around = self.elements[main].above
        gone = set()
        for at, e in enumerate(self.elements):
            if e.mark and at not in around:
                if e.mark == SURELY or main not in e.above or 2 * size[at] <= size[main]:
                    gone.add(at)
        self.texts = [t for t in self.texts if gone.isdisjoint(self.elements[t[0]].above)]

    def main_texts(self) -> list[tuple[int, int, str]]:
        """The texts in articles; without any, in main elements, or else all."""
        for kind in ("article", "main"):
            if found := [t for t in self.texts if self.elements[t[0]].article == kind]:
                if any(text.strip() for _, _, text in found):
                    return found
        return self.texts


def branches(page: Page, host: str) -> list[tuple[int, int, int, int]]:
    """What the style tree learns from a page: each element with main text, its
    two nodes and a hash of its layout and text. What contains an article isn't
    judged."""
    texts: dict[int, list[str]] = {}
    found = page.main_texts()
    inside = any(page.elements[e].article for e, _, _ in found)
    for element, _, text in found:
        for at in page.elements[element].above[1:]:
            e = page.elements[at]
            if e.judged and (e.article or not inside) and not (e.article and e.tag in HEADINGS):
                texts.setdefault(at, []).append(text)
    layouts: dict[int, list[str]] = {at: [] for at in texts}
    nodes = [(_hash(host),) * 2]
    for at, e in enumerate(page.elements[1:], 1):
        parent = e.above[-2]
        if parent in layouts:
            layouts[parent].append(e.tag)
        first, last = nodes[parent]
        from_last = e.position - page.siblings[parent, e.kind]
        nodes.append((_node(first, e.kind, e.position), _node(last, e.kind, from_last)))
    seen = ((at, " ".join("".join(parts).split())) for at, parts in texts.items())
    return [(at, *nodes[at], _hash(f"{' '.join(layouts[at])}\n{text}")) for at, text in seen if text]


@lru_cache(1 << 16)
def _node(parent: int, kind: str, position: int) -> int:
    return _hash(f"{parent}/{kind}/{position}")


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def main_text(page: Page, removed: set[int] = frozenset()) -> str:
    """The article's blocks, one per line, without the ``removed`` elements. If
    nothing would be left, they stay."""
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.main_texts():
        if not removed or removed.isdisjoint(page.elements[element].above):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    found = "\n".join(line for line in lines if line)
    return found if found or not removed else main_text(page)


def _frame(seen: DataFrame) -> DataFrame:
    """(node, content) of what repeats at nodes of low importance, from one row
    per page and node.

    Importance is the entropy of a node's contents, from 0 (all alike) to 1 (all
    different). Contents seen on one page only are no part of the frame.
    """
    counts = materialize(seen.groupBy("node", "content").agg(F.count("*").alias("n")), "style-counts")
    n = F.sum("n")
    entropy = (F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.log(n)
    low = counts.groupBy("node").agg(n.alias("pages"), F.when(n > 1, entropy).otherwise(1.0).alias("importance"))
    low = low.where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
    return counts.where("n > 1").join(low.select("node"), "node").select("node", "content")


def host_of(url: Column) -> Column:
    return F.nullif(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) for every row; ``text`` is empty if there is none.

    Pages without a host are judged by their markup alone. Copies of a page
    count once for its host, so that a page published often isn't taken for
    the site's frame. Null html is empty; repeated rows get equal results.
    Other columns are ignored. Pages are shuffled only where a branch of the
    style tree has to be removed from them.
    """
    key = F.xxhash64(pages[url], pages[html])
    rows = pages.select(
        pages[page_id].alias("page_id"), pages[url].alias("url"), pages[html].alias("html"), key.alias("key")
    ).withColumn("host", host_of(F.col("url")))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "page", "element", "first", "last", "content"]
        for batch in batches:
            found = []
            for key, host, html in zip(batch["key"], batch["host"], batch["html"], strict=True):
                page = Page(html)
                if nodes := branches(page, host):
                    found.append((key, _hash(f"{host}\n{main_text(page)}"), *map(list, zip(*nodes, strict=True))))
            yield pd.DataFrame(found, columns=names)

    def by_node(learnt: DataFrame) -> DataFrame:
        each = learnt.select("key", F.explode(F.arrays_zip("element", "first", "last", "content")).alias("x"))
        return each.select("key", "x.element", "x.content", F.explode(F.array("x.first", "x.last")).alias("node"))

    schema = "key long, page long, element array<int>, first array<long>, last array<long>, content array<long>"
    learnt = rows.where("host is not null").select("key", "host", "html").mapInPandas(learn, schema)
    learnt = materialize(learnt, "style-nodes")
    frame = materialize(_frame(by_node(learnt.dropDuplicates(["page"]))), "style-frame")
    in_frame = bit_filter(frame.select("node"), "node")
    removed = materialize(
        by_node(learnt)
        .where(in_frame(F.col("node")))
        .join(frame, ["node", "content"])
        .groupBy("key")
        .agg(F.collect_set("element").alias("removed")),
        "style-removed",
    )
    is_cut = bit_filter(removed.select("key"), "key")
    whole = rows.where(~is_cut(F.col("key"))).withColumn("removed", F.expr("cast(null as array<int>)"))
    cut = rows.where(is_cut(F.col("key"))).join(removed, "key", "left")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [
                main_text(Page(html), set() if removed is None else set(removed))
                for html, removed in zip(batch.pop("html"), batch.pop("removed"), strict=True)
            ]
            yield batch.assign(text=texts)

    kind = rows.schema["page_id"].dataType.simpleString()
    names = [F.col("page_id").cast("string").alias("page_id"), "url", "html", "removed"]
    found = whole.select(names).union(cut.select(names)).mapInPandas(extract, "page_id string, url string, text string")
    return found.withColumn("page_id", F.col("page_id").cast(kind))
