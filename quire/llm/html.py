"""Main text of web pages, by two passes over their text blocks.

The first pass decides the clear cases.  A block is left out if it lies in a
menu, footer, sidebar, form, advert, notice or comment section, or if most of
its text is links; it is kept if it is long and has a usual share of stop
words.  Within a marked article, only rows of short links are left out.  In the second pass, every block still open (short, or short of stop
words) takes the label of the nearest decided block of its section.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.readers import read_table

#: Length in characters from which a block is judged by its stop words, and the least share of them.
LONG, STOP_SHARE = 60, 0.15
#: Share of link text from which a block is a menu.
LINK_SHARE = 0.5
#: As many links in a row, of fewer characters each on average, are a menu even within an article.
ROW, SHORT_LINK = 3, 30
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from have in is it not of on or that the this to was were which will with you
    als auf aus bei das dem den der des die ein eine einen einer es für ist im in mit nicht sich sie und von wird zu
    au aux avec ce ces dans de des du elle en est et il la le les mais par pas pour qui que sur un une
    al como con del el en es esta la las lo los más no para pero por que se su una y""".split()
)
#: Tags whose content is no text to read.  Those of RAW hold no tags, so without an end tag they reach to the end of the page.
RAW = frozenset(("script", "style", "iframe", "textarea", "title"))
HIDDEN = RAW | frozenset(("noscript", "template", "svg", "object", "select", "button"))
#: Sections that hold no article text.
ASIDE = frozenset(("nav", "footer", "aside", "menu", "dialog"))
_REPLIES = r"comments?(?:[_-]section)?|disqus|related(?:[_-]posts)?|replies"
_ASIDE = (
    rf"{_REPLIES}|ads?|adverts?|advertisement|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|menu|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget"
)
_WHOLE = r"(?<!\S)(?:site[_-])?(?:%s)(?:[_-](?:" + _ASIDE + r"|area|bar|box|buttons|links|list))*(?!\S)"
#: Whole names in a section's class, id or role that mark it as no article text: "cookie-notice", but not "has-sidebar".
ASIDE_NAMES = re.compile(_WHOLE % _ASIDE, re.I)
#: Those of sections in which each entry may be an article of its own.
REPLY_NAMES = re.compile(_WHOLE % _REPLIES, re.I)
ARTICLE = frozenset(("article", "main"))
#: Tags that group blocks, so that their end tags matter.
SECTIONS = ASIDE | ARTICLE | frozenset(("form", "div", "section", "header", "ul", "ol", "dl", "table", "details"))
#: Tags that stand within a line of text; any other tag begins a new block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][\w:-]*))")
_TAG_PART = re.compile("[>\"']")
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Section:
    """A part of the page.

    ``aside`` is told by its tag or those around it, ``replies`` by its names,
    and ``named``, a hint, by its names or because it is a form.
    """

    tag: str = ""
    around: int = 0
    article: bool = False
    aside: bool = False
    named: bool = False
    replies: bool = False


@dataclass
class Block:
    """A run of text without a block-level tag in it, in section ``section`` of the page."""

    section: int
    article: bool = False
    aside: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    in_row: bool = True
    text: str = ""

    @property
    def is_linked(self) -> bool:
        return self.linked >= LINK_SHARE * len(self.text)

    def label(self) -> bool | None:
        """Whether the block belongs to the main text; none if its own text doesn't tell."""
        if self.aside or self.is_linked and (self.in_row or not self.article):
            return False
        words = self.text.lower().split()
        if len(self.text) >= LONG and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
            return True
        return None


class Tags:
    """Finds where the tags of a page end, reading each character a bounded number of times."""

    def __init__(self, page: str) -> None:
        self.page = page
        self.quoted = True

    def end(self, start: int) -> int:
        """Place of the ``>`` that ends the tag around ``start``; -1 if there is none.

        A ``>`` in quotes is part of a value.  If a page's quotes are so broken
        that a tag would never end, they mean nothing from there on.
        """
        at = start
        while self.quoted:
            part = _TAG_PART.search(self.page, at)
            if part is None:
                self.quoted = False
            elif part.group() == ">":
                return part.start()
            else:
                close = self.page.find(part.group(), part.end())
                self.quoted = close >= 0
                at = close + 1
        return self.page.find(">", start)


def blocks(page: str) -> tuple[list[Section], list[Block]]:
    """The sections of a page, and its text blocks in order, white space made single and character references decoded."""
    out: list[Block] = []
    sections, inside = [Section()], [0]
    opened: Counter = Counter()
    tags = Tags(page)
    at, in_link = 0, False
    never_ended: set[str] = set()
    block = Block(0)

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if in_link:
                block.linked += len(" ".join(unescape(text).split()))

    def close() -> None:
        nonlocal block
        block.text = " ".join(unescape("".join(block.parts)).split())
        if block.text:
            out.append(block)
        block = Block(inside[-1])

    while m := _MARKUP.search(page, at):
        comment = m.group() == "<!--"
        end = page.find("-->", m.end()) if comment else tags.end(m.end()) if m.group(2) else page.find(">", m.end())
        if end < 0 and not comment:  # no tag ends any more
            break
        add(page[at : m.start()])
        at = len(page) if end < 0 else end + (3 if comment else 1)
        if not m.group(2):
            continue
        ends, tag, attributes = m.group(1), m.group(2).lower(), page[m.end() : end]
        if tag in HIDDEN and not ends and tag not in never_ended and not (tag == "svg" and attributes.endswith("/")):
            if hidden := _ENDS[tag].search(page, at):
                at = hidden.end()
                continue
            if tag in RAW:
                at = len(page)
                break
            never_ended.add(tag)
        if tag == "a":
            in_link = not ends
            block.links += in_link
        if tag in INLINE:
            if tag in ("br", "img", "input"):
                block.parts.append(" ")
            continue
        close()
        in_link = False
        if tag in SECTIONS:
            if not ends and not attributes.endswith("/"):
                around = sections[inside[-1]]
                names = " ".join(x for found in _NAMES.findall(attributes) for x in found)
                article = around.article or tag in ARTICLE
                aside = around.aside or tag in ASIDE or tag == "header" and not article
                replies = around.replies or bool(REPLY_NAMES.search(names))
                named = tag == "form" or bool(ASIDE_NAMES.search(names))
                sections.append(Section(tag, inside[-1], article, aside, named, replies))
                inside.append(len(sections) - 1)
                opened[tag] += 1
            elif ends and opened[tag]:
                closed = ""
                while closed != tag:
                    closed = sections[inside.pop()].tag
                    opened[closed] -= 1
            block.section = inside[-1]
    add(page[at:])
    close()
    return sections, out


def _settle(sections: list[Section], found: list[Block]) -> None:
    """Tell every block whether it lies in an article and whether in a section without article text.

    Names and forms are only a hint: they leave out no section that is or
    contains a ``<main>`` or the page's article.  That is the longest
    ``<article>`` outside any other, if possible not among comments or related
    pages.  On a page without either, a form around most of its prose is the
    page itself.
    """
    mains = {i for i, s in enumerate(sections) if s.tag == "main" and not s.aside}
    outer, in_main = [0], [False]  # of each section: the outermost article around it, and whether it lies in a main
    for i, s in enumerate(sections[1:], 1):
        outer.append(outer[s.around] or (i if s.tag == "article" else 0))
        in_main.append(in_main[s.around] or i in mains)
    sizes = Counter()
    for block in found:
        sizes[outer[block.section]] += len(block.text)
    articles = [i for i in sorted(sizes) if i and not sections[i].aside and (in_main[i] or not mains)]
    chosen = max(articles, key=lambda i: (not sections[i].replies, sizes[i]), default=0)
    wanted = mains | {chosen} - {0} or _page_forms(sections, found)
    seen = {0}
    for i in wanted:
        while i not in seen:
            seen.add(i)
            sections[i].named = False
            i = sections[i].around
    for s in sections[1:]:
        s.aside = s.aside or s.named or sections[s.around].aside
    for block in found:
        block.article, block.aside = sections[block.section].article, sections[block.section].aside


def _page_forms(sections: list[Section], found: list[Block]) -> set[int]:
    """The form that holds more than half of the page's prose, if there is one."""
    form = [0]  # of each section: the innermost form around it
    for i, s in enumerate(sections[1:], 1):
        form.append(i if s.tag == "form" else form[s.around])
    prose: Counter = Counter()
    for block in found:
        if not sections[block.section].aside and block.label():
            prose[form[block.section]] += len(block.text)
    return {i for i, n in prose.items() if i and 2 * n > prose.total()}


def _find_rows(found: list[Block]) -> None:
    """Tell every block of links whether it belongs to a row of short ones, such as a menu."""
    for linked, group in groupby(found, key=lambda b: b.is_linked):
        row = list(group)
        links = sum(b.links for b in row)
        if linked and (links < ROW or sum(b.linked for b in row) >= SHORT_LINK * links):
            for block in row:
                block.in_row = False


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; a null or empty page has none.

    If the page marks an article, blocks outside it are left out, and one
    whose section has no decided block is kept.  On other pages, such a block
    takes the label of the nearest decided one, and is kept if there is none.
    """
    sections, found = blocks(page or "")
    _find_rows(found)
    _settle(sections, found)
    marked = any(b.article and not b.aside for b in found)
    labels = [False if marked and not b.article else b.label() for b in found]
    decided: dict[int | None, list[int]] = {}
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is not None:
            decided.setdefault(block.section, []).append(i)
            decided.setdefault(None, []).append(i)
    kept = []
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is None:
            near = decided.get(block.section) or ([] if marked else decided.get(None, []))
            label = _nearest(i, near, labels)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def _nearest(i: int, decided: list[int], labels: list[bool | None]) -> bool:
    """Label of the decided block nearest to block ``i``; a kept one wins a tie, and without any the block is kept."""
    at = bisect(decided, i)
    near = decided[max(0, at - 1) : at + 1]
    least = min((abs(j - i) for j in near), default=0)
    return not near or any(labels[j] for j in near if abs(j - i) == least)


def extracted(html: Column) -> Column:
    """Main text of a page."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(p.as_py()) for p in batch], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
