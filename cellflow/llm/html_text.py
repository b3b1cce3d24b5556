"""The main text of web pages by tag-path ratios.

Every block of text belongs to the path of tags from the root to it. Text outside links and punctuation are
summed per path; each path's ratio of text to blocks is smoothed with that of its parent and fused with its
punctuation. Paths above a share of the page's mean are content: long paragraphs are, and so is a short one
among them, as it has the same path. Menus, notices, copyright lines and short comments are not.

The article is the lowest element that holds all content and the main heading before it. Of the parts of
this element, those with content or a heading are kept, those between them unless they are lists of links, and
also paragraphs, lists and tables after them unless the element is the whole body. Forms, menus and the
like go by their tag, wherever they are. A class or id that names a part as something else removes it too,
unless the part holds most of the page's text.

A null or empty page, and one without any text outside such parts, has an empty text. Unclosed and
misnested tags are closed as browsers do. The time a page takes grows with its length only.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import named
from cellflow.sources.catalog import read_table

#: Tags that never hold article text.
OUTSIDE = frozenset("head nav footer aside form script style noscript template iframe object button select option textarea svg menu dialog canvas audio video".split())
#: Their content is text, not markup, up to the closing tag.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
HEADINGS = frozenset(("h1", "h2"))
#: A class, id or role of these words marks a part as no article text.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar side widget footer masthead "
    "header topbar toolbar cookie cookies consent gdpr notice alert popup modal overlay subscribe subscription newsletter signup login search share sharing social related recommended "
    "comment comments commentlist reply replies respond disqus pagination pager copyright legal disclaimer complementary contentinfo skip hidden".split()
)
#: Words that can stand beside those. With any other, as in ``with-sidebar``, a name says nothing.
BESIDE = frozenset("site main page post posts article articles entry global top bottom primary secondary container wrapper wrap list area section box block bar links link items item inner outer form button buttons icons media".split())
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")
_LISTS = frozenset("ul ol dl table select".split())
#: Parts of an article that are kept however short they are.
_TEXT_PARTS = INLINE | frozenset("article main p ul ol dl table pre blockquote figure h3 h4 h5 h6".split())
#: Content paths reach this share of the mean ratio, in which every character counts the same.
LEAST_SHARE = 0.25


def _names_other(attributes: str) -> bool:
    """Whether a class, id or role marks an element as no article text."""
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
            marks = words & OTHER_NAMES
            # The header of an article holds its heading.
            if marks and words <= OTHER_NAMES | BESIDE and not (marks == {"header"} and words & {"page", "post", "article", "entry", "section"}):
                return True
    return False


@dataclass
class Page:
    """Elements of a page in the order they open, and its pieces of text. Element 0 is the root."""

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: ["root"])
    #: The element itself, or the block around an inline one.
    block: list[int] = field(default_factory=lambda: [0])
    #: The number of the element's path of tags, inline ones left out, and each path's parent.
    path: list[int] = field(default_factory=lambda: [0])
    path_parent: list[int] = field(default_factory=lambda: [0])
    #: Whether a tag above marks the element as no article text, and whether its own name does.
    outside: list[bool] = field(default_factory=lambda: [False])
    named_other: list[bool] = field(default_factory=lambda: [False])
    #: (element, text, inside a link) of each piece; ends of blocks are pieces of one space.
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)


def parse(html: str) -> Page:
    page, paths = Page(), {}
    stack, is_open = [0], Counter()
    at = 0

    def text(raw: str) -> None:
        if raw:
            page.pieces.append((stack[-1], unescape(raw), is_open["a"] > 0))

    def close_to(tags: frozenset[str] | set[str]) -> None:
        """Close the innermost open element with one of the tags, and all inside it."""
        while True:
            tag = page.tag[stack.pop()]
            is_open[tag] -= 1
            if tag in tags:
                return

    while m := _TAG.search(html, at):
        text(html[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            text(" ")
        if m[1]:
            if is_open[tag]:
                close_to({tag})
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and is_open["p"] and tag not in ("html", "body") and not is_open["button"]:
            close_to({"p"})
        if tag in _CLOSES and any(is_open[t] for t in _CLOSES[tag]):
            # An item closes the one before it, but not one of a list around its own.
            inner = next(page.tag[e] for e in reversed(stack) if page.tag[e] in _CLOSES[tag] or page.tag[e] in _LISTS)
            if inner in _CLOSES[tag]:
                close_to(_CLOSES[tag])
        above, element = stack[-1], len(page.tag)
        other = tag in OUTSIDE or tag == "header" and not (is_open["article"] or is_open["main"]) or bool(m[3] and _HIDDEN.search(m[3]))
        path = page.path[above]
        if tag not in INLINE:
            path = paths.setdefault((path, tag), len(page.path_parent))
            if path == len(page.path_parent):
                page.path_parent.append(page.path[above])
        page.parent.append(above)
        page.tag.append(tag)
        page.path.append(path)
        page.block.append(page.block[above] if tag in INLINE else element)
        page.outside.append(page.outside[above] or other)
        page.named_other.append(tag not in ("html", "body", "article", "main") and bool(m[3]) and _names_other(m[3]))
        stack.append(element)
        is_open[tag] += 1
        if tag in RAW and not m[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            close_to({tag})
    text(html[at:])
    return page


def left_out(page: Page) -> list[bool]:
    """For every element, whether its tag or name, or one above it, marks it as no article text.

    A name counts only if the element holds less than half of the text outside links.
    """
    held = [0] * len(page.tag)
    for element, text, linked in page.pieces:
        if not linked and not page.outside[element]:
            held[element] += len(text.strip())
    for element in range(len(held) - 1, 0, -1):
        held[page.parent[element]] += held[element]
    out = [False]
    for element in range(1, len(held)):
        named = page.named_other[element] and 2 * held[element] < held[0]
        out.append(out[page.parent[element]] or page.outside[element] or named)
    return out


def content_paths(page: Page, out: list[bool]) -> set[int]:
    """Tag paths whose smoothed and fused ratio is at least a share of the mean over the page's text."""
    length, points, blocks = Counter(), Counter(), defaultdict(set)
    for element, text, linked in page.pieces:
        if out[element] or text.isspace():
            continue
        path = page.path[element]
        blocks[path].add(page.block[element])
        if not linked:
            length[path] += len(text.strip())
            points[path] += len(_PUNCTUATION.findall(text))
    ratio = {p: length[p] / len(b) for p, b in blocks.items()}
    smooth = {p: (3 * r + ratio.get(page.path_parent[p], r)) / 4 for p, r in ratio.items()}
    fused = {p: r * (1 + points[p] / len(blocks[p])) for p, r in smooth.items()}
    total = sum(length.values())
    least = LEAST_SHARE * sum(fused[p] * length[p] for p in fused) / max(total, 1)
    return {p for p in fused if length[p] and fused[p] >= least}


def _common(page: Page, a: int, b: int) -> int:
    """The lowest element that holds both."""
    while a != b:
        # Elements are numbered as they open, so the later one can't hold the other.
        a, b = (page.parent[a], b) if a > b else (a, page.parent[b])
    return a


def main_text(html: str | None) -> str:
    """The article of a page, blocks joined by one space."""
    page = parse(html or "")
    out = left_out(page)
    said = [(element, text, linked) for element, text, linked in page.pieces if not out[element]]
    paths = content_paths(page, out)
    # The nearest heading or paragraph above each element, itself included.
    block = [0] * len(page.tag)
    heading = [0] * len(page.tag)
    for element, tag in enumerate(page.tag[1:], 1):
        above = page.parent[element]
        heading[element] = element if tag in HEADINGS else heading[above]
        block[element] = block[above] or (element if tag in HEADINGS or tag == "p" or tag in INLINE else 0)
    real = [(i, element) for i, (element, text, linked) in enumerate(said) if not text.isspace()]
    content = [i for i, element in real if page.path[element] in paths and not said[i][2]]
    if not content:
        return ""
    titles = [i for i, element in real if i < content[0] and heading[element] and not said[i][2]]
    first = [i for i in titles if page.tag[heading[said[i][0]]] == "h1"] or titles
    used = [*first[-1:], *content]
    ends = [page.parent[block[said[i][0]]] if block[said[i][0]] else said[i][0] for i in used]
    # Elements are numbered as they open, so what holds the first and the last holds all.
    article = _common(page, min(ends), max(ends))

    # Parts are the article's children; its own text is a part of its own.
    part = [-1] * len(page.tag)
    part[article] = article
    for element in range(article + 1, len(page.tag)):
        above = page.parent[element]
        part[element] = element if above == article else part[above] if above > article else -1
    inside = [i for i, element in real if part[element] >= 0]
    plain, linked_text = Counter(), Counter()
    for i in inside:
        (linked_text if said[i][2] else plain)[part[said[i][0]]] += len(said[i][1].strip())
    good = {part[said[i][0]] for i in content} | {part[said[i][0]] for i in inside if heading[said[i][0]] and not said[i][2]}
    order = [i for i in inside if part[said[i][0]] in good and (not titles or i >= used[0])]
    lo, hi = order[0], order[-1]
    own_element = page.tag[article] not in ("root", "html", "body")
    for i in inside:
        p = part[said[i][0]]
        if plain[p] > linked_text[p] and (lo < i < hi or own_element and page.tag[p] in _TEXT_PARTS):
            good.add(p)
    return " ".join("".join(text for element, text, _ in said if part[element] in good or text == " ").split())


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row: ``id``, ``url`` and ``text``, the main text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), found], ["id", "url", "text"])

    rows = pages.select(named(id_col).cast("long").alias("id"), named(url_col).cast("string").alias("url"), named(html_col).cast("string").alias("html"))
    return rows.mapInArrow(texts, "id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(read_table(spark, tables_dir, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")
    )
