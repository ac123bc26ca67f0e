"""Main-text extraction from web pages by scoring the element tree.

Paragraphs pass points for length and commas to the elements around them,
discounted by link density.  The best container leads to the article element
around it, which is kept whole.  On a page without one, the elements beside the
container stay if they hold text like an article's, and as long as all of them
do, those around it as well.  Menus, notices, forms, comments and the like are
cut out by tag and by class name.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>",
    re.I | re.S,
)
#: Elements whose content is never main text.
CUT_TAGS = frozenset("nav footer aside form button select menu dialog head object canvas audio video".split())
#: Names in class, id or role that mark parts around the article.  A whole name counts, made of these words and of
#: words for places and boxes: "site-footer" does, "has-sidebar" and "related-work" don't.
PLACES = re.compile(
    r"[a-z]|js|wp|\d+(?:x\d+)?|site|page|main|global|primary|secondary|top|bottom|left|right|header|inner|outer|post|"
    r"article|entry|user|area|bar|box|block|button|buttons|container|content|form|icons?|inline|items?|links?|lists?|"
    r"message|module|panel|section|slot|text|unit|widgets?|wrap|wrapper|posts|articles|stories|media",
    re.I,
)
AROUND = re.compile(
    r"ads?|advert[a-z]*|sponsor[a-z]*|promos?|promoted|banner|cookies?|consent|notices?|popup|modal|nav[a-z]*|menu|"
    r"breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|share|sharing|social|related|newsletter|subscribe|"
    r"complementary|contentinfo|search",
    re.I,
)
#: An unlinked stretch of so many characters reads like article text.
PARAGRAPH = 80
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u "
    "var wbr img label".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an unclosed element of the same kind ends before.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article main section div td table ul ol dl body blockquote".split())


def _names_a_part(names: str) -> bool:
    """Whether one of these names marks a part around the article."""
    for name in names.split():
        words = re.split("[_-]+", name)
        around = [bool(AROUND.fullmatch(w)) for w in words]
        if any(around) and all(a or PLACES.fullmatch(w) for a, w in zip(around, words, strict=True)):
            return True
    return False


class Element:
    __slots__ = ("tag", "parent", "cut", "named", "score", "chars", "link_chars", "order", "last", "article", "container", "longest")

    def __init__(self, tag: str, parent: Element | None, cut: bool, order: int):
        self.tag, self.parent, self.cut = tag, parent, cut
        #: Place in the page, and that of the last element inside this one.
        self.order = self.last = order
        #: The innermost element from here upwards whose name marks it as beside the article.
        self.named: Element | None = parent.named if parent is not None else None
        #: The innermost article or main and the innermost container from here upwards.
        self.article: Element | None = self if tag in ("article", "main") else parent and parent.article
        self.container: Element | None = self if tag in CONTAINERS else parent and parent.container
        self.score = 25.0 if self.article is self else 0.0
        self.chars = self.link_chars = self.longest = 0

    def reads_like_text(self) -> bool:
        return self.link_chars * 2 <= self.chars

    def within(self, other: Element) -> bool:
        return other.order <= self.order <= other.last


def text_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """All elements and, in page order, each block's element, text and linked characters."""
    node = Element("", None, False, 0)
    elements = [node]
    blocks: list[tuple[Element, str, int]] = []
    names: list[Element | None] = []
    pieces: list[str] = []
    order = linked = links = at = 0

    def flush() -> None:
        nonlocal pieces, linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                owner = node
                while owner.tag in INLINE_TAGS and owner.parent is not None:
                    owner = owner.parent
                if not owner.cut and not node.cut:
                    blocks.append((owner, text, min(linked, len(text))))
                    names.append(node.named)
            pieces = []
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at : m.start()])
            if links:
                linked += m.start() - at
        at = m.end()
        tag = m[3]
        if not tag:
            continue
        tag = tag.lower()
        if m[2]:
            found: Element | None = node
            while found is not None and found.tag != tag:
                found = found.parent
            if found is None or found.parent is None:
                continue
            if tag not in INLINE_TAGS:
                flush()
            elif found.cut and not found.parent.cut or found.named is found:
                flush()
            if tag == "a":
                links = 0
            node = found.parent
            continue
        if tag not in INLINE_TAGS:
            flush()
            links = 0
            while node.tag in INLINE_TAGS and node.parent is not None:
                node = node.parent
            if node.tag in SELF_ENDING.get(tag, ()) or node.tag == "p":
                node = node.parent or node
                if tag == "tr" and node.tag == "tr":
                    node = node.parent or node
        if tag in VOID_TAGS:
            continue
        attributes = m[4] or ""
        cut = node.cut or tag in CUT_TAGS or (tag == "header" and node.article is None)
        named = False
        if not cut and attributes and tag not in ("html", "body", "article", "main"):
            cut = bool(HIDDEN.search(attributes))
            named = not cut and _names_a_part(" ".join(a or b or c for a, b, c in NAMING.findall(attributes)))
            if (cut or named) and tag in INLINE_TAGS:
                flush()
        order += 1
        node = Element(tag, node, cut, order)
        elements.append(node)
        if named:
            node.named = node
        links += tag == "a"
    pieces.append(page[at:])
    flush()
    for element in reversed(elements[1:]):
        element.parent.last = max(element.parent.last, element.last)
    if any(names):
        spared = _around_the_text(elements, blocks, names)
        cut = {None: False}
        for element in elements:
            if element.named is element:
                cut[element] = element.order not in spared or cut[element.parent.named]
        blocks = [b for b, name in zip(blocks, names, strict=True) if not cut[name]]
    return elements, blocks


def _around_the_text(elements: list[Element], blocks: list[tuple[Element, str, int]], names: list[Element | None]) -> set[int]:
    """Elements that no name cuts, as the page's text would go with them.

    If an article without such a name holds a quarter of the unlinked text,
    these are the elements with most of its text.  Else they are those with
    most of the page's text and those around its longest article.
    """
    plain: dict[Element, int] = {}
    free: dict[Element, int] = {}
    total = unnamed = 0
    for (element, text, linked), name in zip(blocks, names, strict=True):
        size = len(text) - linked
        total += size
        plain[element] = plain.get(element, 0) + size
        if name is None:
            unnamed += size
            if element.article is not None:
                free[element.article] = free.get(element.article, 0) + size
    for element in reversed(elements[1:]):
        if element in plain:
            plain[element.parent] = plain.get(element.parent, 0) + plain[element]
    article = max(free, key=free.__getitem__, default=None)
    if article is not None and free[article] * 4 >= total:
        return {e.order for e, n in plain.items() if n * 2 > plain[article] and e.within(article)}
    spared = {e.order for e, n in plain.items() if n * 2 > total}
    node = max((e for e in plain if e.tag in ("article", "main")), key=plain.__getitem__, default=None)
    if node is not None and plain[node] >= max(unnamed, total / 4):
        while node is not None:
            spared.add(node.order)
            node = node.parent
    return spared


def main_text(page: str) -> str:
    """The main text of one page; empty if it has none."""
    elements, blocks = text_blocks(page)
    scored: dict[int, Element] = {}
    for element, text, linked in blocks:
        points = (1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        element.chars += len(text)
        element.link_chars += linked
        if linked * 4 < len(text):
            # A heading belongs to the text beside it, however short.
            element.longest = max(element.longest, PARAGRAPH if element.tag in HEADINGS else len(text))
        node, share = element.container, 1.0
        while node is not None and share > 0.05:
            node.score += points * share
            share /= 2
            scored[node.order] = node
            node = node.parent and node.parent.container
    for element in reversed(elements[1:]):
        above = element.parent
        above.chars += element.chars
        above.link_chars += element.link_chars
        above.longest = max(above.longest, element.longest)
    if not scored:
        return " ".join(text for _, text, _ in blocks)
    rate = {k: e.score * (1 - e.link_chars / max(e.chars, 1)) for k, e in scored.items()}
    best = scored[max(rate, key=lambda k: (rate[k], -k))]
    inside: dict[Element | None, list[Element]] = {}
    for element in elements:
        if element.chars:
            inside.setdefault(element.parent, []).append(element)
    keep = _article_around(best, inside) if best.article is not None else _text_around(best, inside)
    return " ".join(t for e, t, _ in blocks if any(e.within(k) for k in keep))


def _article_around(best: Element, inside: dict[Element | None, list[Element]]) -> list[Element]:
    """The outermost article or main around ``best`` that is mostly unlinked text, and articles and paragraphs beside it."""
    articles, node = [best.article], best.article
    while node.parent is not None and node.parent.article is not None:
        node = node.parent.article
        articles.append(node)
    top = next((e for e in reversed(articles) if e.reads_like_text()), articles[0])
    if top.tag == "main":
        return [top]
    beside = [e for e in inside[top.parent] if e is not top and e.reads_like_text()
              and (e.tag == "article" or e.longest > PARAGRAPH and e.tag not in HEADINGS)]
    return [top, *beside]


def _text_around(best: Element, inside: dict[Element | None, list[Element]]) -> list[Element]:
    """``best`` and the elements beside it that read like article text; if all do, those around them as well."""
    while best.parent is not None:
        beside = [e for e in inside[best.parent] if e is not best]
        alike = [e for e in beside if e.longest >= PARAGRAPH and e.reads_like_text()]
        if len(alike) < len(beside):
            return [best, *alike]
        best = best.parent
    return [best]


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns, ``text`` and ``n_chars`` (code points) of every page.

    A NULL or empty page, or one without main text, gives an empty text.
    Repeated rows give a row each, an empty table none.  Pages are read whole,
    in time that grows with their length however deep their elements lie.
    """
    rows = pages.select(*keep, F.coalesce(html_col, F.lit("")).alias("_page"))
    schema = rows.select(*keep, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keep))]
            columns = [*batch.columns[: len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    return rows.mapInArrow(extract, schema)
