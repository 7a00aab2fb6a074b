"""Main text of web pages by composite text density.

Every element gets the characters outside links that it holds per tag.  The
element whose children have the highest sum of densities is the core of the
article; its ancestors are part of the article while their own density stays
at or above that of the page body.  Where text as dense as the body's lies
outside of what was found, and no article element says otherwise, the whole
body is the article.  Navigation, forms, adverts, comments and
the like are left out by tag and by class, id or role before densities count;
an element that holds the article itself stays, whatever its names are.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from hourglass.llm.batches import texts, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside form button select textarea "
    "iframe object svg canvas audio video dialog menu".split())
# Words in a class, id or role that mark parts around an article.
AROUND = re.compile(
    r"(^|[\s_-])(ads?|adverts?|advertisements?|banner|sponsor(ed)?|promo(tion)?|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|side|widget|footer|comments?|disqus|replies|respond|cookies?|consent|gdpr|"
    r"notice|notices|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|"
    r"related|recommended|pagination|pager|complementary|contentinfo|search|masthead|header)($|[\s_-])", re.I)
# What a page has or lacks, as in "has-sidebar", says nothing about the element itself.
MODIFIER = re.compile(r"(^|[\s_-])(has|no|with|without)[_-]\S*", re.I)
# A whole name such as "comments" is only doubted if the rest of the page has less than this part of its text.
DOUBTED = 10
# An element that opens closes an open one of these, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset(("article", "main"))


class Element:
    __slots__ = ("tag", "parent", "children", "left_out", "link", "chars", "tags", "around")

    def __init__(self, tag: str, parent: Element | None, left_out: bool = False, link: bool = False):
        self.tag, self.parent, self.left_out, self.link = tag, parent, left_out, link
        self.children: list[Element] = []
        self.chars = self.tags = 0
        # How sure its names are that it lies around an article: 0, 1 or DOUBTED.
        self.around = 0


class PageReader(HTMLParser):
    """Builds the element tree and the page's text blocks in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.body: Element | None = None
        self.blocks: list[tuple[Element, list[str]]] = [(self.root, [])]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.blocks[-1][1].append(" ")
        if tag in VOID or tag == "html" or tag == "body" and self.body:
            return
        if tag not in INLINE:
            self._close(("p",), stop=("table", "div", "article", "section", "li", "td", "blockquote"))
        if tag in CLOSES:
            self._close(CLOSES[tag], stop=("ul", "ol", "dl", "table", "select"))
        names = MODIFIER.sub(" ", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
        inside = self._inside_article()
        around = (bool(names) and tag not in ("body", *ARTICLE) and bool(AROUND.search(names))
                  and not (inside and tag == "header"))
        left_out = (self.at.left_out or tag in LEFT_OUT or tag == "header" and not inside
                    or any(k == "hidden" for k, _ in attrs) or around and tag in INLINE)
        new = Element(tag, self.at, left_out, self.at.link or tag == "a")
        if around and not left_out:
            new.around = DOUBTED if any(map(AROUND.fullmatch, names.split())) else 1
        self.at.children.append(new)
        self.at = new
        if tag == "body":
            self.body = new
        if tag not in INLINE:
            self.blocks.append((new, []))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            node = self.at
            while node.parent and node.tag in INLINE:
                if node.tag == tag:
                    self.at = node.parent
                    return
                node = node.parent
        elif tag not in VOID and tag not in ("body", "html"):
            self._close((tag,), stop=())

    def handle_data(self, data: str) -> None:
        if not self.at.left_out:
            self.blocks[-1][1].append(data)
            if not self.at.link:
                self.at.chars += len(data) - data.count(" ")

    def _close(self, tags, stop) -> None:
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in stop:
            node = node.parent
        if node.parent and node.tag in tags:
            self.at = node.parent
            self.blocks.append((self.at, []))

    def _inside_article(self) -> bool:
        node = self.at
        while node and node.tag not in ARTICLE:
            node = node.parent
        return node is not None


def leave_out_by_name(root: Element) -> None:
    """Leaves out the elements whose names say that they lie around the article, but for those that hold it.

    One holds it if the only article or main elements are inside, or if most
    of the text is: of the page's where it has no such element, else of the
    article's around it.
    """
    order = [root]
    for node in order:
        order += [c for c in node.children if not c.left_out]
    if not any(node.around for node in order):
        return
    chars = {id(node): node.chars for node in order}
    articles = {id(node): int(node.tag in ARTICLE) for node in order}
    for node in reversed(order[1:]):
        chars[id(node.parent)] += chars[id(node)]
        articles[id(node.parent)] += articles[id(node)]

    while True:
        seen, named = [(root, None)], []
        for node, article in seen:
            article = node if node.tag in ARTICLE else article
            for c in node.children:
                if not c.left_out:
                    (named if c.around else seen).append((c, article))
        rest = sum(node.chars for node, _ in seen)
        found = any(node.tag in ARTICLE and chars[id(node)] for node, _ in seen)

        def holds_it(node: Element, article: Element | None) -> bool:
            own = chars[id(node)]
            if article:
                return own > node.around * (chars[id(article)] - own)
            return not found and own > 0 and (
                node.around == 1 and articles[id(node)] > 0 or own > node.around * rest)

        holders = [node for node, article in named if holds_it(node, article)]
        if not holders:
            break
        max(holders, key=lambda node: (articles[id(node)] > 0, chars[id(node)])).around = 0
    for node, _ in named:
        node.left_out = True


def main_element(page: PageReader) -> Element:
    """The element that holds the article."""
    leave_out_by_name(page.body or page.root)
    order = [page.body or page.root]
    for node in order:
        order += [c for c in node.children if not c.left_out]
    for node in reversed(order):
        node.tags = (not node.link) + sum(c.tags for c in node.children if not c.left_out)
        node.chars += sum(c.chars for c in node.children if not c.left_out)

    def density(node: Element) -> float:
        return node.chars / max(node.tags, 1)

    best = max(order, key=lambda n: sum(density(c) for c in n.children if not c.left_out))
    while best.tag in INLINE and best.parent:
        best = best.parent
    node, least = best, density(order[0])
    while node is not order[0] and best.tag not in ARTICLE:
        node = node.parent
        if node is not order[0] and density(node) >= least or node.tag in ARTICLE:
            best = node
    if best.tag in ARTICLE:
        return best
    inside = {id(best)}
    for node in order:
        if node.parent and id(node.parent) in inside:
            inside.add(id(node))
    above, node = set(), best
    while node is not order[0]:
        node = node.parent
        above.add(id(node))
    more = any(node.chars and density(node) >= least for node in order
               if node.tag not in INLINE and id(node) not in inside and id(node) not in above)
    return order[0] if more else best


def main_text(html: str) -> str:
    """The article's blocks, one per line, with character references decoded."""
    page = PageReader()
    page.feed(html)
    page.close()
    article = main_element(page)
    within = {id(article)}
    lines = []
    stack = [article]
    while stack:
        stack += [c for c in stack.pop().children if not (within.add(id(c)) or c.left_out)]
    for owner, parts in page.blocks:
        if parts and id(owner) in within and (line := " ".join("".join(parts).split())):
            lines.append(line)
    return "\n".join(lines)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its code points.

    A null or empty page, or one without an article, has an empty text.
    """

    def extract(batch: pa.RecordBatch) -> list:
        found = [main_text(page) if page else "" for page in texts(batch, html)]
        return [found, [len(t) for t in found]]

    return with_results(pages, "text string, n_chars long", extract)
