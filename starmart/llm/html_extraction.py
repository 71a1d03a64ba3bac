"""Main text of web pages by wrapper induction over pages of the same host."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import stored

# Pages of a host whose trees are aligned together; larger hosts are dealt into more groups.
GROUP_PAGES = 64
# Different pages that a host's template needs before text that never varies counts as part of it.
TEMPLATE_PAGES = 4

# Elements nested deeper than this lie in the last one above, as in browsers.
DEPTH = 200

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
# Elements that never hold an article's text, and names of classes, ids and roles that mark such parts.
APART = {"nav", "aside", "footer", "form", "script", "style", "noscript", "template", "head", "title", "iframe", "svg",
         "button", "select", "textarea", "dialog", "menu", "object"}
APART_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice popup modal newsletter "
    "subscribe nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus "
    "replies related recommended teaser teasers share sharing social complementary contentinfo search".split())
# Words that may stand beside them in a name, as in site-footer or comment-list; share-price is no such name.
HOLDERS = set(
    "site page top bottom left right list box bar block section container wrapper area slot link links button buttons "
    "post posts article articles item items widget global form inner outer".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def marks_apart(names: str) -> bool:
    """Whether one of the names says that its element is no part of an article."""
    for name in names.lower().split():
        words = set(re.split("[_-]+", name)) - {""}
        if words & APART_NAMES and words <= APART_NAMES | HOLDERS:
            return True
    return False


class Node:
    """An element: equal neighbours of one label share a node, so repeated parts are one slot."""

    __slots__ = ("label", "tag", "children", "texts", "apart", "apart_inside", "slot")

    def __init__(self, label: str, tag: str, apart: bool, apart_inside: bool = False):
        self.label, self.tag, self.apart = label, tag, apart
        # the same, but without the names of elements around an article
        self.apart_inside = apart_inside
        self.children: list[Node] = []
        self.texts: list[str] = []
        self.slot: Node | None = None


class Page(HTMLParser):
    """A page's tree, and its text in pieces (block number, node, text) in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open, self.block, self.pieces = [self.root], 0, []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.block += 1
            if any(n.tag == "p" for n in self.open):  # a block ends an open paragraph and what is open in it
                at = max(i for i, n in enumerate(self.open) if n.tag == "p")
                if not any(n.tag in ("table", "article", "section", "div") for n in self.open[at:]):
                    del self.open[at:]
        if tag in VOID:
            if tag == "br":
                self.pieces.append((self.block, self.open[-1], " "))
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        parent = self.open[-1]
        if len(self.open) > DEPTH:
            self.open.append(parent)
            return
        in_article = any(n.tag in ("article", "main") for n in self.open)
        by_tag = tag in APART or (tag == "header" and not in_article)
        by_name = tag not in HEADINGS and tag not in ("html", "body") and marks_apart(names)
        apart = parent.apart or by_tag or by_name
        apart_inside = parent.apart_inside or by_tag or (by_name and (in_article or tag in ("article", "main")))
        label = f"{tag}.{re.sub(r'[0-9]+', '', names)}"
        if parent.children and parent.children[-1].label == label:
            node = parent.children[-1]
        else:
            parent.children.append(node := Node(label, tag, apart, apart_inside))
        self.open.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.block += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data):
        node = self.open[-1]
        self.pieces.append((self.block, node, data))
        if not node.apart and not data.isspace():
            node.texts.append(data)


def align(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching of two child lists: the most nodes that match in order, with their pairs.

    Nodes match if their labels do; their children are matched alike. Equal
    beginnings and ends are paired at once, the rest by dynamic programming.
    """
    def match(x: Node, y: Node):
        score, pairs = align(x.children, y.children)
        return score + 1, [(x, y), *pairs]

    start, total, pairs = 0, 0, []
    while start < min(len(a), len(b)) and a[start].label == b[start].label:
        score, found = match(a[start], b[start])
        total, start = total + score, start + 1
        pairs += found
    a, b = a[start:], b[start:]
    while a and b and a[-1].label == b[-1].label:
        score, found = match(a.pop(), b.pop())
        total += score
        pairs += found
    if a and b:
        best = [(0, None)] * (len(b) + 1)
        for x in a:
            row = [(0, None)]
            for j, y in enumerate(b):
                options = [best[j + 1], row[j]]
                if x.label == y.label:
                    score, found = match(x, y)
                    options.append((best[j][0] + score, (best[j][1], found)))
                row.append(max(options, key=lambda o: o[0]))
            best = row
        total, chain = total + best[-1][0], best[-1][1]
        while chain:
            pairs += chain[1]
            chain = chain[0]
    return total, pairs


def _link(node: Node, slot: Node) -> None:
    """Give a page's subtree slots of its own in the template."""
    node.slot = slot
    for child in node.children:
        slot.children.append(new := Node(child.label, child.tag, child.apart))
        _link(child, new)


def induce(pages: list[Page]) -> set[int]:
    """The ids of template slots that hold the same text on nearly all of the different pages.

    Each page's tree is aligned with the template so far; what has no partner joins it.
    """
    template = Node("", "", False)
    seen, different = set(), 0
    for page in pages:
        page.root.slot = template
        for node, slot in align(list(page.root.children), list(template.children))[1]:
            node.slot = slot
        todo = [page.root]
        while todo:
            node = todo.pop()
            for child in node.children:
                if child.slot is None:
                    node.slot.children.append(new := Node(child.label, child.tag, child.apart))
                    _link(child, new)
            todo += node.children
        text = hash("".join(t for _, n, t in page.pieces if not n.apart))
        if text not in seen:
            seen.add(text)
            different += 1
            todo = [page.root]
            while todo:
                node = todo.pop()
                if node.texts:
                    node.slot.texts.append(" ".join(" ".join(node.texts).split()))
                todo += node.children
    constant, todo = set(), [template]
    while todo:
        slot = todo.pop()
        if different >= TEMPLATE_PAGES and len(slot.texts) > 0.8 * different and len(set(slot.texts)) == 1:
            constant.add(id(slot))
        todo += slot.children
    return constant


def main_text(page: Page, constant: set[int]) -> str:
    """The text of a page's article, or else all varying text: blocks in page order, joined by line feeds."""
    inside, todo = set(), [(page.root, False)]
    while todo:
        node, held = todo.pop()
        held = held or node.tag in ("article", "main")
        if held:
            inside.add(id(node))
        todo += [(c, held) for c in node.children]

    def joined(wanted) -> str:
        blocks: dict[int, list[str]] = {}
        for block, node, text in page.pieces:
            if wanted(node):
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)

    if not inside:
        return joined(lambda n: not n.apart and id(n.slot) not in constant)
    # where the name of an outer element hides every article, it does not mean what it says
    return joined(lambda n: id(n) in inside and not n.apart) or joined(lambda n: id(n) in inside and not n.apart_inside)


def _extract(group: pd.DataFrame) -> pd.DataFrame:
    pages = [Page(html or "") for html in group["html"]]
    constant = induce(pages)
    texts = [main_text(page, constant) for page in pages]
    return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts,
                         "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Pages of a host are dealt into groups of about ``GROUP_PAGES``. Within a group
    their element trees are aligned by simple tree matching into one template,
    in which equal neighbours share a slot. Slots whose text never changes are
    template; varying slots are content, unless their element, class, id or role
    says that they are a menu, header, footer, sidebar, notice, advert, form or
    reader comments. Where a page marks its content as ``article`` or ``main``, that
    is taken instead of the varying slots, with what all pages repeat in it.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds.

    Null or empty pages and pages without text give an empty text. Hosts with few
    different pages have no template, so only the elements' kinds decide. Pages
    without a valid address form groups of their own. Repeated rows are kept.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # stored, so that the join below can split the pages of a large host
    sizes = stored(rows.groupBy("host").agg(F.ceil(F.count("*") / GROUP_PAGES).alias("groups")), "host-sizes")
    dealt = rows.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.col("groups")))
    kinds = dict(pages.dtypes)
    return dealt.groupBy("host", "part").applyInPandas(
        _extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
