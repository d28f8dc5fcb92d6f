"""Web pages as small trees of block elements, and the alignment of such trees.

Only what can hold an article's text becomes a node. Elements that say what else
they are (menus, footers, forms, adverts, comments and the like) are left out
while the page is read, and so is markup that shows no text. Siblings that flow
like text (paragraphs, headings, lists, tables) are one node per kind, so an
article's length does not change its tree.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

TAG = re.compile(r"""<!--|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\bhidden\b(?!\s*=)""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup or is not shown as text.
UNREAD = set("canvas iframe math noscript object script style svg template textarea title video audio".split())
FLOW = set("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead tr ul".split())
BLOCKS = FLOW | set("address article aside body center details dialog div fieldset footer form head header html main menu nav option section summary".split())
# An open element of the second kind ends where one of the first begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NESTING = {"ul", "ol", "dl", "table", "select", "div", "section", "article", "body"}

ASIDES = set("aside button dialog footer form head menu nav select".split())
# Names in classes, ids and roles of elements that are no part of an article.
ASIDE_NAMES = set(
    """
    ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer gdpr hidden login masthead menu menubar modal nav navbar
    navigation newsletter notice overlay pager pagination popup promo promotion recommended related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets
    """.split()
)
# A header belongs to the page unless it is inside an article or names one.
ARTICLE_NAMES = set("article content entry main post story title".split())
ARTICLES = {"article", "main"}
# What comes first after the start of a form tells whether it is one or wraps the page.
FORM_CONTENT = re.compile(r"</form|<(?:h1|article|main)\b", re.I)

# Elements below this depth count as part of the one above them; children that
# are aligned one by one, beyond which those of one kind are one node.
MAX_DEPTH = 24
WIDE = 48
# Hashes kept to estimate how many different texts a node has had.
SKETCH = 64


@dataclass(slots=True)
class Node:
    """An element of one page, or of all pages of a site that have it."""

    tag: str
    children: list[Node] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    texts: list[int] = field(default_factory=list)  # the least hashes of its own text on each page
    pages: list[int] = field(default_factory=list)  # the same of the whole pages
    keep: bool = True

    def packed(self) -> list:
        return [self.tag, self.chars, self.link_chars, self.texts, self.pages, self.keep, [c.packed() for c in self.children]]

    @classmethod
    def unpacked(cls, value: list) -> Node:
        tag, chars, link_chars, texts, pages, keep, children = value
        return cls(tag, [cls.unpacked(c) for c in children], chars, link_chars, texts, pages, keep)

    def every(self) -> list[Node]:
        found = [self]
        for node in found:
            found += node.children
        return found


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big")


def is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element declares itself something other than an article's text."""
    if tag in ASIDES or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", *ARTICLES) or not attributes:
        return False
    for found in NAMES.finditer(attributes):
        names = {name.lower() for name in NAME.findall(found[1] or "hidden")}
        if names & ASIDE_NAMES and not names & {"has", "no", "with"}:
            return True
        if "header" in names and not in_article and not names & ARTICLE_NAMES:
            return True
    return False


class Page:
    """``root`` and ``blocks``: pairs of a node and a text, in page order."""

    def __init__(self, html: str | None):
        self.root = Node("page")
        self.blocks: list[tuple[Node, str]] = []
        self.open: list[tuple[str, Node, bool]] = [("page", self.root, False)]
        self.count: Counter = Counter()
        self.parts: list[str] = []
        self.linked = self.link_chars = 0
        self.read(html or "")
        self.end_block()
        self.measure()

    def read(self, html: str) -> None:
        at, last = 0, html.rfind(">") + 1
        while found := TAG.search(html, at, last):
            self.add_text(html[at : found.start()])
            at = found.end()
            if found[0] == "<!--":
                end = html.find("-->", at)
                at = len(html) if end < 0 else end + 3
            elif found[2]:
                tag = found[2].lower()
                if found[1]:
                    self.close(tag)
                elif tag in UNREAD:
                    end = re.compile(rf"</{tag}[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                elif tag != "form" or not self.count["form"]:  # forms do not nest
                    wraps = tag == "form" and (inside := FORM_CONTENT.search(html, at)) and inside[0][1] != "/"
                    self.begin("div" if wraps else tag, found[3])
        self.add_text(html[at:])

    def add_text(self, text: str) -> None:
        if text and not self.open[-1][2]:
            text = unescape(text)
            self.parts.append(text)
            if self.linked:
                self.link_chars += len(text)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                node = self.open[-1][1]
                self.blocks.append((node, text))
                node.chars += len(text)
                node.link_chars += min(self.link_chars, len(text))
            self.parts, self.link_chars = [], 0

    def begin(self, tag: str, attributes: str) -> None:
        if tag == "br" or tag == "hr":
            self.parts.append(" ")
        if tag in VOID:
            return
        block = tag in BLOCKS
        if block:
            if self.open[-1][0] == "p":
                self.leave(1)
            ended = ENDS.get(tag, ())
            for depth, (other, _, _) in enumerate(reversed(self.open), 1):
                if other in ended:
                    self.leave(depth)
                    break
                if not ended or other in NESTING:
                    break
            self.end_block()
        elif tag == "a":
            self.linked = 1
        _, parent, left_out = self.open[-1]
        in_article = self.count["article"] + self.count["main"] > 0
        left_out = left_out or is_aside(tag, attributes, in_article)
        if block or left_out:
            self.open.append((tag, parent if left_out or not block else self.child(parent, tag), left_out))
            self.count[tag] += 1

    def child(self, parent: Node, tag: str) -> Node:
        if len(self.open) > MAX_DEPTH:
            return parent
        if tag in FLOW or len(parent.children) >= WIDE:
            for node in parent.children:
                if node.tag == tag:
                    return node
        parent.children.append(Node(tag))
        return parent.children[-1]

    def close(self, tag: str) -> None:
        if tag == "a":
            self.linked = 0
        if self.count[tag]:
            self.leave(next(depth for depth, (other, _, _) in enumerate(reversed(self.open), 1) if other == tag))

    def leave(self, depth: int) -> None:
        """Close the ``depth`` innermost elements."""
        for _ in range(depth):
            if self.open[-1][0] in BLOCKS:
                self.end_block()
            self.count[self.open.pop()[0]] -= 1

    def measure(self) -> None:
        """Give every node the hashes of its own text and of the page's."""
        own: dict[int, list[str]] = {}
        for node, text in self.blocks:
            own.setdefault(id(node), []).append(text)
        page = text_hash("\n".join(text for _, text in self.blocks))
        for node in self.root.every():
            node.pages = [page]
            if id(node) in own:
                node.texts = [text_hash("\n".join(own[id(node)]))]


def matched_children(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of siblings: the most nodes that can be
    paired in order, tag by tag, and the pairs of this level."""
    if [x.tag for x in a] == [y.tag for y in b]:
        return sum(tree_match(x, y) for x, y in zip(a, b)), [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    worth = {}
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1])
            if x.tag == y.tag:
                worth[i, j] = tree_match(x, y)
                best[i][j] = max(best[i][j], best[i - 1][j - 1] + worth[i, j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if (i, j) in worth and best[i][j] == best[i - 1][j - 1] + worth[i, j]:
            pairs.append((i - 1, j - 1))
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1], pairs[::-1]


def tree_match(a: Node, b: Node) -> int:
    """How many nodes of two trees with equal roots can be paired."""
    return 1 + (matched_children(a.children, b.children)[0] if a.children and b.children else 0)


def least(a: list[int], b: list[int]) -> list[int]:
    return sorted({*a, *b})[:SKETCH]


def distinct(hashes: list[int]) -> float:
    """How many different values a sketch has seen: exact while it is not full."""
    return len(hashes) if len(hashes) < SKETCH else (SKETCH - 1) * 2.0**64 / (hashes[-1] + 1)


def merge(site: Node, page: Node) -> None:
    """Add the tree ``page`` to ``site``: aligned nodes add up, others are inserted."""
    site.chars += page.chars
    site.link_chars += page.link_chars
    site.texts, site.pages = least(site.texts, page.texts), least(site.pages, page.pages)
    if not page.children:
        return
    _, pairs = matched_children(site.children, page.children)
    partner = {j: i for i, j in pairs}
    merged, done = [], 0
    for j, child in enumerate(page.children):
        if j in partner:
            merged += site.children[done : partner[j] + 1]
            done = partner[j] + 1
            merge(merged[-1], child)
        else:
            merged.append(child)
    merged += site.children[done:]
    if len(merged) > WIDE:
        first: dict[str, Node] = {}
        for child in merged:
            if child.tag in first:
                merge(first[child.tag], child)
            else:
                first[child.tag] = child
        merged = list(first.values())
    site.children = merged
