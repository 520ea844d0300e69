"""The main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them up to the
containers around it, less with each step. Containers full of links lose most of theirs. The
best container holds the article; its siblings come along where they read like more of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cabtrail.llm.batches import slices

#: Elements whose content is text, not markup, up to their end tag; none of it is ever shown.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
#: Elements that are never part of an article.
FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "noscript", "template", "svg",
             "math", "canvas", "object", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run along in a line of text; they neither end a block nor hold one.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "nobr", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "picture"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in a class, id or role that mark what stands around an article.
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "commentlist", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer", "gdpr",
         "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "overlay",
         "pager", "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
         "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "teaser", "toolbar", "widget"}
#: An element that closes an open one of these kinds, unless a list or table of its own lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "body": ({"head"}, set())}

# A quoted value that never ends takes the rest of the page, as in browsers.
TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in RAW}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that are a paragraph in themselves, so that only what is around them is a container.
PARAGRAPHS = {"p", "li", "dd", "dt", "td", "th", "pre", "blockquote", "figcaption", "caption", *HEADINGS}
#: How many containers around a paragraph get points, each half as many as the one inside it.
REACH = 4
#: Share of the best container's score from which a sibling belongs to the article.
SIBLING_SHARE = 0.2
#: Share of characters in links up to which a single paragraph reads as prose.
PROSE_LINKS = 0.3


@dataclass(eq=False)
class Node:
    tag: str
    parent: Node | None = None
    dropped: bool = False
    children: list[Node | str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    points: float = 0.0

    def score(self) -> float:
        """The points that paragraphs passed up, less the share of text in links."""
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    def around(self) -> Iterator[Node]:
        node = self
        while node := node.parent:
            yield node


def is_marked(attributes: str) -> bool:
    """Whether attributes hide an element or name it as something around an article."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role"):
            parts = [p for p in value.split() if not p.startswith(("has-", "with-", "no-"))]
            if any(word.lower() in MARKS for part in parts for word in WORD.findall(part)):
                return True
    return False


class PageTree:
    """The blocks of a page. Inline elements leave no node, and links only count their characters.

    With ``marks``, elements that their attributes name as furniture are dropped as well.
    """

    def __init__(self, html: str, marks: bool = True):
        self.marks, self.link, self.depth = marks, False, 0
        self.root = self.here = Node("html")
        self.nodes = [self.root]
        self.open: defaultdict[str, list[int]] = defaultdict(list)  # depths of the open elements of a kind
        at = 0
        while tag := TAG.search(html, at):
            self._text(html[at:tag.start()])
            at, name = tag.end(), (tag[2] or "").lower()
            if name and tag[1]:
                self._end(name)
            elif name in RAW:
                end = RAW_END[name].search(html, at)
                at = end.start() if end else len(html)
            elif name:
                self._start(name, tag[3])
        self._text(html[at:])
        for node in reversed(self.nodes[1:]):  # children come after their parents
            if not node.dropped:
                node.parent.chars += node.chars
                node.parent.linked += node.linked

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text)
            self.here.children.append(text)
            size = len("".join(text.split()))
            self.here.chars += size
            self.here.linked += size * self.link

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID:
            self.here.children.append(Node("hr", self.here) if name == "hr" else " " if name == "br" else "")
            return
        marked = self.marks and name not in ("html", "body", "main", "article") and attributes.strip() != "" and is_marked(attributes)
        if name in INLINE:
            self.link |= name == "a"
            if not marked and not self.open[name]:
                return
        elif self.open["p"]:
            self._close(self.open["p"][-1])
        kinds, within = CLOSES.get(name, ((), ()))
        last = max((self.open[k][-1] for k in kinds if self.open[k]), default=0)
        if last > max((self.open[k][-1] for k in within if self.open[k]), default=0):
            self._close(last)
        # An article's own header holds its headline.
        furniture = name in FURNITURE or name == "header" and not (self.open["article"] or self.open["main"])
        node = Node(name, self.here, marked or furniture or self.here.dropped)
        self.here.children.append(node)
        self.nodes.append(node)
        self.here, self.depth = node, self.depth + 1
        self.open[name].append(self.depth)

    def _end(self, name: str) -> None:
        if name == "a":
            self.link = False
        if self.open[name]:
            self._close(self.open[name][-1])

    def _close(self, depth: int) -> None:
        while self.depth >= depth:
            self.open[self.here.tag].pop()
            self.here, self.depth = self.here.parent, self.depth - 1
        self.link = False

    def article(self) -> list[Node]:
        """The best container, with the siblings that belong to it, in page order."""
        for node in self.nodes:
            own = "".join(c for c in node.children if isinstance(c, str)).strip()
            if own and not node.dropped:
                points = 1 + own.count(",") + len(own) / 100
                containers = node.around() if node.tag in PARAGRAPHS else (node, *node.around())
                for container, _ in zip(containers, range(REACH)):
                    container.points += points
                    points /= 2
        best = max(self.nodes, key=Node.score)
        for node in (best, *best.around()):
            if node.tag in ("article", "main"):  # the page itself says where its article is
                return [node]
        return [n for n in (best.parent.children if best.parent else [best]) if n is best or isinstance(n, Node) and not n.dropped and (
            n.score() >= SIBLING_SHARE * best.score() if n.tag not in PARAGRAPHS else n.linked <= PROSE_LINKS * n.chars)]


def blocks_of(tops: Iterable[Node]) -> list[str]:
    """The text blocks of some containers in page order, with single blanks for white space."""
    blocks, parts = [], []
    stack: list[Node | str | None] = [None, *reversed(list(tops))]
    while stack:
        item = stack.pop()
        if isinstance(item, Node):
            if not item.dropped:
                edge = [] if item.tag in INLINE else [None]
                stack += [*edge, *reversed(item.children), *edge]
        elif item is not None:
            parts.append(item)
        elif parts:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
    return [b for b in blocks if b]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Where everything is marked as furniture, the marks are taken for wrong and only elements count.
    """
    return "\n\n".join(blocks_of(PageTree(html).article()) or blocks_of(PageTree(html, marks=False).article()))


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its code points, in place of the markup.

    A null or empty page, and one without an article, has an empty text. Repeated rows each
    keep theirs, other columns stay, and older columns named ``text`` or ``n_chars`` are replaced.
    """
    source = pages.select(*[c for c in pages.columns if c not in ("text", "n_chars", html_col)], html_col)
    kept = source.schema.fields[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(len(kept))):
                part = batch.slice(start, end - start)
                texts = [main_text(html or "") for html in part.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=[*part.schema.names[:-1], "text", "n_chars"])

    return source.mapInArrow(run, T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))
