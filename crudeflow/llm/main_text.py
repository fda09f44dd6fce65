"""The main text of web pages by composite text density.

The page becomes a tree.  A node's density is its characters per tag, lowered
by the share of them inside links.  A node's score is the sum of its
children's densities, which is highest where running text sits side by side.
The body's own density on the way down to the best node is the least that a
part of the page needs to count as text; the largest subtree with the highest
score that meets it is the article.

Markup that never holds an article (menus, footers, scripts), forms and elements
named as adverts, notices or comments are left out first.  A form or named
element around the article or most of the text stays, and density decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

# Elements that hold no part of an article.
DROPPED = frozenset(
    "aside button datalist dialog embed footer head iframe input menu nav noscript object script select style "
    "svg template textarea title".split()
)

# Words that name an element as no part of an article, and those that only say how it is laid out.
FURNITURE = re.compile(
    r"ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|"
    r"disqus|footer|gdpr|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|"
    r"replies|respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget",
    re.IGNORECASE,
)
LAYOUT = re.compile(
    r"(?:area|articles|bar|block|bottom|box|buttons?|container|content|form|group|icons|inner|items?|left|links?|list|"
    r"main|media|message|outer|panel|posts|right|row|section|signup|site|slot|stories|thread|to|top|unit|wrap|wrapper)?",
    re.IGNORECASE,
)


@lru_cache(maxsize=10_000)
def is_furniture(named: str) -> bool:
    """Whether a class, id or role names page furniture as a whole.

    ``share-buttons`` does; ``share-price`` may well be part of an article.
    """
    for name in named.split():
        words = re.split(r"[\d_-]+", name)
        if any(map(FURNITURE.fullmatch, words)) and all(FURNITURE.fullmatch(word) or LAYOUT.fullmatch(word) for word in words):
            return True
    return False


# A comment section can be longer than the article, and its comments can be article elements.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|repl(?:y|ies)|respond)(?=$|[\s_\d-])", re.IGNORECASE)

# Opening one of these closes an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
CLOSES_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

SPACE = re.compile(r"\s+")


class Node:
    """An element with its content in page order: text and nodes."""

    __slots__ = ("tag", "parent", "content", "dropped", "doubtful", "comments", "chars", "tags", "link_chars", "link_tags", "density", "score")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        # Dropped only for its name or as a form; named as comments.
        self.doubtful = self.comments = False
        self.content: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.score = 0.0


class _Tree(HTMLParser):
    """Builds the tree from any markup; unclosed elements are closed where
    browsers close them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.doubtful = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in CLOSES_P:
            self._close("p", stop=("article", "div", "section", "td", "li", "blockquote", "main"))
        for other in CLOSES_SAME.get(tag, ()):
            self._close(other, stop=("ul", "ol", "dl", "table", "select"))
        named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        # A page's header is a menu; an article's own header is part of it.
        header = tag == "header" and not self._inside("article", "main")
        dropped = tag in DROPPED or header or hidden
        doubtful = not dropped and (tag == "form" or tag not in ("article", "main") and is_furniture(named))
        node = Node(tag, self.at, dropped or doubtful)
        node.doubtful, node.comments = doubtful, bool(named and COMMENTS.search(named))
        self.doubtful |= doubtful
        self.at.content.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.tag == tag and self.at.parent is not None:
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, stop=() if tag not in INLINE else ("p", "div", "td", "li", "article", "section"))

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)

    def _inside(self, *tags: str) -> bool:
        node: Node | None = self.at
        while node is not None:
            if node.tag in tags:
                return True
            node = node.parent
        return False

    def _close(self, tag: str, stop: tuple[str, ...]) -> None:
        node: Node | None = self.at
        while node is not None and node.parent is not None:
            if node.tag == tag:
                self.at = node.parent
                return
            if node.tag in stop:
                return
            node = node.parent


def parse(html: str) -> Node:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    if tree.doubtful:
        _keep_wrappers(tree.root)
    return tree.root


def _keep_wrappers(root: Node) -> None:
    """Take back forms and named elements around an article or most of the text."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting.extend(x for x in node.content if isinstance(x, Node) and (x.doubtful or not x.dropped))
    chars: dict[Node, int] = {}
    holds: dict[Node, bool] = {}
    for node in reversed(nodes):
        inner = [x for x in node.content if isinstance(x, Node) and x in chars]
        chars[node] = sum(len(SPACE.sub(" ", x).strip()) for x in node.content if isinstance(x, str)) + sum(chars[x] for x in inner)
        holds[node] = node.tag in ("article", "main", "h1") and not node.comments or any(holds[x] for x in inner)
    marked = any(x.tag in ("article", "main") and not x.comments for x in nodes)
    for node in nodes:
        if node.doubtful:
            # Beside a very short article, one line of an advert can be most of the text.
            wraps = not marked or any(isinstance(x, Node) and x.tag not in INLINE for x in node.content)
            most = wraps and not node.comments and chars[node] * 2 > chars[root]
            node.dropped = not (holds[node] or most)


def _in_order(root: Node) -> list[Node]:
    """Nodes that are not dropped, parents first."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting.extend(x for x in reversed(node.content) if isinstance(x, Node) and not x.dropped)
    return found


def measure(root: Node) -> list[Node]:
    """Fill in densities and scores; returns the nodes, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        inner = [x for x in node.content if isinstance(x, Node) and not x.dropped]
        node.chars = sum(len(SPACE.sub(" ", x).strip()) for x in node.content if isinstance(x, str)) + sum(x.chars for x in inner)
        # Inline markup is part of the running text, so only links and blocks count as tags.
        node.tags = sum(x.tags + (x.tag == "a" or x.tag not in INLINE) for x in inner)
        node.link_chars = node.chars if node.tag == "a" else sum(x.link_chars for x in inner)
        node.link_tags = sum(x.link_tags + (x.tag == "a") for x in inner)
    share = root.link_chars / root.chars if root.chars else 0.0
    for node in reversed(nodes):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            links = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * max(0.0, math.log(max(1.0, links))) / math.log(max(math.e, base))
        node.score = sum(x.density for x in node.content if isinstance(x, Node) and not x.dropped and x.tag not in INLINE)
    return nodes


def article(root: Node) -> Node:
    """The subtree that holds the main text."""
    nodes = measure(root)
    best = max(nodes, key=lambda x: x.score)
    if not best.score:
        return root
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    least = min(x.density for x in path)
    # A wrapper whose other parts are as dense as the page's text belongs to it.
    for wider in path[1:]:
        if best.tag in ("article", "main"):
            break
        others = [x for x in wider.content if isinstance(x, Node) and not x.dropped and x not in path and x.chars]
        if all(x.density >= least and x.link_chars * 2 <= x.chars for x in others):
            best = wider
        else:
            break
    return best


def blocks(node: Node) -> Iterator[str]:
    """Text of each block in page order, white space collapsed."""
    parts: list[str] = []
    waiting: list[str | Node | None] = [node]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is None or item.tag not in INLINE:
            text = SPACE.sub(" ", "".join(parts)).strip()
            parts = []
            if text:
                yield text
            if item is not None:
                waiting.append(None)
                waiting.extend(x for x in reversed(item.content) if isinstance(x, str) or not x.dropped)
        elif item.tag == "br":
            parts.append(" ")
        else:
            waiting.extend(x for x in reversed(item.content) if isinstance(x, str) or not x.dropped)
    text = SPACE.sub(" ", "".join(parts)).strip()
    if text:
        yield text


def main_text(html: str | None) -> str:
    """The page's article, one line for each block."""
    return "\n".join(blocks(article(parse(html)))) if html else ""


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page.

    Returns a row for each row of ``pages``: ``page_id``, ``url``, ``text`` and
    ``n_chars``.  The text is empty if the page is null, empty or has no text.
    Repeated rows are treated like any other row, null ids and addresses stay
    null, and other columns are not read.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    )
    found = rows.mapInArrow(_texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
