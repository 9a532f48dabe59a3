"""Main text of web pages by composite text density.

A page is read into a tree of its block elements. Every node gets a density: its characters
per tag, lowered where many of them stand in links, in comparison with the page as a whole.
The core of the content is the subtree whose children's densities add up highest. The least
density on the path from there to the body is the threshold: every block that reaches it is
content too, wherever it stands. A small block is never as dense as a large one, so in the
core's article element all blocks stay that aren't mostly links; without such an element, the
paragraphs and the like beside the core do. Headings stay with the text that follows them.

Scripts, controls and readers' comments are never read, however long they are. Furniture
(navigation, page headers, footers, forms, adverts and the like, by tag, role or class) is left
out of the result, unless it holds most of the page's text: then it is a wrapper that only bears
such a name. The header of an article belongs to the article.

Broken markup is read as browsers do in the cases that matter: paragraphs and list items
end where the next begins, unclosed elements end with their parents. An empty or null page,
or one without text, gives an empty string. Pages are read whole, each for itself, so repeated
rows give repeated results and an empty table gives none. Of other columns, only those asked
for are kept.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is markup or a control, never text of the page.
CONTROLS = frozenset("audio button canvas datalist object option select svg video".split())
# Elements that mostly hold page furniture.
ASIDES = frozenset("aside dialog fieldset footer form header menu nav".split())
# Words in class, id or role that mark furniture, notices and adverts.
FURNITURE = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent "
                      "contentinfo cookie cookies footer header menu nav navbar navigation newsletter notice popup "
                      "promo promoted related search share sharing sidebar social sponsor sponsored subscribe "
                      "toolbar".split())
# Words that mark readers' comments.
COMMENTS = frozenset("comment comments disqus replies".split())
# Words that say where or in what form something stands: site-footer is a footer, social-policy isn't furniture.
PLACES = frozenset("area bar block body bottom box buttons container content global inner item left links list main "
                   "outer page posts primary right secondary section signup site slot thread top widget wrap "
                   "wrapper".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# A start tag of the left side ends an open element of the right side.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold running text.
PROSE = HEADINGS | frozenset("blockquote dd dt figcaption li p pre td th".split())
RAW = frozenset("script style textarea title noscript iframe template".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as has-sidebar tell what stands beside or within an element, not what it is.
_BESIDE = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+")


@dataclass
class Node:
    """A block element: texts and child nodes in page order, and sums over its subtree."""

    tag: str
    furniture: bool = False
    comments: bool = False
    parts: list[str | Node] = field(default_factory=list)
    own: list[str] = field(default_factory=list)
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def end_block(self) -> None:
        """Close the run of text since the last child block."""
        if self.own:
            text = " ".join(html.unescape("".join(self.own)).split())
            self.own = []
            if text:
                self.parts.append(text)
                self.chars += len(text)


def _bears(names: list[str], marks: frozenset[str]) -> bool:
    """Whether a whole name consists of ``marks``, but for words of place."""
    words = [set(re.findall(r"[a-z]+", name)) for name in names]
    return any(w & marks and w <= marks | PLACES for w in words)


def kind_of(tag: str, attributes: str, in_article: bool = False) -> str:
    """``furniture``, ``comments`` or an empty string for any other element."""
    found = {name.lower(): value.strip("\"'").lower() for name, value in reversed(_ATTRIBUTE.findall(attributes))}
    names = _BESIDE.sub(" ", " ".join(found.get(name, "") for name in ("class", "id", "role"))).split()
    if _bears(names, COMMENTS):
        return "comments"
    if tag in ASIDES:
        return "" if tag == "header" and in_article else "furniture"
    if tag in ("article", "main"):
        return ""
    unseen = "hidden" in found or found.get("aria-hidden") == "true" or _UNSEEN.search(found.get("style", ""))
    return "furniture" if unseen or _bears(names, FURNITURE) else ""


def parse(page: str) -> Node:
    """The page's tree of blocks, its furniture marked as such."""
    root = Node("body")
    stack, inline = [root], []
    at, end = 0, len(page)
    while at < end:
        tag = _TAG.search(page, at)
        stack[-1].own.append(page[at:tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        is_open = any(n.tag == name for n in stack[1:])
        if tag[1]:
            if is_open:
                while stack[-1].tag != name:
                    _close(stack, inline)
                _close(stack, inline)
            elif name == "a":
                _end_link(stack[-1], inline)
            continue
        if name in ("html", "head", "body"):
            continue
        if name in RAW:
            ends = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = ends.end() if ends else end
            stack[-1].own.append(" ")
            continue
        kind = "" if name in VOID else kind_of(name, tag[3], any(n.tag == "article" for n in stack))
        if name in VOID or name in INLINE and not kind and not is_open:
            stack[-1].tags += 1
            if name in ("br", "hr"):
                stack[-1].own.append("\n")
            if name == "a":
                _end_link(stack[-1], inline)
                inline += ["a", len(stack[-1].own)]
            continue
        if name not in INLINE and name not in CONTROLS or name in ENDS:
            _end_implied(stack, inline, name)
        _end_link(stack[-1], inline)
        stack[-1].end_block()
        stack.append(Node(name, kind == "furniture", kind == "comments"))
        if name == "a":
            inline += ["a", 0]
    while stack:
        _close(stack, inline)
    for node in _subtree(root):
        node.furniture = node.furniture and 2 * node.chars <= root.chars
    return root


def _subtree(root: Node) -> list[Node]:
    """A node and all below it, parents first."""
    order = [root]
    for node in order:
        order += [p for p in node.parts if isinstance(p, Node)]
    return order


def _end_implied(stack: list[Node], inline: list, name: str) -> None:
    """Close the open element that a start tag ends, with the inline ones left open in it."""
    at = len(stack) - 1
    while at and stack[at].tag in INLINE:
        at -= 1
    if stack[at].tag == "p" or stack[at].tag in ENDS.get(name, ()):
        while len(stack) > at:
            _close(stack, inline)


def _end_link(node: Node, inline: list) -> None:
    """Count the text since the open link's start as link text."""
    if inline:
        node.link_chars += sum(len(x.strip()) for x in node.own[inline[1]:])
        node.link_tags += 1
        inline.clear()


def _close(stack: list[Node], inline: list) -> None:
    node = stack.pop()
    _end_link(node, inline)
    node.end_block()
    if stack and node.tag not in CONTROLS and not node.comments:
        parent = stack[-1]
        parent.parts.append(node)
        for sums in ("chars", "tags", "link_chars", "link_tags"):
            setattr(parent, sums, getattr(parent, sums) + getattr(node, sums))


def weigh(node: Node, page: Node) -> None:
    """Set density and density sum for a node and all below it."""
    for n in reversed(_subtree(node)):
        plain = max(n.chars - n.link_chars, 1)
        base = math.log(math.e + n.chars / plain * n.link_chars + page.link_chars / max(page.chars, 1) * n.chars)
        links = n.chars / max(n.link_chars, 1) * n.tags / max(n.link_tags, 1)
        # the logarithm of the second to the base of the first, for bases from e upwards
        n.density = n.chars / n.tags * math.log(max(links, 1) + 1) / (1 + math.log(base))
        n.density_sum = sum(p.density if isinstance(p, Node) else float(len(p)) for p in n.parts
                            if not (isinstance(p, Node) and p.furniture))


def path_to_densest(root: Node) -> list[Node]:
    """The nodes from the root to the subtree with the highest density sum."""
    above, best, queue = {}, root, [root]
    while queue:
        node = queue.pop()
        if node.density_sum > best.density_sum:
            best = node
        for part in reversed(node.parts):
            if isinstance(part, Node) and not part.furniture:
                above[id(part)] = node
                if any(isinstance(x, Node) for x in part.parts):
                    queue.append(part)
    path = [best]
    while path[-1] is not root:
        path.append(above[id(path[-1])])
    return path[::-1]


def content(root: Node) -> list[str]:
    """The texts of all blocks that belong to the page's content, in page order."""
    path = path_to_densest(root)
    threshold, core = min(n.density for n in path), path[-1]
    article = next((n for n in reversed(path) if n.tag in ("article", "main")), None)
    around = article or path[-2:][0]
    on_path = {id(n) for n in path[:-1]}
    found = []  # text, whether it is content, whether it is a heading
    stack = [(root, False, False)]
    while stack:
        node, inside, whole = stack.pop()
        if isinstance(node, tuple):
            found.append(node)
            continue
        inside = inside or node is around
        whole = whole or node is core or id(node) not in on_path and node.density >= threshold
        loose = any(isinstance(p, Node) for p in node.parts)  # text between blocks
        stays = whole or (inside and 2 * node.link_chars < node.chars
                          and (article is not None or loose or node.tag in PROSE))
        for part in reversed(node.parts):
            if not isinstance(part, Node):
                stack.append(((part, stays, node.tag in HEADINGS), inside, whole))
            elif not part.furniture:
                stack.append((part, inside, whole))
    kept, follows = [], False
    for text, is_content, is_heading in reversed(found):
        follows = is_content or is_heading and follows
        if follows:
            kept.append(text)
    return kept[::-1]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space."""
    root = parse(page or "")
    weigh(root, root)
    return " ".join(content(root))


def extract_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page, with ``text`` and its length ``n_chars``."""
    slim = pages.select(*keep, F.col(html_column).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py()) for page in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=[*keep, "text", "n_chars"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.schema[:-1])
    return slim.mapInArrow(run, f"{kept}, text string, n_chars bigint")
