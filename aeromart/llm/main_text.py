"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

A node's density is its characters per tag, penalized by its link ratio. Its density sum is the total density of its
children, which peaks where there are many dense sibling paragraphs. The subtree with the highest sum is the core of
the article, and the lowest density on the path from the body to the core is the page's threshold. The selection is
expanded along that path to include dense sibling blocks that belong to the article, and link lists within it that
fall below the threshold are dropped.

Density cannot distinguish an article from nearby prose such as comments or a cookie notice. Elements that the markup
identifies as boilerplate therefore count towards the page statistics but are never selected.
"""

from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.furniture import HEADINGS, is_boilerplate
from aeromart.llm.html_tree import Node, parse_page
from aeromart.llm.tables import AliasedTable, sanitize_text
from aeromart.llm.workers import ship_library

# Elements used for text content rather than page layout.
PROSE_TAGS = HEADINGS | frozenset("blockquote dl figure ol p pre table ul".split())

_BODY_TEXT_TAGS = PROSE_TAGS - HEADINGS | {None}
_SINGLE_BLOCK_TAGS = HEADINGS | {None, "p", "li", "td", "th", "dd", "dt"}
# Minimum length for text to count as a paragraph rather than a byline or a date.
_PARAGRAPH_CHARS = 80
# Minimum fraction of the core's density sum that a sibling block needs to be included.
_JOINING_SHARE = 0.2


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a `text` column by applying `extract_main_text` to each full page, without a shuffle.

    Null or empty pages, and pages without an article, get an empty string. Duplicate rows are preserved. All columns
    are kept, except that an existing `text` column is overwritten.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py()) for html in batch], pa.string()
        )

    table = AliasedTable(pages)
    return table.restore(
        table.rows.withColumn("text", extract(sanitize_text(table.slot(html_column)))),
        "text",
    )


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line. Density sum ties go to the first subtree.

    Character references are decoded, whitespace within a block is collapsed to one space, and `<br>` ends a block.
    """
    nodes = parse_page(html)
    return "\n".join(_Page(nodes).article_blocks()) if nodes[0].chars else ""


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, scaled by a log factor that grows with the fraction of non-link text and tags."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    base = log(
        node.chars / non_link_chars * node.link_chars
        + max(body.link_chars, 1) / body.chars * node.chars
        + e
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    # Clamp the base: on a page with almost no links it would approach 1 and inflate the scores of the shortest blocks.
    return node.chars / n_tags * log(inverse_link_ratio) / log(max(base, 2))


class _Page:
    def __init__(self, nodes: list[Node]):
        self._body = nodes[0]
        self._density = {node: composite_density(node, self._body) for node in nodes}
        self._children = _remove_boilerplate(nodes)
        self._sums = {
            node: sum(map(self._density.get, children))
            for node, children in self._children.items()
        }
        headlines = (
            node for node in self._children if node.tag == "h1" and not node.link_chars
        )
        self._headline = max(headlines, key=lambda node: node.chars, default=None)
        self._above_headline = dict.fromkeys(
            _path_to_root(self._headline) if self._headline else ()
        )

    def article_blocks(self) -> Iterator[str]:
        path = _path_to_root(max(self._subtree(self._frame()), key=self._sums.get))
        if not self._sums[path[0]] and path[0].link_chars:
            return
        threshold = min(map(self._density.get, path))
        stack = self._grow(path, threshold)[::-1]
        while stack:
            node = stack.pop()
            if node.text:
                yield node.text
            stack += [
                child
                for child in reversed(self._children[node])
                if not self._is_link_list(child, threshold)
            ]

    def _frame(self) -> Node:
        """Return the subtree to search for the core, so that a long comment thread cannot outscore a short article.

        Prefer the headline's nearest ancestor that is marked up as an article or contains body text. Otherwise, use
        the highest-scoring subtree or, if it has no body text of its own, an article element within it.
        """
        n_paragraphs = 0
        for current, parent in pairwise(self._above_headline):
            nearby = (
                node
                for child in self._children[parent]
                if child is not current
                for node in self._subtree(child)
            )
            n_paragraphs += sum(
                len(node.text) - node.link_chars >= _PARAGRAPH_CHARS for node in nearby
            )
            if _is_article(parent) or n_paragraphs > 1 and parent is not self._body:
                return parent
        best = max(self._sums, key=self._sums.get)
        articles = (
            node
            for node in self._subtree(best)
            if _is_article(node) and 2 * node.link_chars < node.chars
        )
        return (
            best
            if self._prose_sum(best)
            else max(articles, key=self._sums.get, default=best)
        )

    def _grow(self, path: list[Node], threshold: float) -> list[Node]:
        """Expand from the core and return the subtrees that make up the article, in document order."""
        if article := next((node for node in path if node.tag == "article"), None):
            return [article]
        selected = deque(path[:1])
        min_prose_sum = _JOINING_SHARE * self._sums[path[0]]
        for current, parent in pairwise(path):
            if parent.tag in PROSE_TAGS - {"table"}:
                selected = deque([parent])
                continue
            siblings = self._children[parent]
            i = siblings.index(current)
            for candidates, add in (
                (siblings[:i][::-1], selected.appendleft),
                (siblings[i + 1 :], selected.append),
            ):
                for node in candidates:
                    if self._continues(node, current, threshold, min_prose_sum):
                        add(node)
                    elif node in self._above_headline:
                        add(self._headline)
        return list(selected)

    def _continues(
        self, node: Node, current: Node, threshold: float, min_prose_sum: float
    ) -> bool:
        """Return whether `node` belongs to the same article as its sibling `current`, which contains the core."""
        is_prose = node.tag in PROSE_TAGS or bool(node.text)
        is_dense = self._density[node] >= threshold
        if (
            current.tag in PROSE_TAGS
            and is_prose
            or node.tag == current.tag == "section"
            and self._prose_sum(node)
        ):
            return not self._is_link_list(node, threshold)
        if current in self._above_headline:
            return False
        under_headline = (
            node.parent in self._above_headline and node.parent is not self._body
        )
        has_same_class = (
            "class" in current.attributes
            and node.attributes.get("class") == current.attributes["class"]
        )
        if is_prose:
            return under_headline and (is_dense or node.tag in HEADINGS)
        return (
            has_same_class
            or under_headline
            and is_dense
            and self._prose_sum(node) >= min_prose_sum
        )

    def _prose_sum(self, node: Node) -> float:
        return sum(
            self._density[child]
            for child in self._children[node]
            if child.tag in _BODY_TEXT_TAGS
        )

    def _is_link_list(self, node: Node, threshold: float) -> bool:
        mostly_links = 2 * node.link_chars > node.chars and node.link_tags > (
            2 if node.tag in _SINGLE_BLOCK_TAGS else 0
        )
        return mostly_links and self._density[node] < threshold

    def _subtree(self, root: Node) -> Iterator[Node]:
        stack = [root]
        while stack:
            yield (node := stack.pop())
            stack += reversed(self._children[node])


def _remove_boilerplate(nodes: list[Node]) -> dict[Node, list[Node]]:
    """Prune elements marked up as boilerplate and map each remaining node to its children, in document order."""
    # Layout classes such as "has-sidebar" and page-wide forms can wrap the article, so those wrappers must be kept.
    body = nodes[0]
    wrappers = set()
    contains_h1 = set()
    for node in reversed(nodes[1:]):
        if node.tag == "h1" or node in contains_h1:
            contains_h1.update((node, node.parent))
        has_most_text = (
            node.tag != "header"
            and 2 * (node.chars - node.link_chars) > body.chars - body.link_chars
        )
        if (
            node in wrappers
            or node.tag == "main"
            or node in contains_h1
            and (has_most_text or _is_article(node))
        ):
            wrappers.update((node, node.parent))

    children = {body: []}
    in_main = set()
    in_titled_article = set()
    for node in nodes[1:]:
        # Following the HTML standard, treat a nested article as a comment on the enclosing one.
        if (
            node.parent not in children
            or not node.chars
            or node.tag == "article"
            and node.parent in in_titled_article
        ):
            continue
        if node.parent in in_main or _is_article(node):
            in_main.add(node)
        if (
            node.parent in in_titled_article
            or node.tag == "article"
            and node in contains_h1
        ):
            in_titled_article.add(node)
        if (
            node in wrappers
            or node in in_main
            and node in contains_h1
            or not is_boilerplate(node.tag, node.attributes)
        ):
            children[node.parent].append(node)
            children[node] = []
    return children


def _is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") in (
        "article",
        "main",
    )


def _path_to_root(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path
