"""Parse a page's visible text into a tree of block elements in one linear pass, tolerating malformed HTML."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from aeromart.llm.furniture import HEADINGS, is_inline_boilerplate

# Elements that start a new block of text. All others, including unknown ones, are treated as inline.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section select summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements whose content is not rendered as text. The nestable ones may contain elements with the same tag name.
_NESTABLE_SKIPPED_TAGS = frozenset("template svg canvas object audio video".split())
SKIPPED_TAGS = _NESTABLE_SKIPPED_TAGS | frozenset(
    "script style title textarea noscript noembed noframes iframe".split()
)
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag was opened after it.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "tr": (["tr"], ["table"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?> | .*?(?:--!?>|\Z)) | [!?][^>]*>?
           | (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SKIPPED_TAG_PATTERNS = {
    name: re.compile(
        rf"<({'/?' if name in _NESTABLE_SKIPPED_TAGS else '/'}){name}(?=[\s/>])([^>]*)>?",
        re.IGNORECASE,
    )
    for name in SKIPPED_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node if `tag` is None. Counts are aggregated over the whole subtree."""

    tag: str | None
    parent: "Node | None"
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML and return all nodes in document order. The first node is the root and represents the body."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        if closing_slash:
            builder.end(name)
        elif name not in SKIPPED_TAGS:
            builder.start(name, attributes)
        elif not attributes.endswith("/"):
            position = _find_skipped_element_end(html, name, position)
    builder.text(html[position:])
    return builder.finish()


def _find_skipped_element_end(html: str, name: str, position: int) -> int:
    depth = 1
    for tag in _SKIPPED_TAG_PATTERNS[name].finditer(html, position):
        closing_slash, attributes = tag.groups()
        depth += -1 if closing_slash else not attributes.endswith("/")
        if not depth:
            return tag.end()
    return len(html)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return (
        {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if raw_attrs
        else {}
    )


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node("body", None)]
        self._open = self._nodes[:]
        self._depths = defaultdict(list)
        self._run = []
        self._link_chars = 0
        self._link_tags = 0
        # Number of open elements when the current link started; 0 outside links.
        self._link_depth = 0
        # Open inline elements in the current text run, by tag name. Boilerplate ones store a snapshot to roll back to.
        self._inline = defaultdict(list)

    def text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._run.append(text)
        if self._link_depth:
            self._link_chars += len(" ".join(text.split()))

    def start(self, name: str, raw_attrs: str) -> None:
        if name not in BLOCK_TAGS:
            is_boilerplate = raw_attrs and is_inline_boilerplate(
                name, _parse_attributes(raw_attrs)
            )
            self._inline[name].append(
                (len(self._run), self._link_chars, self._link_tags)
                if is_boilerplate
                else None
            )
        if name == "a":
            self._link_depth = len(self._open) if "href" in raw_attrs.lower() else 0
            self._link_tags += self._link_depth > 0
        elif name in ("br", "hr"):
            self._end_run()
        elif name in BLOCK_TAGS:
            self._end_run()
            if (
                self._open[-1].tag == "p"
                or self._open[-1].tag in HEADINGS
                and (name in HEADINGS or name == "p")
            ):
                self._close_from(len(self._open) - 1)
            if name in _IMPLIED_END_TAGS:
                close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[name])
                self._close_from(close_depth if close_depth > scope_depth else 0)
            self._depths[name].append(len(self._open))
            self._open.append(
                self._add(Node(name, self._open[-1], _parse_attributes(raw_attrs)))
            )

    def end(self, name: str) -> None:
        if self._inline.get(name) and (snapshot := self._inline[name].pop()):
            n_fragments, self._link_chars, self._link_tags = snapshot
            del self._run[n_fragments:]
        if name == "a":
            self._link_depth = 0
        elif name == "br":
            self._end_run()
        elif name in BLOCK_TAGS:
            self._end_run()
            self._close_from(self._innermost(HEADINGS if name in HEADINGS else [name]))

    def finish(self) -> list[Node]:
        self._end_run()
        for node in reversed(self._nodes[1:]):
            parent = node.parent
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag is not None)
            parent.link_tags += node.link_tags
        return self._nodes

    def _innermost(self, names) -> int:
        """Return the depth of the innermost open element whose tag is in `names`, or 0 if there is none."""
        return max(
            [0, *(depths[-1] for name in names if (depths := self._depths[name]))]
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if self._link_depth > len(self._open):
            self._link_depth = 0

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            run = self._add(Node(None, self._open[-1], text=text, chars=len(text)))
            run.link_chars, run.tags, run.link_tags = (
                min(self._link_chars, len(text)),
                self._link_tags,
                self._link_tags,
            )
        self._run, self._link_chars, self._link_tags = [], 0, 0
        self._inline.clear()

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self._nodes.append(node)
        return node
