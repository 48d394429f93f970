"""A batch of web pages as one forest in flat arrays, for use inside tasks.

The reader forgives what browsers forgive, never recurses, and takes time in proportion to a page's length.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import groupby

import numpy as np

from emberwick.functions.text import WHITE_SPACE
from emberwick.llm.element_purposes import (
    PURPOSE_BITS,
    TAG_BITS,
    infer_element_purposes,
)

# The elements that start and end a block of text, by kind.
BLOCK_KINDS = {
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "address blockquote caption figcaption p pre summary",
    "item": "dd dt li td th",
    "list": "dl ol table tbody tfoot thead tr ul",
    "article": "article",
    "main": "main",
    "box": "aside center details dialog div fieldset figure footer form header hgroup menu nav section",
}
KINDS = {
    kind: number for number, kind in enumerate(["page", "text", "inline", *BLOCK_KINDS])
}

_BLOCK_TAGS = {
    tag: KINDS[kind] for kind, tags in BLOCK_KINDS.items() for tag in tags.split()
}
# Elements without an inside, or whose tags say nothing about the structure.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements whose inside is not shown as text, with the pattern that ends each.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style template textarea title".split()
}
# A start tag ends any of the first elements that is still open, unless one of the second was opened after it.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<ends>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_LEADING_HEADING_PATTERN = re.compile(r"(?:\s*+<h[1-6][^>]*+>([^<]*+))?", re.IGNORECASE)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_IRREGULAR_WHITESPACE_PATTERN = re.compile(
    f"[{WHITE_SPACE.replace(' ', '')}][{WHITE_SPACE}]*| [{WHITE_SPACE}]+"
)


def one_line(text: str) -> str:
    """The text without white space at its ends, and with one space for every run of it inside."""
    return (
        text
        if text.isprintable() and "  " not in text
        else _IRREGULAR_WHITESPACE_PATTERN.sub(" ", text)
    ).strip(" ")


def _unescape_html(text: str) -> str:
    """Character references resolved. Eight digits already lie beyond Unicode, and Python refuses thousands."""
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda number: "&#0" + number[1].lstrip("0")[:8], text
        )
    )


class _DomParser:
    """Appends the nodes of one page after another, in document order."""

    def __init__(self):
        # Of each node: parent, depth, kind, purposes, block, characters, characters in links, punctuation, and end.
        self.nodes: list[list[int]] = []
        self.texts: dict[int, str] = {}
        self._open: list[tuple[str, int]] = []
        self._depths_of: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._block = self._linked = self._link_depth = 0
        self._block_has_text = self._after_break = False

    def read(self, html: str) -> None:
        self._enter("", KINDS["page"], 0)
        place = 0
        while markup := _MARKUP_PATTERN.search(html, place):
            self._text(html[place : markup.start()])
            place = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in _HIDDEN_TAG_END_PATTERNS:
                place = (
                    place
                    if markup["ends"]
                    else _HIDDEN_TAG_END_PATTERNS[tag].search(html, place).start()
                )
            elif tag in ("br", "hr"):
                self._line_break(ends_block=tag == "hr")
            elif tag == "section" and not markup["ends"]:
                self._start_tag(
                    tag,
                    markup["attributes"],
                    _LEADING_HEADING_PATTERN.match(html, place)[1] or "",
                )
            elif tag and tag not in _IGNORED_TAGS:
                (
                    self._end_tag(tag)
                    if markup["ends"]
                    else self._start_tag(tag, markup["attributes"])
                )
        self._text(html[place:])
        self._end_block()
        self._leave(0)

    def _text(self, text: str) -> None:
        if text:
            self._pieces.append(text := _unescape_html(text) if "&" in text else text)
            if text.strip(WHITE_SPACE):
                self._linked += len(text) if self._link_depth else 0
                self._block_has_text, self._after_break = True, False

    def _line_break(self, ends_block: bool) -> None:
        self._end_block() if ends_block or self._after_break else self._text(" ")
        self._after_break = True

    def _add_node(self, kind: int, purposes: int, *measures: int) -> int:
        parent = self._open[-1][1] if self._open else len(self.nodes)
        self.nodes.append(
            [
                parent,
                len(self._open),
                kind,
                purposes,
                self._block,
                *measures,
                len(self.nodes) + 1,
            ]
        )
        return len(self.nodes) - 1

    def _end_text(self) -> None:
        if self._block_has_text and (text := "".join(self._pieces)):
            size = len(one_line(text))
            measures = size, min(self._linked, size), sum(map(text.count, ".,!?"))
            self.texts[self._add_node(KINDS["text"], 0, *measures)] = text
        self._pieces, self._linked = [], 0

    def _end_block(self) -> None:
        self._end_text()
        self._block, self._block_has_text = self._block + 1, False

    def _enter(self, tag: str, kind: int, purposes: int) -> None:
        self._end_text()
        self._depths_of[tag].append(len(self._open))
        self._open.append((tag, self._add_node(kind, purposes, 0, 0, 0)))

    def _leave(self, depth: int) -> None:
        """End the open element at this depth and all inside it."""
        self._end_text()
        while len(self._open) > depth:
            tag, node = self._open.pop()
            self._depths_of[tag].pop()
            self.nodes[node][-1] = len(self.nodes)
        if self._link_depth > depth:
            self._link_depth = 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths_of[tag][-1] for tag in tags if self._depths_of.get(tag)),
            default=0,
        )

    def _start_tag(self, tag: str, attributes: str, heading: str = "") -> None:
        purposes = infer_element_purposes(
            tag, attributes, tag not in _BLOCK_TAGS, heading
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            for ended, shielding in (["p"], []), _IMPLIED_END_TAGS.get(tag, ([], [])):
                if (depth := self._innermost(ended)) and depth > self._innermost(
                    shielding
                ):
                    self._leave(depth)
            self._enter(tag, _BLOCK_TAGS[tag], purposes)
            return
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        # Within a sentence or a listing, a class such as ``comment`` styles words and does not set them apart.
        if self._block_has_text or self._depths_of.get("pre"):
            purposes &= (
                PURPOSE_BITS["hidden"] | PURPOSE_BITS["advert"] | TAG_BITS.get(tag, 0)
            )
        if purposes or self._depths_of.get(tag):
            self._enter(tag, KINDS["inline"], purposes)
            if attributes.endswith("/") and tag != "a":
                self._end_tag(tag)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._link_depth = 0
        if depth := self._innermost([tag]):
            self._leave(depth)


class Dom:
    """The nodes of some pages in document order: a root per page, elements, and runs of text as leaves.

    Inline elements without a purpose get no node. Node i has the subtree from i to ``ends[i]``, and a root is its own
    parent. Only leaves have ``characters``, characters in links (``linked``) and ``punctuation``.
    """

    def __init__(self, pages: Iterable[str]):
        reader = _DomParser()
        for html in pages:
            reader.read(html)
        columns = np.array(reader.nodes, np.int64).reshape(-1, 9).T.copy()
        self.parents, self.depths, self.kinds, self.purposes, self._blocks = columns[:5]
        self.characters, self.linked, self.punctuation, self.ends = columns[5:]
        self.numbers = np.arange(len(self.parents))
        self.roots = np.flatnonzero(self.depths == 0)
        self.pages = np.cumsum(self.depths == 0) - 1
        self._texts = reader.texts

    def is_kind(self, *kinds: str) -> np.ndarray:
        """Whether each node is of one of these kinds."""
        return np.isin(self.kinds, [KINDS[kind] for kind in kinds])

    def is_for(self, *purposes: str) -> np.ndarray:
        """Whether each node's tag or attributes speak of one of these purposes."""
        return self.purposes & sum(PURPOSE_BITS[purpose] for purpose in purposes) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values over each node's subtree."""
        running = np.append(0, np.cumsum(values))
        return running[self.ends] - running[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Each node itself if it is marked, else its nearest marked ancestor, else its root."""
        found = np.where(is_marked, self.numbers, self.parents)
        while not np.array_equal(further := found[found], found):
            found = further
        return found

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, the first node of its page with the highest score."""
        return np.lexsort((-scores, self.pages))[self.roots][self.pages]

    def blocks(self, is_chosen: np.ndarray) -> Iterable[tuple[list[int], str]]:
        """The chosen leaves of each block that has any, and their text as one line."""
        leaves = np.flatnonzero(is_chosen & self.is_kind("text")).tolist()
        for _, members in groupby(leaves, self._blocks.tolist().__getitem__):
            members = list(members)
            yield members, one_line("".join(map(self._texts.__getitem__, members)))

    def page_texts(self, is_chosen: np.ndarray) -> list[str]:
        """For each page, the text of its chosen leaves, with a line for each block."""
        lines = [[] for _ in self.roots]
        for members, line in self.blocks(is_chosen):
            if line:
                lines[self.pages[members[0]]].append(line)
        return list(map("\n".join, lines))
