"""Parse HTML into a tree of block elements, inline elements with a class or ID, and text. Repairs malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

BLOCK_SEPARATOR = "\n\n"

# HTML elements grouped by their role in the tree. All other elements are treated as blocks.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the elements it implicitly closes and the containers that limit the scope of that rule.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Node:
    """An element with its class and role tokens in `names`, or a `text` node with its preceding separator in `gap`."""

    tag: str
    parent: int
    depth: int
    names: list[str] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    gap: str = BLOCK_SEPARATOR
    id_words: list[str] = field(default_factory=list)

    @property
    def begins_block(self) -> bool:
        return self.gap == BLOCK_SEPARATOR


def parse(html: str) -> list[Node]:
    """Return the nodes in document order, root first. `chars` and `link_chars` count all text in a node's subtree.

    Character references are decoded, and whitespace within a text run is collapsed to a single space. Comments and
    non-visible content, such as scripts, styles and hidden elements, produce no text.
    """
    builder = _TreeBuilder()
    # HTMLParser can reject a malformed marked section. Browsers treat all marked sections as comments.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_text()
    for node in reversed(builder.nodes[1:]):
        parent = builder.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
    return builder.nodes


def joined(tree: list[Node], kept: list[bool]) -> str:
    """Concatenate the text nodes selected by `kept` in document order, using the longest separator between each pair."""
    parts, separator = [], ""
    for node, is_kept in zip(tree, kept):
        if node.text:
            separator = max(separator, node.gap, key=len)
            if is_kept:
                parts += separator, node.text
                separator = ""
    return "".join(parts[1:])


def _tokenize_names(*names: str | None) -> list[str]:
    return [
        token.lower()
        for name in names
        if name
        for token in _NAME_TOKEN_PATTERN.findall(name)
    ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#root", 0, 0)]
        self.path = [0]
        self.open_depths = defaultdict(lambda: [0])
        self.unseen_from = 0
        self.in_link = False
        self.pieces = []
        self.link_chars = 0
        self.gap = BLOCK_SEPARATOR

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_text()
            elif tag == "br":
                self.handle_data(" ")
            return
        attributes = dict(attrs)
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self.in_link = self.in_link or (tag == "a" and "href" in attributes)
        # Track an inline element nested in an open one with the same tag, or its end tag would close the outer one.
        is_plain = not (
            is_hidden
            or self.unseen_from
            or self._innermost([tag])
            or {"class", "id"} & attributes.keys()
        )
        if not (tag in INLINE_TAGS and is_plain) and tag not in (
            "html",
            "head",
            "body",
        ):
            self._open(tag, attributes, bool(is_hidden))

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,)):
            self._close(depth)

    def handle_data(self, data):
        if not self.unseen_from:
            self.pieces.append(data)
            self.link_chars += len(data) if self.in_link else 0

    def end_text(self, ends_block: bool = True):
        raw_text = "".join(self.pieces)
        if raw_text[:1].isspace():
            self.gap = self.gap or " "
        if text := " ".join(raw_text.split()):
            link_chars = min(self.link_chars, len(text))
            self.nodes.append(
                Node(
                    "#text",
                    self.path[-1],
                    len(self.path),
                    [],
                    text,
                    len(text),
                    link_chars,
                    self.gap,
                )
            )
            self.gap = " " * raw_text[-1].isspace()
        self.pieces, self.link_chars, self.gap = (
            [],
            0,
            BLOCK_SEPARATOR if ends_block else self.gap,
        )

    def _open(self, tag: str, attributes: dict, is_hidden: bool):
        if tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            self._close_implied_by(tag)
        if not is_hidden and not self.unseen_from:
            self.end_text(ends_block=tag not in INLINE_TAGS)
        depth = len(self.path)
        names = _tokenize_names(attributes.get("class"), attributes.get("role"))
        self.nodes.append(
            Node(
                tag,
                self.path[-1],
                depth,
                names,
                id_words=_tokenize_names(attributes.get("id")),
            )
        )
        self.path.append(len(self.nodes) - 1)
        self.open_depths[tag].append(depth)
        if is_hidden and not self.unseen_from:
            self.unseen_from = depth

    def _close_implied_by(self, tag: str):
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, (("p",), ()))
        depth = self._innermost(tags_to_close)
        if depth > self._innermost(scope_tags) and depth >= self.unseen_from:
            self._close(depth)

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element among `tags`, or 0 if none is open."""
        return max([self.open_depths[tag][-1] for tag in tags], default=0)

    def _close(self, depth: int):
        """Close the open element at `depth` and its descendants. A hidden element does not split the text around it."""
        if not 0 < self.unseen_from <= depth:
            ends_block = any(
                self.nodes[index].tag not in INLINE_TAGS for index in self.path[depth:]
            )
            self.end_text(ends_block)
            self.in_link = self.in_link and not ends_block
        if depth <= self.unseen_from:
            self.unseen_from = 0
        while len(self.path) > depth:
            self.open_depths[self.nodes[self.path.pop()].tag].pop()
