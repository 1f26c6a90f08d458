"""A lenient HTML parser that builds a tree of block elements and text nodes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by their layout and parsing rules in the HTML standard.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = (
    "iframe noscript script select style svg template textarea title".split()
)
_CONTROL_TAGS = frozenset("audio button canvas label object video".split())

# Maps a start tag to the open tags it implicitly closes and the ancestor tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)

# Deeper elements still separate blocks of text, but add no level to the tree.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:category|has|no|tag|with)[-_]")


@dataclass(slots=True)
class Node:
    """A block element, or a text node if the tag is ``TEXT_TAG``.

    ``label`` combines the tag with its class, id and role words, and is compared during alignment.
    """

    tag: str
    label: str
    is_furniture: bool = False
    is_article: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> Node:
    """Parse a page into a tree, omitting scripts, styles, controls and hidden elements."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_run()
    return builder.open[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("body", "body")]
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._skipped: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._skipped:
            self._run.append(text := unescape(text))
            if self._in_link:
                self._link_chars += len(text.strip())

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            text_node = Node(
                TEXT_TAG,
                TEXT_TAG,
                text=text,
                link_chars=min(self._link_chars, len(text)),
            )
            self.open[-1].children.append(text_node)
        self._run, self._link_chars, self._skipped = [], 0, []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            self._end_implied(tag)
            if len(self.open) < _MAX_DEPTH:
                node, is_hidden = self._element(tag, attributes)
                if not is_hidden:
                    self.open[-1].children.append(node)
                self.open.append(node)
        elif tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self.end_run()
        elif tag in self._skipped or (
            not self._skipped and self._is_aside(tag, attributes)
        ):
            self._skipped.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
            self._in_link = False
            self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ())
        elif tag in self._skipped:
            self._skipped.pop()
        elif tag == "a":
            self._in_link = False

    def _end_implied(self, tag: str) -> None:
        if self.open[-1].tag == "p" or self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in boundary_tags:
                return

    def _is_aside(self, tag: str, attributes: str) -> bool:
        """Return whether to skip an inline element because it is a control, hidden or boilerplate.

        Boilerplate classes are ignored inside ``pre``, where they denote syntax highlighting.
        """
        if tag in _VOID_TAGS or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
            return tag in _CONTROL_TAGS
        node, is_hidden = self._element(tag, attributes)
        return (
            tag in _CONTROL_TAGS
            or is_hidden
            or (node.is_furniture and self.open[-1].tag != "pre")
        )

    def _element(self, tag: str, attributes: str) -> tuple[Node, bool]:
        """Build the node for an element and return ``(node, is_hidden)``."""
        is_page_header = tag == "header" and not any(
            node.is_article for node in self.open
        )
        node = Node(
            tag,
            tag,
            tag in _BOILERPLATE_TAGS or is_page_header,
            tag in ("article", "main"),
        )
        if not attributes:
            return node, False
        values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        names = " ".join(
            values.get(name, "") for name in ("class", "id", "role")
        ).split()
        # Ignore these attributes on headings, whose ids are generated from the heading text.
        label_names = (
            []
            if tag in HEADING_TAGS
            else [n for n in names if not _MODIFIER_PREFIX_PATTERN.match(n)]
        )
        words = re.findall("[a-z]+", " ".join(label_names))
        node.label = " ".join([tag, *words])
        node.is_furniture |= not _BOILERPLATE_WORDS.isdisjoint(words)
        node.is_article |= values.get("role") in ("article", "main")
        is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
        return node, is_hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
