"""A lenient HTML parser that builds a tree of visible elements, each with a fingerprint of its subtree.

The parser does not recurse or backtrack, so it runs in linear time even on deeply nested or malformed markup.
"""

import re
from collections import Counter
from html import unescape

import xxhash

# Tag names grouped by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead "
    "tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside br center details dialog div fieldset footer form header hgroup hr main menu nav "
    "section summary".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/?) ([A-Za-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?  # a tag and its attributes
        | !-- (?:-?> | .*?(?:--!?>|\Z))                                           # a comment
        | [!?/] [^>]* >?                                                          # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


class Element:
    """An HTML element whose ``children`` are elements and decoded text. ``size`` counts non-whitespace characters."""

    __slots__ = ("tag", "attributes", "parent", "children", "size", "fingerprint")

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []
        self.size = self.fingerprint = 0

    def is_hidden(self) -> bool:
        return (
            self.tag in INVISIBLE_TAGS
            or "hidden" in self.attributes
            or self.attributes.get("aria-hidden") == "true"
            or (
                "style" in self.attributes
                and HIDDEN_STYLE_PATTERN.search(self.attributes["style"]) is not None
            )
        )


class _OpenElementStack:
    """The stack of currently open elements, innermost last."""

    def __init__(self, root: Element):
        self.stack = [root]
        self.blocks = [root]
        self.counts = Counter()

    def start(self, tag: str, raw_attributes: str) -> Element:
        if tag in BLOCK_TAGS:
            while self.blocks[-1].tag in IMPLIED_END_TAGS.get(tag, ()) or (
                self.blocks[-1].tag == "p" and tag != "br"
            ):
                self.end(self.blocks[-1].tag)
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element = Element(tag, attributes, self.stack[-1])
        self.stack[-1].children.append(element)
        if (
            tag not in VOID_TAGS
            and not raw_attributes.endswith(('"/', "'/", " /"))
            and raw_attributes != "/"
        ):
            self.stack.append(element)
            self.counts[tag] += 1
            if tag in BLOCK_TAGS:
                self.blocks.append(element)
        return element

    def end(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. A stray or misnested inline tag never closes a block."""
        while self.counts[tag] and (
            tag in BLOCK_TAGS
            or tag in INVISIBLE_TAGS
            or self.stack[-1] is not self.blocks[-1]
        ):
            closed = self.stack.pop()
            self.counts[closed.tag] -= 1
            if closed is self.blocks[-1]:
                self.blocks.pop()
            if closed.tag == tag:
                break


def parse(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order, root first. Hidden elements are left empty."""
    elements = [Element("body", {}, None)]
    open_elements = _OpenElementStack(elements[0])
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            open_elements.stack[-1].children.append(
                _decode_entities(html[position : match.start()])
            )
        position = match.end()
        closing_slash, name, raw_attributes = match.groups()
        if not name or (tag := name.lower()) in DOCUMENT_TAGS:
            continue
        if closing_slash:
            open_elements.end(tag)
        elif tag not in RAW_TEXT_END_PATTERNS:
            elements.append(open_elements.start(tag, raw_attributes))
        elif not raw_attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    open_elements.stack[-1].children.append(_decode_entities(html[position:]))
    for element in reversed(elements):
        _summarise(element)
    return elements


def _decode_entities(text: str) -> str:
    # A numeric character reference with thousands of digits is invalid and exceeds Python's int conversion limit.
    return (
        unescape(re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _summarise(element: Element) -> None:
    """Set ``size`` and ``fingerprint``. Only tags and text are hashed, so a menu matches whichever entry is active."""
    if element.is_hidden():
        element.children = []
    parts = [element.tag]
    for child in element.children:
        if isinstance(child, str):
            parts.append("".join(child.split()))
            element.size += len(parts[-1])
        elif child.size:
            parts.append(f"<{child.fingerprint}>")
            element.size += child.size
    element.fingerprint = xxhash.xxh3_64_intdigest("".join(parts).encode()) >> 1
