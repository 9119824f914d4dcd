"""A lenient HTML parser that computes a subtree hash for every element."""

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead "
    "tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup legend main menu nav section "
    "summary".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
# Open blocks that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning ``Page.pieces[start:end]``. ``block`` is the nearest block, possibly itself."""

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    block: "Element | None" = None
    end: int = 0
    chars: int = 0
    prose_chars: int = 0
    digest: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether this element's text span contains that of ``other``."""
        return self.start <= other.start and other.end <= self.end


class Page:
    """A parsed page with its text fragments (``pieces``) and non-empty ``elements``, both in document order.

    Scripts, styles, comments and the title are excluded. Character references are decoded, and blocks and line breaks
    are delimited by whitespace. A block's ``prose_chars`` counts its own non-link text. A ``digest`` hashes a subtree's
    tags and text but not its attributes, which often contain counters. Missing end tags are inferred and unmatched
    ones are ignored.
    """

    def __init__(self, source: str):
        self.pieces: list[str] = []
        self.root = Element("", "", None, 0)
        self.root.block = self.root
        self.elements: list[Element] = []
        self._open = self.root
        self._contents = [[]]
        self._open_tags = Counter()
        tokens = iter(_MARKUP_PATTERN.split(source))
        self._add_text(next(tokens))
        for _, closing, tag, attributes, text in zip(
            tokens, tokens, tokens, tokens, tokens
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_through(self.root)
        self.elements = [element for element in self.elements if element.chars]

    def _add_text(self, text: str) -> None:
        text = html.unescape(text)
        self.pieces.append(text)
        if content := text.strip():
            self._contents[-1].append(content)
            self._open.chars += len(content)
            if not self._open_tags["a"]:
                self._open.block.prose_chars += len(content)

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_through(self._open.block)
        if is_block or tag in ("br", "hr"):
            self.pieces.append(" ")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (not is_block and _is_self_closing(attributes))
        ):
            return
        element = Element(tag, attributes, self._open, len(self.pieces))
        element.block = element if is_block else self._open.block
        self.elements.append(element)
        self._open = element
        self._contents.append([tag])
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.pieces.append(" " if tag in ("p", "br") else "")
            return
        element = self._open
        while element.tag != tag:
            if (
                element.block is element
                and tag not in BLOCK_TAGS
                and element.tag != "p"
            ):
                return
            element = element.parent
        self._close_through(element)

    def _close_through(self, target: Element) -> None:
        while self._open is not target.parent:
            element, self._open = self._open, self._open.parent
            element.end = len(self.pieces)
            element.digest = (
                xxhash.xxh3_64_intdigest("\0".join(self._contents.pop()).encode())
                - 2**63
            )
            self._open_tags[element.tag] -= 1
            if element.block is element:
                self.pieces.append(" ")
            if element.chars and element.parent:
                element.parent.chars += element.chars
                self._contents[-1].append(str(element.digest))


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith(('"/', "'/", " /"))
