"""Single-pass HTML parser that extracts block elements and text, tolerating malformed markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# HTML element categories: block-level, void (no end tag), raw text (unparsed up to the end tag),
# and non-prose content.
_BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tag names, ARIA roles, and tokens in class and id attributes.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe topbar""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Element:
    """A block element, or an inline element marked as boilerplate.

    ``is_furniture`` flags explicit boilerplate, based on tag, role or visibility.
    ``seems_furniture`` flags likely boilerplate: forms, and matching class or id tokens.
    ``hash`` covers the subtree's tags and text but not its attributes, which vary between pages.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        attr_pairs = _ATTRIBUTE_PATTERN.findall(attributes)
        attrs = {name.lower(): value.strip("\"'") for name, value in attr_pairs}
        self.classes = attrs.get("class", "")
        tokens = [
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                f"{self.classes} {attrs.get('id', '')}"
            )
        ]
        role = attrs.get("role", tag)
        self.tag, self.parent = tag, parent
        self.in_article = role == "article" or bool(parent and parent.in_article)
        self.in_main = (
            self.in_article or role == "main" or bool(parent and parent.in_main)
        )
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or tag in _NON_PROSE_TAGS
            or (tag == "header" and not self.in_main)
            or role in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "")
        )
        self.seems_furniture = (
            tag == "form"
            or not _BOILERPLATE_NAMES.isdisjoint(tokens)
            or ("header" in tokens and not self.in_main)
        )
        self.hash = xxhash.xxh3_64_intdigest(tag.encode())
        self.characters = 0

    def absorb(self, content: bytes, num_chars: int) -> None:
        """Update the subtree's hash and character count with a text block or a child's hash."""
        self.hash = xxhash.xxh3_64_intdigest(content, self.hash)
        self.characters += num_chars


class TextBlock(NamedTuple):
    """The text between block boundaries, its element, and whether it is mostly link text."""

    text: str
    element: Element
    is_links: bool


class Outline:
    """A parsed page, with ``elements`` in pre-order and text ``blocks`` in document order."""

    def __init__(self, page: str):
        self.elements = [Element("", "", None)]
        self.blocks = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._in_link = False
        self._linked = 0

        position = 0
        while markup := _MARKUP_PATTERN.search(page, position):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "a":
                self._in_link = not markup["closing"]
            elif tag in ("br", "hr"):
                self._pieces.append(" ")
            elif markup["closing"]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            elif tag not in ("", "html", "head", "body") and tag not in _VOID_TAGS:
                self._start(tag, markup["attributes"])
        self._add_text(page[position:])
        while self._open.parent:
            self._close()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        self._linked += len(text.strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        elif attributes.endswith("/") or not (
            attributes or tag in _NON_PROSE_TAGS or self._inside(tag)
        ):
            return
        element = Element(tag, attributes, self._open)
        if (
            is_block
            or element.is_furniture
            or element.seems_furniture
            or self._inside(tag)
        ):
            self._end_block()
            self.elements.append(element)
            self._open = element
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._inside(tag):
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _inside(self, tag: str) -> bool:
        return self._open_tags[tag] > 0

    def _close(self) -> str:
        self._end_block()
        closed, self._open = self._open, self._open.parent
        self._open_tags[closed.tag] -= 1
        if closed.characters:
            self._open.absorb(closed.hash.to_bytes(8, "little"), closed.characters)
        return closed.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(text, self._open, 2 * self._linked > len(text))
            )
            self._open.absorb(text.encode(), len(text))
        self._pieces, self._linked = [], 0
