"""A lenient HTML parser that builds an element tree and flags boilerplate based on tags and attributes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# HTML tag categories.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a comment, tag or declaration. An unterminated one runs to the end of the page, so no input is rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Capture at most eight digits: that is already out of Unicode range, and thousands exceed Python's int parsing limit.
_NUMERIC_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An element with its child elements and text nodes in document order; ``number`` is its index in the document."""

    tag: str
    number: int = 0
    parent: Element | None = None
    article: Element | None = None
    classes: str | None = None
    is_furniture: bool = False
    looks_like_furniture: bool = False
    children: list[Element | str] = field(default_factory=list)

    @property
    def child_elements(self) -> list[Element]:
        """The children, excluding text nodes."""
        return [child for child in self.children if isinstance(child, Element)]


def parse_html(html: str) -> list[Element]:
    """Return the visible elements in document order, starting with the body. Character references are decoded."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        if is_end_tag:
            builder.end(tag.lower())
        elif (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    return builder.elements


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body")]
        # Stack of open elements; None marks a hidden or ignored one.
        self._open: list[tuple[str, Element | None]] = [("body", self.elements[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth_of, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close(close_depth if close_depth > scope_depth else 0)
        if tag == "br":
            self.add_text(" ")
        element = self._add(
            tag,
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            },
        )
        if tag not in _VOID_TAGS and not (
            tag in _IGNORED_TAGS and attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._open))
            self._open.append((tag, element))

    def end(self, tag: str) -> None:
        self._close(self._depth_of(tag))

    def add_text(self, text: str) -> None:
        if text and (parent := self._open[-1][1]):
            parent.children.append(
                unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )

    def _add(self, tag: str, attributes: dict[str, str]) -> Element | None:
        parent = self._open[-1][1]
        if (
            not parent
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            return None
        tag = "span" if tag == "a" and "href" not in attributes else tag
        element = Element(
            tag, len(self.elements), parent, parent.article, attributes.get("class")
        )
        # A header inside an article or main element holds the title, so it is not boilerplate.
        in_content = parent.article or self._depth_of("main")
        element.is_furniture = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not in_content
        )
        # Treat a nested article as a user comment on the outer one.
        element.looks_like_furniture = tag == "form" or (
            tag == "article" and parent.article is not None
        )
        if attributes and (tag in BLOCK_TAGS or tag == "ins"):
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            words = {word.lower() for word in _WORD_PATTERN.findall(attribute_text)}
            element.looks_like_furniture |= bool(words & _BOILERPLATE_KEYWORDS) or (
                "header" in words and not in_content
            )
        if tag == "article" and not parent.article:
            element.article = element
        parent.children.append(element)
        self.elements.append(element)
        return element

    def _depth_of(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()
