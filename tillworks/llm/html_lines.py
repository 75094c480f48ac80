"""Parse HTML into one line of text per block element, with metadata derived from the markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set("script style title textarea noscript iframe noframes".split())
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
_BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog button select label template svg canvas".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Keywords in a class, id or role that indicate boilerplate, and names that indicate main content.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation
    menu breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar complementary related
    share sharing social newsletter subscribe cookie cookies consent notice popup modal dialog
    comment comments reply replies""".split()
)
_ARTICLE_NAMES = set(
    "article articlebody article-body article-content entry-content post-content post-body".split()
)
# Classes and ids on these tags are ignored: they describe the page layout or repeat the tag's text.
_NAME_EXEMPT_TAGS = set("html body h1 h2 h3 h4 h5 h6".split())
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

PAGE, MAIN, ARTICLE = range(3)

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{1,8}+)[0-9]*+")


class Line(NamedTuple):
    """The text of one block element and its metadata.

    ``zone`` is ``ARTICLE``, ``MAIN`` or ``PAGE``. ``is_prose`` marks paragraph-like elements.
    """

    text: str
    zone: int
    is_prose: bool
    is_headline: bool
    link_share: float


class _Element(NamedTuple):
    name: str = ""
    zone: int = PAGE
    is_furniture: bool = False
    is_suspect: bool = False
    is_prose: bool = False
    is_headline: bool = False
    is_link: bool = False


def parse_lines(page_html: str) -> list[Line]:
    """Return one line per non-empty block, skipping blocks that the markup marks as boilerplate.

    Character references are decoded and whitespace is collapsed to single spaces. Handles unclosed
    tags, unmatched end tags and arbitrarily deep nesting.
    """
    lines: list[Line] = []
    text_nodes: list[tuple[str, _Element]] = []
    open_elements = _OpenElementStack()
    for text, is_end_tag, name, attributes in _tokenize(page_html):
        element = open_elements.innermost
        if text and not (element.is_furniture or element.is_suspect):
            text_nodes.append((_decode_entities(text), element))
        if name == "br" and text_nodes:
            text_nodes.append((" ", element))
        if name in _BLOCK_TAGS and text_nodes:
            lines.extend(_build_line(text_nodes))
            text_nodes = []
        if is_end_tag:
            open_elements.close(name)
        elif (
            name
            and name not in _VOID_TAGS
            and name not in _RAW_TEXT_TAGS
            and not _is_self_closed(attributes)
        ):
            open_elements.open(name, attributes)
    return lines


class _OpenElementStack:
    def __init__(self) -> None:
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
        if name == "a" or (
            name in _PROSE_TAGS and name != "blockquote" and self.innermost.name == name
        ):
            self.close(name)
        is_nested_article = name == "article" and self._open[name] > 0
        self._stack.append(
            _make_child_element(self.innermost, name, attributes, is_nested_article)
        )
        self._open[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, if any, and its descendants."""
        remaining = self._open[name] - 1
        while self._open[name] > remaining >= 0:
            self._open[self._stack.pop().name] -= 1


def _tokenize(page_html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, name, attributes)`` for each tag.

    Comments have an empty name. The content of raw text elements such as scripts is skipped.
    """
    pos = 0
    while tag := _TAG_PATTERN.search(page_html, pos):
        slash, name, attributes = tag.groups("")
        name = name.lower()
        yield page_html[pos : tag.start()], bool(slash), name, attributes
        pos = tag.end()
        if name in _RAW_TEXT_TAGS and not slash and not _is_self_closed(attributes):
            pos = _RAW_TEXT_END_PATTERNS[name].search(page_html, pos).end()
    yield page_html[pos:], True, "body", ""


def _is_self_closed(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _make_child_element(
    parent: _Element, name: str, attributes: str, is_nested_article: bool
) -> _Element:
    """Build an element from its tag, its attributes and the state inherited from its parent.

    A nested article is treated as boilerplate, as it is usually a comment or a teaser. Forms and
    page headers are only flagged as suspect, since some sites wrap their article in one. A ``main``
    element is never boilerplate, even if its ancestors are.
    """
    names, is_hidden = (
        _parse_names_and_hidden(attributes)
        if attributes and name not in _NAME_EXEMPT_TAGS
        else ([], False)
    )
    own_zone = PAGE
    if name == "article" or not _ARTICLE_NAMES.isdisjoint(names):
        own_zone = ARTICLE
    elif name == "main" or "main" in names:
        own_zone = MAIN
    words = (word for full_name in names for word in re.split(r"[-_\d]+", full_name))
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or is_hidden
        or not _BOILERPLATE_NAMES.isdisjoint(words)
    )
    return _Element(
        name,
        max(parent.zone, own_zone),
        name != "main" and (parent.is_furniture or is_boilerplate or is_nested_article),
        name == "form"
        or ((name == "header" or "header" in names) and parent.zone == PAGE)
        or (parent.is_suspect and own_zone == PAGE),
        parent.is_prose or name in _PROSE_TAGS,
        parent.is_headline or name == "h1",
        parent.is_link or name == "a",
    )


def _parse_names_and_hidden(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id, role and itemprop values, and whether it is hidden."""
    values = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    ], is_hidden


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits. Longer ones are invalid code points either
    way, and would overflow the decoder.
    """
    return (
        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _build_line(text_nodes: list[tuple[str, _Element]]) -> Iterator[Line]:
    if text := " ".join("".join(node_text for node_text, _ in text_nodes).split()):
        first_element = text_nodes[0][1]
        link_chars = sum(
            len(node_text.strip())
            for node_text, element in text_nodes
            if element.is_link
        )
        yield Line(
            text,
            first_element.zone,
            first_element.is_prose,
            first_element.is_headline,
            link_chars / len(text),
        )
