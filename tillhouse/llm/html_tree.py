"""A small HTML tree builder that infers omitted tags and identifies the elements a browser would hide."""

from __future__ import annotations

import re
from html import unescape

# Element categories, from the HTML standard's parsing rules and default style sheet.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})

_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption"}
# Scope boundaries: the search for an open element to close stops at the nearest of these tags.
_TABLE_SCOPE = frozenset({"table", "template"})
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "object"}
# Maps a start tag to (the open elements it implicitly closes, the scope to search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCK_TAGS),
    "button": ({"button"}, _DEFAULT_SCOPE),
    "li": ({"li"}, _DEFAULT_SCOPE | LIST_TAGS),
    "option": ({"option"}, _DEFAULT_SCOPE),
    "optgroup": ({"option", "optgroup"}, _DEFAULT_SCOPE),
    "tr": (CELL_TAGS | {"tr", "caption"}, _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _DEFAULT_SCOPE | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _DEFAULT_SCOPE | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}
# Optional wrappers that are safe to ignore: head content is hidden anyway, and any other content closes the head.
_WRAPPER_TAGS = frozenset({"html", "head", "body", "colgroup"})
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 200

# Unterminated markup consumes the rest of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element. Its children are elements and text nodes, and ``style`` holds its inline CSS declarations."""

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag = tag
        self.children: list[Element | str] = []
        matches = _ATTRIBUTE.findall(attributes.lower()) if attributes else []
        self.attributes = {
            name: double_quoted or single_quoted or unquoted
            for name, double_quoted, single_quoted, unquoted in reversed(matches)
        }
        self.style = (
            dict(_CSS_DECLARATION.findall(self.attributes["style"]))
            if "style" in self.attributes
            else {}
        )

    @property
    def is_displayed(self) -> bool:
        if self.tag in NON_RENDERED_TAGS:
            return False
        if "display" in self.style:
            return self.style["display"] != "none"
        return "hidden" not in self.attributes and (
            self.tag != "dialog" or "open" in self.attributes
        )

    def number(self, attribute: str, default: int) -> int:
        digits = re.match(r"\s*(-?[0-9]{1,9})", self.attributes.get(attribute, ""))
        return int(digits[1]) if digits else default


def parse(html: str) -> tuple[Element, str | None]:
    """Parse a page into its body element and title (``None`` if missing). Accepts any string."""
    html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    stack = [Element("body")]
    title = None
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            stack[-1].children.append(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _WRAPPER_TAGS:
            continue
        if is_end_tag:
            _handle_end_tag(stack, tag)
            continue
        _handle_start_tag(stack, tag, attributes)
        if tag in RAW_TEXT_TAGS and stack[-1].tag == tag:
            start = position
            position = _RAW_TEXT_END[tag].search(html, position).start()
            text = (
                _decode_entities(html[start:position])
                if tag in ("title", "textarea")
                else html[start:position]
            )
            stack[-1].children.append(text)
            if tag == "title" and title is None and not _is_open(stack, "svg"):
                title = " ".join(text.split())
    stack[-1].children.append(_decode_entities(html[position:]))
    return stack[0], title


def _handle_start_tag(stack: list[Element], tag: str, attributes: str = "") -> None:
    if tag in _TABLE_PART_TAGS and not _is_open(stack, "table"):
        return
    if tag in BLOCK_TAGS:
        _close_element(stack, {"p"}, _DEFAULT_SCOPE)
    while tag in _IMPLIED_END_TAGS and _close_element(stack, *_IMPLIED_END_TAGS[tag]):
        pass
    if tag in _TABLE_PART_TAGS:
        while (
            stack[-1].tag not in _TABLE_PART_TAGS and stack[-1].tag not in _TABLE_SCOPE
        ):
            stack.pop()
        if tag in CELL_TAGS and stack[-1].tag != "tr":
            _handle_start_tag(stack, "tr")

    element = Element(tag, attributes)
    del stack[_MAX_DEPTH:]
    stack[-1].children.append(element)
    stack.append(element)
    if tag in VOID_TAGS or (
        attributes.endswith("/") and _is_open(stack, "svg", "math")
    ):
        stack.pop()


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    if stack[-1].tag == tag:
        stack.pop()
    elif tag == "template":
        _close_element(stack, {tag}, frozenset())
    elif tag == "table" or tag in _TABLE_PART_TAGS:
        _close_element(stack, {tag}, _TABLE_SCOPE)
    elif tag in BLOCK_TAGS:
        closed = _close_element(
            stack,
            HEADING_TAGS if tag in HEADING_TAGS else {tag},
            _DEFAULT_SCOPE | LIST_TAGS if tag == "li" else _DEFAULT_SCOPE,
        )
        if tag == "p" and not closed:
            stack[-1].children.append(Element(tag))
    elif tag == "br":
        _handle_start_tag(stack, tag)
    else:
        _close_inline_element(stack, tag)


def _close_inline_element(stack: list[Element], tag: str) -> None:
    """Close an inline element. Blocks opened inside it stay open, as in ``<b><p>one</b> two</p>``."""
    old_stack = list(stack)
    if _close_element(stack, {tag}, _DEFAULT_SCOPE) and (
        blocks := [node for node in old_stack[len(stack) :] if node.tag in BLOCK_TAGS]
    ):
        old_stack[old_stack.index(blocks[0]) - 1].children.pop()
        stack[-1].children.append(blocks[0])
        stack.extend(old_stack[old_stack.index(blocks[0]) :])


def _close_element(
    stack: list[Element], tags: set[str] | frozenset[str], scope: frozenset[str]
) -> bool:
    """Close the innermost in-scope element matching ``tags``, and its descendants. Return whether one was found."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return True
        if stack[depth].tag in scope:
            break
    return False


def _is_open(stack: list[Element], *tags: str) -> bool:
    return any(element.tag in tags for element in reversed(stack))


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
