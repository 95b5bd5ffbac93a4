"""Parse a web page into lines of text using the standard library's event-driven HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption td th".split()
)
SECTION_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | SECTION_TAGS
    | frozenset(
        "address br details dialog dl fieldset figure hgroup hr menu ol summary table tbody tfoot thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Elements with optional end tags that each start tag implicitly closes. Any other block tag closes a paragraph.
IMPLIED_END_TAGS = {"br": (), "li": ("p", "li"), "tr": ("p", "td", "th", "tr")}
IMPLIED_END_TAGS |= dict.fromkeys(("dt", "dd"), ("p", "dt", "dd")) | dict.fromkeys(
    ("td", "th"), ("p", "td", "th")
)

# Keywords in a class, id or role that identify adverts and other boilerplate.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header login masthead menu menubar
    modal nav navbar navigation newsletter notice notification overlay pager pagination paywall popup recommended
    related replies reply respond search share sharing side sidebar signup social subscribe toolbar topbar
    widget""".split()
)
# Keywords that identify the article, whose own header is not boilerplate.
CONTENT_NAMES = frozenset("article content entry post story".split())
# Modifier classes that describe an element's layout or state rather than its purpose.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|is|tag|category|content-sidebar)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the line range ``[first, end)``. ``kind`` combines its tag and classes."""

    tag: str
    kind: str = ""
    parent: "Element | None" = None
    first: int = 0
    end: int = 0
    furniture: bool = False
    muted: bool = False
    is_article: bool = False
    in_main: bool = False
    named_story: bool = False


@dataclass(slots=True)
class Line:
    """The text of one block. ``tags`` counts the tags within this line and since the previous line."""

    text: str
    tags: int
    link_share: float
    element: Element


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("html")]
        self.lines: list[Line] = []
        self.stack, self.blocks, self.open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self.pieces, self.n_tags, self.linked = [], 0, 0

    def end_line(self) -> None:
        if words := "".join(self.pieces).split():
            link_density = self.linked / sum(map(len, words))
            self.lines.append(
                Line(" ".join(words), self.n_tags, link_density, self.blocks[-1])
            )
            self.n_tags = 0
        self.pieces, self.linked = [], 0

    def end_element(self) -> str:
        element = self.stack.pop()
        if element is self.blocks[-1]:
            self.end_line()
            self.blocks.pop()
        element.end = len(self.lines)
        self.open_tags[element.tag] -= 1
        return element.tag

    def end_through(self, tag: str) -> None:
        while self.open_tags[tag] and self.end_element() != tag:
            pass

    def describe(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self.stack[-1]
        classes = attributes.get("class", "")
        role = attributes.get("role", "")
        element = Element(tag, f"{tag}.{classes}", parent, len(self.lines))
        # Ignore heading ids, which only repeat the heading text.
        labels = (
            classes
            if tag in HEADING_TAGS
            else f"{classes} {role} {attributes.get('id', '')}"
        )
        keywords = {
            keyword.lower() for keyword in _NAME.findall(_STATE_CLASS.sub("", labels))
        }
        # aria-label is free text, so match the whole value instead of tokenizing it.
        keywords.add(attributes.get("aria-label", "").lower())
        element.named_story = bool(keywords & CONTENT_NAMES) and tag not in (
            "html",
            "body",
        )
        in_content = parent.in_main or parent.named_story or element.named_story
        boilerplate_hints = (
            keywords & BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS
        ) - ({"header"} if in_content else set())
        element.furniture = (
            bool(boilerplate_hints)
            and tag in BLOCK_TAGS
            and tag not in ("html", "body", "main")
        )
        is_hidden = (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element.muted = parent.muted or bool(
            is_hidden or tag not in BLOCK_TAGS and keywords & ADVERT_NAMES
        )
        element.is_article = "article" in (tag, role)
        element.in_main = parent.in_main or element.is_article or "main" in (tag, role)
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Block tags inside an ignored inline element, such as a button or iframe, do not break the surrounding line.
        is_block = tag in BLOCK_TAGS and (
            self.blocks[-1].muted or not self.stack[-1].muted
        )
        if is_block:
            while self.blocks[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end_through(self.blocks[-1].tag)
            self.end_line()
        self.n_tags += 1
        if tag not in VOID_TAGS:
            self.stack.append(
                self.describe(tag, {name: value or "" for name, value in attrs})
            )
            self.elements.append(self.stack[-1])
            self.open_tags[tag] += 1
            if is_block:
                self.blocks.append(self.stack[-1])

    def handle_endtag(self, tag: str) -> None:
        self.n_tags += 1
        self.end_through(tag)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].muted:
            self.pieces.append(data)
            if self.open_tags["a"]:
                self.linked += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do, since the standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the visible lines, with entities decoded and whitespace collapsed, and the elements in document order.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """
    parser = _LineParser()
    # Replace overlong numeric character references, which are invalid and can exceed Python's int conversion limit.
    parser.feed(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", html))
    # Flush buffered text with a final tag. Calling close() would rescan unterminated markup from every "<".
    parser.feed("<br>")
    while parser.stack:
        parser.end_element()
    return parser.lines, parser.elements
