"""Parse possibly malformed HTML into blocks of visible text and their enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum

# Standard HTML element categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_ROOT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes; any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags and class, id or role keywords that commonly identify page sections.
_CONTENT_TAGS = frozenset(("article", "main"))
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_HEADER_NAMES = frozenset(("head", "header"))
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Role(Enum):
    """An element's purpose, inferred from its tag and attributes."""

    NONE = 0
    CONTENT = 1
    CHROME = 2


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node, including state inherited from its ancestors."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    in_link: bool = False
    in_content: bool = False
    block: "Element | None" = None  # nearest block-level ancestor, including self
    chrome: "Element | None" = (
        None  # nearest ancestor marked as boilerplate, including self
    )


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def parse_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in document order. Runs in linear time."""
    parser, position = _BlockParser(), 0
    page = page.removeprefix("\N{BYTE ORDER MARK}")
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.finish_block()
    return parser.blocks


def tree_distance(first: Element, second: Element, max_distance: int) -> int:
    """Return the number of edges between two elements, capped at ``max_distance``."""
    distance = 0
    while first is not second and distance < max_distance:
        first, second = (
            (first.parent, second)
            if first.depth >= second.depth
            else (first, second.parent)
        )
        distance += 1
    return distance


class _BlockParser:
    def __init__(self) -> None:
        self.current = Element("body")
        self.current.block = self.current
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish_block()
            while self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end(self.current.block.tag)
        if tag == "br":
            self.add_text(" ")
        elif (
            tag not in _VOID_TAGS
            and tag not in _ROOT_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            self.current = _build_element(tag, attributes, self.current)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish_block()
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if self.current.block is self.current:
                self.finish_block()
            closed_tag, self.current = self.current.tag, self.current.parent
            self.open_tags[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        element = self.current
        if element.hidden or element.chrome is not element.block.chrome:
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
        self.parts.append(text)
        if element.in_link:
            self.link_chars += len(text.strip())

    def finish_block(self) -> None:
        if not self.parts:
            return
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", "".join(self.parts)).strip(" ")
        if text and not text.isspace():
            self.blocks.append(
                Block(text, min(1.0, self.link_chars / len(text)), self.current.block)
            )
        self.parts, self.link_chars = [], 0


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    hidden = (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    role = _infer_role(tag, attributes, parent)
    element = Element(
        tag,
        parent,
        parent.depth + 1,
        parent.hidden or hidden,
        parent.in_link or (tag == "a" and "href" in attributes),
        parent.in_content or role is Role.CONTENT,
    )
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.chrome = element if role is Role.CHROME else parent.chrome
    return element


def _infer_role(tag: str, attributes: dict[str, str], parent: Element) -> Role:
    name_text = " ".join(
        [
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        ]
    )
    names = {part.lower() for part in _NAME_PART.findall(_MODIFIER.sub("", name_text))}
    if tag in _BOILERPLATE_TAGS or (tag != "main" and names & _BOILERPLATE_NAMES):
        return Role.CHROME
    if tag == "header" or names & _HEADER_NAMES:
        return (
            Role.CONTENT
            if parent.in_content or names & {"article", "entry", "post"}
            else Role.CHROME
        )
    return Role.CONTENT if tag in _CONTENT_TAGS or names & _CONTENT_NAMES else Role.NONE
