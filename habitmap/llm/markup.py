"""Parse a web page into a sequence of tokens: block-level tags and text blocks.

A token is identified by its *role*: a hash of its DOM path (tags and class names) and, for a text
block, its content. The same tag therefore yields different tokens in a menu and in an article.
Common cases of malformed markup are repaired as browsers do, in a single linear pass.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Elements that are part of running text, and elements that divide a page into regions.
TEXT_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p"
    " pre summary table tbody td tfoot th thead tr ul".split()
)
REGION_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
# Tags, and keywords in class names, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply share sharing sidebar"
    " social sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = frozenset("banner header masthead".split())
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Open elements that a start tag implicitly closes, apart from <p>, which every block tag closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= {
    tag: pair for pair in ({"dd", "dt"}, {"td", "th"}) for tag in pair
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe|select|svg)(?=[\s/>])
            (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?
        |[!?][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile("[a-z]+")
# Modifier classes, which describe an element's topic or context rather than its purpose.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)-\S*")
_NAME_PREFIX = re.compile("[a-z_-]+")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    role: int
    parent: "Element | None" = None
    is_furniture: bool = False
    # Whether the boilerplate flag is tentative, to be cleared if the element holds the main content.
    is_doubtful: bool = False


@dataclass(slots=True)
class Block:
    """A text block with character references decoded and whitespace collapsed to single spaces."""

    role: int
    element: Element
    text: str
    link_chars: int


@dataclass(slots=True)
class Page:
    """A parsed page, in document order.

    `tokens` holds the role of each start tag and block, and ~role for each end tag.
    """

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse(html: str) -> Page:
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.current = Element("body", 0)
        self.page = Page([self.current], [], [0])
        self.open_tags = Counter()
        self.pieces, self.link_chars = [], 0
        self.in_link = self.after_break = False
        self.muting_tag = None

    def text(self, raw_text: str) -> None:
        if not self.muting_tag:
            self.pieces.append(unescape(raw_text))
            self.link_chars += self.in_link * len(self.pieces[-1].strip())
            self.after_break = self.after_break and raw_text.isspace()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in TEXT_TAGS or tag in REGION_TAGS:
            self._end_block()
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._open(tag, attributes)
        elif tag == "hr" or tag == "br" and self.after_break:
            self._end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        elif tag == "a":
            self.in_link = True
        elif (
            tag in ("button", "label", "span")
            and self._element(tag, attributes).is_furniture
        ):
            self.muting_tag = self.muting_tag or tag

    def end_tag(self, tag: str) -> None:
        if tag in TEXT_TAGS or tag in REGION_TAGS:
            self._end_block()
            target_depth = self.open_tags[tag] - 1
            while self.open_tags[tag] > target_depth >= 0:
                self._close()
        elif tag == "a":
            self.in_link = False
        elif tag == self.muting_tag:
            self.muting_tag = None

    def finish(self) -> Page:
        self._end_block()
        while self.current:
            self._close()
        content_ancestors = set()
        for element in reversed(self.page.elements):
            if element.tag in ("main", "h1") or element in content_ancestors:
                content_ancestors.add(element.parent)
                element.is_furniture &= not element.is_doubtful
        for element in self.page.elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        return self.page

    def _element(self, tag: str, attributes: str) -> Element:
        attr_map = dict(_ATTRIBUTE.findall(attributes.lower())) if attributes else {}
        names = " ".join(
            attr_map[key] for key in ("class", "id", "role") if key in attr_map
        )
        name_prefix = "".join(_NAME_PREFIX.findall(names)[:1])
        element = Element(
            tag, _hash_role(f"<{tag} {name_prefix}", self.current), self.current
        )

        words = {*_WORD.findall(_MODIFIER.sub("", names)), tag}
        in_article = (
            self.open_tags["article"]
            or self.open_tags["main"]
            or words & _ARTICLE_WORDS
        )
        is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
            "style", ""
        ).replace(" ", "")
        if (
            tag in _BOILERPLATE_TAGS
            or is_hidden
            or words & _HEADER_WORDS
            and not in_article
        ):
            element.is_furniture = True
        elif tag == "form" or words & _BOILERPLATE_WORDS and not self.open_tags["pre"]:
            element.is_furniture = element.is_doubtful = True
        return element

    def _open(self, tag: str, attributes: str) -> None:
        self.current = self._element(tag, attributes)
        self.page.elements.append(self.current)
        self.page.tokens.append(self.current.role)
        self.open_tags[tag] += 1

    def _close(self) -> None:
        element = self.current
        self.page.tokens.append(~element.role)
        self.open_tags[element.tag] -= 1
        self.current = element.parent

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            role = _hash_role(text, self.current)
            link_chars = min(self.link_chars, len(text))
            self.page.blocks.append(Block(role, self.current, text, link_chars))
            self.page.tokens.append(role)
        self.pieces, self.link_chars, self.after_break, self.muting_tag = (
            [],
            0,
            False,
            None,
        )


def _hash_role(name: str, parent: Element) -> int:
    return xxh64_intdigest(name.encode(), parent.role) >> 1
