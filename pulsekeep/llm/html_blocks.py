"""Split a web page into text blocks, each tagged with the page zone it belongs to."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Page zones inferred from markup: unmarked, article content, boilerplate, or not rendered.
UNMARKED, ARTICLE, FURNITURE, HIDDEN = range(4)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hr li main menu nav ol p pre section summary table td"
    " th tr ul".split()
)
_HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Keywords in id, class and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar social"
    " sponsor sponsored subscribe widget".split()
)
# Modifier classes such as `has-sidebar` or `tag-social` do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

Attributes = list[tuple[str, str | None]]


@dataclass(frozen=True)
class Block:
    text: str
    link_density: float
    zone: int
    is_heading: bool


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat `<![...>` as a comment, but some versions of HTMLParser reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.blocks


def _classify_zone(tag: str, attributes: Attributes, parent_zone: int) -> int:
    attrs = {name: (value or "").lower() for name, value in attributes}
    is_hidden = "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    if parent_zone == HIDDEN or tag in _HIDDEN_TAGS or is_hidden:
        return HIDDEN
    if (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    ):
        return ARTICLE
    if tag in ("html", "body"):
        return parent_zone
    attr_text = " ".join(
        attrs[name] for name in ("id", "class", "role") if name in attrs
    )
    keywords = (
        re.findall("[a-z]+", _MODIFIER_CLASS.sub("", attr_text)) if attr_text else []
    )
    is_page_header = parent_zone != ARTICLE and (
        tag == "header" or "header" in keywords
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not _BOILERPLATE_NAMES.isdisjoint(keywords)
    ):
        return FURNITURE
    return ARTICLE if tag == "article" and parent_zone == UNMARKED else parent_zone


class _BlockParser(HTMLParser):
    """Collects text blocks, tolerating missing and unmatched end tags.

    An unclosed element is closed implicitly when its parent closes, if not earlier.
    """

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [("", UNMARKED)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_characters = 0
        self._place = (UNMARKED, False)
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
        if tag == "a" or (tag in ("li", "td", "dd") and self._stack[-1][0] == tag):
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._stack.append((tag, _classify_zone(tag, attrs, self._stack[-1][1])))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        zone = self._stack[-1][1]
        if zone == HIDDEN or (data.isspace() and not self._parts):
            return
        if self._parts and zone != self._place[0]:
            if zone == FURNITURE:
                return
            self.end_block()
        if not self._parts:
            self._place = (zone, any(self._open[tag] for tag in _HEADING_TAGS))
        self._parts.append(data)
        self._after_break &= data.isspace()
        if self._open["a"]:
            self._link_characters += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._link_characters / len(text), *self._place)
            )
        self._parts, self._link_characters, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single `<br>` as a space and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        elif self._parts:
            self._parts.append(" ")
            self._after_break = True

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._stack.pop()[0]] -= 1
