"""Parse HTML into text blocks annotated with their markup context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start and end a block of text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)
# Prefixes of modifier classes, such as "has-sidebar", which do not identify the element's own role.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# Open elements that each start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """Context that a text node inherits from its enclosing elements."""

    unread: bool = False
    furniture: bool = False
    form: bool = False
    article: bool = False
    heading: bool = False
    link: bool = False
    block_tag: str = ""


class Block(NamedTuple):
    """A paragraph, heading, list item or table cell, with whitespace collapsed."""

    text: str
    link_density: float
    place: ElementContext


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    names = map(
        NAME_WORD.findall,
        f"{attributes.get('class', '')} {attributes.get('id', '')}".split(),
    )
    non_modifiers = (
        words for words in names if words and words[0].lower() not in MODIFIER_KEYWORDS
    )
    has_keyword = any(
        word.lower() in BOILERPLATE_KEYWORDS
        for words in non_modifiers
        for word in words
    )
    return has_keyword or attributes.get("role") in BOILERPLATE_ROLES


def _child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str]
) -> ElementContext:
    """Derive an element's context from its parent's.

    A form around an article, or any container around the main content, is treated as just a page wrapper.
    """
    if tag in ("html", "body"):
        return parent
    is_main = (
        tag == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    )
    is_article = is_main or tag == "article"
    is_hidden = "hidden" in attributes or bool(
        INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or (tag == "header" and not parent.article)
    is_boilerplate = is_boilerplate or (
        bool(attributes)
        and tag not in HEADINGS
        and _has_boilerplate_attributes(attributes)
    )
    return ElementContext(
        unread=parent.unread
        or tag in SKIPPED_TAGS
        or is_hidden
        or (is_boilerplate and tag not in BLOCK_TAGS),
        furniture=(parent.furniture or is_boilerplate) and not is_main,
        form=(parent.form or tag == "form") and not is_article,
        article=parent.article or is_article,
        heading=tag in HEADINGS if tag in BLOCK_TAGS else parent.heading,
        link=parent.link or (tag == "a" and "href" in attributes),
        block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
    )


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements on a stack, so deep nesting causes no recursion or slowdown."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [("", ElementContext())]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._after_break = False

    @property
    def _place(self) -> ElementContext:
        return self._open[-1][1]

    def end_block(self) -> None:
        words = "".join(self._pieces).split()
        if words:
            self.blocks.append(
                Block(
                    " ".join(words), self._n_linked / sum(map(len, words)), self._place
                )
            )
        self._pieces, self._n_linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._place.unread:
            if tag in BLOCK_TAGS:
                self.end_block()
                while (
                    self._place.block_tag == "p"
                    or self._place.block_tag in IMPLIED_END_TAGS.get(tag, ())
                ):
                    self.handle_endtag(self._place.block_tag)
            elif tag == "br":
                self._pieces.append(" ")
                if self._after_break:
                    self.end_block()
                self._after_break = True
        if tag == "a":
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._open.append(
                (
                    tag,
                    _child_context(
                        self._place, tag, {name: value or "" for name, value in attrs}
                    ),
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1][0] in BLOCK_TAGS and not self._place.unread:
                self.end_block()
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._place.unread:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._place.link:
                self._n_linked += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The standard parser fails on unknown section types."""
        return self.parse_bogus_comment(i, report)


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order. One ``<br>`` counts as whitespace; two in a row end a block."""
    parser = _BlockParser()
    # Truncate decimal character references to stay within Python's digit limit; values beyond Unicode become U+FFFD.
    parser.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html))
    # Flush pending text with an extra tag. Closing the parser would emit a truncated tag or comment as text.
    parser.feed("<p>")
    parser.end_block()
    return parser.blocks
