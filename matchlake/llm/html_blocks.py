"""Parse a web page into blocks of visible text, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Markup cues: bit flags derived from an element's own markup and that of its ancestors.
IN_MAIN, IN_ARTICLE, IN_HEADER, IN_FORM, IN_FRAME, IN_EXTRA, HIDDEN = (
    1 << n for n in range(7)
)
BOILERPLATE = IN_HEADER | IN_FORM | IN_FRAME | IN_EXTRA

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline HTML elements, and void elements, which have no content.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

# Tags, and words in class, id and role attributes, grouped by the page region that they indicate.
# IN_FORM and IN_FRAME elements may wrap the main content. IN_EXTRA elements never do.
_TAG_CUES = {
    IN_MAIN: "main",
    IN_ARTICLE: "article",
    IN_HEADER: "header",
    IN_FORM: "form",
    IN_FRAME: "menu nav",
    IN_EXTRA: "aside button dialog footer label select",
    HIDDEN: "audio canvas object svg template video",
}
_WORD_CUES = {
    IN_MAIN: "content main",
    IN_ARTICLE: "article entry post story",
    IN_HEADER: "head header masthead",
    IN_FORM: "form",
    IN_FRAME: "menu nav navbar navigation rail side sidebar toolbar topbar widget",
    IN_EXTRA: "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner"
    " breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog disclaimer discussion disqus foot footer gdpr legal login modal newsletter"
    " notice pager pagination popup promo recommended related replies reply respond responses"
    " search share sharing signup social sponsor sponsored subscribe teaser trending",
}
_CUE_BY_TAG = {tag: cue for cue, tags in _TAG_CUES.items() for tag in tags.split()}
_CUE_BY_WORD = {
    word: cue for cue, words in _WORD_CUES.items() for word in words.split()
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as has-sidebar or tag-cookies describe the page, not the element.
_DESCRIPTIVE_PREFIXES = (
    "has-",
    "with-",
    "no-",
    "tag-",
    "category-",
    "layout-",
    "content-sidebar",
)
# Headings that introduce a section of comments, teasers or ads.
_EXTRA_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies)( \(\d+\))?|\d+ responses?|leave a (comment|reply)"
    r"|(more|related) (articles|posts|stories)|advertisement|sponsored",
    re.IGNORECASE,
)
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A node in the page's DOM tree."""

    tag: str
    parent: "Element | None"
    cues: int
    classes: str
    number: int = 0
    """The element's position in document order."""
    article: int = 0
    """The ``number`` of the innermost enclosing article element, or 0 if there is none."""
    start: int = 0
    stop: int | None = None
    """The element contains ``blocks[start:stop]``. None if it is never closed."""


class Block(NamedTuple):
    """A run of text between block tags or line breaks, and its enclosing element."""

    text: str
    link_share: float
    element: Element

    @property
    def prose_chars(self) -> float:
        """The number of prose characters, excluding headings and link text."""
        return (
            0
            if self.element.tag in HEADINGS
            else len(self.text) * (1 - self.link_share)
        )


def read_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    tokens = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    blocks = _parse_blocks(tokens)
    if wrappers := set(_find_content_wrappers(blocks)):
        blocks = _parse_blocks(tokens, wrappers)
    _mark_side_articles(blocks)
    return blocks


def _find_content_wrappers(blocks: Sequence[Block]) -> Iterator[int]:
    """Yield the numbers of content wrappers with boilerplate-like names, such as sidebar-right.

    A wrapper contains the page's last h1, and more prose than all non-boilerplate blocks combined.
    """
    element = next(
        (block.element for block in reversed(blocks) if block.element.tag == "h1"), None
    )
    if element is None or not element.cues & BOILERPLATE & ~IN_HEADER:
        return
    unflagged_chars = sum(
        block.prose_chars for block in blocks if not block.element.cues & BOILERPLATE
    )
    prefix_sums = list(accumulate((block.prose_chars for block in blocks), initial=0))
    while element := element.parent:
        enclosed_chars = (
            prefix_sums[-1 if element.stop is None else element.stop]
            - prefix_sums[element.start]
        )
        if enclosed_chars > unflagged_chars and _CUE_BY_TAG.get(element.tag) not in (
            IN_FRAME,
            IN_EXTRA,
        ):
            yield element.number


def _mark_side_articles(blocks: Sequence[Block]) -> None:
    """Flag untitled articles as comments or teasers if another article has a title and prose."""
    article_blocks = [
        block
        for block in blocks
        if block.element.article and not block.element.cues & BOILERPLATE
    ]
    titled_articles = {
        block.element.article for block in article_blocks if block.element.tag == "h1"
    }
    if any(
        block.prose_chars
        for block in article_blocks
        if block.element.article in titled_articles
    ):
        for block in article_blocks:
            if block.element.article not in titled_articles:
                block.element.cues |= IN_EXTRA


def _parse_blocks(tokens: Sequence[str], wrappers: Container[int] = ()) -> list[Block]:
    parser = _BlockParser(wrappers)
    parser.add_text(tokens[0])
    for closing, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self, wrappers: Container[int]) -> None:
        self.wrappers = wrappers
        self.n_elements = 0
        self.blocks: list[Block] = []
        self.element = Element("", None, 0, "")
        self.open_tags: Counter[str] = Counter()
        self.texts: list[str] = []
        self.link_chars = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if self.element.cues & HIDDEN:
            return
        if "&" in text:
            text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
        self.texts.append(text)
        if self.in_link:
            self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                if self._heads_a_box() and _EXTRA_HEADING.fullmatch(text):
                    self.element.cues |= IN_EXTRA
                    self.element.parent.cues |= IN_EXTRA
                self.blocks.append(
                    Block(text, min(self.link_chars / len(text), 1), self.element)
                )
            self.texts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag not in _INLINE_TAGS):
            if tag in ("br", "hr", "p", "div"):
                self.end_block()
            return
        if tag == "a":
            self.in_link = "href" in attributes.lower()
            return
        cues, classes = _parse_attribute_cues(attributes) if attributes else (0, "")
        cues = 0 if tag in ("html", "body") else cues | _CUE_BY_TAG.get(tag, 0)
        if not (cues | self.element.cues) & HIDDEN:
            if tag in _INLINE_TAGS:
                return
            self.end_block()
            while self.element.tag == "p" or self.element.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
        self._enter(tag, cues, classes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags.get(tag):
            while self._leave() != tag:
                pass

    def _heads_a_box(self) -> bool:
        if self.element.tag not in HEADINGS or self.element.tag == "h1":
            return False
        container = self.element.parent
        return container.tag in ("div", "section", "td") and container.start == len(
            self.blocks
        )

    def _enter(self, tag: str, cues: int, classes: str) -> None:
        parent = self.element
        number = self.n_elements = self.n_elements + 1
        if number in self.wrappers:
            cues &= ~BOILERPLATE | IN_HEADER
        cues = _inherit_cues(parent.cues, tag, cues)
        article = number if tag == "article" else parent.article
        self.element = Element(
            tag, parent, cues, classes, number, article, len(self.blocks)
        )
        self.open_tags[tag] += 1

    def _leave(self) -> str:
        closed_element = self.element
        if not closed_element.cues & HIDDEN:
            self.end_block()
            self.in_link &= closed_element.tag not in ("li", "td", "p", "nav")
        closed_element.stop = len(self.blocks)
        self.open_tags[closed_element.tag] -= 1
        self.element = closed_element.parent
        return closed_element.tag


def _parse_attribute_cues(attributes: str) -> tuple[int, str]:
    """Parse an element's attributes and return its cue flags and class attribute."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").lower().replace(" ", "")
    if "hidden" in values or "display:none" in style or "visibility:hidden" in style:
        return HIDDEN, ""
    cues = 0
    for attribute in ("class", "id", "role", "itemprop"):
        for name in values.get(attribute, "").split():
            if not name.startswith(_DESCRIPTIVE_PREFIXES):
                for word in _NAME_WORD.findall(name):
                    cues |= _CUE_BY_WORD.get(word.lower(), 0)
    return cues, values.get("class", "")


def _inherit_cues(parent_cues: int, tag: str, own_cues: int) -> int:
    """Merge an element's cues with its parent's.

    Content elements clear inherited wrapper cues, and a header in an article is not a page header.
    """
    if tag == "main":
        parent_cues &= ~(IN_FRAME | IN_HEADER)
    if own_cues & (IN_MAIN | IN_ARTICLE):
        parent_cues &= ~IN_FORM
    if parent_cues & IN_ARTICLE or own_cues & IN_ARTICLE:
        own_cues &= ~IN_HEADER
    return parent_cues | own_cues
