"""Split a web page into a flat list of text blocks with a lenient, single-pass HTML parser."""

import re
from collections import Counter
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# Page zones, ordered by how strongly the markup indicates main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN_AREA, ARTICLE = range(4)
# Block kinds, based on the element that contains the text.
OTHER, LIST_OR_CELL, PARAGRAPH, HEADING, HEADLINE = range(5)

_CONTAINER_TAGS = (
    "address article aside body center details dialog div dl fieldset figure footer form header"
    " hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul"
)
_BLOCK_KIND_BY_TAG = (
    dict.fromkeys(_CONTAINER_TAGS.split(), OTHER)
    | dict.fromkeys("caption dd dt li td th".split(), LIST_OR_CELL)
    | dict.fromkeys("blockquote figcaption p pre".split(), PARAGRAPH)
    | dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING)
    | {"h1": HEADLINE}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "tr": ["td", "th", "tr"],
}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], ["td", "th"])

# Tags and class, id or role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = frozenset("content main".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1[^>]*+>?|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Names such as "has-sidebar" or "tag-social" describe an element's layout or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block-level tags and its features, excluding those of its neighbours.

    ``parent_share`` is the parent element's non-link word count relative to the highest such count
    among non-boilerplate parents. ``under_headline`` is true if the block is inside the smallest
    element that contains both the page's last headline and the content that follows it.
    """

    text: str
    words: int
    link_density: float
    kind: int
    zone: int
    parent_share: float
    under_headline: bool


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    number: int = 0
    parent: int = 0
    zone: int = UNMARKED
    furniture: str = ""
    linked: bool = False
    unseen: bool = False


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    }
    return keywords, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", "").lower())
    )


def _open_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    _, block_tag, block_id, parent_id, zone, boilerplate_tag, in_link, skip_text = (
        parent
    )
    keywords, hidden = (
        _parse_attributes(attributes) if attributes else (frozenset(), False)
    )
    if tag in ("html", "body"):
        keywords, hidden = frozenset(), False
    if tag in _BLOCK_KIND_BY_TAG:
        # Attribute the contents of lists, tables and blockquotes to their enclosing element.
        nested = block_tag in ("blockquote", "dl", "figure", "ol", "tbody", "ul")
        block_tag, block_id, parent_id = (
            tag,
            element_id,
            parent_id if nested else block_id,
        )
    if tag == "main" or (tag == "article" and boilerplate_tag == "form"):
        boilerplate_tag = ""
    if tag == "header" or "header" in keywords:
        boilerplate_tag = boilerplate_tag or (
            "" if zone == ARTICLE or keywords & _ARTICLE_WORDS else "header"
        )
    elif tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
        boilerplate_tag = tag if boilerplate_tag in ("", "form") else boilerplate_tag
    if tag == "article" or keywords & _ARTICLE_WORDS:
        zone = ARTICLE
    elif tag == "main" or keywords & _MAIN_WORDS:
        zone = max(zone, MAIN_AREA)
    in_link = in_link or (tag == "a" and "href" in attributes.lower())
    skip_text = skip_text or hidden or tag in _NON_TEXT_TAGS
    return _Element(
        tag, block_tag, block_id, parent_id, zone, boilerplate_tag, in_link, skip_text
    )


class _PageParser:
    """Track open elements and completed blocks while parsing a page."""

    def __init__(self) -> None:
        self.stack = [_Element()]
        self.open_tags = Counter()
        self.pieces: list[tuple[str, _Element]] = []
        self.after_break = False
        self.blocks: list[tuple[list[str], int, _Element]] = []
        # For each block, the number of elements that have stayed open since the previous block.
        self.shared_depths = [0]

    def add_text(self, text: str) -> None:
        if self.stack[-1].unseen:
            return
        if "&" in text:
            text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
        if not text.isspace():
            self.after_break = False
        elif not self.pieces:
            return
        self.pieces.append((text, self.stack[-1]))

    def end_block(self) -> None:
        if words := "".join([text for text, _ in self.pieces]).split():
            n_link_words = sum(
                [len(text.split()) for text, element in self.pieces if element.linked]
            )
            _, element = max(self.pieces, key=lambda fragment: len(fragment[0]))
            self.blocks.append((words, min(n_link_words, len(words)), element))
            self.shared_depths.append(len(self.stack))
        self.pieces = []

    def start(self, tag: str, attributes: str, element_id: int) -> None:
        if tag == "br":
            self.add_text(" ")
            if self.after_break:
                self.end_block()
            self.after_break = True
        elif tag in _BLOCK_KIND_BY_TAG:
            if self.pieces:
                self.end_block()
            for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.stack[-1].block_tag == tag_to_close:
                    self.end(tag_to_close)
        elif tag == "a":
            self.end(tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self.stack.append(
                _open_element(self.stack[-1], tag, attributes, element_id)
            )
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self.pieces and tag in _BLOCK_KIND_BY_TAG:
            self.end_block()
        closed_tag = None if self.open_tags.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
        self.shared_depths[-1] = min(self.shared_depths[-1], len(self.stack))

    def under_headline(self) -> range:
        content_blocks = [
            (index, element.block_tag)
            for index, (words, n_link_words, element) in enumerate(self.blocks)
            if not element.furniture
            and (n_link_words < len(words) or element.block_tag == "h1")
        ]
        headline_spans = [
            (index, next_index)
            for (index, tag), (next_index, _) in pairwise(content_blocks)
            if tag == "h1"
        ]
        if not headline_spans:
            return range(0)
        start, end = headline_spans[-1]
        depth = min(self.shared_depths[start + 1 : end + 1])
        while end < len(self.blocks) and self.shared_depths[end] >= depth:
            end += 1
        return range(start, end)


def extract_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed.

    A single ``<br>`` becomes a space; two in a row end the block. Unclosed and unmatched tags are
    tolerated.
    """
    parser = _PageParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff")) + [None] * 3
    for element_id, (text, tag, attributes) in enumerate(
        zip(parts[::4], parts[2::4], parts[3::4]), 1
    ):
        if text:
            parser.add_text(text)
        if tag and tag[0] == "/":
            parser.end(tag[1:].lower())
        elif tag:
            parser.start(tag.lower(), attributes, element_id)
    parser.end_block()

    non_link_counts = Counter()
    for words, n_link_words, element in parser.blocks:
        non_link_counts[element.parent, element.furniture] += len(words) - n_link_words
    max_count = max(
        [
            1,
            *(
                count
                for (_, boilerplate_tag), count in non_link_counts.items()
                if not boilerplate_tag
            ),
        ]
    )
    headline_range = parser.under_headline()
    return [
        Block(
            " ".join(words),
            len(words),
            n_link_words / len(words),
            _BLOCK_KIND_BY_TAG.get(element.block_tag, OTHER),
            FURNITURE if element.furniture else element.zone,
            min(non_link_counts[element.parent, element.furniture] / max_count, 1),
            index in headline_range,
        )
        for index, (words, n_link_words, element) in enumerate(parser.blocks)
    ]
