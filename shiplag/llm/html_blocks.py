"""Split HTML into text blocks annotated with metadata from the enclosing markup."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by purpose.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_WRAPPER_TAGS = frozenset("article div form main section table td".split())
# Elements with optional end tags, mapped to the containers that limit the scope of implicit closing.
_LISTS = {"ul", "ol", "menu", "dl"}
_TABLE = {"table"}
_SCOPE_BY_TAG = {
    "li": _LISTS,
    "dd": _LISTS,
    "dt": _LISTS,
    "td": _TABLE,
    "th": _TABLE,
    "tr": _TABLE,
}

# Keywords in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# A class such as "has-sidebar" describes the layout around the article, not the element itself.
_LAYOUT_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(IntEnum):
    """Page region inferred from markup. A child element can only override its parent's with a higher value."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3
    UNSEEN = 4


@dataclass(frozen=True)
class Block:
    text: str
    link_density: float
    region: Region
    heading: str | None

    @property
    def is_title(self) -> bool:
        return self.heading == "h1"

    @property
    def body_chars(self) -> int:
        """Number of characters outside headings and links."""
        return 0 if self.heading else round(len(self.text) * (1 - self.link_density))


class Page(NamedTuple):
    """Visible blocks in document order, and each container's block index range, with inner elements first."""

    blocks: list[Block]
    containers: list[range]


class _Element(NamedTuple):
    tag: str
    region: Region
    in_link: bool
    heading: str | None
    number: int = 0
    first_block: int = 0


def split_blocks(html: str) -> Page:
    """Split a page into text blocks, decoding character references and collapsing whitespace.

    A block ends at a block-level tag or at two consecutive line breaks. Malformed markup never raises.
    """
    splitter = _BlockSplitter().split(html)
    if wrapper_ids := splitter.find_wrappers():
        splitter = _BlockSplitter(wrapper_ids).split(html)
    return Page(splitter.blocks, list(splitter.containers.values()))


class _BlockSplitter(HTMLParser):
    """HTML block parser. `wrapper_ids` lists the element numbers exempt from boilerplate tag and keyword rules."""

    def __init__(self, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self.blocks: list[Block] = []
        self.containers: dict[_Element, range] = {}
        self._wrappers = wrapper_ids
        self._opened = 0
        self._open = [_Element("", Region.UNMARKED, False, None)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def split(self, html: str) -> "_BlockSplitter":
        # Treat marked sections as bogus comments, as browsers do. The stdlib parser may raise on them.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self.end_block()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        return self

    def find_wrappers(self) -> set[int]:
        """Find content wrappers misclassified as boilerplate, such as a page-wide form or a "sidebar-right" class.

        A wrapper contains a title and over a third of the text, on a page that would otherwise have no title.
        """
        if {block.region for block in self.blocks if block.is_title} != {
            Region.FURNITURE
        }:
            return set()
        cum_titles = list(
            accumulate((block.is_title for block in self.blocks), initial=0)
        )
        cum_chars = list(
            accumulate((block.body_chars for block in self.blocks), initial=0)
        )
        return {
            element.number
            for element, span in self.containers.items()
            if element.region is Region.FURNITURE
            and element.tag in _WRAPPER_TAGS
            and cum_titles[span.stop] > cum_titles[span.start]
            and 3 * (cum_chars[span.stop] - cum_chars[span.start]) > cum_chars[-1]
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        self._close_implied(tag)
        if tag not in _VOID_TAGS:
            parent, attributes = self._open[-1], dict(attrs)
            self._opened += 1
            region = max(
                parent.region,
                _classify_region(
                    tag, attributes, parent.region, self._opened in self._wrappers
                ),
            )
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            heading = tag if tag in _HEADINGS else parent.heading
            self._open.append(
                _Element(tag, region, in_link, heading, self._opened, len(self.blocks))
            )
            self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" or (tag in _BLOCK_TAGS and self._open_count[tag]):
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].region is not Region.UNSEEN:
            self._pieces.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        """Flush the current block, dropping inline boilerplate such as an ad inside a paragraph."""
        fragments, self._pieces = self._pieces, []
        text_elements = [element for data, element in fragments if data.strip()]
        if text_elements:
            region = min(element.region for element in text_elements)
            retained = [
                (data, element)
                for data, element in fragments
                if element.region <= region
            ]
            text = " ".join("".join(data for data, _ in retained).split())
            link_chars = sum(
                len(" ".join(data.split()))
                for data, element in retained
                if element.in_link
            )
            self.blocks.append(
                Block(text, link_chars / len(text), region, text_elements[0].heading)
            )

    def _close_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag == "a":
            self._close(tag)
        elif tag in _SCOPE_BY_TAG and self._open_count[tag]:
            nearest = next(
                name
                for name, *_ in reversed(self._open)
                if name == tag or name in _SCOPE_BY_TAG[tag]
            )
            if nearest == tag:
                self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its unclosed descendants. Unmatched end tags are ignored."""
        remaining = self._open_count[tag] - 1
        while self._open_count[tag] > remaining >= 0:
            element = self._open.pop()
            self._open_count[element.tag] -= 1
            if element.tag in _BLOCK_TAGS and element.first_block < len(self.blocks):
                self.containers[element] = range(element.first_block, len(self.blocks))


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: Region, is_wrapper: bool
) -> Region:
    if (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        return Region.UNSEEN
    if tag in ("html", "body"):
        return Region.UNMARKED
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        attr_text = _LAYOUT_CLASS.sub(
            "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        )
        markers |= _BOILERPLATE_NAMES.intersection(
            map(str.lower, _NAME_WORD.findall(attr_text))
        )
    # A header inside an article contains its title, so it is not boilerplate.
    if not is_wrapper and (
        markers - {"header"} or (markers and parent_region is not Region.ARTICLE)
    ):
        return Region.FURNITURE
    if (
        "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        return Region.ARTICLE
    return Region.MAIN if "main" in (tag, attributes.get("role")) else Region.UNMARKED
