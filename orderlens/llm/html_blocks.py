"""Parse HTML into leaf blocks: runs of visible text between block-level tags, with their ancestors."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags that structure body text, and tags that group it into page regions.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_REGION_TAGS = frozenset(
    """address article aside body caption center details dialog div fieldset footer form header
    hgroup html legend main menu nav section summary table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = TEXT_TAGS | _REGION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Implied end tags: start tag -> (open tags it closes, scope tags that prevent this if nested deeper).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Keywords in tags, classes, ids and roles that commonly identify each region type.
REGION_KEYWORDS = {
    "content": "article articlebody blogpost body content entry headline lede main post prose "
    "standfirst story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc",
    "header": "banner brand hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending "
    "widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "form login newsletter search signup subscribe",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising anzeige outbrain promo "
    "promoted publicidad publicite sponsor sponsored taboola werbung",
    "comments": "comentario comentarios comment commentaire commentaires comments discussion "
    "disqus feedback kommentar kommentare replies reply respond responses thread",
    "byline": "author bio byline dateline meta share sharing social tags",
}
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
_SEMANTIC_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
_NAMING_ATTRIBUTES = frozenset("aria-label class id itemprop role".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Extracts the region keyword from compound names such as "sitefooter" or "adbox".
_COMPOUND = re.compile(
    "(?:blog|left|main|page|reader|right|site|sub|top|user)?(.+?)"
    "(?:area|bar|block|box|container|list|panel|section|slot|unit|wrap|wrapper)?"
)

# Modifier classes such as "has-sidebar" or "margin-top" do not identify an element's region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category|align|border|margin|padding)[-_]\S+"
    r"|comments[-_](?:open|closed))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with state inherited from its ancestors and the index range of its blocks.

    ``regions`` maps each enclosing region type to the innermost element of that type.
    """

    tag: str
    parent: "Element | None" = None
    names: str = ""
    block_tag: str = "body"
    regions: dict[str, "Element"] = field(default_factory=dict)
    nearest_region: str = "none"
    container: "Element | None" = None
    block_depth: int = 0
    in_link: bool = False
    unread: bool = False
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class Block:
    """A block's text, the outermost element directly containing part of it, and its link density."""

    text: str
    element: Element
    link_share: float


def extract_leaf_blocks(html: str) -> tuple[str, list[Block]]:
    """Return a page's title and blocks in document order, tolerating unclosed and unmatched tags.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    A ``<br>`` ends a block. Scripts, styles, controls and hidden elements yield no text.
    """
    parser = _BlockParser()
    parser.feed(_strip_truncated_markup(html.removeprefix("\ufeff")))
    parser.close()
    return " ".join("".join(parser.title).split()), parser.blocks


def _strip_truncated_markup(html: str) -> str:
    """Remove an unterminated comment or tag from the end of a truncated page."""
    comment_start = html.rfind("<!--")
    if comment_start > max(html.rfind("-->"), html.rfind("</")):
        html = html[:comment_start]
    partial_tag = re.compile("<[/!?a-zA-Z]").search(html, html.rfind(">") + 1)
    return html[: partial_tag.start()] if partial_tag else html


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title, self.blocks = [], []
        self._open = [Element("")]
        self._depths = defaultdict(list)
        self._open[0].container = self._open[0]
        self._pieces = []
        self._linked = 0
        self._holder = None

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if (
            is_block
            and self._open[-1].block_tag == "p"
            and not self._in_unread_inline()
        ):
            self._close_from(self._depth_of("p"))
        if tag in _IMPLIED_END_TAGS:
            siblings, scopes = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth_of(*siblings)) > self._depth_of(*scopes):
                self._close_from(depth)

        parent, attributes = self._open[-1], dict(attrs)
        names = _get_element_names(tag, attributes, parent)
        own_regions = () if tag in ("html", "body") else _infer_regions(tag, names)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        element = Element(
            tag=tag,
            parent=parent,
            names=names,
            block_tag=tag if is_block else parent.block_tag,
            regions=parent.regions,
            nearest_region=own_regions[-1] if own_regions else parent.nearest_region,
            container=parent.container,
            block_depth=len(self._open) if is_block else parent.block_depth,
            in_link=parent.in_link
            or (tag == "a" and _is_outgoing_link(attributes, parent)),
            unread=parent.unread or tag in _SKIPPED_TAGS or bool(hidden),
            first=len(self.blocks),
        )
        if own_regions:
            element.regions = parent.regions | dict.fromkeys(own_regions, element)
        if tag in _REGION_TAGS:
            element.container = element
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag):
        depth = self._depth_of(tag)
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif depth < self._open[-1].block_depth and not self._open[depth].unread:
            return
        if depth:
            self._close_from(depth)

    def handle_data(self, data):
        element = self._open[-1]
        if element.tag == "title":
            self.title.append(data)
        if element.unread:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._linked += len(" ".join(data.split())) if element.in_link else 0
            if self._holder is None or len(self._open) < self._holder[0]:
                self._holder = len(self._open), element

    def parse_marked_section(self, i, report=1):
        # HTMLParser raises an error on unrecognized marked sections.
        return self.parse_bogus_comment(i, report)

    def feed(self, data):
        # Replace overlong numeric character references: they are not valid code points, and
        # int() rejects strings with thousands of digits.
        super().feed(re.sub(r"&#\d{100,};?", "\ufffd", data))

    def close(self):
        super().close()
        self._close_from(1)
        self._end_block()
        self._open[0].end = len(self.blocks)

    def _in_unread_inline(self) -> bool:
        return (
            self._open[-1].unread and not self._open[self._open[-1].block_depth].unread
        )

    def _depth_of(self, *tags: str) -> int:
        """Return the stack depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            element.end = len(self.blocks)
            self._depths[element.tag].pop()

    def _end_block(self) -> None:
        if not self._pieces or self._open[-1].unread:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._holder[1], self._linked / len(text)))
        self._pieces, self._linked, self._holder = [], 0, None


def _get_element_names(tag: str, attributes: dict, parent: Element) -> str:
    """Join the values of an element's naming attributes, such as class, id and role.

    Skips heading ids, which repeat the heading text, and syntax-highlighting spans in code.
    """
    if tag == "span" and (parent.block_tag == "pre" or parent.tag == "code"):
        return ""
    naming_attributes = (
        _NAMING_ATTRIBUTES - {"id"} if tag in HEADINGS else _NAMING_ATTRIBUTES
    )
    return " ".join(
        value or "" for name, value in attributes.items() if name in naming_attributes
    )


def _is_outgoing_link(attributes: dict, parent: Element) -> bool:
    """Return whether an anchor is a link, excluding section permalinks in headings."""
    is_permalink = parent.block_tag in HEADINGS and re.match(
        "#.", attributes.get("href") or ""
    )
    return "href" in attributes and not is_permalink


@lru_cache(maxsize=4096)
def _infer_regions(tag: str, names: str) -> tuple[str, ...]:
    """Infer region types from an element's tag and names, with the highest-priority type last."""
    words = [
        *map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", names)))
    ]
    words += [tag] if tag in _SEMANTIC_TAGS else []
    matched = {
        _REGION_BY_KEYWORD.get(word)
        or _REGION_BY_KEYWORD.get(_COMPOUND.fullmatch(word)[1])
        for word in words
    }
    return tuple(region for region in REGION_KEYWORDS if region in matched)
