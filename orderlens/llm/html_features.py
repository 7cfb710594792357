"""Features for main text extraction, based on each block's ancestors, text and page position."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from orderlens.llm.html_blocks import HEADINGS, TEXT_TAGS, Block, Element

# Common boilerplate phrases in English, German, French and Spanish.
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookie|privacy|newsletter|subscribe|sign (?:in|up)|log ?in"
    "|advertisement|sponsored|read more|share (?:on|this)|impressum|datenschutz|anzeige"
    "|droits réservés|publicité|derechos reservados|publicidad"
)
_COMMENT_PATTERN = re.compile(
    r"comment|kommentar|comentario|repl(?:y|ies)|responses|(?:says|wrote):"
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:comments|kommentare|commentaires|comentarios)[\W\d]*"
)
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())

# Blocks with fewer words than this are treated as labels rather than prose.
_LABEL_WORDS = 8


def extract_block_features(title: str, blocks: Sequence[Block]) -> list[list[str]]:
    """Return the names of the active features for each block of a page."""
    if not blocks:
        return []
    word_counts = [_count_words(block.text) for block in blocks]
    headline_scores = [_headline_score(block, title) for block in blocks]
    blocks = [*map(_ignore_headline_link, blocks, headline_scores)]
    regions = _get_effective_regions(blocks, word_counts, headline_scores)
    boilerplate_mask = [
        bool(types - {"content", "header"}) or types == {"header"} for types in regions
    ]
    candidate_mask = [
        not is_boilerplate and block.link_share < 0.5
        for is_boilerplate, block in zip(boilerplate_mask, blocks)
    ]
    groups = _find_shared_containers(blocks)
    group_word_counts = Counter()
    for group, count, is_candidate in zip(groups, word_counts, candidate_mask):
        group_word_counts[group] += count * is_candidate
    max_group_words = max(max(group_word_counts.values()), 1)
    n_other_groups = sum(count > 0 for count in group_word_counts.values()) - 1
    has_content = any(
        is_candidate and "content" in types
        for is_candidate, types in zip(candidate_mask, regions)
    )
    weights = [group_word_counts[group] for group in groups]
    headline_index, article, lead_index = _locate_article(
        blocks, candidate_mask, headline_scores, weights
    )

    features, in_comments = [], False
    for i, block in enumerate(blocks):
        element, group = block.element, groups[i]
        block_type = "heading" if element.block_tag in HEADINGS else "text"
        area = (
            "furniture"
            if boilerplate_mask[i]
            else "content" if regions[i] else f"bare:{has_content}"
        )
        position = (
            "none"
            if headline_index is None
            else _position_in_article(i, headline_index, article)
        )
        weight_bin = bisect((0.05, 0.2, 0.5, 1), weights[i] / max_group_words)
        link_density_bin = bisect((0.01, 0.3, 0.6, 0.9), block.link_share)
        word_count_bin = bisect((2, 4, _LABEL_WORDS, 16, 32, 64), word_counts[i])
        lead_relation = (
            "no"
            if lead_index is None
            else _relation_to_lead_group(element, group, groups[lead_index])
        )
        opening_type = _classify_opening_block(blocks[min(group.first, i)])
        short_text = block.text.lower() if word_counts[i] < 5 * _LABEL_WORDS else ""
        is_label = (
            word_counts[i] < _LABEL_WORDS
            and block.link_share < 0.5
            and short_text[-1:] != "."
        )
        if (
            lead_index is not None
            and i > lead_index
            and is_label
            and _COMMENT_PATTERN.search(short_text)
        ):
            in_comments = True
        feature_names = [
            *(f"in={region}" for region in sorted(regions[i])),
            f"nearest={element.nearest_region if element.nearest_region in regions[i] else ''}",
            f"tag={element.block_tag}",
            f"area={area} {block_type}",
            f"area={area} place={position}",
            f"area={area} share={weight_bin}",
            f"area={area} with_lead={lead_relation}",
            f"place={position} with_lead={lead_relation}",
            f"opens={opening_type} with_lead={lead_relation}",
            f"opens={opening_type} place={position} with_lead={lead_relation} area={area}",
            f"rivals={min(n_other_groups, 2)} plain={candidate_mask[i]} with_lead={lead_relation}",
            f"links={link_density_bin} {block_type}",
            f"links={link_density_bin} in_text={element.block_tag in TEXT_TAGS}",
            f"words={word_count_bin} {block_type}",
            f"sentence={block.text[-1] in '.!?。'} {block_type}",
            f"same_group={i > 0 and group is groups[i - 1]}",
            f"next_is_link={i + 1 < len(blocks) and blocks[i + 1].link_share > 0.6} {block_type}",
            f"heads={_classify_heading_section(blocks, i) if block_type == 'heading' else ''}",
            f"furniture_words={bool(_BOILERPLATE_PATTERN.search(short_text))} with_lead={lead_relation}",
            f"legal_line={short_text.startswith(('©', 'copyright ©'))}",
            f"discussion={in_comments} with_lead={lead_relation}",
        ]
        features.append(feature_names)
    features[0].append("first")
    features[-1].append("last")
    return features


def _count_words(text: str) -> int:
    """Count words, estimating from the byte length for languages written without spaces."""
    return max(text.count(" ") + 1, len(text.encode()) // 12)


def _headline_score(block: Block, title: str) -> int:
    """Score how likely a block is to be the page's headline; 0 means it is not a candidate."""
    if block.element.block_tag not in HEADINGS:
        return 0
    return 2 * (block.text[:40] in title[:400]) + (block.element.block_tag == "h1")


def _ignore_headline_link(block: Block, standing: int) -> Block:
    """Zero the link density of a content block with a high headline score (``standing``).

    A headline often links to its own article and should not be mistaken for a teaser.
    """
    if standing > 1 and "content" in block.element.regions:
        return replace(block, link_share=0.0)
    return block


def _classify_heading_section(blocks: Sequence[Block], index: int) -> str:
    """Classify the section under a heading as comments, links or text."""
    if _COMMENT_HEADING_PATTERN.fullmatch(blocks[index].text.lower()):
        return "comments"
    next_blocks = blocks[index + 1 : index + 3]
    return (
        "links" if sum(block.link_share > 0.6 for block in next_blocks) == 2 else "text"
    )


def _get_effective_regions(
    blocks: Sequence[Block], word_counts: Sequence[int], headline_scores: Sequence[int]
) -> list[set[str]]:
    """Return each block's regions, excluding those that only wrap the article.

    An element containing a headline and most of the page's prose is not boilerplate, even if it
    is a form, is named after its sidebar or was never closed.
    """
    cumulative_words = [
        0,
        *accumulate(
            n * (block.link_share < 0.5) for n, block in zip(word_counts, blocks)
        ),
    ]
    cumulative_scores = [0, *accumulate(headline_scores)]

    def is_wrapper(region: str, element: Element) -> bool:
        has_most_prose = (
            2 * (cumulative_words[element.end] - cumulative_words[element.first])
            > cumulative_words[-1]
        )
        has_headline = cumulative_scores[element.end] > cumulative_scores[element.first]
        is_full_page_form = (
            element.end - element.first == len(blocks) and region == "form"
        )
        return (
            region not in ("content", "header")
            and has_most_prose
            and (has_headline or is_full_page_form)
        )

    return [
        {
            name
            for name, element in block.element.regions.items()
            if not is_wrapper(name, element)
        }
        for block in blocks
    ]


def _find_shared_containers(blocks: Sequence[Block]) -> list[Element]:
    """Return the nearest container that each block shares with another block.

    Table elements other than ``td`` are skipped.
    """
    resolved = {}

    def find_shared_container(container: Element) -> Element:
        visited = []
        while container not in resolved and container.parent:
            is_row_or_table = container.tag in _TABLE_TAGS and container.tag != "td"
            if container.end - container.first > 1 and not is_row_or_table:
                break
            visited.append(container)
            container = container.parent.container
        group = resolved.get(container, container)
        resolved.update(dict.fromkeys(visited, group))
        return group

    return [find_shared_container(block.element.container) for block in blocks]


def _locate_article(
    blocks: Sequence[Block],
    candidate_mask: Sequence[bool],
    headline_scores: Sequence[int],
    weights: Sequence[int],
) -> tuple[int | None, Element | None, int | None]:
    """Return the likely headline's index, the article container and the lead paragraph's index.

    The article container is the smallest one that encloses both the headline and the lead.
    ``weights`` holds the prose word count of each block's group.
    """
    candidate_indices = [i for i in range(len(blocks)) if candidate_mask[i]]
    text_indices = [
        i for i in candidate_indices if blocks[i].element.block_tag not in HEADINGS
    ]
    prose_indices = [
        i for i in text_indices if _classify_opening_block(blocks[i]) == "prose"
    ] or text_indices

    def find_lead_after(index: int) -> int:
        return (
            prose_indices[bisect(prose_indices, index)]
            if prose_indices and prose_indices[-1] > index
            else index
        )

    def rank_headline(index: int) -> tuple:
        return headline_scores[index] * weights[find_lead_after(index)], index

    headline_index = max(
        (i for i in candidate_indices if headline_scores[i]),
        key=rank_headline,
        default=None,
    )
    # A heading that is not in the title and precedes little prose is assumed to be the site name.
    if headline_index is None or (
        headline_scores[headline_index] == 1
        and 3 * rank_headline(headline_index)[0] < max(weights)
    ):
        return None, None, max(prose_indices, key=weights.__getitem__, default=None)
    article = blocks[headline_index].element.container
    lead_index = find_lead_after(headline_index)
    while article.end <= lead_index:
        article = article.parent.container
    return headline_index, article, lead_index


def _classify_opening_block(block: Block) -> str:
    """Classify a group's opening block as a link, heading, prose or label.

    Teasers typically start with a link, and comments with the author's name.
    """
    if block.link_share > 0.5:
        return "link"
    if block.element.block_tag in HEADINGS:
        return "heading"
    return (
        "prose"
        if block.text[-1] == "." or _count_words(block.text[:200]) >= _LABEL_WORDS
        else "label"
    )


def _relation_to_lead_group(
    element: Element, group: Element, lead_group: Element
) -> str:
    """Classify a block as in the lead paragraph's group, in one with the same names, or neither."""
    if group is lead_group:
        return "same"
    has_same_names = lead_group.names and lead_group.names in (
        group.names,
        element.container.names,
    )
    return "twin" if has_same_names else "no"


def _position_in_article(index: int, headline_index: int, article: Element) -> str:
    if index <= headline_index:
        return "headline" if index == headline_index else "before"
    return "story" if index < article.end else "after"
