"""Select a page's main content after its blocks have been classified by repetition across the host.

The main content is located by the text unique to the page. Markup narrows the search and identifies boilerplate that
repetition cannot detect because it occurs only once, such as an ad or a user comment.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from feedsift.llm.html_blocks import ARTICLE, FURNITURE, MAIN, SHELL, Block, Region

# Repetition level of a block's text: unique to the page, repeated on some other pages, or part of a site template.
UNIQUE, REPEATED, TEMPLATE = range(3)
# Per-character content weight for each level. Articles quote each other, so repeated text keeps a small weight.
_REPETITION_WEIGHTS = (1.0, 0.1, 0.001)
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


def select_content_blocks(
    blocks: list[Block], regions: list[Region], repetition: Sequence[int]
) -> list[Block]:
    """Return the main content blocks, dropping template blocks as well as repeated text and links outside the body."""
    weights = [
        0 if block.is_links else len(block.text) * _REPETITION_WEIGHTS[level]
        for block, level in zip(blocks, repetition)
    ]
    content_regions = _find_content_regions(blocks, regions, weights)
    content_ids = [
        i for i, block in enumerate(blocks) if block.region in content_regions
    ]
    if regions[min(content_regions)].kind != ARTICLE:
        parent_weights = Counter()
        for i in content_ids:
            parent_weights[blocks[i].parent] += weights[i]
        title_parents = {
            blocks[i].parent
            for i in content_ids
            if blocks[i].tag == "h1" and repetition[i] != TEMPLATE
        }
        body_parents = title_parents | {
            max(+parent_weights, key=parent_weights.get, default=None)
        }
        content_ids = [
            i
            for i in content_ids
            if blocks[i].parent in body_parents
            or (repetition[i] == UNIQUE and not blocks[i].is_links)
        ]
    non_template_ids = [i for i in content_ids if repetition[i] != TEMPLATE]
    # If at most headings remain, the content is a near-duplicate common across the host, not a template, so keep it.
    return [
        blocks[i]
        for i in (
            content_ids
            if all(blocks[j].tag in _HEADING_TAGS for j in non_template_ids)
            else non_template_ids
        )
    ]


def _find_content_regions(
    blocks: list[Block], regions: list[Region], weights: list[float]
) -> set[int]:
    direct_weights = [0.0] * len(regions)
    titled_regions = {block.region for block in blocks if block.tag == "h1"}
    for block, weight in zip(blocks, weights):
        direct_weights[block.region] += weight
    subtree_weights = direct_weights.copy()
    children = defaultdict(list)
    for i, (kind, parent) in reversed(list(enumerate(regions))[1:]):
        subtree_weights[parent] += 0 if kind == FURNITURE else subtree_weights[i]
        children[parent, kind].append(i)

    selected = [0]
    while regions[current := selected[0]].kind != ARTICLE:
        mains = [i for i in children[current, MAIN] if subtree_weights[i]]
        articles = [i for i in children[current, ARTICLE] if i in titled_regions]
        # Treat untitled articles with far less text than their surroundings as teasers.
        if (
            not articles
            and 2 * sum(subtree_weights[i] for i in children[current, ARTICLE])
            >= direct_weights[current]
        ):
            articles = children[current, ARTICLE]
        shells = [
            i
            for i in children[current, SHELL]
            if subtree_weights[i] > 2 * direct_weights[current]
        ]
        if not (candidates := mains or articles or shells):
            break
        selected = (
            candidates
            if candidates is articles
            else [max(candidates, key=subtree_weights.__getitem__)]
        )
    if selected == [0] and not direct_weights[0]:
        # An unclosed boilerplate element can enclose the main content, so search all main and article regions.
        semantic_regions = (
            i for i, region in enumerate(regions) if region.kind in (MAIN, ARTICLE)
        )
        selected = [max(semantic_regions, key=subtree_weights.__getitem__, default=0)]

    content_regions = set(selected)
    for i, (kind, parent) in enumerate(regions):
        if (
            parent in content_regions
            and kind in (MAIN, ARTICLE)
            and regions[selected[0]].kind == ARTICLE
        ):
            content_regions.add(i)
    return content_regions
