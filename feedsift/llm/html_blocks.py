"""Parse an HTML page into text blocks and nested regions classified by their markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Region kinds inferred from the markup. FURNITURE is boilerplate, as is SHELL unless it wraps the main content.
PAGE, MAIN, ARTICLE, SHELL, FURNITURE = range(5)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Structural words only describe the position or shape of boilerplate. The layout subset can also name a page layout.
LAYOUT_WORDS = frozenset("container layout page wrap wrapper".split())
STRUCTURAL_WORDS = LAYOUT_WORDS.union(
    "area article articles bar block bottom box buttons entry form global inline item left links list main panel post "
    "posts primary reader right section site slot stories top user".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
# Numbers this long are not valid code points, and very long ones would fail integer conversion.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{32,};?")


class Block(NamedTuple):
    """A text block. ``region`` is the index of its innermost region, and ``parent`` identifies its parent element."""

    text: str
    tag: str
    region: int
    parent: int
    is_links: bool


class Region(NamedTuple):
    """A page region, indexed in document order so its parent ``outer`` comes first. Region 0 is the whole page."""

    kind: int
    outer: int


def text_blocks(page_html: str) -> tuple[list[Block], list[Region]]:
    """Parse a page into text blocks and regions.

    Character references are decoded and whitespace is collapsed. Accepts any input and runs in linear time: unmatched
    end tags are ignored, and unclosed elements end with their parent.
    """
    blocks, regions, fragments, link_chars = [], [Region(PAGE, 0)], [], 0
    # One entry per open element: its tag and region, then the tag, ID and parent ID of its innermost block element.
    stack, open_counts = [("", 0, "", 0, 0)], Counter()

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            blocks.append(
                Block(
                    text,
                    stack[-1][2],
                    block_region,
                    stack[-1][4],
                    2 * link_chars > len(text),
                )
            )
        fragments.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        target_count = open_counts[tag] - 1
        while open_counts[tag] > target_count >= 0:
            open_counts[stack.pop()[0]] -= 1

    tokens = [
        *_MARKUP_PATTERN.split(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", page_html)),
        None,
        "/",
        "html",
        "",
    ]
    block_region = 0
    for offset in range(0, len(tokens), 5):
        text, _, closing, tag, attributes = tokens[offset : offset + 5]
        if text and stack[-1][1] == block_region:
            fragments.append(html.unescape(text))
            link_chars += len(text.strip()) if open_counts["a"] else 0
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in BLOCK_TAGS
        if is_block and fragments:
            flush_block()
        if closing:
            close_element(tag)
        elif tag not in VOID_TAGS and (
            is_block or not attributes.endswith(("'/", '"/', " /"))
        ):
            if (
                is_block
                and open_counts["p"]
                and tag not in ("button", "select", "option")
            ):
                close_element("p")
            if tag == stack[-1][0] and tag in (
                "li",
                "dd",
                "dt",
                "td",
                "th",
                "option",
                "a",
            ):
                close_element(tag)
            parent = stack[-1]
            block_context = (tag, offset + 1, parent[3]) if is_block else parent[2:]
            kind = _classify_element(tag, attributes, regions[parent[1]].kind)
            if kind is not None:
                regions.append(Region(kind, parent[1]))
            stack.append(
                (tag, parent[1] if kind is None else len(regions) - 1, *block_context)
            )
            open_counts[tag] += 1
        # Exclude inline boilerplate from the enclosing block.
        if is_block or regions[stack[-1][1]].kind <= ARTICLE:
            block_region = stack[-1][1]
    return blocks, regions


def _classify_element(tag: str, attributes: str, parent_kind: int) -> int | None:
    """Return the kind of region an element opens inside a ``parent_kind`` region, or None if it opens no region."""
    if tag in ("html", "body"):
        return None
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower())) if attributes else {}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return FURNITURE
    return _classify_by_attributes(
        tag,
        values.get("role", ""),
        values.get("class", ""),
        values.get("id", ""),
        parent_kind,
    )


@lru_cache(maxsize=4096)
def _classify_by_attributes(
    tag: str, role: str, classes: str, element_id: str, parent_kind: int
) -> int | None:
    role, in_content = role.strip("\"'"), parent_kind in (MAIN, ARTICLE)
    # Ignore headers inside the main content, which hold its title, and heading ids, which only repeat the heading text.
    keywords = BOILERPLATE_WORDS - {"header"} if in_content else BOILERPLATE_WORDS
    names = [(name, False) for name in (*classes.split(), role)] + [
        (element_id, True)
    ] * (not re.fullmatch("h[1-6]", tag))
    hints = [
        (words, is_id)
        for name, is_id in names
        if _has_keyword_hint(words := re.findall("[a-z]+", name), keywords)
    ]
    if tag in BOILERPLATE_TAGS and not (in_content and tag == "header"):
        return FURNITURE
    # A leading keyword is enough for a class ("comment-body") but not for an id, which may be a title ("related-work").
    if any(
        (keywords | STRUCTURAL_WORDS).issuperset(words)
        or (words[0] in keywords and not is_id)
        for words, is_id in hints
    ):
        is_layout = any(
            "sidebar" in words and LAYOUT_WORDS.intersection(words)
            for words, _ in hints
        )
        return SHELL if is_layout else FURNITURE
    if "main" in (tag, role):
        return MAIN
    if "article" in (tag, role):
        return ARTICLE
    return SHELL if tag == "form" or (hints and not in_content) else None


def _has_keyword_hint(words: list[str], keywords: frozenset[str]) -> bool:
    """Check for a boilerplate keyword, ignoring state modifiers such as "has-sidebar" and "comments-open"."""
    return not (
        keywords.isdisjoint(words)
        or words[0] in ("has", "no", "with")
        or words[-1] in ("closed", "open")
    )
