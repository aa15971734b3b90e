"""Separate a label tree's main content from its template, using slot statistics from all aligned pages of a host.

A line that is constant within its slot is template text. The main content is the region with the variable text.
Menus, ads and comments also vary, but they lie outside that region, are bare links, or are identified by their tag.
Class and id hints apply only when the structure supports them, and never exclude a paragraph or part of a sentence.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from rollbook.llm.alignment import LabelTree
from rollbook.llm.dom import (
    ARTICLE,
    BARE_LINK,
    FAINT_HINT,
    FURNITURE,
    HEADING_TAGS,
    PLAIN,
    PROSE_TAGS,
    STRONG_HINT,
)

# A line is constant if it appears in this fraction of the pages that populate its slot.
TEMPLATE_FREQUENCY_THRESHOLD = 0.8

# Articles can share lines by chance, so a line within variable text needs this many pages to count as template text.
MIN_CONFIDENT_PAGES = 5

# A child is the content region if it holds the dominant share of its parent's variable text, or the smaller share
# together with the headline.
DOMINANT_SHARE, HEADLINED_SHARE = 0.6, 0.25

LIST_TAGS = ("ul", "ol", "dl")
CELL_TAGS = ("td", "th")


class Line(NamedTuple):
    line: int
    n_pages: int
    chars: int


class SlotStats(NamedTuple):
    """Page, line and character counts for a slot across a host, plus the lines common to most pages."""

    n_pages: int
    n_lines: int
    chars: int
    common: Sequence[Line] = ()

    def template(self, parent_pages: int, in_article: bool) -> list[Line]:
        min_pages = max(2, parent_pages / 2)
        if (
            in_article
            or sum(line.chars for line in self.common if line.n_pages >= min_pages)
            < self.chars
        ):
            min_pages = max(min_pages, MIN_CONFIDENT_PAGES)
        constant_lines = [line for line in self.common if line.n_pages >= min_pages]
        # If most but not all of the text is constant, the pages are near-duplicates of one article.
        return (
            []
            if self.chars / 2 < sum(line.chars for line in constant_lines) < self.chars
            else constant_lines
        )


def select_content_nodes(
    tree: LabelTree, slots: Sequence[SlotStats]
) -> dict[int, list[int]]:
    """Return the main content nodes, each mapped to the template lines to exclude from it."""
    tags = [label.tag for label in tree.labels]
    avg_chars = [slot.chars / max(slot.n_pages, 1) for slot in slots]
    is_excluded, is_suspect = flag_boilerplate(tree, avg_chars)
    in_article = tree.inherited(label.role == ARTICLE for label in tree.labels)
    is_headline = tree.inherited(tag == "h1" for tag in tags)
    max_subtree_pages = [slot.n_pages for slot in slots]
    for node in tree.nodes[:0:-1]:
        max_subtree_pages[tree.parents[node]] = max(
            max_subtree_pages[tree.parents[node]], max_subtree_pages[node]
        )

    template_lines, variable_chars = [], []
    for node, slot in enumerate(slots):
        constant_lines = slot.template(
            max_subtree_pages[max(tree.parents[node], 0)], in_article[node]
        )
        template_lines.append(
            [] if is_headline[node] and in_article[node] else constant_lines
        )
        chars = slot.chars - sum(line.chars for line in template_lines[node])
        variable_chars.append(
            0
            if is_suspect[node] or tags[node] == BARE_LINK.tag
            else chars / max(slot.n_pages, 1)
        )

    n_headlines = tree.below(
        is_headline[node] and not is_excluded[node] and not template_lines[node]
        for node in tree.nodes
    )
    weights = tree.below(
        0 if is_headline[node] else variable_chars[node] for node in tree.nodes
    )
    region = _find_article_element(
        tree, _find_content_region(tree, weights, n_headlines), weights, n_headlines
    )
    in_region = tree.inherited(node == region for node in tree.nodes)

    def is_menu(node: int) -> bool:
        parent = tree.parents[node]
        if tags[node] != BARE_LINK.tag or tags[parent] in HEADING_TAGS:
            return False
        is_part_of_text = in_article[region] and (
            tags[parent] in PROSE_TAGS or tags[parent] in CELL_TAGS
        )
        return not is_part_of_text and slots[node].n_lines > slots[parent].n_lines

    # If nothing but the headline varies within an article, every page is a duplicate of that article.
    is_duplicate_article = in_article[region] and not weights[region]
    return {
        node: (
            []
            if is_duplicate_article and in_region[node]
            else [line.line for line in template_lines[node]]
        )
        for node in tree.nodes
        if (in_region[node] or is_headline[node] and not n_headlines[region])
        and not is_excluded[node]
        and not is_menu(node)
    }


def flag_boilerplate(
    tree: LabelTree, sizes: Sequence[float]
) -> tuple[list[bool], list[bool]]:
    """Return per-node flags for confirmed boilerplate and for suspected (or confirmed) boilerplate.

    Suspected nodes carry no weight when choosing the content region. Boilerplate hints are ignored on elements that
    wrap the main content, such as a form around the whole page, and on headings in an article's header.
    """
    labels = tree.labels
    link_chars = tree.below(
        size * (label == BARE_LINK) for label, size in zip(labels, sizes)
    )
    text_chars = tree.below(
        size * (label.tag not in ("h1", BARE_LINK.tag))
        for label, size in zip(labels, sizes)
    )
    has_paragraph = tree.below(label.tag == "p" for label in labels)
    has_content_tag = tree.below(label.tag in ("h1", "main") for label in labels)

    def has_boilerplate_hint(node: int) -> bool:
        wraps_content = has_content_tag[node] and 2 * text_chars[node] > text_chars[0]
        is_only_content = (
            labels[node].role < FURNITURE
            and text_chars[node] == text_chars[0]
            and not has_content_tag[0]
        )
        return (
            labels[node].role >= FAINT_HINT
            and not wraps_content
            and not is_only_content
        )

    has_hint = list(map(has_boilerplate_hint, tree.nodes))
    section_signatures = {
        _section_signature(tree, node)
        for node in tree.nodes
        if labels[node].role == PLAIN
    } - {None}

    def is_boilerplate(node: int) -> bool:
        tag, role, _ = labels[node]
        if not has_hint[node] or role == FURNITURE:
            return has_hint[node]
        if link_chars[node] > text_chars[node]:
            return True
        if tag in PROSE_TAGS and tag not in LIST_TAGS:
            return False
        return (
            not has_paragraph[node]
            or role == STRONG_HINT
            and _section_signature(tree, node) not in section_signatures
        )

    in_article = tree.inherited(label.role == ARTICLE for label in labels)
    in_heading = tree.inherited(label.tag in HEADING_TAGS for label in labels)
    boilerplate = list(map(is_boilerplate, tree.nodes))
    is_header = [
        in_article[node] and "header" in (label.tag, *label.names)
        for node, label in enumerate(labels)
    ]
    always_excluded = tree.inherited(
        boilerplate[node] and not is_header[node] for node in tree.nodes
    )
    is_excluded = [
        always_excluded[node] or flag and not in_heading[node]
        for node, flag in enumerate(tree.inherited(boilerplate))
    ]
    return is_excluded, tree.inherited(has_hint)


def _section_signature(tree: LabelTree, node: int) -> tuple | None:
    """Return the (parent, tag) key shared by sibling sections, or None unless the node has a heading and paragraphs."""
    tags = {tree.labels[child].tag for child in tree.children[node]}
    return (
        (tree.parents[node], tree.labels[node].tag)
        if "p" in tags and tags & HEADING_TAGS
        else None
    )


def _find_content_region(
    tree: LabelTree, weights: Sequence[float], n_headlines: Sequence[int]
) -> int:
    """Return the innermost container with most of the variable text on average, even if it is short on some pages."""
    region, tags = 0, [label.tag for label in tree.labels]
    while True:
        shares = {
            child: weights[child] / weights[region]
            for child in tree.children[region]
            if weights[child]
        }
        containers = [child for child in shares if tags[child] not in PROSE_TAGS]
        candidates = [
            child
            for child in containers
            if n_headlines[child] and shares[child] >= HEADLINED_SHARE
        ]
        paragraph_share = sum(
            share for child, share in shares.items() if tags[child] == "p"
        )
        has_lead = paragraph_share and any(
            tags[child] == "h1" for child in tree.children[region]
        )
        if paragraph_share < HEADLINED_SHARE and not has_lead:
            candidates += [
                child for child in containers if shares[child] >= DOMINANT_SHARE
            ]
        if not candidates:
            return region
        signatures = {
            child: (
                "section"
                if tags[child] == "section"
                else _section_signature(tree, child)
            )
            for child in containers
        }
        if (
            signatures[candidates[0]]
            and list(signatures.values()).count(signatures[candidates[0]]) > 1
        ):
            return region
        region = candidates[0]


def _find_article_element(
    tree: LabelTree, region: int, weights: Sequence[float], n_headlines: Sequence[int]
) -> int:
    """Return the element marked up as the article if it has the headline or most variable text, else ``region``."""
    candidates = [
        (label.tag == "article", bool(n_headlines[node]), weights[node], node)
        for node, label in enumerate(tree.labels)
        if label.role == ARTICLE
        and (n_headlines[node] or 2 * weights[node] > weights[0])
    ]
    return max(candidates)[-1] if candidates else region
