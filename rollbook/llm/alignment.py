"""Represent web page structure as label trees and align them with Yang's simple tree matching (1991).

Trees are flat lists in which each node comes after its parent. All traversals are iterative, so depth is unlimited.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property
from itertools import groupby, takewhile

from xxhash import xxh3_64_intdigest

from rollbook.llm.dom import BARE_LINK, PROSE_TAGS, Label, Page


class LabelTree:
    """An ordered tree of labels."""

    def __init__(self, labels: Sequence[Label], parents: Sequence[int]):
        self.labels = labels
        self.parents = parents
        self.nodes = range(len(labels))

    @classmethod
    def from_json(cls, text: str, ignored_names: Collection[str] = ()) -> LabelTree:
        tags, roles, names, parents = json.loads(text).values()
        names = (
            tuple(name for name in node_names if name not in ignored_names)
            for node_names in names
        )
        return cls(list(map(Label, tags, roles, names)), parents)

    def to_json(self) -> str:
        return json.dumps(
            dict(
                zip(
                    ("tags", "roles", "names", "parents"),
                    [*zip(*self.labels), self.parents],
                )
            )
        )

    @cached_property
    def children(self) -> list[list[int]]:
        children = [[] for _ in self.nodes]
        for node in self.nodes[1:]:
            children[self.parents[node]].append(node)
        return children

    def below(self, values: Iterable[float]) -> list[float]:
        """Return the sum of ``values`` over each node's subtree, including the node itself."""
        totals = list(values)
        for node in self.nodes[:0:-1]:
            totals[self.parents[node]] += totals[node]
        return totals

    def inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        flags = list(flags)
        for node in self.nodes[1:]:
            flags[node] = flags[node] or flags[self.parents[node]]
        return flags


def fingerprint(value: str) -> int:
    return xxh3_64_intdigest(value.encode()) - 2**63


def build_label_tree(page: Page) -> tuple[LabelTree, list[int]]:
    """Return the label tree of the elements that contain text, and the node index of each text block.

    Siblings are merged into one node if they have the same repeatable label, like paragraphs, or if they are adjacent
    and have the same structure. Pages that share a template therefore yield few distinct trees, regardless of length.
    """
    children = [[] for _ in page.labels]
    subtree_ids = {}
    intern_table = {}
    text_elements = {0, *(element for element, _ in page.blocks)}
    for element in reversed(range(len(page.labels))):
        if element in text_elements or children[element]:
            children[element].reverse()
            child_ids = tuple(
                subtree_id
                for subtree_id, _ in groupby(map(subtree_ids.get, children[element]))
            )
            subtree_ids[element] = intern_table.setdefault(
                (page.labels[element], child_ids), len(intern_table)
            )
            if element:
                children[page.parents[element]].append(element)

    labels = []
    parents = []
    node_by_element = {}
    stack = [(-1, [0])]
    while stack:
        parent, elements = stack.pop()
        sibling_groups = {}
        for element in elements:
            node_by_element[element], n_runs = len(labels), {}
            for _, run in groupby(children[element], subtree_ids.get):
                run = list(run)
                label = page.labels[run[0]]
                n_runs[label] = 0 if _is_repeatable(label) else n_runs.get(label, 0) + 1
                sibling_groups.setdefault((label, n_runs[label]), []).extend(run)
        stack += [(len(labels), group) for group in reversed(sibling_groups.values())]
        labels.append(page.labels[elements[0]])
        parents.append(parent)
    return LabelTree(labels, parents), [
        node_by_element[element] for element, _ in page.blocks
    ]


def _is_repeatable(label: Label) -> bool:
    """Return whether siblings with this label share a role. Generated names like 'c1' and 'c2' are not evidence."""
    return (
        label.tag in PROSE_TAGS
        or label.tag in ("section", BARE_LINK.tag)
        or any(len(name) > 3 for name in label.names)
    )


def labels_compatible(a: Label, b: Label) -> bool:
    return a[:2] == b[:2] and (
        a.names == b.names or not set(a.names).isdisjoint(b.names)
    )


def match_trees(a: LabelTree, b: LabelTree) -> dict[int, int]:
    """Return a maximum matching from nodes of ``a`` to nodes of ``b`` that preserves parents and sibling order.

    Results are memoized per pair of distinct subtrees. The common prefix and suffix of two child lists are paired
    directly.
    """
    intern_table = {}
    subtree_ids_a = _intern_subtrees(a, intern_table)
    subtree_ids_b = _intern_subtrees(b, intern_table)
    match_sizes, alignments, stack = {}, {}, [(0, 0)]

    def memo_key(i: int, j: int) -> tuple[int, int]:
        return subtree_ids_a[i], subtree_ids_b[j]

    def common_prefix_length(nodes_a: list[int], nodes_b: list[int]) -> int:
        return sum(
            1
            for _ in takewhile(
                lambda pair: subtree_ids_a[pair[0]] == subtree_ids_b[pair[1]],
                zip(nodes_a, nodes_b),
            )
        )

    while stack:
        i, j = stack.pop()
        if memo_key(i, j) in match_sizes:
            continue
        children_a, children_b = a.children[i], b.children[j]
        n_prefix = common_prefix_length(children_a, children_b)
        n_suffix = common_prefix_length(
            children_a[n_prefix:][::-1], children_b[n_prefix:][::-1]
        )
        end_pairs = [(index, index) for index in range(-n_suffix, n_prefix)]
        left, right = (
            children_a[n_prefix : len(children_a) - n_suffix],
            children_b[n_prefix : len(children_b) - n_suffix],
        )

        distinct = {subtree_ids_a[x]: x for x in left}.values(), {
            subtree_ids_b[y]: y for y in right
        }.values()
        subproblems = [
            (x, y)
            for x in distinct[0]
            for y in distinct[1]
            if labels_compatible(a.labels[x], b.labels[y])
        ]
        subproblems += [(children_a[x], children_b[y]) for x, y in end_pairs]
        if unsolved := [
            pair for pair in subproblems if memo_key(*pair) not in match_sizes
        ]:
            stack += [(i, j), *unsolved]
            continue
        middle_pairs = _max_weight_alignment(
            left, right, lambda x, y: match_sizes.get(memo_key(x, y), 0)
        )
        alignments[memo_key(i, j)] = end_pairs + [
            (n_prefix + x, n_prefix + y) for x, y in middle_pairs
        ]
        match_sizes[memo_key(i, j)] = 1 + sum(
            match_sizes[memo_key(children_a[x], children_b[y])]
            for x, y in alignments[memo_key(i, j)]
        )

    matches, stack = {}, [(0, 0)]
    while stack:
        i, matches[i] = stack.pop()
        stack += [
            (a.children[i][x], b.children[matches[i]][y])
            for x, y in alignments[memo_key(i, matches[i])]
        ]
    return matches


def assign_slots(tree: LabelTree, seed: LabelTree, site: int) -> list[int]:
    """Return each node's slot ID, derived from its match in the site's ``seed`` or its path from a matched ancestor.

    Pages thus share slots even where they all differ from the seed, as in partial tree alignment (Zhai and Liu, 2005).
    """
    matches = match_trees(tree, seed)
    slots = []
    key_counts = Counter()
    for node, (label, parent) in enumerate(zip(tree.labels, tree.parents)):
        slot_key = (site, matches[node]) if node in matches else (slots[parent], *label)
        key_counts[slot_key] += 1
        slots.append(fingerprint(repr((slot_key, key_counts[slot_key]))))
    return slots


def _intern_subtrees(tree: LabelTree, intern_table: dict) -> list[int]:
    ids = [0] * len(tree.nodes)
    for node in reversed(tree.nodes):
        ids[node] = intern_table.setdefault(
            (tree.labels[node], *(ids[n] for n in tree.children[node])),
            len(intern_table),
        )
    return ids


def _max_weight_alignment(
    left: list[int], right: list[int], weight: Callable[[int, int], int]
) -> list[tuple[int, int]]:
    """Return the index pairs of a maximum-weight alignment. One DP row suffices, as entries store backpointers."""
    best = [(0, None)] * (len(right) + 1)
    for x, left_node in enumerate(left):
        diagonal = best[0]
        for y, right_node in enumerate(right):
            best_skip = best[y + 1] if best[y + 1][0] >= best[y][0] else best[y]
            total = diagonal[0] + weight(left_node, right_node)
            diagonal, best[y + 1] = best[y + 1], (
                (total, (x, y, diagonal[1])) if total > best_skip[0] else best_skip
            )
    pairs, backpointer = [], best[-1][1]
    while backpointer:
        *pair, backpointer = backpointer
        pairs.append(pair)
    return pairs
