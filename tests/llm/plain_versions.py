"""Naive reference implementations of selected operators."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable


def spelling_groups(
    occurrences: Iterable[str | None], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Group spelling variants by trying every single-character deletion and substitution of every word."""
    counts = Counter(
        word for word in occurrences if word is not None and len(word) >= min_length
    )
    counts = {word: n for word, n in counts.items() if n >= min_count}
    alphabet = ["", *set("".join(counts))]
    neighbors = defaultdict(set)
    for word in counts:
        for variant in {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in alphabet
        }:
            if variant in counts and variant != word:
                neighbors[word].add(variant)
                neighbors[variant].add(word)

    top_neighbors = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbors.items()
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]
