"""Exact substring deduplication: remove passages that occur earlier in the corpus, using a sparse suffix index.

A *unit* is a byte or a word, and a *window* is a fixed number of consecutive units in one document. Each window
has an *anchor* (minimizer): the shorter n-gram inside it with the smallest hash. Identical windows have the same
anchor at the same offset, so only suffixes that start at a repeated anchor need to be indexed.

1. ``blocks`` packs the documents into compressed blocks of a few megabytes.
2. ``anchors`` and ``screening`` select the candidate suffixes, each with its left context.
3. ``suffix_array`` (bytes) or ``suffix_tree`` (words) finds the suffixes that share long prefixes.
4. ``spans`` extends these matches to the left and routes the repeated spans back to their source blocks.

Hashes are only used to select candidates. Every removal is verified by comparing the units themselves.
"""
