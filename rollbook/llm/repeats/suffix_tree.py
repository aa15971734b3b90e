"""Remove repeated word sequences using prefix-partitioned suffix trees.

As in ERA (Mansour et al., 2011), a prefix shared by too many suffixes is extended one word at a time until
its subtree fits in memory, and small subtrees are grouped into one task. Each task builds its subtrees top-down.
Each internal node is a right-maximal repeat; sufficiently deep nodes are then extended to the left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from xxhash import xxh3_64_intdigest

from rollbook.llm.arrays import factorize, lengths_to_offsets
from rollbook.llm.corpus import apply_preserving_columns
from rollbook.llm.repeats.anchors import RepeatRule, TextUnits
from rollbook.llm.repeats.blocks import BLOCK_BYTES, DocumentBlocks
from rollbook.llm.repeats.parcels import PayloadCodec
from rollbook.llm.repeats.screening import (
    GROUP_SIZE,
    SUFFIX_SCHEMA,
    hash_partition,
    read_suffixes,
    routing_keys,
    select_candidate_suffixes,
)
from rollbook.llm.repeats.spans import (
    REPLY_SCHEMA,
    SPAN_LIST_TYPE,
    repeated_spans,
    spans_by_row,
    without,
)
from rollbook.llm.tasks import one_task_per_part

RESULT_SCHEMA = pa.schema(
    {"text": pa.string(), "n_words": pa.int64(), "removed": SPAN_LIST_TYPE}
)

# Minimum number of subtrees per group, to keep group sizes balanced.
SUBTREES_PER_GROUP = 16


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    *,
    block_bytes: int = BLOCK_BYTES,
    group_size: int = GROUP_SIZE // 2,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace and matched
    against the original input without normalization. ``text`` is replaced by the remaining text, with its whitespace
    preserved; ``n_words`` is the original word count and ``removed`` lists the maximal removed spans as
    [start, end) word offsets. Other columns pass through unless they share a name with an output column, in which
    case they are overwritten. Empty input returns no rows.

    Returns one row per input row. Null text is treated as empty. Rows sharing a ``doc_id`` are ordered only by
    position within the text, so duplicate rows get the same result as a single row; null ids sort last.
    ``block_bytes`` and ``group_size`` limit per-task memory without affecting the result. A task needs memory
    for a few dozen times the size of any single text.
    """
    rule = word_rule(min_words)
    blocks = DocumentBlocks(docs, RESULT_SCHEMA, block_bytes)
    candidates = select_candidate_suffixes(blocks, rule, group_size)

    n_groups = candidates.planned
    n_subpartitions = candidates.lanes
    max_suffixes = max(1, len(candidates.sample) // (n_groups * SUBTREES_PER_GROUP))
    heavy_prefixes = docs.sparkSession.sparkContext.broadcast(
        find_heavy_prefixes(candidates.sample, max_suffixes)
    )
    codec = PayloadCodec.for_text(SUFFIX_SCHEMA, candidates.sample)

    def match_suffixes(suffixes: DataFrame) -> DataFrame:
        payloads = suffixes.mapInArrow(
            lambda batches: build_subtree_payloads(
                batches, heavy_prefixes.value, n_groups, n_subpartitions, codec
            ),
            PayloadCodec.COLUMNS,
        )
        partitions = one_task_per_part(payloads, n_groups * n_subpartitions)
        return partitions.applyInArrow(
            lambda partition: _find_repeats(partition, rule, codec), REPLY_SCHEMA
        )

    return blocks.documents(candidates.repeats(match_suffixes), _finish)


def deduplicate_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove repeated passages, preserving the input columns and dropping documents whose words are all removed."""
    should_keep = (col("text") != "") | (size("removed") == 0)
    return apply_preserving_columns(
        docs, lambda df: remove_repeated_words(df, min_words).filter(should_keep)
    )


def word_rule(min_words: int) -> RepeatRule:
    """Build the word-level repeat rule, with anchors two fifths of the window length.

    Anchors this long rarely match by chance, and select about one suffix in seven for a 20-word window.
    """
    return RepeatRule(
        _words_as_units,
        unit_bytes=4,
        window=min_words,
        anchor=(2 * min_words + 4) // 5,
        within_documents=True,
    )


def find_heavy_prefixes(sample: Sequence[bytes], most: int) -> set[bytes]:
    """Return the whole-word prefixes shared by more than ``most`` sampled suffixes."""
    heavy_prefixes, stack = set(), [(b"", sample)]
    while stack:
        prefix, keys = stack.pop()
        heavy_prefixes.add(prefix)
        keys_by_prefix = defaultdict(list)
        for key in keys:
            if end := key.find(b" ", len(prefix)) + 1:
                keys_by_prefix[key[:end]].append(key)
        stack.extend(item for item in keys_by_prefix.items() if len(item[1]) > most)
    return heavy_prefixes


def subtree_prefix(key: bytes, heavy_prefixes: set[bytes]) -> bytes:
    """Return the shortest prefix of ``key`` not in ``heavy_prefixes``, falling back to the whole key."""
    prefix = b""
    while prefix in heavy_prefixes and prefix != key:
        prefix = key[: key.index(b" ", len(prefix)) + 1]
    return prefix


class SuffixTree:
    """Compacted trie of the suffixes ``words[start : start + length]``.

    Node 0 is the root. Every other internal node has a ``parent`` and branches at its ``depth``, measured in words.
    Each suffix is a leaf whose parent node is stored in ``leaf_parent``.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        n_suffixes = len(starts)
        self.parent, self.depth, n_leaves = np.zeros((3, n_suffixes + 1), np.int64)
        self.leaf_parent = np.zeros(n_suffixes, np.int64)
        n_nodes, depth = 1, 0

        active = np.arange(n_suffixes)
        while len(active := active[lengths[active] > depth]):
            parents = self.leaf_parent[active]
            branches = factorize(
                np.int64(words[starts[active] + depth]) * n_suffixes + parents
            )
            sizes = np.bincount(branches)
            nodes = np.zeros(len(sizes), np.int64)
            nodes[branches] = parents
            depth += 1

            # If all leaves of a node follow the same branch, extend its edge instead of creating a node.
            splits = np.flatnonzero((sizes > 1) & (sizes != n_leaves[nodes]))
            new_nodes = np.arange(n_nodes, n_nodes + len(splits))
            n_nodes += len(splits)
            self.parent[new_nodes], n_leaves[new_nodes] = nodes[splits], sizes[splits]
            nodes[splits] = new_nodes
            self.depth[nodes[sizes > 1]] = depth

            shares_branch = sizes[branches] > 1
            active = active[shares_branch]
            self.leaf_parent[active] = nodes[branches[shares_branch]]

    def loci(self, max_depth: int, min_depth: int) -> Iterator[np.ndarray]:
        """For each depth in descending order, yield each leaf's highest ancestor at least that deep, or -1 if none."""
        nodes = self.leaf_parent
        for depth in range(max_depth, min_depth - 1, -1):
            while (can_ascend := self.depth[self.parent[nodes]] >= depth).any():
                nodes = np.where(can_ascend, self.parent[nodes], nodes)
            yield np.where(self.depth[nodes] >= depth, nodes, -1)


def _words_as_units(texts: Sequence[bytes]) -> TextUnits:
    """Split texts into units, each a word followed by a single space."""
    normalized_texts, word_hashes = [], []
    for text in texts:
        words = text.split()
        word_hashes.append(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        )
        words.append(b"")
        normalized_texts.append(b" ".join(words))
    data = b"".join(normalized_texts)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
    )
    return TextUnits(
        data,
        boundaries,
        np.concatenate(word_hashes),
        lengths_to_offsets(list(map(len, word_hashes))),
    )


def build_subtree_payloads(
    batches: Iterator[pa.RecordBatch],
    heavy_prefixes: set[bytes],
    n_groups: int,
    n_subpartitions: int,
    codec: PayloadCodec,
) -> Iterator[pa.RecordBatch]:
    for block, salt, suffixes in read_suffixes(batches):
        keys = routing_keys(suffixes)
        partition_ids = hash_partition(
            [subtree_prefix(key, heavy_prefixes) for key in keys], n_groups
        ) * n_subpartitions + hash_partition(keys, n_subpartitions)
        partition_ids = (partition_ids + salt) % (n_groups * n_subpartitions)
        order = np.argsort(partition_ids, kind="stable")
        yield codec.pack(suffixes.take(order), partition_ids[order], block)


def _find_repeats(
    payloads: pa.Table, rule: RepeatRule, codec: PayloadCodec
) -> pa.Table:
    suffixes, offsets = codec.unpack(payloads)
    blocks = np.repeat(payloads["block"].to_numpy(), np.diff(offsets))
    word_lists = pc.split_pattern(suffixes["stretch"], b" ")
    words = word_lists.values.dictionary_encode().indices.to_numpy()
    starts = word_lists.offsets.to_numpy()[:-1] + suffixes["n_before"].to_numpy()
    tree = SuffixTree(words, starts, suffixes["n_after"].to_numpy())
    left_context = words.take(
        starts[:, None] - np.arange(1, rule.window - rule.anchor + 1), mode="clip"
    )
    return repeated_spans(
        suffixes, blocks, left_context, tree.loci(rule.window, rule.anchor), rule
    )


def _finish(texts: np.ndarray, replies: pa.Table) -> list:
    removed = spans_by_row(replies, len(texts))
    return [
        list(map(_remove_word_spans, texts, removed)),
        [len(text.split()) for text in texts],
        removed,
    ]


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each word span with its trailing whitespace, plus its leading whitespace if it ends the text."""
    if not spans:
        return text
    data = np.frombuffer(text, np.uint8)
    is_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
    starts = boundaries[::2]
    gap_starts = np.concatenate([[0], boundaries[1::2]])
    return without(
        text,
        [
            (starts[a], starts[b]) if b < len(starts) else (gap_starts[a], len(text))
            for a, b in spans
        ],
    )
