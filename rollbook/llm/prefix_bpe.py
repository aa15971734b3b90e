"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every pair of adjacent tokens is one (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). Among the tokens that end at a given byte, only one is therefore
compatible with the last token of the preceding prefix. A table of these last tokens determines the encoding of every
prefix, and appending bytes never changes an existing entry.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Sequence

import regex

from rollbook.llm.pieces import SAFE_SPLIT_PATTERN, pretokenize

# The piece cache and the token pair cache are each cleared at this many entries.
MAX_CACHE_ENTRIES = 320_000

# Pieces whose packed ids exceed this many bytes rarely recur, so they are not cached.
MAX_CACHED_PIECE_LENGTH = 24

# Start-of-piece sentinel, which any token may follow.
START = -1


class PieceCache(dict):
    """Bounded cache of packed token ids for recently seen pieces."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        ids = self.encode(piece)
        if len(ids) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class PrefixEncoder:
    """Incremental BPE encoder. ``ranks`` must cover every byte, and each longer token must merge two earlier ones."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the ranks do not cover every single byte")
        self.ranks = ranks
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.halves, self.merges = {}, {}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            self._learn_merge(token)

        # As in Aho-Corasick, a state is the longest suffix of the input so far that is a prefix of some token.
        self.beginnings = sorted(
            {token[:length] for token in ranks for length in range(len(token) + 1)}
        )
        self.states = {
            prefix: 256 * index for index, prefix in enumerate(self.beginnings)
        }
        self.longest = max(self.sizes.values())
        self.steps, self.follows, self.n_pairs = {}, {}, 0
        self.pieces = PieceCache(self._encode_piece)

    def extend(self, prefix_table: list[int], piece: bytes) -> list[int]:
        """Return the last-token table for ``piece``, resuming from the table of any of its prefixes."""
        transitions = self.steps
        state = 0
        table = [START, *prefix_table]
        for byte in piece[max(len(prefix_table) - self.longest, 0) : len(prefix_table)]:
            state, _ = transitions.get(state + byte) or self._step(state + byte)
        for byte in piece[len(prefix_table) :]:
            state, candidates = transitions.get(state + byte) or self._step(
                state + byte
            )
            for token, offset, pair_cache in candidates:
                is_compatible = pair_cache.get(table[offset])
                if (
                    is_compatible
                    or is_compatible is None
                    and self._test(table[offset], token, pair_cache)
                ):
                    break
            table.append(token)
        return table[1:]

    def read_ids(self, table: Sequence[int]) -> list[int]:
        """Backtrack through the table to recover the token ids. Tables of consecutive pieces may be concatenated."""
        ids = []
        sizes = self.sizes
        position = len(table) - 1
        while position >= 0:
            ids.append(token := table[position])
            position -= sizes[token]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text`` as packed 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, pretokenize(text)))

    def table(self, text: str) -> list[int]:
        """Return the last-token table for ``text``, with one entry per byte."""
        return [
            token
            for piece in pretokenize(text)
            for token in self.extend([], piece.encode())
        ]

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the table after replacing ``text[start:end]``, re-encoding only from there to the next whitespace."""
        boundary = regex.search(SAFE_SPLIT_PATTERN, text, regex.REVERSE, endpos=start)
        left = boundary.start() if boundary else 0
        boundary = regex.search(SAFE_SPLIT_PATTERN, text, pos=end + 1)
        right = boundary.start() if boundary else len(text)

        offset = len(text[:left].encode())
        edit_offset = len(text[:start].encode())
        new_table, prefix_tables = table[:offset], {}
        for piece in pretokenize(text[left:right]):
            piece_end = offset + len(piece.encode())
            prefix_tables[offset] = table[offset : min(piece_end, edit_offset)]
            offset = piece_end
        for piece in map(
            str.encode, pretokenize(text[left:start] + replacement + text[end:right])
        ):
            new_table += self.extend(
                prefix_tables.get(len(new_table), [])[: len(piece)], piece
            )
        return new_table + table[offset:]

    def _encode_piece(self, piece: str) -> bytes:
        return array("i", self.read_ids(self.extend([], piece.encode()))).tobytes()

    def _step(
        self, state_and_byte: int
    ) -> tuple[int, list[tuple[int, int, dict[int, bool]]]]:
        """Cache and return the next state, with ``(token, -length, pair_cache)`` for each token ending at this byte."""
        state_index, byte = divmod(state_and_byte, 256)
        context = self.beginnings[state_index] + bytes([byte])
        suffixes = [
            context[start:]
            for start in range(len(context))
            if context[start:] in self.states
        ]
        tokens = [self.ranks[suffix] for suffix in suffixes if suffix in self.ranks]
        candidates = [
            (token, -self.sizes[token], self.follows.setdefault(token, {START: True}))
            for token in tokens
        ]
        return self.steps.setdefault(
            state_and_byte, (self.states[suffixes[0]], candidates)
        )

    def _test(self, left: int, right: int, pair_cache: dict[int, bool]) -> bool:
        self.n_pairs += 1
        if self.n_pairs % MAX_CACHE_ENTRIES == 0:
            self.steps.clear()
            self.follows.clear()
        return pair_cache.setdefault(left, self._fits((left, right)))

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Check if two tokens are compatible by undoing merges, latest first, to look for one across their boundary."""
        left, right = pair
        rank_limit = math.inf
        while self.merges.get((left, right), math.inf) >= rank_limit:
            if left in self.halves and (left > right or right not in self.halves):
                rank_limit, left = left, self.halves[left][1]
            elif right in self.halves:
                # Merges of equal rank apply left to right, so here the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def _learn_merge(self, token: bytes) -> None:
        rank = self.ranks[token]
        for split in range(1, len(token)):
            pair = self.ranks.get(token[:split], rank), self.ranks.get(
                token[split:], rank
            )
            if max(pair) < rank and self._fits(pair):
                self.halves[rank], self.merges[pair] = pair, rank
                return
        raise ValueError(f"no merge of earlier tokens gives {token!r}")
