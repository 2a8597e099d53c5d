"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if every token encodes to itself and no merge
applies across adjacent tokens. A cheap greedy guess can therefore be verified without running the merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from tastemill.llm.batches import packed

NOT_FOUND = np.iinfo(np.int64).max


class PairMap:
    """A map from id pairs to integers with vectorized lookup. Missing pairs return ``NOT_FOUND``."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        keys = np.array([left << 32 | right for left, right in entries] + [NOT_FOUND])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.array([*entries.values(), NOT_FOUND])[order]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        positions = np.searchsorted(self.keys, keys)
        return np.where(self.keys[positions] == keys, self.values[positions], NOT_FOUND)


class MergeTable:
    """BPE merge rules ``left, right, merged``, in priority order, for a vocabulary of ``size`` ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self.merged = merged.tolist()
        self.rank_of_pair = {merge[:2]: rank for rank, merge in enumerate(merges)}
        self.pair_ranks = PairMap(self.rank_of_pair)
        self.rank, self.left, self.right = np.full((3, size), -1)
        self.rank[merged], self.left[merged], self.right[merged] = ranks, left, right
        if (self.rank[merged] != ranks).any() or (
            np.maximum(self.rank[left], self.rank[right]) >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, which follows the merges of its parts"
            )
        self.trie, self.token_at = self._trie(
            merges, self.compatible(left, right, ranks), size
        )

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Encode non-empty words, given as unmerged ids delimited by ``offsets``, into packed token ids."""
        tokens, starts = self.propose(symbols, offsets)
        token_offsets = np.searchsorted(starts, offsets)
        word_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(token_offsets))
        pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_compatible = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), NOT_FOUND),
        )
        encoded = packed(tokens.astype("<u4"), token_offsets).to_pylist()
        for failed_idx in np.unique(word_idx[pair_starts[~is_compatible]]).tolist():
            exact_tokens = self.merge(
                symbols[offsets[failed_idx] : offsets[failed_idx + 1]].tolist()
            )
            encoded[failed_idx] = np.array(exact_tokens, "<u4").tobytes()
        return encoded

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy left-to-right longest match. Return the tokens and their start positions."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = symbols.copy()
        match_length = np.ones(len(symbols), np.int64)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            in_word = starts + depth < word_end[starts]
            starts = starts[in_word]
            nodes = self.trie.get(nodes[in_word], symbols[starts + depth])
            starts = starts[nodes != NOT_FOUND]
            nodes = nodes[nodes != NOT_FOUND]
            depth = depth + 1
            is_token = self.token_at[nodes] >= 0
            longest_match[starts[is_token]], match_length[starts[is_token]] = (
                self.token_at[nodes[is_token]],
                depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            next_starts = starts + match_length[starts]
            starts = next_starts[next_starts < word_end[starts]]
        return longest_match[is_token_start], np.flatnonzero(is_token_start)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge with a rank below ``rank_limit`` applies across its boundary.

        The merges that built both tokens are undone in reverse order. After each step, the two subtokens at the
        boundary must not have a merge that precedes the one just undone. On equal rank, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            is_compatible[pair_idx] = self.pair_ranks.get(left, right) >= rank_limit
            pending = is_compatible[pair_idx] & (
                np.maximum(self.rank[left], self.rank[right]) >= 0
            )
            pair_idx = pair_idx[pending]
            left = left[pending]
            right = right[pending]
            undo_left = self.rank[left] > self.rank[right]
            rank_limit = np.where(undo_left, self.rank[left], self.rank[right] + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Encode one word with exact BPE, repeatedly applying the lowest-rank merge, leftmost first."""
        tokens: list[int | None] = [*symbols, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(symbols)))
        get_rank = self.rank_of_pair.get
        heap = [
            (rank, pos)
            for pos, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := get_rank(pair)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank((tokens[pos], tokens[next_pos[pos]])) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = self.merged[rank], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := get_rank((tokens[left_pos], tokens[right_pos]))
                ) is not None:
                    heapq.heappush(heap, (rank, left_pos))
        return [token for token in tokens if token is not None]

    def _trie(
        self,
        merges: Sequence[tuple[int, int, int]],
        reachable_mask: np.ndarray,
        size: int,
    ) -> tuple[PairMap, np.ndarray]:
        """Build a trie of the tokens that encode to themselves. Each unmerged token uses its id as its node id."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self.rank < 0).tolist()
        }
        token_to_node = {token: token for token in token_symbols}
        edges: dict[tuple[int, int], int] = {}
        for (left, right, merged), is_reachable in zip(merges, reachable_mask.tolist()):
            if is_reachable and left in token_symbols and right in token_symbols:
                node = token_to_node[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault((node, symbol), size + len(edges))
                token_symbols[merged], token_to_node[merged] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        node_to_token = np.full(size + len(edges), -1)
        node_to_token[list(token_to_node.values())] = list(token_to_node)
        return PairMap(edges), node_to_token
