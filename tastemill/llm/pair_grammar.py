"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999)."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tastemill.llm.batches import lengths_to_offsets

# A rule is stored as two symbols and a length, so it only saves space with at least four occurrences.
MIN_PAIR_FREQUENCY = 4

MAGIC = b"RPG1"
HEADER_FORMAT = "<4sQ"
ARRAY_HEADER_FORMAT = "<QB"


@dataclass(frozen=True)
class PairGrammar:
    """A Re-Pair grammar whose ``sequence`` of symbols expands to the shard's token ids.

    Symbols below ``terminals`` are token ids. Symbol ``terminals + r`` is a nonterminal for ``left[r]``
    followed by ``right[r]``, and expands to ``lengths[r]`` ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> PairGrammar:
        """Replace frequent pairs with new symbols until none has ``MIN_PAIR_FREQUENCY`` non-overlapping occurrences.

        Each pass replaces every occurrence that is more frequent than the two pairs it overlaps. These are the
        occurrences that would still be intact when reached in most-frequent-first order. A new pair is never more
        frequent than the previous pair at the same boundary, so later passes skip the boundaries of rare pairs.
        """
        sequence = ids.astype(np.uint32)
        terminals = int(sequence.max(initial=0)) + 1
        lengths = np.ones(terminals, np.uint32)
        rules = [np.empty((2, 0), np.uint32)]
        # The sequence is only compacted at the end, so each pair is tracked by the positions of its two symbols.
        keep_mask = np.ones(len(sequence), bool)
        left_pos = np.arange(len(sequence) - 1)
        right_pos = left_pos + 1
        while len(left_pos) >= MIN_PAIR_FREQUENCY:
            left = sequence.take(left_pos)
            right = sequence.take(right_pos)
            overlaps_next = np.append(right_pos[:-1] == left_pos[1:], False)
            positions, counts = _filter_frequent_pairs(
                *_group_positions_by_pair(left, right, len(lengths))
            )
            is_candidate = np.zeros(len(left_pos), bool)
            is_candidate[positions] = True
            positions, rule_counts = _select_pairs_to_replace(
                positions, counts, left == right, overlaps_next[:-1]
            )
            if not len(positions):
                break
            representatives = positions[lengths_to_offsets(rule_counts)[:-1]]
            rules.append(np.stack([left[representatives], right[representatives]]))
            new_symbols = np.arange(
                len(lengths), len(lengths) + len(rule_counts), dtype=np.uint32
            )
            sequence[left_pos.take(positions)] = np.repeat(new_symbols, rule_counts)
            lengths = np.concatenate(
                [lengths, lengths[rules[-1]].sum(axis=0, dtype=np.uint32)]
            )
            keep_mask[right_pos.take(positions)] = is_candidate[positions] = False
            overlapping = positions.compress(overlaps_next.take(positions))
            left_pos[overlapping + 1] = left_pos.take(overlapping)
            remaining = np.flatnonzero(is_candidate)
            left_pos = left_pos.take(remaining)
            right_pos = right_pos.take(remaining)
        return cls(
            terminals,
            *np.concatenate(rules, axis=1),
            lengths[terminals:],
            sequence.compress(keep_mask),
        )

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, using expansion lengths to skip rules outside that range."""
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, end)
        symbols = self.sequence[first:last]
        positions = self._starts[first:last] - start
        ids = np.empty(end - start, "<u4")
        while len(symbols) and len(ids):
            if positions.min() < 0 or positions.max() >= len(ids):
                in_range = (positions < len(ids)) & (
                    positions + self._length_of[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal written here is overwritten by its left child in the next pass.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rules = symbols.take(nonterminal_idx).astype(np.int64) - self.terminals
            positions = positions.take(nonterminal_idx)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate(
                [positions, positions + self._length_of.take(left)]
            )
        return ids

    def to_bytes(self) -> bytes:
        """Serialize as ``MAGIC``, the number of terminals, and the four arrays, each bit-packed to minimal width."""
        arrays = (self.left, self.right, self.lengths, self.sequence)
        return struct.pack(HEADER_FORMAT, MAGIC, self.terminals) + b"".join(
            map(_pack_bits, arrays)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PairGrammar:
        magic, terminals = struct.unpack_from(HEADER_FORMAT, data)
        if magic != MAGIC:
            raise ValueError("Not a pair grammar")
        arrays = []
        offset = struct.calcsize(HEADER_FORMAT)
        for _ in range(4):
            values, offset = _unpack_bits(data, offset)
            arrays.append(values)
        return cls(terminals, *arrays)

    @cached_property
    def _length_of(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._length_of.take(self.sequence))


def _select_pairs_to_replace(
    positions: np.ndarray,
    counts: np.ndarray,
    is_same_symbol: np.ndarray,
    overlaps_next: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the non-overlapping occurrences to replace, grouped by pair, and the count per pair.

    Priorities are unique, so the top pair is always selected. The result is empty only if no pair is frequent enough.
    """
    # In a run of identical symbols, only every other pair can be replaced.
    run_positions = (
        np.flatnonzero(is_same_symbol[1:] & is_same_symbol[:-1] & overlaps_next) + 1
    )
    if len(run_positions):
        run_start = np.maximum.accumulate(
            np.where(np.diff(run_positions, prepend=-1) > 1, run_positions, 0)
        )
        is_disjoint = np.ones(len(is_same_symbol), bool)
        is_disjoint[run_positions[(run_positions - run_start) % 2 == 0]] = False
        positions, counts = _filter_frequent_selected_pairs(
            is_disjoint, positions, counts
        )

    # Break ties pseudo-randomly: ordering by id would replace only one pair per pass in a run of ascending ids.
    pair_priority = np.empty(len(counts), np.uint32)
    pair_priority[
        np.argsort(counts << 32 | np.random.default_rng(0).permutation(len(counts)))
    ] = (np.arange(len(counts)) + 1)
    priority = np.zeros(len(is_same_symbol), np.uint32)
    priority[positions] = np.repeat(pair_priority, counts)
    is_outranked = np.append(overlaps_next & (priority[:-1] < priority[1:]), False)
    is_outranked[1:] |= overlaps_next & (priority[1:] < priority[:-1])
    return _filter_frequent_selected_pairs(~is_outranked, positions, counts)


def _filter_frequent_selected_pairs(
    mask: np.ndarray, positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_filter_frequent_pairs``, counting only the positions selected by ``mask``."""
    mask = mask.take(positions)
    return _filter_frequent_pairs(
        positions.compress(mask),
        np.add.reduceat(mask, lengths_to_offsets(counts)[:-1], dtype=np.int64),
    )


def _filter_frequent_pairs(
    positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the grouped positions and counts of pairs with at least ``MIN_PAIR_FREQUENCY`` occurrences."""
    is_frequent = counts >= MIN_PAIR_FREQUENCY
    return positions.compress(np.repeat(is_frequent, counts)), counts.compress(
        is_frequent
    )


def _group_positions_by_pair(
    left: np.ndarray, right: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions grouped by pair, and the size of each group."""
    pair_keys = left.astype(np.int64)
    pair_keys *= num_symbols
    pair_keys += right
    position_bits = len(pair_keys).bit_length()
    if num_symbols**2 << position_bits < 2**63:
        # Packing the position into the low bits and sorting in place is several times faster than argsort.
        pair_keys <<= position_bits
        pair_keys |= np.arange(len(pair_keys))
        pair_keys.sort()
        positions = pair_keys & (1 << position_bits) - 1
        pair_keys >>= position_bits
    else:
        positions = np.argsort(pair_keys)
        pair_keys = pair_keys[positions]
    return positions, np.diff(
        np.flatnonzero(
            np.concatenate([[True], pair_keys[1:] != pair_keys[:-1], [True]])
        )
    )


def _pack_bits(values: np.ndarray) -> bytes:
    """Pack values as a count and bit width header, then one plane per full byte and one per remaining bit."""
    width = int(values.max(initial=0)).bit_length()
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, width - 7, 8)]
    planes += [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(width - width % 8, width)
    ]
    return struct.pack(ARRAY_HEADER_FORMAT, len(values), width) + b"".join(
        plane.tobytes() for plane in planes
    )


def _unpack_bits(data: bytes, offset: int) -> tuple[np.ndarray, int]:
    count, width = struct.unpack_from(ARRAY_HEADER_FORMAT, data, offset)
    values = np.zeros(count, np.uint32)
    offset = offset + struct.calcsize(ARRAY_HEADER_FORMAT)
    shift = 0
    while shift < width:
        bits = 8 if width - shift >= 8 else 1
        plane = np.frombuffer(data, np.uint8, (count * bits + 7) // 8, offset)
        values |= (plane if bits == 8 else np.unpackbits(plane, count=count)).astype(
            np.uint32
        ) << shift
        offset, shift = offset + len(plane), shift + bits
    return values, offset
