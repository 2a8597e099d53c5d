"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix form an LCP interval of the suffix array, and these intervals nest like the
nodes of a suffix tree. An interval is a maximal repeat if its suffixes are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastemill.llm.batches import split_by_size, expand_ranges
from tastemill.llm.rolling_hashes import rolling_hash

NO_PRECEDING_BYTE = -1
MAX_SUFFIX_BYTES_PER_SORT = 16 << 20


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, each with its ``string`` index, its ``offset`` in that string and the byte ``before`` it.

    ``shared`` is the LCP array: ``shared[i]`` is the length of the longest common prefix of suffixes
    ``i`` and ``i + 1``.
    """

    string: np.ndarray
    offset: np.ndarray
    before: np.ndarray
    shared: np.ndarray

    @classmethod
    def sort(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        string_ids: np.ndarray,
    ) -> SuffixArray:
        """Sort the suffixes at ``positions``. Each ends at the end of its string, as delimited by ``offsets``."""
        lengths = offsets[string_ids + 1] - positions
        width = int(lengths.max()) + 1
        suffixes = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )[positions]
        suffixes *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
        order = np.lexsort((lengths, suffixes.view(f"S{width}")[:, 0]))
        suffixes = suffixes[order]
        positions = positions[order]
        string_ids = string_ids[order]
        lengths = lengths[order]
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[
            np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])
        ] = True
        return cls(
            string_ids,
            positions - offsets[string_ids],
            _get_preceding_bytes(data, offsets, positions, string_ids),
            mismatches.argmax(axis=1),
        )

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``length, first, last`` for each maximal repeat, whose occurrences are suffixes ``[first, last)``.

        A single pass keeps the open LCP intervals on a stack, so child intervals are yielded before their parents.
        """
        preceding_differs = (self.before[1:] != self.before[:-1]) | (
            self.before[1:] == NO_PRECEDING_BYTE
        )
        cumulative_changes = [0, *np.cumsum(preceding_differs).tolist()]
        stack = [(0, 0)]
        for rank, lcp in enumerate(
            [*np.where(self.shared >= min_length, self.shared, 0).tolist(), 0]
        ):
            first = rank
            while lcp < stack[-1][0]:
                length, first = stack.pop()
                if cumulative_changes[rank] > cumulative_changes[first]:
                    yield length, first, rank + 1
            if lcp > stack[-1][0]:
                stack.append((lcp, first))


def build_suffix_arrays(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> Iterator[SuffixArray]:
    """Yield bounded-size suffix arrays that together contain every maximal repeat of at least ``min_length`` bytes.

    Strings flagged in ``is_duplicated`` represent multiple copies, so their suffixes are inserted twice. Suffixes
    are first grouped by a hash of their prefix. Groups whose suffixes are all preceded by the same byte are
    pruned before sorting, since none of their intervals can be maximal.
    """
    positions, string_ids = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_length + 1, 0)
    )
    if not len(positions):
        return
    sorted_keys = np.sort(
        rolling_hash(data, min_length)[positions].astype(np.int64) << 31
        | np.arange(len(positions))
    )
    order = sorted_keys & 0x7FFFFFFF
    positions = positions[order]
    string_ids = string_ids[order]
    group_starts = np.flatnonzero(np.diff(sorted_keys >> 31, prepend=-1))
    group_sizes = np.diff(group_starts, append=len(positions))

    preceding_bytes = _get_preceding_bytes(data, offsets, positions, string_ids)
    min_byte = np.minimum.reduceat(preceding_bytes, group_starts)
    max_byte = np.maximum.reduceat(preceding_bytes, group_starts)
    is_candidate = ((min_byte != max_byte) | (min_byte == NO_PRECEDING_BYTE)) & (
        (group_sizes > 1) | is_duplicated[string_ids[group_starts]]
    )
    candidate_indices, group_ids = expand_ranges(
        group_starts[is_candidate], group_sizes[is_candidate]
    )

    group_offsets = np.searchsorted(group_ids, np.arange(is_candidate.sum() + 1))
    for first, last in split_by_size(
        group_offsets, max(1, MAX_SUFFIX_BYTES_PER_SORT // (4 * min_length))
    ):
        indices = np.repeat(
            candidate_indices[group_offsets[first] : group_offsets[last]], 2
        )
        indices = indices[
            is_duplicated[string_ids[indices]] | (np.arange(len(indices)) % 2 == 0)
        ]
        yield SuffixArray.sort(data, offsets, positions[indices], string_ids[indices])


def _get_preceding_bytes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, string_ids: np.ndarray
) -> np.ndarray:
    return np.where(
        positions > offsets[string_ids],
        data[positions - 1].astype(np.int16),
        NO_PRECEDING_BYTE,
    )
