"""Encode texts as numeric sequences, deduplicating and caching words to avoid re-encoding them."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tastemill.llm.batches import lengths_to_offsets, to_values_and_offsets, packed

CACHE_SLOTS = 3 << 19
KEY_BYTES = 24
# Arbitrary odd hash multipliers, one per 8 bytes of the key.
KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
CHUNKS_PER_CALL = 4096

# Bytes that can start a whitespace character in UTF-8.
IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_COMMA_OR_PERIOD = np.isin(np.arange(256), list(b".,"))


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks. Texts are split before the last ASCII whitespace character preceding
    each word, and before a comma or period that ends a word.

    Concatenating a text's chunks reproduces the text. Chunk ``i`` is ``distinct[codes[i]]``, and text ``t``
    spans the chunks from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    distinct: pa.Array
    codes: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        data, text_offsets = to_values_and_offsets(texts)
        spaces = np.flatnonzero((data[:-1] == 32) | (data[:-1] - np.uint8(9) < 5))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = ~IS_WHITESPACE_LEAD_BYTE[data[1:][spaces]]
        word_ends = spaces[np.searchsorted(spaces, 2) :] - 1
        punctuation = word_ends[IS_COMMA_OR_PERIOD[data[word_ends]]]
        is_boundary[punctuation] = IS_LETTER[data[punctuation - 1]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = packed(data, chunk_offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices,
            np.searchsorted(chunk_offsets, text_offsets),
        )


class CachedChunkEncoder:
    """Wraps ``encode_fn``, which returns each chunk's numeric values as bytes, in a fixed-size cache.

    The cache is direct-mapped: each chunk hashes to exactly one slot. A chunk is cached only if it is
    shorter than ``KEY_BYTES`` and its encoding is shorter than ``answer_bytes``.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Iterable[bytes]],
        dtype: str = "<u4",
        answer_bytes: int = 32,
    ):
        self.translate = encode_fn
        self.dtype = dtype
        self.answer_bytes = answer_bytes
        self.cache = np.zeros((CACHE_SLOTS, KEY_BYTES + answer_bytes), np.uint8)

    def by_chunk(self, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks and return the concatenated values with per-chunk offsets."""
        return to_values_and_offsets(
            self._answers(chunks.distinct).take(chunks.codes), self.dtype
        )

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the concatenated values with per-text offsets."""
        chunks = Chunks.of(texts)
        values, offsets = self.by_chunk(chunks)
        return values, offsets[chunks.bounds]

    def _answers(self, chunks: pa.Array) -> pa.Array:
        keys = _pad_values(chunks, KEY_BYTES)
        slots = (keys.view(np.uint64) @ KEY_MULTIPLIERS >> 32) * len(self.cache) >> 32
        entries = self.cache[slots]
        is_hit = (entries[:, :KEY_BYTES] == keys).all(axis=1) & (keys[:, -1] > 0)

        misses = np.flatnonzero(~is_hit)
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.take(misses).to_numpy(zero_copy_only=False)
        ]
        batches = (
            texts[start : start + CHUNKS_PER_CALL]
            for start in range(0, len(misses), CHUNKS_PER_CALL)
        )
        computed = pa.array(
            [result for batch in batches for result in self.translate(batch)],
            pa.large_binary(),
        )
        new_entries = np.hstack(
            [keys[misses], _pad_values(computed, self.answer_bytes)]
        )
        is_cacheable = (new_entries[:, KEY_BYTES - 1] > 0) & (new_entries[:, -1] > 0)
        self.cache[slots[misses[is_cacheable]]] = new_entries[is_cacheable]

        result_indices = (
            np.where(is_hit, len(misses) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(
            [computed, _unpad_values(entries[is_hit, KEY_BYTES:])]
        ).take(result_indices)


def _pad_values(values: pa.Array, width: int) -> np.ndarray:
    """Pad binary values to ``width`` bytes. The last byte stores the length plus one, or 0 if the value is too long."""
    data, offsets = to_values_and_offsets(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = (lengths + 1) % (width + 1)
    return rows


def _unpad_values(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1] - 1
    return packed(
        rows[np.arange(rows.shape[1], dtype=np.uint8) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )
