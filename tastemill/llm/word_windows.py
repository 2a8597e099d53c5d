"""Find repeated passages that have many words but too few bytes for the suffix arrays to report.

Most text has few such windows, so each is hashed individually and only the digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tastemill.llm.anchored_segments import BYTES_PER_SCAN
from tastemill.llm.batches import to_values_and_offsets, slice_batches
from tastemill.llm.documents import doc_key, text_bytes
from tastemill.plans.joins import salted_lookup_join
from tastemill.plans.staging import materialize

WINDOW_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>, digest binary, start int, end int, copies bigint"


def find_repeated_windows(docs: DataFrame, words: int, below_bytes: int) -> DataFrame:
    """Return ``doc, start, end`` spans covering all repeated ``words``-word windows shorter than ``below_bytes``.

    Words are delimited by ASCII whitespace.
    """
    if words < 1:
        raise ValueError("A window must have at least one word")
    texts = docs.select(doc_key(), text_bytes())
    windows = materialize(
        texts.mapInArrow(partial(_hash_windows, words, below_bytes), WINDOW_SCHEMA)
    )
    duplicate_digests = (
        windows.groupBy("digest")
        .agg(F.sum("copies").alias("seen"))
        .filter("seen > 1")
        .drop("seen")
    )
    return salted_lookup_join(windows, duplicate_digests, "digest", "doc").select(
        "doc", "start", "end"
    )


def _hash_windows(
    words: int, below_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the short windows of each text.

    Identical overlapping windows, as in periodic text, are merged into one span and counted in ``copies``.
    """
    for batch in slice_batches(batches, "text", BYTES_PER_SCAN):
        data, offsets = to_values_and_offsets(batch["text"])
        starts, ends = _find_short_windows(data, offsets, words, below_bytes)
        view = memoryview(data)
        spans = []
        last_span_by_digest = {}
        for start, end in zip(starts.tolist(), ends.tolist()):
            digest = xxh3_128_digest(view[start:end])
            span = last_span_by_digest.get(digest)
            if span and start < span[2]:
                span[2:] = end, span[3] + 1
            else:
                last_span_by_digest[digest] = [digest, start, end, 1]
                spans.append(last_span_by_digest[digest])
        if spans:
            digests, starts, ends, copies = zip(*spans)
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            local_bounds = [
                (np.array(positions) - offsets[row_idx]).astype(np.int32)
                for positions in (starts, ends)
            ]
            columns = [
                batch["doc"].take(row_idx),
                pa.array(digests, pa.binary()),
                *local_bounds,
                pa.array(copies),
            ]
            yield pa.record_batch(columns, ["doc", "digest", "start", "end", "copies"])


def _find_short_windows(
    data: np.ndarray, offsets: np.ndarray, words: int, below_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the short windows that do not cross a text boundary."""
    is_word_byte = (data != 32) & (data - np.uint8(9) >= 5)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])[words - 1 :] + 1
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])[: len(ends)]
    is_short = ends - starts < below_bytes
    starts, ends = starts[is_short], ends[is_short]
    within_text = ends <= offsets[np.searchsorted(offsets, starts, "right")]
    return starts[within_text], ends[within_text]
