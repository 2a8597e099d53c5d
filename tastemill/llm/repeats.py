"""Exact substring deduplication: find and remove long repeated passages using suffix arrays.

A single suffix array would be several times the size of the corpus. Instead, ``anchored_segments``
partitions the text so that all occurrences of a window land in the same small shard. Each task builds
enhanced suffix arrays for its shards and scans them for maximal repeats, which are then mapped back to
every document that contains them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.anchored_segments import (
    map_spans_to_documents,
    build_shards,
    iter_shard_batches,
)
from tastemill.llm.batches import (
    lengths_to_offsets,
    to_values_and_offsets,
    packed,
    slice_batches,
)
from tastemill.llm.documents import doc_key, text_bytes, row_struct
from tastemill.llm.suffix_intervals import build_suffix_arrays
from tastemill.llm.word_windows import find_repeated_windows
from tastemill.plans.staging import release_shuffles, scratch_scope
from tastemill.sources.workspace import Workspace

MIN_BYTES = 400
MAX_SEGMENTS_PER_SHARD = 2048
# A passage has more than 50 words or at least 250 bytes (50 four-letter words, each followed by a space).
MIN_PASSAGE_WORDS = 51
MIN_PASSAGE_BYTES = 250


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_segments: int = MAX_SEGMENTS_PER_SHARD,
    *,
    count_passages: bool = False,
) -> DataFrame:
    """Remove repeated substrings and return ``doc_id, n_bytes, spans, kept`` for every row.

    ``spans`` lists the removed ``start, end`` ranges, and ``kept`` holds the remaining UTF-8 bytes. A byte is
    removed if it is part of a substring of ``min_bytes`` that also occurs at another position, in the same
    text or a different one. All occurrences are removed, including those in duplicate rows. Null texts are
    treated as empty. ``shard_segments`` affects the query plan but not the result.

    ``count_passages`` adds ``n_repeated``, the number of bytes in repeats of at least ``MIN_PASSAGE_WORDS`` or
    ``MIN_PASSAGE_BYTES``, even if they are too short to be removed. This requires a second search.
    """
    texts = docs.select(doc_key(), text_bytes()).withColumn(
        "n_bytes", F.length("text").cast("bigint")
    )
    spans = _find_repeated_spans(docs, min_bytes, shard_segments)
    count_exprs = []
    if count_passages:
        release_shuffles(docs.sparkSession)
        passages = _find_repeated_spans(
            docs, MIN_PASSAGE_BYTES, shard_segments, MIN_PASSAGE_WORDS
        )
        release_shuffles(docs.sparkSession)
        repeated_bytes = passages.selectExpr(
            "doc",
            "aggregate(spans, 0L, (sum, run) -> sum + run.end - run.start) AS bytes",
        )
        spans = spans.join(repeated_bytes, "doc", "full")
        count_exprs = ["coalesce(bytes, 0L) AS n_repeated"]
    stripped = _remove_spans(texts, spans, whole_characters=False)
    return stripped.selectExpr(
        "doc.doc_id", "n_bytes", "spans", "text AS kept", *count_exprs
    )


def strip_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_segments: int = MAX_SEGMENTS_PER_SHARD,
    *,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all other columns.

    If ``min_words`` is set, repeated passages of that many whole words are also removed, regardless of byte
    length. Characters only partly covered by a passage are kept. Documents whose entire text is removed are
    dropped. Documents without repeats are unchanged, even if their text is null or empty.
    """
    # The row struct records only whether the text was null, to avoid shuffling the text twice.
    row_without_text = (
        row_struct().withField("text", F.left("text", F.lit(0))).alias("row")
    )
    spans = _find_repeated_spans(docs, min_bytes, shard_segments, min_words)
    stripped = _remove_spans(
        docs.select(doc_key(), text_bytes(), row_without_text),
        spans,
        whole_characters=True,
    )
    restored_row = F.col("row").withField(
        "text", F.concat("row.text", F.col("text").cast("string"))
    )
    return (
        stripped.filter("length(text) > 0 OR size(spans) = 0")
        .select(restored_row.alias("row"))
        .select("row.*")
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, shard_segments: int, min_words: int | None = None
) -> DataFrame:
    """Return ``doc, spans`` for each document with repeats, where ``spans`` are sorted, merged byte ranges."""
    workspace = Workspace.scratch(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        occurrences, shards = build_shards(docs, min_bytes, shard_segments)
        schema = "digest binary, own array<struct<start: int, end: int>>"
        doc_spans = map_spans_to_documents(
            occurrences,
            shards.mapInArrow(partial(_scan_repeated_spans, min_bytes), schema),
        )
        if min_words is not None:
            doc_spans = doc_spans.unionByName(
                find_repeated_windows(docs, min_words, min_bytes)
            )
        runs = assign_run_ids(doc_spans, "doc").groupBy("doc", "run")
        merged = runs.agg(
            F.expr("struct(min(start) AS start, max(end) AS end) AS span")
        )
        return workspace.store(
            "spans",
            merged.groupBy("doc").agg(
                F.expr("sort_array(collect_list(span)) AS spans")
            ),
        )


def assign_run_ids(spans: DataFrame, key: str) -> DataFrame:
    """Add a ``run`` id shared by overlapping or adjacent spans within each ``key`` (gaps and islands)."""
    window_spec = f"PARTITION BY {key} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached"
    return spans.selectExpr("*", prev_max_end).selectExpr(
        "*", f"count_if(start > reached) OVER ({window_spec}) AS run"
    )


def _remove_spans(
    texts: DataFrame, spans: DataFrame, *, whole_characters: bool
) -> DataFrame:
    """Left-join ``spans`` to ``texts`` on ``doc`` and remove those byte ranges from ``text``."""

    def strip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            (data, offsets), row_indices = (
                to_values_and_offsets(batch["text"]),
                pc.list_parent_indices(batch["spans"]).to_numpy(),
            )
            starts, ends = (
                offsets[row_indices] + bound.to_numpy()
                for bound in batch["spans"].flatten().flatten()
            )
            if whole_characters:
                is_continuation = np.append(data & 0xC0 == 0x80, False)
                for _ in range(3):
                    starts += is_continuation[starts] & (starts < ends)
                    ends -= is_continuation[ends] & (starts < ends)
            boundaries = np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
            )
            remaining_bytes = data[
                np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
            ]
            removed_offsets = lengths_to_offsets(
                np.bincount(row_indices, ends - starts, len(batch)).astype(np.int64)
            )
            text_index = batch.schema.get_field_index("text")
            yield batch.set_column(
                text_index,
                "text",
                packed(remaining_bytes, offsets - removed_offsets).cast(pa.binary()),
            )

    joined = texts.join(spans, "doc", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return joined.mapInArrow(strip_batches, joined.schema)


def _scan_repeated_spans(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges covered by maximal repeats, grouped by segment."""
    for digests, data, offsets, is_duplicated in iter_shard_batches(batches):
        max_lengths = np.zeros(len(data), np.int32)
        for suffix_array in build_suffix_arrays(
            data, offsets, is_duplicated, min_bytes
        ):
            lengths = np.zeros(len(suffix_array.string), np.int32)
            for length, first, last in reversed(
                list(suffix_array.maximal_repeats(min_bytes))
            ):
                lengths[first:last] = length
            max_lengths[offsets[suffix_array.string] + suffix_array.offset] = lengths
        starts = np.flatnonzero(max_lengths)
        ends = np.maximum.accumulate(starts + max_lengths[starts])
        is_run_start = starts >= np.concatenate([[0], ends[:-1]])
        starts, ends = starts[is_run_start], ends[np.roll(is_run_start, -1)]
        segment_ids = np.searchsorted(offsets, starts, "right") - 1
        spans = [
            (bound - offsets[segment_ids]).astype(np.int32) for bound in (starts, ends)
        ]
        matched_segments, first_indices = np.unique(segment_ids, return_index=True)
        spans_by_segment = pa.ListArray.from_arrays(
            [*first_indices, len(segment_ids)],
            pa.StructArray.from_arrays(spans, ["start", "end"]),
        )
        yield pa.record_batch(
            {"digest": digests.take(matched_segments), "own": spans_by_segment}
        )
