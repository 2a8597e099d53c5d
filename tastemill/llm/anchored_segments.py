"""Shard texts so that all occurrences of any ``min_bytes`` window land in the same small shard.

Each window's anchor is its minimizer: the fixed-length substring with the lowest hash, which depends only
on the window's bytes. Consecutive windows with the same anchor form a segment, and segments are grouped
into shards by anchor. Segments with a unique anchor cannot contain repeats and are dropped, and identical
segments are deduplicated. Segments of a skewed (``crowded``) anchor are split again using longer anchors,
up to the full window length, at which point no two distinct segments share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tastemill.llm.batches import to_values_and_offsets, split_by_size, slice_batches
from tastemill.llm.documents import doc_key, text_bytes
from tastemill.llm.rolling_hashes import rolling_hash, rolling_min
from tastemill.plans.joins import salted_lookup_join
from tastemill.plans.parallel import union_all
from tastemill.plans.staging import materialize

BYTES_PER_SLICE = 256 << 10
BYTES_PER_SCAN = 1 << 20
WINDOWS_PER_BLOCK = 1 << 20
ANCHOR_GROWTH_FACTOR = 16
SEGMENT_SCHEMA = (
    "anchor bigint, digest binary, copies bigint, crowded boolean, text binary"
)


def build_shards(
    docs: DataFrame, min_bytes: int, max_shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences (``doc, place, digest``) and shards of segments that may contain repeats.

    Each shard is a ``segments`` array of at most ``max_shard_size`` distinct ``digest, text, twice`` structs,
    where ``twice`` marks segments that occur more than once.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    choices = min_bytes - min_bytes // 4
    texts = docs.select(doc_key().alias("source"), text_bytes(), F.expr("1L AS copies"))
    locations, segments = _find_candidate_segments(
        texts.filter(F.length("text") >= min_bytes), min_bytes, choices, max_shard_size
    )
    occurrences = [locations.selectExpr("source AS doc", "place", "digest")]
    levels = [segments]
    while choices > 1 and not levels[-1].filter("crowded").isEmpty():
        choices = max(1, choices // ANCHOR_GROWTH_FACTOR)
        texts = (
            levels[-1]
            .filter("crowded")
            .selectExpr("digest AS source", "text", "copies")
        )
        locations, segments = _find_candidate_segments(
            texts, min_bytes, choices, max_shard_size
        )
        occurrences.append(_resolve_nested_occurrences(occurrences[-1], locations))
        levels.append(segments)
    segments_agg = F.expr(
        "collect_list(struct(digest, text, copies > 1 AS twice)) AS segments"
    )
    shards = (
        level.filter("NOT crowded").groupBy("anchor").agg(segments_agg)
        for level in levels
    )
    return union_all(occurrences), union_all(shards).select("segments")


def iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield segment digests, bytes, offsets and duplicate flags in batches of whole shards."""
    for batch in batches:
        shard_offsets = batch["segments"].offsets.to_numpy()
        digests, texts, is_duplicate = batch["segments"].values.flatten()
        for start, end in split_by_size(
            to_values_and_offsets(texts)[1][shard_offsets], BYTES_PER_SCAN
        ):
            rows = slice(shard_offsets[start], shard_offsets[end])
            yield digests[rows], *to_values_and_offsets(texts[rows]), is_duplicate[
                rows
            ].to_numpy(zero_copy_only=False)


def map_spans_to_documents(
    occurrences: DataFrame, segment_spans: DataFrame
) -> DataFrame:
    """Convert segment-relative spans (``own``) to document offsets for every occurrence of the segment."""
    joined = salted_lookup_join(
        occurrences, materialize(segment_spans), "digest", "doc"
    )
    doc_offsets = {bound: F.col("place") + F.col(bound) for bound in ("start", "end")}
    return (
        joined.select("doc", "place", F.inline("own"))
        .withColumns(doc_offsets)
        .drop("place")
        .distinct()
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, choices: int, max_shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``source, text, copies`` rows into segments and keep those whose anchor occurs more than once.

    Returns the segment locations and the distinct segments with their bytes. Only hashes are shuffled until
    the required bytes are known.
    """
    source_type = texts.schema["source"].dataType.simpleString()
    schema = f"source {source_type}, copies bigint, place int, length int, anchor bigint, anchors bigint, digest binary"
    locations = materialize(
        texts.mapInArrow(partial(_split_into_segments, min_bytes, choices), schema)
    )
    repeated_anchors = (
        locations.groupBy("anchor")
        .agg(F.expr("sum(copies * anchors) AS seen"))
        .filter("seen > 1")
        .drop("seen")
    )
    locations = materialize(
        salted_lookup_join(
            locations.drop("anchors"), repeated_anchors, "anchor", "source"
        )
    )

    first_location = F.expr("min(struct(source, place, length)) AS example")
    distinct = materialize(
        locations.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), first_location
        )
    )
    skew_flags = distinct.groupBy("anchor").agg(
        F.expr(f"count(*) > {max_shard_size} AND {choices} > 1 AS crowded")
    )
    requests_agg = F.expr(
        "collect_list(struct(anchor, digest, copies, crowded, example.place, example.length)) AS wanted"
    )
    requests = materialize(
        salted_lookup_join(distinct, skew_flags, "anchor", "digest")
        .groupBy("example.source")
        .agg(requests_agg)
    )
    requested_texts = (
        texts.select("source", "text")
        .join(requests, "source")
        .dropDuplicates(["source"])
    )
    return locations, materialize(
        requested_texts.select("text", "wanted").mapInArrow(
            _extract_segment_bytes, SEGMENT_SCHEMA
        )
    )


def _resolve_nested_occurrences(
    occurrences: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the document occurrences of subsegments, given the occurrences of their parent segments."""
    subsegments = locations.groupBy("source").agg(
        F.expr("collect_list(struct(place, digest)) AS parts")
    )
    joined = salted_lookup_join(
        occurrences.withColumnRenamed("digest", "source"), subsegments, "source", "doc"
    )
    exploded = joined.selectExpr("doc", "place", "explode(parts) AS part")
    return materialize(
        exploded.selectExpr("doc", "place + part.place AS place", "part.digest")
    )


def _split_into_segments(
    min_bytes: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. Long texts are processed in blocks; segment boundaries do not affect correctness."""
    for batch in slice_batches(batches, "text", BYTES_PER_SLICE):
        data, offsets = to_values_and_offsets(batch["text"])
        for block_start in range(0, len(data) - min_bytes + 1, WINDOWS_PER_BLOCK):
            block = data[block_start : block_start + WINDOWS_PER_BLOCK + min_bytes - 1]
            starts, ends, anchor_hashes, rows = _find_anchor_runs(
                block, offsets - block_start, min_bytes, choices
            )
            # Merge runs in periodic text, where the anchor shifts with every window but its bytes stay the same.
            first_runs = np.flatnonzero(
                np.diff([anchor_hashes, rows, starts // choices], prepend=-1).any(
                    axis=0
                )
            )
            run_counts = np.diff(first_runs, append=len(starts))
            starts, ends, rows, view = (
                starts[first_runs],
                ends[first_runs + run_counts - 1],
                rows[first_runs],
                memoryview(block),
            )
            digests = [
                xxh3_128_digest(view[start:end], choices)
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "source": batch["source"].take(rows),
                    "copies": batch["copies"].take(rows),
                    "place": (block_start + starts - offsets[rows]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchor_hashes[first_runs],
                    "anchors": run_counts,
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that select the same anchor among their ``choices`` substrings.

    Returns the start offset, end offset, anchor hash and text index of each run.
    """
    anchor_bytes = min_bytes - choices + 1
    hashes = rolling_hash(data, anchor_bytes)
    anchor_offsets = (
        rolling_min(hashes.astype(np.int64) << 31 | np.arange(len(hashes)), choices)
        & 0x7FFFFFFF
    )
    text_boundaries = np.concatenate([offsets, offsets - min_bytes + 1]).clip(
        0, len(anchor_offsets)
    )
    boundaries = np.union1d(
        np.flatnonzero(anchor_offsets[1:] != anchor_offsets[:-1]) + 1, text_boundaries
    )
    starts = boundaries[:-1]
    ends = boundaries[1:] + min_bytes - 1
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[text_indices + 1]
    view = memoryview(data)
    anchor_hashes = [
        xxh3_64_intdigest(view[pos : pos + anchor_bytes])
        for pos in anchor_offsets[starts[in_bounds]].tolist()
    ]
    return (
        starts[in_bounds],
        ends[in_bounds],
        np.array(anchor_hashes, np.uint64).view(np.int64),
        text_indices[in_bounds],
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", BYTES_PER_SLICE):
        data, offsets = to_values_and_offsets(batch["text"])
        *metadata, positions, lengths = batch["wanted"].flatten().flatten()
        starts = (
            offsets[pc.list_parent_indices(batch["wanted"]).to_numpy()]
            + positions.to_numpy()
        )
        texts = [
            data[start : start + length].tobytes()
            for start, length in zip(starts.tolist(), lengths.to_pylist())
        ]
        yield pa.record_batch(
            [*metadata, pa.array(texts, pa.binary())],
            ["anchor", "digest", "copies", "crowded", "text"],
        )
