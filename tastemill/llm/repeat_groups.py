"""Report the repeated passages in a corpus, each with all of its occurrences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tastemill.llm.anchored_segments import (
    map_spans_to_documents,
    build_shards,
    iter_shard_batches,
)
from tastemill.llm.batches import slice_batches
from tastemill.llm.documents import doc_key, text_bytes
from tastemill.llm.repeats import MIN_BYTES, MAX_SEGMENTS_PER_SHARD, assign_run_ids
from tastemill.llm.suffix_intervals import build_suffix_arrays
from tastemill.plans.joins import salted_lookup_join
from tastemill.plans.parallel import union_all
from tastemill.plans.staging import materialize

CONTEXT_GROWTH_FACTOR = 8


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_segments: int = MAX_SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return ``repeat, doc_id, start, end`` for each occurrence of a maximal repeat.

    Repeats are at least ``min_bytes`` UTF-8 bytes long and cannot be extended in either direction without
    losing an occurrence. Together they cover exactly the bytes that ``remove_repeats`` removes. A repeat is
    omitted only if each of its windows is contained in reported repeats with more occurrences. Null texts
    are treated as empty, and duplicate rows are reported once.
    """
    pending = materialize(_merge_overlapping_repeats(docs, min_bytes, shard_segments))
    completed = []
    reach = min_bytes
    texts = docs.select(doc_key(), text_bytes())
    while not completed or not pending.isEmpty():
        extended = materialize(_extend_repeats(pending, texts, reach))
        completed.append(extended.filter("is_maximal"))
        pending = extended.filter("NOT is_maximal").drop("is_maximal")
        reach = reach * CONTEXT_GROWTH_FACTOR
    occurrences = union_all(completed).selectExpr(
        "md5(string(struct(shape, start - shift))) AS repeat", "doc", "start", "end"
    )
    return occurrences.distinct().select("repeat", "doc.doc_id", "start", "end")


def _merge_overlapping_repeats(
    docs: DataFrame, min_bytes: int, shard_segments: int
) -> DataFrame:
    """Find segment-level maximal repeats (``piece``) and merge those that overlap at every occurrence.

    ``shift`` is an occurrence's start relative to the start of the piece's first occurrence. All pieces of
    a repeat have the same ``(doc, shift)`` pairs, and ``shape`` is an order-independent hash of those pairs.
    """
    occurrences, shards = build_shards(docs, min_bytes, shard_segments)
    segment_repeats = shards.mapInArrow(
        partial(_scan, min_bytes), "digest binary, start int, end int, piece binary"
    )
    spans_by_segment = segment_repeats.groupBy("digest").agg(
        F.expr("collect_set(struct(piece, start, end)) AS own")
    )
    doc_spans = materialize(map_spans_to_documents(occurrences, spans_by_segment))

    first_starts = doc_spans.groupBy("piece").agg(
        F.expr("min_by(start, (doc, start)) AS origin")
    )
    shifted_spans = materialize(
        salted_lookup_join(doc_spans, first_starts, "piece", "doc").selectExpr(
            "*", "start - origin AS shift"
        )
    )
    signature = F.expr(
        "struct(bit_xor(xxhash64(0, doc, shift)), bit_xor(xxhash64(1, doc, shift))) AS shape"
    )
    piece_signatures = shifted_spans.groupBy("piece").agg(
        signature, F.expr("min(origin) AS start"), F.expr("min(end - shift) AS end")
    )
    first_piece = F.expr("min_by(piece, (start, end)) AS piece")
    length = F.expr("max(end) - min(start) AS length")
    merged_runs = (
        assign_run_ids(piece_signatures, "shape")
        .groupBy("shape", "run")
        .agg(first_piece, length)
    )
    joined = salted_lookup_join(shifted_spans, merged_runs, "piece", "doc")
    return joined.selectExpr(
        "piece", "shape", "doc", "shift", "start", "start + length AS end"
    )


def _extend_repeats(groups: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """Extend each repeat by up to ``reach`` bytes on each side, as long as all of its occurrences match.

    The longest common prefix of a group's contexts equals that of their lexicographic min and max, so
    the group never has to be collected.
    """

    def common_prefix_length(
        min_contexts: pa.Array, max_contexts: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                len(commonprefix(pair))
                for pair in zip(min_contexts.to_pylist(), max_contexts.to_pylist())
            ],
            pa.int32(),
        )

    spans_by_doc = groups.groupBy("doc").agg(
        F.expr("collect_list(struct(piece, start, end)) AS own")
    )
    texts_with_spans = (
        texts.join(spans_by_doc, "doc").dropDuplicates(["doc"]).drop("doc")
    )
    contexts = texts_with_spans.mapInArrow(
        partial(_extract_contexts, reach), "piece binary, before binary, after binary"
    )
    match_lengths = (
        F.arrow_udf(common_prefix_length, "int")(F.min(side), F.max(side)).alias(side)
        for side in ("before", "after")
    )
    return salted_lookup_join(
        groups, contexts.groupBy("piece").agg(*match_lengths), "piece", "doc"
    ).selectExpr(
        "* EXCEPT (start, end, before, after)",
        "start - before AS start",
        "end + after AS end",
        f"greatest(before, after) < {reach} AS is_maximal",
    )


def _extract_contexts(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``reach`` bytes of context on each side of every occurrence, with the left context reversed."""
    for batch in slice_batches(batches, "text"):
        for text, spans in zip(batch["text"].to_pylist(), batch["own"].to_pylist()):
            before = [
                text[max(span["start"] - reach, 0) : span["start"]][::-1]
                for span in spans
            ]
            after = [text[span["end"] : span["end"] + reach] for span in spans]
            yield pa.record_batch(
                {
                    "piece": [span["piece"] for span in spans],
                    "before": before,
                    "after": after,
                }
            )


def _scan(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per maximal repeat, listing its occurrences in the deduplicated segments."""
    for digests, data, offsets, is_duplicated in iter_shard_batches(batches):
        for suffix_array in build_suffix_arrays(
            data, offsets, is_duplicated, min_bytes
        ):
            for length, first, last in suffix_array.maximal_repeats(min_bytes):
                segment_ids = suffix_array.string[first:last]
                starts = suffix_array.offset[first:last].astype(np.int32)
                repeat_digests = pa.repeat(
                    xxh3_128_digest(
                        data[offsets[segment_ids[0]] + starts[0] :][:length]
                    ),
                    len(starts),
                )
                yield pa.record_batch(
                    {
                        "digest": digests.take(segment_ids),
                        "start": starts,
                        "end": starts + length,
                        "repeat": repeat_digests,
                    }
                )
