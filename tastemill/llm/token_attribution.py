"""Count tokens per field or section from a single encoding of the whole document.

Tokens can cross section boundaries, so encoding each section separately would count tokens that the
model never sees. Instead, each token's character span is joined to the sections it overlaps.
A document's tokens and sections are in the same row, so this join needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    expand_ranges,
    slice_batches,
)
from tastemill.llm.chunks import Chunks, CachedChunkEncoder
from tastemill.llm.documents import doc_id, text_bytes
from tastemill.llm.tokenizer_files import offset_mapper, read_tokenizer_json

SENTENCE_END = re.compile(r"[.!?\n]\s+|\n")
PARAGRAPH_END = re.compile(r"\n+")
ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")
TEXT_BYTES_PER_SLICE = 2 << 20

Spans = tuple[np.ndarray, np.ndarray]


def count_section_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sections: Column | re.Pattern = PARAGRAPH_END,
    rule: str = "majority",
) -> DataFrame:
    """Return one row per section: ``doc_id, section, name, start, end, n_tokens, n_crossing, doc_tokens``.

    ``sections`` is either a regex that matches section ends or an ``array<struct<name, start, end>>`` column
    of zero-based code point offsets. Sections are numbered by position and clipped to the text. Where sections
    overlap, the characters belong to the one that starts first. Entries with a null bound are ignored.

    A token that crosses a section's boundary is counted in its ``n_crossing`` and allocated by ``rule``:

    - ``first``, ``last``: to the first or last section that it overlaps;
    - ``majority``: to the section with the largest overlap, with ties going to the earlier one;
    - ``proportional``: fractionally, by character overlap. ``n_tokens`` is then a double.

    Tokens outside all sections are reported in a row with a null section, so ``n_tokens`` sums to ``doc_tokens``.
    A document without sections, such as one with a null or empty text, has only that row. Duplicate
    rows are counted separately.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    get_mapper = cache_per_worker(
        docs.sparkSession, partial(offset_mapper, read_tokenizer_json(tokenizer_file))
    )
    pattern = sections if isinstance(sections, re.Pattern) else None
    section_cols = [] if pattern else [_normalize_sections(sections).alias("sections")]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_SLICE):
            doc_sections = (
                _split_into_sections(pattern, batch["text"])
                if pattern
                else batch["sections"]
            )
            yield from _build_section_batches(
                batch["doc_id"],
                doc_sections,
                *_compute_token_spans(get_mapper(), batch["text"]),
                rule,
            )

    schema = (
        "doc_id bigint, section bigint, name string, start bigint, end bigint, "
        f"n_tokens {'double' if rule == 'proportional' else 'bigint'}, n_crossing bigint, doc_tokens bigint"
    )
    return docs.select(doc_id(), text_bytes(), *section_cols).mapInArrow(
        count_tokens, schema
    )


def allocate_tokens(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join sorted token spans to sorted, disjoint sections.

    Return the number of allocated tokens and the number of boundary-crossing tokens per section.
    """
    (token_start, token_end), (start, end) = tokens, sections
    first = np.searchsorted(token_end, start, "right")
    last = np.where(start < end, np.searchsorted(token_start, end), first)
    first_inside = np.clip(np.searchsorted(token_start, start), first, last)
    last_inside = np.clip(np.searchsorted(token_end, end, "right"), first_inside, last)

    leading = expand_ranges(first, first_inside - first)
    trailing = expand_ranges(last_inside, last - last_inside)
    token_idx, section_idx = np.concatenate([leading, trailing], axis=1)
    overlap = np.minimum(token_end[token_idx], end[section_idx]) - np.maximum(
        token_start[token_idx], start[section_idx]
    )
    if rule == "proportional":
        weights = overlap / np.bincount(token_idx, overlap)[token_idx]
    else:
        sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[
            rule
        ]
        order = np.lexsort((section_idx, sort_key, token_idx))
        weights = np.zeros(len(token_idx))
        weights[order[np.diff(token_idx[order], prepend=-1) > 0]] = 1
    allocated = (
        last_inside - first_inside + np.bincount(section_idx, weights, len(start))
    )
    return allocated, np.bincount(section_idx, minlength=len(start))


def _build_section_batches(
    doc_ids: pa.Array,
    sections: pa.Array,
    tokens: Spans,
    text_offsets: np.ndarray,
    doc_tokens: np.ndarray,
    rule: str,
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of per-section counts, then a batch of null-section rows for the unallocated tokens."""
    section_counts = pc.list_value_length(sections).fill_null(0).to_numpy()
    section_idx, doc_idx = expand_ranges(
        np.zeros(len(section_counts), np.int64), section_counts
    )
    start, end, name = sections.flatten().flatten()
    doc_start = text_offsets[doc_idx]
    doc_length = np.diff(text_offsets)[doc_idx]
    start = doc_start + np.clip(start.to_numpy(), 0, doc_length)
    end = np.maximum.accumulate(
        np.maximum(start, doc_start + np.clip(end.to_numpy(), 0, doc_length))
    )
    start[1:] = np.maximum(start[1:], end[:-1])

    allocated, n_crossing = allocate_tokens(tokens, (start, end), rule)
    dtype = np.float64 if rule == "proportional" else np.int64
    section_batch = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "section": section_idx,
            "name": name,
            "start": start - doc_start,
            "end": end - doc_start,
            "n_tokens": allocated.astype(dtype),
            "n_crossing": n_crossing,
            "doc_tokens": doc_tokens[doc_idx],
        }
    )
    yield section_batch

    unallocated = np.rint(
        doc_tokens - np.bincount(doc_idx, allocated, len(doc_tokens))
    ).astype(dtype)
    doc_idx = np.flatnonzero((unallocated > 0) | (section_counts == 0))
    unallocated_cols = {
        "doc_id": doc_ids.take(doc_idx),
        "n_tokens": unallocated[doc_idx],
        "n_crossing": 0 * doc_idx,
        "doc_tokens": doc_tokens[doc_idx],
    }
    yield pa.record_batch(
        {
            field.name: unallocated_cols.get(
                field.name, pa.nulls(len(doc_idx), field.type)
            )
            for field in section_batch.schema
        }
    )


def _compute_token_spans(
    mapper: CachedChunkEncoder, texts: pa.Array
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return token spans and text offsets, in characters of the concatenated texts, and each text's token count."""
    chunks = Chunks.of(texts)
    token_offsets, chunk_bounds = mapper.by_chunk(chunks)
    distinct_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
    lengths = np.array(
        [len(chunk.decode(errors="replace")) for chunk in distinct_chunks], np.int64
    )
    chunk_starts = lengths_to_offsets(lengths[chunks.codes.to_numpy()])
    base_offsets = np.repeat(chunk_starts[:-1], np.diff(chunk_bounds) // 2)
    spans = token_offsets[0::2] + base_offsets, token_offsets[1::2] + base_offsets
    return spans, chunk_starts[chunks.bounds], np.diff(chunk_bounds[chunks.bounds]) // 2


def _normalize_sections(sections: Column) -> Column:
    def cast_section(section: Column) -> Column:
        bounds = (
            section[bound].cast("bigint").alias(bound) for bound in ("start", "end")
        )
        return F.struct(*bounds, section["name"].cast("string").alias("name"))

    valid_sections = F.filter(
        sections,
        lambda section: section["start"].isNotNull() & section["end"].isNotNull(),
    )
    return F.sort_array(F.transform(valid_sections, cast_section))


def _split_into_sections(pattern: re.Pattern, texts: pa.Array) -> pa.Array:
    """Split each text into contiguous, unnamed sections after every match of ``pattern``."""
    starts, ends, counts = [], [], []
    for data in texts.to_pylist():
        text = data.decode(errors="replace")
        boundaries = list(
            dict.fromkeys(
                [0, *(match.end() for match in pattern.finditer(text)), len(text)]
            )
        )
        starts += boundaries[:-1]
        ends += boundaries[1:]
        counts.append(len(boundaries) - 1)
    columns = [
        pa.array(starts, pa.int64()),
        pa.array(ends, pa.int64()),
        pa.nulls(len(starts), pa.string()),
    ]
    sections = pa.StructArray.from_arrays(columns, ["start", "end", "name"])
    return pa.LargeListArray.from_arrays(lengths_to_offsets(counts), sections)
