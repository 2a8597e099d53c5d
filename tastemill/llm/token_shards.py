"""Store a tokenized corpus as grammar-compressed shards that support random access.

The output directory holds two tables. ``shards`` has one row per shard of whole documents, with their
ids, their token counts and a serialized ``PairGrammar``. ``parts`` holds the starting token offset of
each partition. Spark commits both tables, so a lost executor leaves no partial shard, and ``parts`` is
written last, so incomplete output cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    packed,
    slice_batches,
)
from tastemill.llm.documents import doc_id, text_bytes
from tastemill.llm.pair_grammar import PairGrammar
from tastemill.llm.tokenizer_files import library_encoder, read_tokenizer_json

SHARD_TEXT_BYTES = 2 << 20
# Rows with the same id, including all null ids, are range-partitioned by text prefix to limit skew.
TEXT_PREFIX_BYTES = 64
SHARD_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, grammar binary"
)
# Row groups of only a few shards keep reader memory low and let lookups skip the rest of a file.
SHARD_FILE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``end_id`` and write the result to a new directory, sorted by ``doc_id``.

    A null or empty text yields only ``end_id``. Null ids sort first, ties are ordered by text, and
    duplicate rows are kept. Each shard covers about ``shard_text_bytes`` of text.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, partial(library_encoder, read_tokenizer_json(tokenizer_file))
    )
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, "text", shard_text_bytes):
            token_ids, offsets = get_encoder().by_text(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            shard = {
                "part": batch["part"][0].as_py(),
                "start_in_part": tokens_written,
                "n_tokens": len(token_ids),
                "first_doc_id": pc.min(batch["doc_id"]).as_py(),
                "last_doc_id": pc.max(batch["doc_id"]).as_py(),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets) + 1,
                "grammar": PairGrammar.compress(token_ids).to_bytes(),
            }
            tokens_written += len(token_ids)
            yield pa.RecordBatch.from_pylist([shard], schema)

    partitioned_df = docs.select(doc_id(), text_bytes()).repartitionByRange(
        "doc_id", F.substring("text", 1, TEXT_PREFIX_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    shards = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        build_shards, SHARD_SCHEMA
    )
    shards.write.options(**SHARD_FILE_OPTIONS).parquet(f"{path}/shards")

    # The unpartitioned window is small: one row per task that wrote shards.
    part_sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, token_ids`` for all documents, or those in the inclusive ``id_range``.

    ``start`` is the document's token offset in the corpus. Only the requested documents are decompressed.
    """
    shards = _read_shards_with_offsets(spark, path)
    if id_range:
        shards = shards.where(
            (F.col("last_doc_id") >= id_range[0])
            & (F.col("first_doc_id") <= id_range[1])
        )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            doc_ids, offsets = shard["doc_ids"], lengths_to_offsets(shard["doc_tokens"])
            if id_range:
                indices = [
                    i
                    for i, id_ in enumerate(doc_ids)
                    if id_ is not None and id_range[0] <= id_ <= id_range[1]
                ]
                if not indices:
                    continue
                doc_ids, offsets = (
                    doc_ids[indices[0] : indices[-1] + 1],
                    offsets[indices[0] : indices[-1] + 2],
                )
            token_ids = PairGrammar.from_bytes(shard["grammar"]).expand(
                offsets[0], offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": packed(token_ids, offsets - offsets[0]).cast(
                        pa.binary()
                    ),
                }
            )

    return shards.mapInArrow(
        decompress, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def read_tokens(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the corpus tokens in ``[start, end)`` as one ``start, token_ids`` row per overlapping shard."""
    shards = _read_shards_with_offsets(spark, path).where(
        f"greatest(start, {start}) < least(start + n_tokens, {end})"
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start = max(start - shard["start"], 0)
            local_end = min(end - shard["start"], shard["n_tokens"])
            token_ids = PairGrammar.from_bytes(shard["grammar"]).expand(
                local_start, local_end
            )
            yield pa.record_batch(
                {
                    "start": [shard["start"] + local_start],
                    "token_ids": [token_ids.tobytes()],
                }
            )

    return shards.mapInArrow(decompress, "start bigint, token_ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    joined_df = _read_shards(spark, path).join(
        spark.read.parquet(f"{path}/parts"), "part"
    )
    return joined_df.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row for batch in slice_batches(batches, "grammar") for row in batch.to_pylist()
    )
