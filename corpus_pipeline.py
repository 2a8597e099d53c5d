"""Preprocessing pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import bpe, decontamination, repeats, simhash
from tastemill.llm.queries import WORD_TOKENIZER, toxicity_model
from tastemill.plans.staging import scratch_scope
from tastemill.sources.tables import read_table
from tastemill.sources.workspace import Workspace

INPUT_TABLES = ("documents", "labels", "benchmark")
# Remove a repeated passage if it exceeds 50 words or reaches 250 bytes (50 four-letter words plus spaces).
REPEATED_PASSAGE_WORDS = 51
REPEATED_PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the grammar-based toxicity model on the labelled documents and drop every document it flags."""
    return toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id per cluster. All texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, drop documents left empty, and recompute ``n_chars``."""
    stripped = repeats.strip_repeats(
        docs, REPEATED_PASSAGE_BYTES, min_words=REPEATED_PASSAGE_WORDS
    )
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids`` (no tokens for null text) and the SHA-256 of the decoded text."""
    tokenized = bpe.encode(docs, WORD_TOKENIZER, decoded=True)
    return tokenized.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    A stage's intermediate tables are released as soon as its output is written. With ``output_dir``, outputs are
    kept there under their stage names, and a rerun on the same input resumes after the last completed stage.
    """
    if output_dir:
        workspace = Workspace.open(spark, output_dir, resume=True)
        workspace.bind_to(*(read_table(spark, sf_dir, table) for table in INPUT_TABLES))
    else:
        workspace = Workspace.scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = workspace.store(name, partial(stage, spark, docs, sf_dir))
    return docs
