"""Queries that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    bpe,
    chat_format,
    decontamination,
    language_model,
    learned_index,
    repeats,
    simhash,
    token_attribution,
    token_shards,
    toxicity,
)
from tastemill.llm.documents import in_fold
from tastemill.plans.staging import new_scratch_path
from tastemill.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# Folds held out of training, as (fold index, number of folds).
TOXICITY_TEST_FOLD = (1, 3)
LANGUAGE_TEST_FOLD = (2, 7)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return learned_index.nearest_neighbors(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0), k
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Count tokens per sentence, assigning a token that crosses a boundary to the sentence it overlaps most."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_attribution.count_section_tokens(
        docs, tokenizer_file, token_attribution.SENTENCE_END, "majority"
    )
    return counts.drop("name")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compressed_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write the corpus as compressed token shards, then read back each document's offset and checksum."""
    shard_dir = output_dir or new_scratch_path(spark)
    token_shards.write_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        tokenizer_file,
        END_OF_DOCUMENT,
    )
    stored_docs = token_shards.read_documents(spark, shard_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning digests of their turns and of the text included in the loss."""
    chats = chat_format.assemble_conversations(chat_format.format_segments(turns))
    loss_segments = F.filter("segments", lambda segment: segment["loss"]).getField(
        "text"
    )
    loss_text = chat_format.unescape(
        F.concat_ws("", loss_segments), chat_format.CHAT_ML.escapes
    )
    return chats.withColumns(
        {
            "turns": chat_format.parse_conversation(F.col("formatted")),
            "learned": loss_text,
        }
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n'))), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "valid",
        "first_illegal_turn",
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels outside the test fold."""
    return toxicity.ToxicityModel().fit(
        docs, labels.filter(~in_fold(*TOXICITY_TEST_FOLD))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a third of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        predicted,
        "n_clauses",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = repeats.MIN_BYTES
) -> DataFrame:
    """Remove duplicate passages of at least ``min_bytes`` and summarize the removed and remaining text per document.

    ``n_repeated`` also counts the bytes of repeated passages that are too short to be removed, which is
    common for fifty-word passages.
    """
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes, count_passages=True
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_repeated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model, holding one of seven folds out of training."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), in_fold(*LANGUAGE_TEST_FOLD)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    decoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_file, decoded=True
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
