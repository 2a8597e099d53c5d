"""Score documents with a hidden Markov language model trained on the corpus itself.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. Only the
most frequent tokens get a dedicated symbol, which bounds the broadcast size. All other tokens share one
rare-word symbol, whose probability is split among them using exact counts joined from a table. Every
token in the corpus is therefore counted, and the vocabulary size is unlimited.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import (
    lengths_to_offsets,
    to_values_and_offsets,
    map_column,
    packed,
    expand_ranges,
    slice_batches,
)
from tastemill.llm.documents import doc_id, text_bytes
from tastemill.llm.hidden_markov import HiddenMarkovModel
from tastemill.plans.joins import lookup_join
from tastemill.plans.staging import materialize

NUM_STATES = 8
NUM_ITERATIONS = 4
MAX_VOCAB_SYMBOLS = 1 << 17
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
# Training splits texts into chunks of this many tokens so that memory usage is independent of text length.
TRAINING_SEQUENCE_LENGTH = 512
TOKENS_PER_TRAINING_TASK = 8_000_000
SYMBOL_BYTES_PER_STEP = 1 << 20
SELF_TRANSITION_PROBABILITY = 0.95


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts (``word, count``), along with their totals and the most frequent words."""

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: pa.Array
    frequent_counts: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame, own_symbols: int) -> Vocabulary:
        partial_counts_df = texts_df.select("text").mapInArrow(
            _count_tokens, "word string, count bigint"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        num_tokens, num_distinct = counts_df.selectExpr(
            "nvl(sum(count), 0)", "count(*)"
        ).first()
        # Derive a minimum count from the histogram so that the top-k merge only has to handle candidate words.
        histogram = (
            counts_df.groupBy("count")
            .agg(F.count("*"))
            .orderBy(F.desc("count"))
            .limit(own_symbols)
            .toArrow()
        )
        count_values, num_words = (column.to_numpy() for column in histogram.columns)
        min_count = int(
            count_values[np.cumsum(num_words) >= own_symbols].max(initial=0)
        )
        top = (
            counts_df.filter(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "word")
            .limit(own_symbols)
            .toArrow()
        )
        return cls(
            counts_df,
            num_tokens,
            num_distinct,
            top["word"].combine_chunks(),
            top["count"].to_numpy(),
        )

    @property
    def pseudo_counts(self) -> np.ndarray:
        """Add-one pseudo-counts per symbol. The last symbol gets one per rare word, plus one for unknown words."""
        return np.append(
            np.ones(len(self.frequent)), self.distinct - len(self.frequent) + 1
        )

    @property
    def shared_mass(self) -> float:
        """Total count of the shared rare-word symbol, including its pseudo-count."""
        return self.tokens - self.frequent_counts.sum() + self.pseudo_counts[-1]


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    states: int = NUM_STATES,
    iterations: int = NUM_ITERATIONS,
    own_symbols: int = MAX_VOCAB_SYMBOLS,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row, including duplicates.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``. ``score`` is
    the text's log10 probability under the HMM, and ``base_score`` is the same under an add-one unigram model.
    Null or empty text contains only the end token. With no training rows, all tokens are unknown and score 0.
    """
    texts_df = docs_df.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_bytes()
    )
    vocabulary = Vocabulary.of(texts_df.filter("NOT held_out"), own_symbols)
    encoded_df = materialize(
        encode(texts_df, vocabulary).withColumn("row", F.monotonically_increasing_id())
    )
    model = train(encoded_df.filter("NOT held_out"), vocabulary, states, iterations)
    matrix_bc = docs_df.sparkSession.sparkContext.broadcast(model.matrix)

    def score_batch(symbols: pa.Array) -> list:
        return [
            HiddenMarkovModel(matrix_bc.value).log10_likelihoods(
                *to_values_and_offsets(symbols, "<u4")
            )
        ]

    # Sort by length so that texts of similar length are batched together in the forward pass.
    sorted_df = encoded_df.drop("rare").sortWithinPartitions("n_tokens")
    scored_df = map_column(
        sorted_df,
        "symbols",
        score_batch,
        "symbol_score double",
        size=2 * SYMBOL_BYTES_PER_STEP,
    )
    rare = (
        encoded_df.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("row")
    )
    rare = rare.agg(
        F.count("*").alias("rare_known"), F.expr("sum(log10(count + 1)) AS rare_logs")
    )
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return (
        lookup_join(scored_df, rare, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_tokens - n_rare + rare_known AS n_known",
            f"{vocabulary.tokens}L AS train_tokens",
            f"frequent_logs + rare_logs - n_tokens * {log_total!r}D AS base_score",
            f"symbol_score + rare_logs - n_rare * {math.log10(vocabulary.shared_mass)!r}D AS score",
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


def encode(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with packed ``symbols``, ``rare`` words, token counts and summed frequent-word log counts."""
    vocab_bc = texts_df.sparkSession.sparkContext.broadcast(
        (vocabulary.frequent, vocabulary.frequent_counts)
    )

    def encode_batch(texts: pa.Array) -> tuple:
        frequent_words, counts = vocab_bc.value
        words, codes, offsets = _tokenize(texts)
        symbols = (
            pc.index_in(words, frequent_words)
            .fill_null(len(frequent_words))
            .to_numpy()
            .astype("<u4")[codes]
        )
        log_count_sums = np.add.reduceat(
            np.log10(np.append(counts, 0) + 1)[symbols], offsets[:-1]
        )
        rare_positions = np.flatnonzero(symbols == len(frequent_words))
        rare_offsets = np.searchsorted(rare_positions, offsets)
        rare_words = pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), words.take(codes[rare_positions])
        )
        return (
            np.diff(offsets),
            np.diff(rare_offsets),
            log_count_sums,
            packed(symbols, offsets),
            rare_words,
        )

    schema = "n_tokens bigint, n_rare bigint, frequent_logs double, symbols binary, rare array<string>"
    return map_column(texts_df, "text", encode_batch, schema)


def train(
    encoded_df: DataFrame, vocabulary: Vocabulary, states: int, iterations: int
) -> HiddenMarkovModel:
    """Train with Baum-Welch, summing expected counts across partitions and renormalizing in each iteration.

    The model is initialized by assigning each chunk of text to a single state based on its most common word
    (by corpus frequency), which tends to separate languages and genres.
    """
    sc = encoded_df.sparkSession.sparkContext
    num_tasks = max(
        sc.defaultParallelism, vocabulary.tokens // TOKENS_PER_TRAINING_TASK
    )
    symbols = encoded_df.select("symbols").coalesce(num_tasks)
    shape = (1 + states + len(vocabulary.pseudo_counts), states)
    model = _sum_counts(symbols, shape, _add_initial_counts).normalized(
        vocabulary.pseudo_counts
    )
    model.moves[:] = (
        SELF_TRANSITION_PROBABILITY * np.eye(states)
        + (1 - SELF_TRANSITION_PROBABILITY) / states
    )
    for _ in range(iterations):
        matrix_bc = sc.broadcast(model.matrix.astype(np.float32))
        counts = _sum_counts(
            symbols,
            shape,
            lambda *args: HiddenMarkovModel(matrix_bc.value).add_expected_counts(*args),
        )
        model = counts.normalized(vocabulary.pseudo_counts)
        matrix_bc.destroy()
    return model


def _sum_counts(
    symbols: DataFrame, shape: tuple[int, int], add: Callable[..., None]
) -> HiddenMarkovModel:
    """Accumulate one count matrix per partition using ``add``, then sum the matrices by row in a shuffle."""
    columns = [f"state_{state}" for state in range(shape[1])]
    schema = ", ".join(["row int", *(f"{column} float" for column in columns)])
    totals_df = (
        symbols.mapInArrow(partial(_count_partition, shape, add, columns), schema)
        .groupBy("row")
        .sum(*columns)
    )
    rows, *values = (column.to_numpy() for column in totals_df.toArrow().columns)
    matrix = np.zeros(shape)
    matrix[rows] = np.column_stack(values)
    return HiddenMarkovModel(matrix)


def _count_partition(
    shape: tuple[int, int],
    add: Callable[..., None],
    columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = HiddenMarkovModel(np.zeros(shape, order="F"))
    for batch in slice_batches(batches, "symbols", SYMBOL_BYTES_PER_STEP):
        symbols, offsets = to_values_and_offsets(batch["symbols"], "<u4")
        chunk_idx, text_idx = expand_ranges(
            np.zeros(len(batch), np.int64),
            -(-np.diff(offsets) // TRAINING_SEQUENCE_LENGTH),
        )
        add(
            symbols,
            np.append(
                offsets[text_idx] + chunk_idx * TRAINING_SEQUENCE_LENGTH, len(symbols)
            ),
            counts,
        )
    rows = np.flatnonzero(counts.matrix.any(axis=1)).astype(np.int32)
    yield pa.record_batch(
        [rows, *counts.matrix[rows].T.astype(np.float32, order="C")], ["row", *columns]
    )


def _add_initial_counts(
    symbols: np.ndarray, bounds: np.ndarray, counts: HiddenMarkovModel
) -> None:
    token_states = np.repeat(
        np.minimum.reduceat(symbols, bounds[:-1]) % counts.states, np.diff(bounds)
    )
    flat_counts = np.bincount(
        symbols.astype(np.intp) * counts.states + token_states,
        minlength=counts.emissions.size,
    )
    counts.emissions[:] += flat_counts.reshape(counts.emissions.shape)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words, codes, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": words, "count": np.bincount(codes, minlength=len(words))}
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the distinct tokens, each token's dictionary code, and the per-text offsets."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    # Splitting can leave empty strings at either end of a text. Drop them, then append one as the end token.
    encoded = pa.concat_arrays(
        [pa.array([END_TOKEN]), token_lists.flatten()]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()[1:]
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(codes == 0), offsets)
    return (
        encoded.dictionary,
        np.insert(codes[codes != 0], offsets[1:], 0),
        offsets + np.arange(len(offsets)),
    )
