"""Test the HMM forward-backward algorithm against path enumeration, and document scores against direct counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.batches import lengths_to_offsets
from tastemill.llm.documents import in_fold
from tastemill.llm.hidden_markov import HiddenMarkovModel
from tastemill.llm.language_model import score_documents
from tastemill.llm.queries_sql import UNIGRAM_SCORES
from tastemill.plans.staging import materialize
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
)

MODEL = HiddenMarkovModel(
    np.random.default_rng(0).random((1 + 3 + 4, 3)) * 9
).normalized(np.ones(4))
SEQUENCES = [[2, 0], [1], [3, 3, 0, 1, 2], [0, 1, 1], [2, 2]]
DOCS = [
    (doc_id, generate_text(doc_id, 10 * doc_id)) for doc_id in range(40)
] + EDGE_CASE_DOCS


def enumerate_state_paths(sequence):
    for path in product(range(MODEL.states), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.moves[transition] for transition in pairwise(path)
        )
        yield path, MODEL.initial[path[0]] * transition_prob * math.prod(
            MODEL.emissions[emission] for emission in zip(sequence, path)
        )


def flatten_sequences(sequences):
    return np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))


def test_forward_algorithm_matches_path_enumeration():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    np.testing.assert_allclose(
        MODEL.log10_likelihoods(*flatten_sequences(SEQUENCES)), expected
    )


def test_expected_counts_match_path_enumeration():
    actual, expected = (
        HiddenMarkovModel(np.zeros_like(MODEL.matrix)) for _ in range(2)
    )
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            expected.initial[path[0]] += prob / likelihood
            np.add.at(
                expected.moves, (list(path[:-1]), list(path[1:])), prob / likelihood
            )
            np.add.at(expected.emissions, (sequence, path), prob / likelihood)
    MODEL.add_expected_counts(*flatten_sequences(SEQUENCES), actual)
    np.testing.assert_allclose(actual.matrix, expected.matrix)


def test_single_state_model_matches_unigram_scores_for_rare_and_frequent_words(spark):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in DOCS
    ]
    held_out_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in DOCS
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens, is_held_out in zip(DOCS, tokenized_docs, held_out_mask):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
                base_score,
            )
        )
    scored_df = score_documents(
        create_documents_df(spark, DOCS),
        in_fold(2, 7),
        states=1,
        iterations=1,
        own_symbols=30,
    )
    assert collect_sorted_rows(scored_df.drop("perplexity")) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_scores_do_not_depend_on_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            score_documents(
                create_documents_df(spark, DOCS[:40]).repartition(num_partitions),
                F.lit(False),
                iterations=2,
            )
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == [
        pytest.approx(row, rel=1e-5) for row in multi_partition_rows
    ]


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored_df = materialize(queries.language_model_scores(spark, medium_dir))
    assert_same_rows(
        scored_df.drop("score", "perplexity"), run_sql(UNIGRAM_SCORES, medium_dir)
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.2
    )


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS[:4]])
def test_all_tokens_are_unknown_without_training_rows(spark, docs):
    scored_df = score_documents(
        create_documents_df(spark, docs), F.lit(True), iterations=1
    )
    assert collect_sorted_rows(scored_df, "n_known", "base_score", "score") == [
        pytest.approx((0, 0, 0))
    ] * len(docs)
