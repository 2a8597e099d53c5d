"""Test that compressed token shards round-trip losslessly, for both full scans and range reads."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tastemill.llm.pair_grammar import MIN_PAIR_FREQUENCY, PairGrammar
from tastemill.llm.queries import WORD_TOKENIZER
from tastemill.llm.token_shards import read_documents, read_tokens, write_shards
from tests.helpers import collect_sorted_rows, session_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    token_ids_to_bytes,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
)

DOCS = [
    (doc_id, generate_text(doc_id, 5 * doc_id)) for doc_id in range(60, 0, -1)
] + EDGE_CASE_DOCS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shards") / "corpus")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            create_documents_df(spark, DOCS),
            path,
            WORD_TOKENIZER,
            end_id=1,
            shard_text_bytes=3000,
        )
    return path


@pytest.fixture(scope="module")
def expected():
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    start = 0
    rows = []
    for doc_id, text in sort_rows(DOCS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows.append((doc_id, start, len(ids), token_ids_to_bytes(ids)))
        start += len(ids)
    return rows


def test_documents_round_trip_in_doc_id_order(spark, folder, expected):
    assert collect_sorted_rows(read_documents(spark, folder)) == expected


def test_read_documents_filters_by_doc_id_range(spark, folder, expected):
    assert collect_sorted_rows(read_documents(spark, folder, (17, 41))) == [
        row for row in expected if row[0] in range(17, 42)
    ]


def test_read_tokens_spans_document_and_shard_boundaries(spark, folder, expected):
    start = expected[20][1] + 3
    end = expected[50][1] - 2
    chunks = collect_sorted_rows(read_tokens(spark, folder, start, end))
    assert len(chunks) > 1 and chunks[0][0] == start
    assert (
        b"".join(ids for _, ids in chunks)
        == b"".join(row[3] for row in expected)[4 * start : 4 * end]
    )


def test_skewed_doc_id_is_split_across_partitions_in_order(spark, tmp_path):
    texts = sorted(generate_text(seed, 20) for seed in range(400))
    path = str(tmp_path / "corpus")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            create_documents_df(spark, [(None, text) for text in texts[::-1]]),
            path,
            WORD_TOKENIZER,
            1,
        )
    partition_counts_df = (
        spark.read.parquet(f"{path}/shards")
        .selectExpr("part", "size(doc_ids) AS n")
        .groupBy("part")
        .sum("n")
    )
    assert max(count for _, count in collect_sorted_rows(partition_counts_df)) < 100
    encodings = load_reference_tokenizer(WORD_TOKENIZER).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [
        ids
        for _, ids in collect_sorted_rows(
            read_documents(spark, path), "start", "token_ids"
        )
    ]
    assert actual == [token_ids_to_bytes([*encoding.ids, 1]) for encoding in encodings]


def test_write_shards_raises_if_output_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(create_documents_df(spark, DOCS[:1]), folder, WORD_TOKENIZER, 1)


def test_empty_input_round_trips(spark, tmp_path):
    write_shards(
        create_documents_df(spark, []), str(tmp_path / "corpus"), WORD_TOKENIZER, 1
    )
    assert collect_sorted_rows(read_documents(spark, str(tmp_path / "corpus"))) == []


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=4), st.integers(1, 20)
        )
    ),
    st.data(),
)
def test_grammar_decompresses_any_range_losslessly(runs, data):
    ids = np.array(
        [token for pattern, repeats in runs for token in pattern * repeats], np.uint32
    )
    grammar = PairGrammar.from_bytes(PairGrammar.compress(ids).to_bytes())
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


def test_most_frequent_overlapping_pair_is_merged_first():
    ids = [token for separator in range(10, 20) for token in (1, 2, 3, separator)] + [
        2,
        3,
        30,
        2,
        3,
    ]
    grammar = PairGrammar.compress(np.array(ids))
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, grammar.terminals, 3),
    ]


def test_repeated_sequence_compresses_to_near_single_copy_size():
    ids = np.tile(np.random.default_rng(0).integers(50_000, size=500), 200)
    assert len(PairGrammar.compress(ids).to_bytes()) < 4000


def max_non_overlapping_pair_count(sequence):
    pair_counts, last_pos = Counter(), {}
    for pos, pair in enumerate(pairwise(sequence.tolist())):
        if last_pos.get(pair) != pos - 1:
            pair_counts[pair], last_pos[pair] = pair_counts[pair] + 1, pos
    return max(pair_counts.values(), default=0)


def test_sparsely_repeated_passage_compresses_to_one_symbol():
    passage = np.arange(500)
    fillers = np.arange(1000, 201_000).reshape(MIN_PAIR_FREQUENCY, -1)
    ids = np.concatenate([part for filler in fillers for part in (filler, passage)])
    grammar = PairGrammar.compress(ids)
    assert len(grammar.sequence) == fillers.size + MIN_PAIR_FREQUENCY
    assert (grammar.expand(0, len(ids)) == ids).all()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 9)),
        max_size=40,
    )
)
def test_remaining_pairs_are_below_min_frequency(runs):
    ids = np.array(
        [token for pattern, repeats in runs for token in pattern * repeats], np.uint32
    )
    assert (
        max_non_overlapping_pair_count(PairGrammar.compress(ids).sequence)
        < MIN_PAIR_FREQUENCY
    )


def test_long_sequences_with_large_vocabulary_round_trip():
    ids = np.tile(np.array([2**23, 5, 2**23 - 1], np.uint32), 100_000)
    assert (PairGrammar.compress(ids).expand(0, len(ids)) == ids).all()
