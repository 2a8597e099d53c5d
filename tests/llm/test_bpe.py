"""Test that speculative BPE encodes and decodes identically to the tokenizers library."""

import json
import random
from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import bpe, chunks
from tastemill.llm.batches import lengths_to_offsets
from tastemill.llm.chunks import CachedChunkEncoder
from tastemill.llm.merge_table import MergeTable
from tastemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tastemill.llm.tokenizer_files import (
    unpack_token_ids,
    library_encoder,
    read_tokenizer_json,
)
from tastemill.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    token_ids_to_bytes,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "'s",
    "'",
    "a",
    "the",
    "É",
    "́",
    "7",
    "<|endoftext|>",
    "< | >",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def file(request):
    return request.param


@pytest.fixture(scope="module")
def tools(file):
    tokenizer_json = read_tokenizer_json(file)
    return (
        load_reference_tokenizer(file),
        bpe.SpeculativeEncoder(tokenizer_json),
        library_encoder(tokenizer_json),
    )


def test_encode_and_decode_match_reference_on_edge_cases(spark, file, tools):
    reference = tools[0]
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    expected = [
        (doc_id, len(ids), ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_DOCS), file), file
    )
    assert collect_sorted_rows(
        bpe.encode(create_documents_df(spark, EDGE_CASE_DOCS), file, decoded=True)
    ) == collect_sorted_rows(decoded_df)
    assert collect_sorted_rows(
        decoded_df.withColumn("token_ids", unpack_token_ids("token_ids"))
    ) == sort_rows(expected)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_token_ids_match_reference_for_arbitrary_text(tools, texts):
    reference, speculative, word_encoder = tools
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in (CachedChunkEncoder(speculative), word_encoder):
        ids, offsets = encoder.by_text(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_falls_back_to_merge_only_for_mispredicted_words(tools):
    reference, speculative, _ = tools
    words = sorted(
        {
            word
            for word in generate_text(1, 2000).split()
            if word.isascii() and word.isalpha() and word.islower()
        }
    )
    symbols, offsets = speculative.symbols(words)
    tokens, starts = speculative.table.propose(symbols, offsets)
    proposals = np.split(tokens, np.searchsorted(starts, offsets[1:-1]))
    num_mispredicted = sum(
        proposal.tolist() != reference.encode(word).ids
        for word, proposal in zip(words, proposals)
    )
    with mock.patch.object(
        speculative.table, "merge", wraps=speculative.table.merge
    ) as merge_spy:
        speculative.table.encode(symbols, offsets)
    assert 0 < merge_spy.call_count == num_mispredicted < len(words)


@pytest.mark.parametrize("seed", range(20))
def test_speculative_encoding_matches_merge_for_random_vocabularies(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 12:
        left = rng.randrange(len(vocab))
        right = rng.randrange(len(vocab))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    table = MergeTable(merges, len(vocab))
    words = [
        list(word) for length in range(1, 9) for word in product((0, 1), repeat=length)
    ]
    encoded = table.encode(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    assert encoded == [token_ids_to_bytes(table.merge(word)) for word in words]


def test_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_SLOTS", 50)
    encoder = CachedChunkEncoder(
        lambda pieces: [piece.encode() for piece in pieces], "u1"
    )
    for seed in range(10):
        text = " ".join(
            [generate_text(seed % 3, 60), *("\0" * length for length in range(40))]
        )
        assert encoder.by_text(pa.array([text]))[0].tobytes() == text.encode()
    assert len(encoder.cache) == 50


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = create_local_dataframe(
        spark,
        [(1, None), (2, token_ids_to_bytes([2**31, 320, 60_000]))],
        "doc_id int, token_ids binary",
    )
    assert collect_sorted_rows(
        bpe.decode(encoded_df, WORD_TOKENIZER), "doc_id", "decoded"
    ) == [(1, ""), (2, "a</w>")]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            bpe.decode(
                bpe.encode(create_documents_df(spark, []), WORD_TOKENIZER),
                WORD_TOKENIZER,
            )
        )
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(read_tokenizer_json(BYTE_TOKENIZER))
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "other.json"))
