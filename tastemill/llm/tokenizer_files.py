"""Helpers for tokenizer definitions in the ``tokenizers`` JSON format and for token id columns.

Token ids are packed into one binary value per document, four little-endian bytes per id.
"""

from __future__ import annotations

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tastemill.llm.batches import to_values_and_offsets, packed
from tastemill.llm.chunks import CachedChunkEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Delimits chunks that are encoded in a single call. It spans three words, so no chunk can contain it.
SEPARATOR = "< | >"
PLAIN_WORD = r"\A[ \n][A-Za-z]+\z"
SPACING_PROBE = "One of the  words,\tit's 12 34.\n\nIn a line:\n    end \n"


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition from a path or a file name under ``$TOKENIZER_DIR``.

    Only the driver needs the file. Each distinct word is encoded once, so the tokenizer must not merge across
    the whitespace before a word. Raises ``ValueError`` if it does so on a probe text.
    """
    definition = (Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / path).read_text(
        encoding="utf-8"
    )
    chunked_ids, _ = library_encoder(definition).by_text(pa.array([SPACING_PROBE]))
    if (
        chunked_ids.tolist()
        != load_tokenizer(definition)
        .encode(SPACING_PROBE, add_special_tokens=False)
        .ids
    ):
        raise ValueError(f"The tokens of {path} reach across words")
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_encoder(definition: str) -> CachedChunkEncoder:
    """Build an encoder that produces the same ids as ``tokenizers``, without adding special tokens."""
    tokenizer = _configure_separator(load_tokenizer(definition))
    word_end_mask = _get_word_end_mask(tokenizer)

    def encode(text: str) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")

    def encode_delimited(chunks: list[str]) -> np.ndarray:
        ids = encode(SEPARATOR.join([*chunks, ""]))
        separators = np.flatnonzero(ids == ids[-1:])
        return packed(np.delete(ids, separators), _bounds_between(separators)).to_numpy(
            zero_copy_only=False
        )

    def encode_plain(words: list[str]) -> np.ndarray:
        """Split plain words on their end-of-word tokens, since a separator costs about as much to encode as a word."""
        ids = encode("".join(words))
        offsets = np.insert(np.flatnonzero(word_end_mask[ids]) + 1, 0, 0)
        return (
            packed(ids, offsets).to_numpy(zero_copy_only=False)
            if len(offsets) == len(words) + 1
            else encode_delimited(words)
        )

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        if word_end_mask is None:
            return encode_delimited(chunks).tolist()
        is_plain = pc.match_substring_regex(
            pa.array(chunks, pa.string()), PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        texts = np.array(chunks, object)
        encoded = np.empty(len(chunks), object)
        encoded[is_plain], encoded[~is_plain] = encode_plain(
            texts[is_plain].tolist()
        ), encode_delimited(texts[~is_plain].tolist())
        return encoded.tolist()

    return CachedChunkEncoder(encode_chunks)


def offset_mapper(definition: str) -> CachedChunkEncoder:
    """Build an encoder that maps a chunk to its tokens' start and end offsets. Special tokens count as plain text."""
    tokenizer = _configure_separator(load_tokenizer(definition))
    tokenizer.encode_special_tokens = True

    def compute_token_spans(chunks: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            SEPARATOR.join([*chunks, ""]), add_special_tokens=False
        )
        ids = np.array(encoding.ids)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), "<u4").reshape(-1, 2)
        separators = np.flatnonzero(ids == ids[-1])
        offsets = _bounds_between(separators)
        chunk_starts = np.repeat(
            np.insert(spans[separators[:-1], 1], 0, 0), np.diff(offsets)
        )
        spans = np.delete(spans, separators, axis=0) - chunk_starts[:, None]
        return (
            packed(spans.ravel(), 2 * offsets).to_numpy(zero_copy_only=False).tolist()
        )

    return CachedChunkEncoder(compute_token_spans, answer_bytes=65)


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Convert packed token ids to ``array<int>``. Null becomes an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        ids, offsets = to_values_and_offsets(values, "<i4")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    return F.arrow_udf(unpack, "array<int>")(token_ids)


def _configure_separator(tokenizer: Tokenizer) -> Tokenizer:
    tokenizer.add_tokens([AddedToken(SEPARATOR, normalized=False)])
    return tokenizer


def _get_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of the token ids that end a word, or None unless the vocabulary marks every plain word's end."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    if any(letter + suffix not in vocabulary for letter in string.ascii_letters):
        return None
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return mask


def _bounds_between(separators: np.ndarray) -> np.ndarray:
    """Convert the positions of trailing separators to chunk offsets in the tokens with the separators removed."""
    return np.insert(separators - np.arange(len(separators)), 0, 0)
