"""Byte-pair encoding and decoding of whole documents, with token ids matching the ``tokenizers`` library.

Encoding and decoding each run in a single pass with no shuffle. The library is used only for normalization
and pre-tokenization; ``merge_table`` applies the merges.
"""

from __future__ import annotations

import json
import re
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import (
    lengths_to_offsets,
    to_values_and_offsets,
    map_column,
    cache_per_worker,
    packed,
)
from tastemill.llm.chunks import CachedChunkEncoder
from tastemill.llm.documents import doc_id, text_bytes
from tastemill.llm.merge_table import MergeTable
from tastemill.llm.tokenizer_files import load_tokenizer, read_tokenizer_json

# Byte-level vocabularies map these bytes to themselves and all other bytes to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
TEXT_BYTES_PER_SLICE = 1 << 20
UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_file: str, *, decoded: bool = False) -> DataFrame:
    """Tokenize documents and return ``doc_id, n_tokens, token_ids`` for every row, including duplicates.

    Null or empty text produces no tokens. Special tokens are not added, but any that appear literally in
    the text are mapped to their ids. The tokenizer must be a byte-level BPE, with or without an end-of-word
    suffix. If ``decoded`` is set, the same pass also adds the column that ``decode`` produces.
    """
    spark = docs.sparkSession
    definition = _load_validated_definition(tokenizer_file)
    get_codecs = cache_per_worker(
        spark,
        lambda: (
            CachedChunkEncoder(SpeculativeEncoder(definition)),
            Decoder(definition),
        ),
    )

    def encode_batch(texts: pa.Array) -> list:
        encoder, decoder = get_codecs()
        ids, offsets = encoder.by_text(texts)
        token_ids = packed(ids, offsets)
        return [np.diff(offsets), token_ids, *([decoder(token_ids)] if decoded else [])]

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if decoded else ""
    )
    return map_column(
        docs.select(doc_id(), text_bytes()),
        "text",
        encode_batch,
        schema,
        size=TEXT_BYTES_PER_SLICE,
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null ids decode to an empty string.

    As in ``tokenizers``, unknown ids are skipped, and tokens are joined with spaces if the tokenizer has no decoder.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession,
        partial(Decoder, _load_validated_definition(tokenizer_file)),
    )
    ids_df = encoded.drop("decoded").withColumn(
        "token_ids", F.coalesce("token_ids", F.lit(b""))
    )
    return map_column(
        ids_df,
        "token_ids",
        lambda values: [get_decoder()(values)],
        "decoded string",
        keep=True,
    )


class SpeculativeEncoder:
    """Encodes text chunks as packed token ids."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.table = MergeTable(merges, max(vocabulary.values()) + 1)
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

        self.inner_id, self.final_id = np.zeros(
            (2, ord(max(CHAR_TO_BYTE)) + 1), np.int64
        )
        for char in CHAR_TO_BYTE:
            self.inner_id[ord(char)], self.final_id[ord(char)] = (
                vocabulary[char],
                vocabulary[char + word_suffix],
            )

        self.special = {
            token["content"]: token["id"].to_bytes(4, "little")
            for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self.around_special = re.compile(f"({special_pattern or '(?!)'})").split

    def __call__(self, chunks: list[str]) -> list[bytes]:
        pieces_by_chunk = [self._pieces(chunk) for chunk in chunks]
        words = list(
            {
                piece: None
                for pieces in pieces_by_chunk
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        ids_by_word = dict(zip(words, self.table.encode(*self.symbols(words))))
        return [
            b"".join([ids_by_word.get(piece, piece) for piece in pieces])
            for pieces in pieces_by_chunk
        ]

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbol ids and per-word offsets for words in the byte-level alphabet."""
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self.inner_id[code_points]
        symbols[offsets[1:] - 1] = self.final_id[code_points[offsets[1:] - 1]]
        return symbols, offsets

    def _pieces(self, chunk: str) -> list[str | bytes]:
        """Pre-tokenize a chunk into words in the byte-level alphabet and packed special token ids."""
        pieces: list[str | bytes] = []
        parts = iter(self.around_special(chunk))
        for plain_text in parts:
            pieces += [
                word for word, _ in self.split(self.normalize(plain_text)) if word
            ]
            pieces += [self.special[token] for token in islice(parts, 1)]
        return pieces


class Decoder:
    """Decodes packed token ids into text."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.byte_level = config["decoder"] is not None
        bytes_by_id = {
            token_id: self._bytes_of(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.tokens = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )
        self.is_known = self.tokens.is_valid().to_numpy(zero_copy_only=False)

    def __call__(self, token_ids: pa.Array) -> pa.Array | list[str]:
        ids, offsets = to_values_and_offsets(token_ids, "<u4")
        unknown_indices = np.flatnonzero(~self.is_known.take(ids, mode="clip"))
        ids = np.delete(ids, unknown_indices)
        offsets = offsets - np.searchsorted(unknown_indices, offsets)
        separator = pa.scalar(b"" if self.byte_level else b" ", pa.large_binary())
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self.tokens.take(ids)), separator
        )
        return (
            [text.decode(errors="replace") for text in texts.to_pylist()]
            if self.byte_level
            else texts
        )

    def _bytes_of(self, token: str) -> bytes:
        return (
            bytes(map(CHAR_TO_BYTE.get, token)) if self.byte_level else token.encode()
        )


def _load_validated_definition(tokenizer_file: str) -> str:
    definition = read_tokenizer_json(tokenizer_file)
    config = json.loads(definition)
    model = config["model"]
    decoder = config["decoder"]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (decoder is not None and decoder["type"] != "ByteLevel")
        or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition
