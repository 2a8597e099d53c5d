"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tastemill.llm.tokenizer_files import load_tokenizer, read_tokenizer_json
from tastemill.sources.tables import create_local_dataframe

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu zé ñu öl".split()
)
# Extra input columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = "doc row spans score weight fingerprint component salt words held_out token_ids part section".split()

Doc = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", ".", ".\nAnd"])
        for word in words
    )


EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "One"),
    (904, "ΟΔΟΣ İstanbul é ǅ ﬁ 東京　タワー 👩‍👩‍👧 a  b  c \x00\x1c\x85 d"),
    (
        905,
        "it's <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> < | > WE'LL 2024  \n\n  end ",
    ),
    (906, "x" * 3000),
    (907, "same row twice"),
    (907, "same row twice"),
    (908, "one id, first text"),
    (908, "one id and quite another text"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), generate_text(77, 30_000)),
]


def create_documents_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    df = create_local_dataframe(spark, docs, "doc_id bigint, text string").coalesce(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def sort_rows(records) -> list[tuple]:
    """Sort records in the same order as ``helpers.collect_sorted_rows``."""
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def load_reference_tokenizer(tokenizer_file: str):
    return load_tokenizer(read_tokenizer_json(tokenizer_file))


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
