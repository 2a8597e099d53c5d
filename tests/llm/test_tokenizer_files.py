from __future__ import annotations

from unittest import mock

import pyarrow as pa
import pytest

from tastemill.llm import tokenizer_files
from tastemill.llm.queries import WORD_TOKENIZER


@pytest.mark.parametrize(
    ("text", "separators"),
    [
        (" Only plain\nunbreakableish words", 0),
        ("It's a café for 12 <|endoftext|> of us", 4),
    ],
)
def test_plain_words_are_encoded_without_separators(text, separators):
    tokenizer_json = tokenizer_files.read_tokenizer_json(WORD_TOKENIZER)
    with mock.patch.object(
        tokenizer_files, "_bounds_between", side_effect=tokenizer_files._bounds_between
    ) as bounds_spy:
        ids, _ = tokenizer_files.library_encoder(tokenizer_json).by_text(
            pa.array([text])
        )
    assert (
        ids.tolist()
        == tokenizer_files.load_tokenizer(tokenizer_json)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert sum(len(call.args[0]) for call in bounds_spy.call_args_list) == separators
