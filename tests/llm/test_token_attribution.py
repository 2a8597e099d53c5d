"""Test section token counts against brute-force attribution of the reference tokenizer's offsets."""

import pytest
from pyspark.sql import functions as F

from tastemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tastemill.llm.token_attribution import (
    ATTRIBUTION_RULES,
    SENTENCE_END,
    count_section_tokens,
)
from tastemill.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
)

FIELDS_SCHEMA = "doc_id bigint, text string, fields array<struct<name: string, start: int, end: int>>"


def brute_force_token_counts(spans, sections, rule):
    """Return each section's token count and boundary-crossing token count, computed character by character."""
    section_by_pos = {
        pos: section_idx
        for section_idx, (start, end) in enumerate(sections)
        for pos in range(start, end)
    }
    token_counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    for start, end in spans:
        char_sections = [
            section_by_pos[pos] for pos in range(start, end) if pos in section_by_pos
        ]
        for section_idx in set(char_sections):
            section_by_rule = {
                "first": char_sections[0],
                "last": char_sections[-1],
                "majority": max(char_sections, key=char_sections.count),
            }
            token_counts[section_idx] += (
                section_idx == section_by_rule[rule]
                if rule in section_by_rule
                else char_sections.count(section_idx) / len(char_sections)
            )
            crossing_counts[section_idx] += (
                char_sections.count(section_idx) < end - start
            )
    return list(zip(token_counts, crossing_counts))


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_sentence_token_counts_match_brute_force_on_edge_cases(spark, file):
    tokenizer = load_reference_tokenizer(file)
    expected = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in EDGE_CASE_DOCS:
        if not text:
            expected.append((doc_id, None, None, None, 0, 0, 0))
            continue
        spans = tokenizer.encode(text, add_special_tokens=False).offsets
        boundaries = sorted(
            {0, len(text), *(match.end() for match in SENTENCE_END.finditer(text))}
        )
        sections = list(zip(boundaries, boundaries[1:]))
        for section_idx, counts in enumerate(
            brute_force_token_counts(spans, sections, "majority")
        ):
            expected.append(
                (doc_id, section_idx, *sections[section_idx], *counts, len(spans))
            )
    counts_df = count_section_tokens(
        create_documents_df(spark, EDGE_CASE_DOCS), file, SENTENCE_END
    )
    assert collect_sorted_rows(counts_df.drop("name")) == sort_rows(expected)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_each_rule_attributes_every_token_once(spark, rule):
    text = generate_text(3, 80) + " international 東京"
    sections = [
        (start, min(start + 1 + start % 5, len(text)))
        for start in range(0, len(text), 6)
        if start % 7
    ]
    docs_df = create_local_dataframe(
        spark,
        [(1, text, [(f"f{start}", start, end) for start, end in sections[::-1]])],
        FIELDS_SCHEMA,
    )
    counts_df = count_section_tokens(docs_df, BYTE_TOKENIZER, F.col("fields"), rule)
    unattributed_row, *section_rows = collect_sorted_rows(
        counts_df, "section", "n_tokens", "n_crossing"
    )
    spans = load_reference_tokenizer(BYTE_TOKENIZER).encode(text).offsets
    assert [row[1:] for row in section_rows] == [
        pytest.approx(counts)
        for counts in brute_force_token_counts(spans, sections, rule)
    ]
    assert unattributed_row[1] + sum(row[1] for row in section_rows) == pytest.approx(
        len(spans)
    )


def test_invalid_fields_are_clipped_or_ignored(spark):
    fields = [
        ("late", 5, 99),
        ("early", -3, 7),
        ("inside", 1, 2),
        None,
        ("open", None, 4),
    ]
    docs_df = create_local_dataframe(
        spark,
        [(1, "one two three", fields), (2, "no fields", None), (3, None, fields[:1])],
        FIELDS_SCHEMA,
    )
    counts_df = count_section_tokens(docs_df, BYTE_TOKENIZER, F.col("fields"))
    assert collect_sorted_rows(
        counts_df, "doc_id", "name", "start", "end", "n_tokens"
    ) == [
        (1, "early", 0, 7, 2),
        (1, "inside", 7, 7, 0),
        (1, "late", 7, 13, 1),
        (2, None, None, None, 2),
        (3, "late", 0, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            count_section_tokens(create_documents_df(spark, []), BYTE_TOKENIZER)
        )
        == []
    )
