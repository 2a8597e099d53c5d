"""Test that each pipeline stage processes the previous stage's output. All texts, including toxic ones, are synthetic."""

from string import ascii_letters

import pytest

import corpus_pipeline
from tastemill.llm.queries import WORD_TOKENIZER
from tastemill.plans.staging import materialize
from tastemill.sources.tables import create_local_dataframe
from tests.helpers import get_file_mtimes, collect_sorted_rows, stopping_at
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    token_ids_to_bytes,
    create_documents_df,
    load_reference_tokenizer,
    generate_text,
)

PASSAGE = generate_text(500, 55)
ITEM = generate_text(501, 25)
DOCS = [
    *((doc_id, generate_text(doc_id, 900)) for doc_id in range(5)),
    (10, "You pathetic idiot, I will hurt you."),
    (20, generate_text(1, 900)),
    (21, generate_text(2, 900) + " more"),
    (30, f"{generate_text(30, 70)}<{PASSAGE}"),
    (31, f"{PASSAGE}>{generate_text(31, 70)}"),
    (40, f"{generate_text(40, 50)} {ITEM} {generate_text(41, 50)}"),
    *EDGE_CASE_DOCS,
]


def write_input_tables(spark, data_dir, docs, items):
    docs_df = create_documents_df(spark, docs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    labels = [(doc_id, int(doc_id == 10)) for doc_id, _ in docs]
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    docs_df = input_df = write_input_tables(spark, tmp_path, DOCS, [(1, ITEM)])
    remaining_ids = [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
    dropped_by_stage = ([10], [20, 21, 901, 902, 907, None], [906], [40])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, dropped_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes and collect_sorted_rows(
            docs_df, "doc_id"
        ) == list(zip(remaining_ids))

    rows = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
    assert all(n_chars == (text and len(text)) for _, text, n_chars in rows)
    assert [text for doc_id, text, _ in rows if doc_id in (30, 31)] == [
        f"{generate_text(30, 70)}<",
        f">{generate_text(31, 70)}",
    ]
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    encoded_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, str(tmp_path))
    expected = {
        (doc_id, token_ids_to_bytes(reference.encode(text or "").ids))
        for doc_id, text, _ in rows
    }
    assert set(collect_sorted_rows(encoded_df, "doc_id", "token_ids")) == expected


def test_strips_repeated_passages_over_fifty_words_regardless_of_word_length(
    spark, tmp_path
):
    def make_number_text(start, count):
        return " ".join(map(str, range(start, start + count)))

    letters = " ".join(ascii_letters[:51])
    expected_by_input = {
        f"one {letters} two": "one  two",
        f"{letters}\nthree": "\nthree",
        f"{make_number_text(100, 51)} and {make_number_text(100, 51)}": " and ",
        f"so {'é ' * 60}on": "so  on",
    }
    at_threshold = [
        f"cat {make_number_text(200, 50)} sat",
        f"bat {make_number_text(200, 50)} sang",
    ]
    partial_overlaps = [
        make_number_text(300, 60),
        make_number_text(300, 45),
        make_number_text(315, 45),
    ]
    split_across_docs = [
        make_number_text(400, 55),
        f"{make_number_text(400, 30)} ",
        make_number_text(430, 25),
    ]
    unchanged = [*at_threshold, *partial_overlaps, *split_across_docs, "", None]
    docs_df = create_documents_df(
        spark, list(enumerate([*expected_by_input, *unchanged, letters]))
    )
    stripped_df = corpus_pipeline.strip_repeated_passages(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(stripped_df, "doc_id", "text") == list(
        enumerate([*expected_by_input.values(), *unchanged])
    )


def test_resume_skips_completed_stages_and_rejects_different_input(spark, tmp_path):
    data_dir, other_dir, output_dir = (
        str(tmp_path / name) for name in ("data", "other", "output")
    )
    write_input_tables(spark, data_dir, DOCS[: -len(EDGE_CASE_DOCS)], [(1, ITEM)])
    with stopping_at("suffix_array_dedup"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    completed_mtimes = get_file_mtimes(f"{output_dir}/toxicity") | get_file_mtimes(
        f"{output_dir}/simhash_near_dedup"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id"
    ) == list(zip([0, 1, 2, 3, 4, 30, 31]))
    assert (
        completed_mtimes
        and completed_mtimes.items() <= get_file_mtimes(output_dir).items()
    )

    write_input_tables(spark, other_dir, DOCS[:3], [(1, ITEM)])
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, other_dir, output_dir)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
