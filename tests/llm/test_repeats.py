"""Test repeat removal against brute-force window counts, and the interval scan against enumerated maximal repeats."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.batches import lengths_to_offsets
from tastemill.llm.repeat_groups import find_repeat_groups
from tastemill.llm.repeats import remove_repeats, strip_repeats
from tastemill.llm.suffix_intervals import build_suffix_arrays
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
)

REPEATED_PASSAGE = generate_text(1000, 90)


def brute_force_remove_repeats(docs, window_size):
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        hash(text[pos : pos + window_size])
        for text in texts
        for pos in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            if counts[hash(text[pos : pos + window_size])] > 1:
                removed[pos : pos + window_size] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(text), list(map(tuple, spans.tolist())), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def test_removes_all_occurrences_of_repeated_passages(spark):
    ascii_text = generate_text(5, 200).encode("ascii", "ignore").decode()
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 3 * doc_id)} {REPEATED_PASSAGE} {generate_text(50 + doc_id, 40)}",
        )
        for doc_id in range(10, 30)
    ]
    docs += [(1, f"<{ascii_text[:400]}>"), (2, f"[{ascii_text[:400]}]")]
    docs += [(3, f"<{ascii_text[-399:]}>"), (4, f"[{ascii_text[-399:]}]")]
    docs += [
        (5, f"{generate_text(6, 80)} and again {generate_text(6, 80)}"),
        (6, generate_text(7, 99)),
        (6, generate_text(7, 99)),
        (None, REPEATED_PASSAGE),
    ]
    docs += [
        (7, generate_text(8, 200)[:300]),
        (8, generate_text(8, 200)[300:600]),
        (9, generate_text(8, 200)),
        (31, "ab" * 201),
    ]
    docs += [(32, f"{generate_text(9, 160_000)}{REPEATED_PASSAGE}"), *EDGE_CASE_DOCS]
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, docs))
    ) == sort_rows(brute_force_remove_repeats(docs, 400))


def test_splitting_skewed_anchors_preserves_results(spark):
    rng = random.Random(4)
    mutated_texts = [
        "".join(
            rng.choice("ab") if rng.random() < 0.04 else char
            for char in REPEATED_PASSAGE[:300]
        )
        for _ in range(80)
    ]
    docs = list(enumerate(mutated_texts + mutated_texts[:5]))
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, docs), 48, shard_segments=3)
    ) == sort_rows(brute_force_remove_repeats(docs, 48))


def test_repeat_groups_list_all_occurrences_at_full_length(spark):
    full_length = len(REPEATED_PASSAGE.encode())
    prefix_length = len(REPEATED_PASSAGE[:30].encode())
    docs = [
        (1, f"<{REPEATED_PASSAGE}>"),
        (2, f"(({REPEATED_PASSAGE}){REPEATED_PASSAGE}"),
        (3, REPEATED_PASSAGE),
        (4, f"{REPEATED_PASSAGE[:30]}!"),
    ]
    groups = defaultdict(list)
    for repeat_id, *occurrence in collect_sorted_rows(
        find_repeat_groups(create_documents_df(spark, docs), 30)
    ):
        groups[repeat_id].append(tuple(occurrence))
    starts = [(1, 1), (2, 2), (2, full_length + 3), (3, 0)]
    assert sorted(groups.values()) == [
        [(doc_id, start, start + prefix_length) for doc_id, start in [*starts, (4, 0)]],
        [(doc_id, start, start + full_length) for doc_id, start in starts],
    ]


def test_strip_repeats_preserves_utf8_boundaries_and_unaffected_rows(spark):
    # These characters share their first or last byte in UTF-8.
    docs_df = create_documents_df(
        spark,
        [
            (1, f"aé{REPEATED_PASSAGE}éb"),
            (2, f"cĩ{REPEATED_PASSAGE}èd"),
            (3, REPEATED_PASSAGE),
            (4, None),
            (5, ""),
            (6, "x"),
        ],
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(stripped_df, "doc_id", "text") == [
        (1, "aééb"),
        (2, "cĩèd"),
        (4, None),
        (5, ""),
        (6, "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeats(create_documents_df(spark, []))) == []


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=12), st.booleans()), min_size=1
    ),
    st.integers(1, 4),
)
def test_interval_scan_finds_exactly_the_maximal_repeats(strings, min_length):
    contexts = defaultdict(list)
    occurrences = defaultdict(set)
    for string_idx, (text, is_duplicated) in enumerate(strings):
        for copy_idx in range(1 + is_duplicated):
            padded = [(string_idx, copy_idx), *text, (string_idx, copy_idx)]
            for start in range(len(text)):
                for end in range(start + min_length, len(text) + 1):
                    contexts[text[start:end]].append((padded[start], padded[end + 1]))
                    occurrences[text[start:end]].add((string_idx, start))
    expected = {
        text: occurrences[text]
        for text in occurrences
        if all(len(set(side)) > 1 for side in zip(*contexts[text]))
    }

    texts, is_duplicated = zip(*strings)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    actual = {}
    for suffixes in build_suffix_arrays(
        data,
        lengths_to_offsets(list(map(len, texts))),
        np.array(is_duplicated),
        min_length,
    ):
        for length, first, last in suffixes.maximal_repeats(min_length):
            repeat = texts[suffixes.string[first]][suffixes.offset[first] :][:length]
            actual[repeat] = set(
                zip(suffixes.string[first:last], suffixes.offset[first:last])
            )
    assert actual == expected


def test_counts_passages_over_fifty_words_even_below_removal_threshold(spark):
    short_passage, long_passage = (
        " ".join(f"{prefix}{i}" for i in range(10, 61)) for prefix in ("a", "word")
    )
    texts = [
        short_passage,
        f"so {short_passage}",
        long_passage,
        f"{long_passage} too",
        "alone",
        None,
        "ab" * 300,
    ]
    counts_df = remove_repeats(
        create_documents_df(spark, list(enumerate(texts))), count_passages=True
    )
    expected = [
        (0, 0, 203),
        (1, 0, 203),
        (2, 0, 356),
        (3, 0, 356),
        (4, 0, 0),
        (5, 0, 0),
        (6, 1, 600),
    ]
    assert (
        collect_sorted_rows(counts_df, "doc_id", "size(spans)", "n_repeated")
        == expected
    )
