"""Test contamination detection against a brute-force comparison of every window with every benchmark item."""

import math
import random
from collections import Counter

import pytest
import regex
from xxhash import xxh64_intdigest

from tastemill.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    join_within_hamming_radius,
)
from tastemill.plans import joins
from tastemill.sources.tables import create_local_dataframe
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
)

COMMON_PREFIX = "Which of the following statements is the right one"
BENCHMARK_ITEMS = [
    (1, generate_text(101, 14)),
    (2, generate_text(102, 60)),
    (3, f"{COMMON_PREFIX} {generate_text(103, 9)}"),
    (4, f"{COMMON_PREFIX} {generate_text(104, 9)}"),
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (5, None),
    (6, "same row twice"),
    (None, generate_text(105, 20)),
]
LONG_ITEM_WORDS = BENCHMARK_ITEMS[1][1].split(" ")
DOCS = [
    (
        1,
        f"{generate_text(1, 37)} {BENCHMARK_ITEMS[0][1]} {generate_text(2, 50)} {BENCHMARK_ITEMS[2][1]}",
    ),
    (2, "!! ".join(LONG_ITEM_WORDS).upper()),
    (
        3,
        " ".join(
            [
                generate_text(3, 11),
                *LONG_ITEM_WORDS[:30],
                "changed",
                *LONG_ITEM_WORDS[31:],
                generate_text(4, 9),
            ]
        ),
    ),
    (4, " ".join(LONG_ITEM_WORDS[:-4])),
    (5, " ".join(LONG_ITEM_WORDS[:30])),
    (6, f"{COMMON_PREFIX} {generate_text(5, 30)}"),
    (7, generate_text(6, 200)),
    (8, generate_text(105, 20)),
    (8, generate_text(105, 20)),
    (8, "the same id with a clean text"),
    (None, BENCHMARK_ITEMS[3][1]),
]


def create_benchmark_df(spark, items):
    return create_local_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "0 AS size")


def extract_shingles(text):
    word_hashes = [
        xxh64_intdigest(word.encode(), 42)
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ]
    shingles = [42] * max(len(word_hashes) - 4, 0)
    for offset in range(5):
        shingles = [
            xxh64_intdigest(word_hash.to_bytes(8, "little"), seed)
            for word_hash, seed in zip(word_hashes[offset:], shingles)
        ]
    return shingles


def brute_force_leaks(docs, items):
    items = [
        (item_id, extract_shingles(text))
        for item_id, text in set(items)
        if extract_shingles(text)
    ]
    doc_freq = Counter(
        shingle for _, item_shingles in items for shingle in set(item_shingles)
    )

    def compute_idf(shingle):
        return round(16 * math.log2(2 * len(items) / max(doc_freq[shingle], 1)))

    def compute_tf_idf(shingles):
        return Counter(
            {
                shingle: count * compute_idf(shingle)
                for shingle, count in Counter(shingles).items()
            }
        )

    def compute_simhash(weights):
        bit_weights = [
            sum(weight for shingle, weight in weights.items() if shingle >> bit & 1)
            for bit in range(64)
        ]
        return sum(
            1 << bit for bit in range(64) if 2 * bit_weights[bit] > weights.total()
        )

    for doc_id, text in set(docs):
        for item_id, item_shingles in items:
            matches = []
            item_weights = compute_tf_idf(item_shingles)
            doc_shingles = extract_shingles(text)
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window_weights = compute_tf_idf(
                    doc_shingles[start : start + len(item_shingles)]
                )
                distance = (
                    compute_simhash(window_weights) ^ compute_simhash(item_weights)
                ).bit_count()
                if (
                    distance <= 15
                    and (
                        similarity := (window_weights & item_weights).total()
                        / (window_weights | item_weights).total()
                    )
                    >= 0.8
                ):
                    matches.append((similarity, distance, start))
            if matches:
                yield doc_id, item_id, *max(matches, key=lambda match: match[0])


def test_detects_contamination_at_any_offset_and_with_small_edits(spark):
    actual = collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, DOCS),
            create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        )
    )
    assert actual == sort_rows(
        brute_force_leaks(DOCS, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    assert [row[:2] for row in actual] == [
        (None, 4),
        (1, 1),
        (1, 3),
        (2, 2),
        (3, 2),
        (4, 2),
        (8, None),
    ]


def test_results_are_unchanged_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    actual = collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, DOCS + EDGE_CASE_DOCS),
            create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        )
    )
    assert actual == sort_rows(
        brute_force_leaks(DOCS, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )


def test_flag_contaminated_handles_edge_cases_without_python_udfs(spark):
    flagged_df = flag_contaminated(
        create_documents_df(spark, DOCS[:1] + EDGE_CASE_DOCS),
        create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
    )
    assert not any(
        node in get_executed_plan(flagged_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    assert collect_sorted_rows(flagged_df) == sort_rows(
        [(1, True, 2, 1.0), *((doc_id, False, 0, 0.0) for doc_id, _ in EDGE_CASE_DOCS)]
    )


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        create_documents_df(spark, DOCS + EDGE_CASE_DOCS[:-1]),
        create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        create_documents_df(spark, [*DOCS[4:7], DOCS[9], *EDGE_CASE_DOCS[:-1]])
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=7, blocks=8)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, matching):
    rng = random.Random(2)
    items = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    windows = {
        item ^ sum(1 << bit for bit in rng.sample(range(63), distance))
        for item in items
        for distance in range(20)
    }
    schema = "size int, fingerprint bigint"
    dfs = (
        create_local_dataframe(
            spark, [(1, fingerprint) for fingerprint in side], schema
        )
        for side in (windows, items)
    )
    expected = [
        (window, item)
        for window in windows
        for item in items
        if ((window ^ item) % 2**64).bit_count() <= matching.radius
    ]
    assert collect_sorted_rows(
        join_within_hamming_radius(*dfs, matching), "fingerprint", "item_print"
    ) == sorted(expected)


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        collect_sorted_rows(
            find_contamination(
                create_documents_df(spark, DOCS), create_benchmark_df(spark, [])
            )
        )
        == []
    )
