"""Test SimHash near-duplicate groups against an all-pairs comparison of fingerprints."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tastemill.llm import simhash
from tastemill.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tastemill.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_text,
)

ALL_BITS = 2**64 - 1
NEAR_DUPLICATES = [
    (10 * seed + edit, generate_text(seed, 300) + " more" * edit**2)
    for seed in range(8)
    for edit in range(6)
]
DOCS = (
    NEAR_DUPLICATES
    + [(doc_id, generate_text(2, 300).upper()) for doc_id in range(100, 140)]
    + EDGE_CASE_DOCS
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({node}).union(*adjacent)]
    return set(components)


def close(first, second, max_distance=4):
    return ((first ^ second) & ALL_BITS).bit_count() <= max_distance


def flip_bits(fingerprint, bits):
    return ((fingerprint ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


@pytest.fixture(scope="module")
def expected():
    fingerprints = [compute_reference_fingerprint(text) for _, text in DOCS]
    groups = []
    for group in find_connected_components(
        range(len(DOCS)),
        lambda first, second: close(fingerprints[first], fingerprints[second]),
    ):
        min_doc_id = min(
            (DOCS[row][0] for row in group if DOCS[row][0] is not None), default=None
        )
        groups.append(
            [(DOCS[row][0], fingerprints[row], min_doc_id, len(group)) for row in group]
        )
    assert any(len({row[1] for row in group}) > 2 for group in groups)
    return groups


def test_groups_match_brute_force_connected_components(spark, expected):
    actual = [
        (row[0], row[1] & ALL_BITS, *row[2:])
        for row in collect_sorted_rows(
            find_near_duplicate_groups(create_documents_df(spark, DOCS))
        )
    ]
    assert sort_rows(actual) == sort_rows(row for group in expected for row in group)


def test_deduplication_keeps_one_original_row_per_group(spark, expected):
    docs_df = create_documents_df(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = collect_sorted_rows(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and set(actual) <= set(
        collect_sorted_rows(docs_df)
    )
    assert [row[:1] for row in actual] == sort_rows(group[0][2:3] for group in expected)


def test_tiling_skewed_bucket_preserves_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    fingerprints = {
        -5 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 6)))
        for _ in range(600)
    }
    fingerprints_df = create_local_dataframe(
        spark, list(zip(fingerprints)), "fingerprint bigint"
    )
    edges = set(
        map(
            frozenset,
            collect_sorted_rows(find_spanning_edges(fingerprints_df, 4, cell_size=100)),
        )
    )
    assert find_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == find_connected_components(fingerprints, close)
    assert (
        len(edges)
        < sum(
            close(first, second)
            for first in fingerprints
            for second in fingerprints
            if first < second
        )
        / 3
    )


def test_largest_buckets_use_midpoint_matching_and_preserve_connectivity(
    spark, monkeypatch
):
    rng = random.Random(2)
    input_counts = []
    midpoint_links = simhash.midpoint_links

    def spy_midpoint_links(skewed_df, max_distance):
        input_counts.append(skewed_df.count())
        return midpoint_links(skewed_df, max_distance)

    monkeypatch.setattr(simhash, "MIDPOINTS_PER_CELL", 500)
    monkeypatch.setattr(simhash, "midpoint_links", spy_midpoint_links)
    fingerprints = {
        flip_bits(-5, rng.sample(range(64), rng.randint(1, 7))) for _ in range(300)
    }
    fingerprints |= {flip_bits(-5, range(length)) for length in range(0, 64, 4)}
    fingerprints_df = create_local_dataframe(
        spark, list(zip(fingerprints)), "fingerprint bigint"
    )
    edges = set(
        map(
            frozenset,
            collect_sorted_rows(find_spanning_edges(fingerprints_df, 4, cell_size=5)),
        )
    )
    assert 0 < input_counts[0] < len(fingerprints)
    assert find_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == find_connected_components(fingerprints, close)


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_midpoint_links_connect_exactly_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    base_fingerprints = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = {
        flip_bits(base, rng.sample(range(52, 64), rng.randint(0, 4)))
        for base in base_fingerprints
        for _ in range(4)
    }
    fingerprints_df = create_local_dataframe(
        spark, list(zip(fingerprints)), "fingerprint bigint"
    )
    edges = set(
        map(
            frozenset,
            collect_sorted_rows(simhash.midpoint_links(fingerprints_df, max_distance)),
        )
    )
    expected = find_connected_components(
        fingerprints, lambda *pair: close(*pair, max_distance)
    )
    assert len(base_fingerprints) < len(expected) < len(fingerprints)
    assert (
        find_connected_components(fingerprints, lambda *pair: frozenset(pair) in edges)
        == expected
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_block_masks_cover_all_near_duplicate_pairs_at_any_scale(count):
    masks = [mask & ALL_BITS for mask in build_block_masks(count, 4)]
    rng = random.Random(count)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)
    )
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )
    assert count >> min(mask.bit_count() for mask in masks) <= 512


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )
