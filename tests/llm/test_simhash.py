import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lakehaul.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
    shard_masks,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.fixture(scope="module")
def rows():
    original_words = generate_text("original", 600).split()
    edited_rows = [
        (i, " ".join(original_words[: 600 - 7 * i] + ["NEW"] * i)) for i in range(25)
    ]
    short_rows = [
        (30, "One two"),
        (31, "one\tTWO "),
        (32, "one two three four"),
        (33, "one two three four five"),
    ]
    return edited_rows + short_rows + make_edge_case_rows()


@pytest.mark.parametrize("shared_bytes", range(1, 9))
def test_pairs_with_enough_matching_bytes_share_a_shard(shared_bytes):
    masks = shard_masks(shared_bytes)
    for positions in combinations(range(8), shared_bytes):
        matching_bits = sum(255 << 8 * position for position in positions)
        assert any(mask % 2**64 & ~matching_bits == 0 for mask in masks)


@pytest.mark.parametrize(("distance", "tile"), [(4, 512), (4, 16), (1, 16), (7, 100)])
def test_similarity_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, tile
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(-1, 1))
        )
        fingerprints.append(
            rng.choice(fingerprints[:2] + fingerprints[-2:]) ^ flip_mask
        )
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = build_similarity_edges(fingerprints_df, distance, tile).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_sparse_edges(spark):
    edges_df = build_similarity_edges(spark.range(2_000).toDF("fingerprint"))
    assert edges_df.count() < len(find_near_duplicate_pairs(range(2_000), 4)) / 4


def test_groups_match_brute_force(spark, rows):
    expected = sort_rows(brute_force_clusters(rows))
    assert (
        sort_rows(find_near_duplicate_groups(create_docs_df(spark, rows)).collect())
        == expected
    )
    assert (
        len({fingerprint for _, fingerprint, component in expected if component == 0})
        > 3
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    deduplicated_df = drop_near_duplicates(create_docs_df(spark, rows))
    expected = {
        row
        for row, (doc_id, _, component) in zip(rows, brute_force_clusters(rows))
        if doc_id == component
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert_extra_columns_unchanged(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).collect() == []
