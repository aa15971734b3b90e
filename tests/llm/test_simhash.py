"""Test SimHash fingerprints and their connected components against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rollbook.llm import queries
from rollbook.llm.bk_trees import (
    BKForest,
    assign_buckets,
    build_bucket_schemes,
    find_hamming_links,
)
from rollbook.llm.simhash import drop_near_duplicates, near_duplicate_classes
from tests.comparing import assert_rows, get_executed_plan, collect_rows
from tests.llm.samples import (
    apply_random_edits,
    make_df,
    make_overlapping_corpus,
    generate_text,
    write_tables,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints: dict, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def make_chained_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping 3-6 high bits of an earlier one, so some form chains and others are disconnected."""
    rng = random.Random(0)
    fingerprints = [-12345, 2**62 + 99]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(34, 64), rng.randint(3, 6))
        )
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    return sorted(set(fingerprints))


def test_components_match_brute_force(spark, tmp_path):
    base_text = generate_text(7, 1500)
    rows = (
        make_overlapping_corpus()
        + [(1000 + n, apply_random_edits(base_text, n, n % 12)) for n in range(40)]
        + [(999, generate_text(8, 40_000))]
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )

    result_df = queries.simhash_components(
        spark, write_tables(tmp_path, documents=make_df(spark, rows))
    )
    assert_rows(
        result_df,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", root)
            for doc_id, root in roots.items()
        ],
    )


@pytest.mark.parametrize(
    "shard_size, max_broadcast_nodes", [(4096, 10**6), (16, 10**6), (16, 0)]
)
def test_skewed_buckets_preserve_connected_components(
    spark, shard_size, max_broadcast_nodes
):
    fingerprints = make_chained_fingerprints(400)
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    links_df = find_hamming_links(fingerprints_df, 4, shard_size, max_broadcast_nodes)
    is_broadcast = bool(
        re.search(r"BroadcastHashJoin \[bucket#\w+, shard", get_executed_plan(links_df))
    )
    assert is_broadcast == (shard_size == 16 and max_broadcast_nodes > 0)

    expected = reference_connected_components(
        fingerprints, find_pairs_within_radius(dict(zip(fingerprints, fingerprints)), 4)
    )
    assert 10 < len(set(expected.values())) < 300
    assert (
        reference_connected_components(fingerprints, collect_rows(links_df)) == expected
    )


def test_bk_tree_search_matches_brute_force():
    fingerprints = make_chained_fingerprints(300)
    values = np.array(fingerprints).view(np.uint64)
    roots = np.zeros(len(fingerprints), np.int64)
    pairs = [
        pair
        for batch in BKForest.grow(values, roots).search(values, roots, 4)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == find_pairs_within_radius(dict(enumerate(fingerprints)), 4)


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_four_bit_flips_leave_at_least_one_bucket_key_unchanged(count):
    masks = build_bucket_schemes(count, 4, 4096)[0]
    rng = random.Random(count)
    assert count / 2 ** min(map(int.bit_count, masks)) <= 128
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)


def test_biased_bits_trigger_finer_bucketing_to_avoid_skew(spark):
    rng = random.Random(1)
    constant_bits = build_bucket_schemes(2000, 4, 64)[0][0]
    fingerprints_df = make_df(
        spark,
        [(rng.getrandbits(63) & ~constant_bits,) for _ in range(2000)],
        "fingerprint long",
    )
    _, skewed_buckets_df, n_entries = assign_buckets(fingerprints_df, 4, shard_size=64)
    assert skewed_buckets_df.isEmpty() and n_entries == 15 * 2000


def test_keeps_one_document_per_group_with_null_and_duplicate_ids(spark):
    a = generate_text(1, 50)
    b = generate_text(2, 50)
    c = generate_text(3, 50)
    rows = [
        (3, a.upper(), "x"),
        (1, a, "y"),
        (1, a, "y"),
        (None, b, "z"),
        (4, c, None),
        (8, None, "v"),
        (9, "", "w"),
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id long, text string, fingerprint string")
    )
    assert_rows(deduped_df, [rows[1], rows[3], rows[4], rows[5]])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(make_df(spark, [])).count() == 0
