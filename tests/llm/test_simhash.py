"""Test SimHash fingerprints, near-duplicate edges and connected components against an all-pairs reference."""

import itertools
from collections import Counter

import numpy as np
import pytest
import xxhash

from demandprep.llm import pigeonhole, queries, tables
from demandprep.llm.components import connected_components, reduce_to_star_edges
from demandprep.llm.simhash import drop_near_duplicates
from tests.llm.odd_corpus import split_words
from tests.llm.support import count_rows
from tests.support import make_df


def reference_simhash(text):
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.fixture(scope="module")
def expected_groups(corpus):
    """Return (doc_id, fingerprint, component, minimum doc_id in the component) for each row."""
    rows = [(row["doc_id"], reference_simhash(row["text"])) for row in corpus]
    distinct_fingerprints = {value for _, value in rows}
    groups = components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 3)
    )

    def get_min_doc_id(group):
        return min(
            (doc_id for doc_id, value in rows if value in group and doc_id is not None),
            default=None,
        )

    return [
        (doc_id, value, groups[value], get_min_doc_id(groups[value]))
        for doc_id, value in rows
    ]


@pytest.fixture(scope="module")
def fingerprints():
    """Return chains of fingerprints 1 to 5 bits apart, a dense cluster, and a skewed group sharing 32 bits."""
    rng = np.random.default_rng(1)
    values = {0, 2**64 - 1, 2**63}
    for value in rng.integers(0, 2**64, 60, np.uint64).tolist():
        for n_flips in rng.integers(1, 6, 5):
            value ^= sum(
                1 << bit for bit in rng.choice(64, n_flips, replace=False).tolist()
            )
            values.add(value)
    values |= {
        sum(1 << 5 * bit for bit in range(12) if rng.random() < 0.5) ^ 0xF0F0
        for _ in range(150)
    }
    values |= set(rng.integers(0, 2**32, 200).tolist())
    return np.array(sorted(values), np.uint64).view(np.int64).tolist()


def test_near_duplicate_groups_match_all_pairs_reference(
    spark, corpus_dir, expected_groups
):
    expected = Counter(
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, _, min_doc_id in expected_groups
    )
    groups_df = queries.near_duplicates(spark, corpus_dir)
    assert count_rows(groups_df, "doc_id", "fingerprint", "component_id") == expected
    component_by_doc_id = {doc_id: min_doc_id for doc_id, _, min_doc_id in expected}
    assert [component_by_doc_id[doc_id] for doc_id in (139, 203, 302, 20)] == [
        100,
        200,
        300,
        20,
    ]


def test_deduplication_keeps_one_row_per_group(documents, expected_groups):
    min_doc_id_by_group = {
        group: min_doc_id for _, _, group, min_doc_id in expected_groups
    }
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_doc_id_by_group.values()
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [(3, 2, 2048), (3, 3, 16), (3, 4, 16), (5, None, 2048), (0, None, 16)],
)
def test_components_match_all_pairs_reference_for_each_config(
    spark, fingerprints, distance, partitions, tile_rows
):
    df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    ).coalesce(2)
    edges = pigeonhole.find_near_duplicate_links(
        df, distance, partitions, tile_rows
    ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(2).random((3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        t for t in itertools.product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for index, allocation in enumerate(pigeonhole.allocate_thresholds(costs).T):
        total_costs = [
            costs[range(3), np.add(thresholds, 1), index].sum()
            for thresholds in valid_allocations
        ]
        assert tuple(allocation) == valid_allocations[np.argmin(total_costs)]


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(3)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_larger_tables_use_fewer_bit_partitions():
    row_counts = (10**5, 5 * 10**7, 10**10)
    assert [
        pigeonhole.choose_partition_count(row_count, 3) for row_count in row_counts
    ] == [4, 3, 2]


def test_reduces_clique_to_star_edges():
    low, high = np.array(list(itertools.combinations(range(-5, 50), 2))).T
    leaves, roots = reduce_to_star_edges(high, low)
    assert (leaves.tolist(), set(roots)) == (list(range(-4, 50)), {-5})


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    path = np.random.default_rng(4).permutation(12).tolist()
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] * 2
    edges += [(99, leaf) for leaf in range(50, 60)]
    roots = dict(
        connected_components(make_df(spark, "high long, low long", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )
