"""Tests for SimHash fingerprints and Hamming distance search, checked against an all-pairs comparison."""

from itertools import product

import numpy as np
import pytest

from hazegrid.llm.pigeonhole import (
    allocate_thresholds,
    bit_correlation,
    estimate_candidates,
    group_bits,
    salt_buckets,
    spanning_links,
)
from hazegrid.llm.simhash import drop_near_duplicates, near_duplicate_groups
from hazegrid.primitives.components import min_component_labels
from tests.building import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    make_edge_case_documents,
    prose,
)

pytestmark = pytest.mark.usefixtures("spark")


def to_unsigned(fingerprint: int) -> int:
    return fingerprint % 2**64


def make_fingerprint_df(fingerprints: np.ndarray):
    return make_df(
        "fingerprint bigint",
        [(value,) for value in fingerprints.view(np.int64).tolist()],
    )


def random_walks(n_walks: int, n_steps: int, bits: int = 64) -> np.ndarray:
    """Generate distinct fingerprints from random walks that flip one to six of the lowest ``bits`` bits per step."""
    rng = np.random.default_rng(0)
    fingerprints = set()
    for value in rng.integers(2**64, size=n_walks, dtype=np.uint64).tolist():
        for _ in range(n_steps):
            value ^= sum(
                1 << bit
                for bit in rng.choice(bits, rng.integers(1, 7), replace=False).tolist()
            )
            fingerprints.add(value)
    return np.array(sorted(fingerprints), np.uint64)


def compute_components(
    fingerprints: np.ndarray, *search_args
) -> tuple[dict[int, int], int]:
    edges = (
        np.array(
            collect_rows(
                spanning_links(make_fingerprint_df(fingerprints), *search_args)
            ),
            np.int64,
        )
        .reshape(-1, 2)
        .view(np.uint64)
    )
    component_ids = min_component_labels(
        len(fingerprints), *np.searchsorted(fingerprints, edges.T)
    )
    return dict(enumerate(component_ids.tolist())), len(edges)


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 2), (4, 7), (1, None), (6, None)]
)
def test_connected_components_match_brute_force(distance, partitions):
    fingerprints = random_walks(30, 25)
    components, _ = compute_components(fingerprints, distance, partitions)
    assert components == brute_force.hamming_components(
        dict(enumerate(fingerprints.tolist())), distance
    )


def test_dense_near_duplicate_cluster_is_chunked_and_yields_few_edges(tight_limits):
    fingerprints = np.union1d(random_walks(1, 2000, bits=11), random_walks(20, 10))
    components, n_edges = compute_components(fingerprints, 4, None, 64)
    assert components == brute_force.hamming_components(
        dict(enumerate(fingerprints.tolist())), 4
    )
    n_pairs = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4).sum() / 2
    assert n_edges < n_pairs / 10


def test_salting_spreads_skewed_bucket_probes_and_joins_each_pair_once(spark):
    skewed_df = spark.range(300).selectExpr(
        "id AS fingerprint", "0 AS part", "7L AS bucket", "30L AS chunks"
    )
    members_df, probes_df = salt_buckets(skewed_df, skewed_df)
    joined_df = probes_df.join(
        members_df.selectExpr("place", "fingerprint AS member"), "place"
    )
    assert collect_rows(joined_df, "fingerprint", "member") == list(
        product(range(300), repeat=2)
    )
    assert max(collect_values(probes_df.groupBy("place").count(), "count")) <= 100


def test_correlated_bits_share_a_partition():
    values = np.random.default_rng(1).integers(2**64, size=2000, dtype=np.uint64)
    correlated_mask = np.uint64(1 << 20 | 1 << 41 | 1 << 63)
    count, correlation = bit_correlation(
        make_fingerprint_df(
            np.where(
                values & np.uint64(1),
                values | correlated_mask,
                values & ~correlated_mask,
            )
        )
    )
    bit_groups = group_bits(correlation, 3)
    assert count == 2000 and sorted(sum(bit_groups, [])) == list(range(64))
    assert any({0, 20, 41, 63} <= set(bits) for bits in bit_groups)


def test_threshold_allocation_minimizes_cost_at_full_recall():
    costs = np.random.default_rng(2).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        levels for levels in product(range(6), repeat=3) if sum(levels) == 5
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda levels: costs[range(3), levels, i].sum()
        )


def test_candidate_estimates_are_exact_for_single_histogram():
    buckets = np.random.default_rng(3).integers(256, size=500)
    distances = np.bitwise_count(buckets[:, None] ^ buckets)
    expected = [(distances <= threshold).sum(axis=0) for threshold in range(4)]
    assert np.allclose(
        estimate_candidates(buckets, [np.bincount(buckets, minlength=256)], 3), expected
    )


def test_groups_near_duplicate_texts():
    long_text = prose(1, 900)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " one more",
        prose(2),
        "a b",
        "A\x0bB ",
        "É b",
        "é b",
        "a b c d e",
        "x " * 9,
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    groups = collect_rows(
        near_duplicate_groups(corpus(*texts)), "doc_id", "fingerprint", "component_id"
    )
    assert {doc_id: to_unsigned(value) for doc_id, value, _ in groups} == fingerprints
    assert [component_id for *_, component_id in groups] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


def test_handles_edge_case_rows(both_paths):
    docs = make_edge_case_documents()
    groups = collect_rows(
        near_duplicate_groups(docs),
        "doc_id",
        "fingerprint",
        "component_id",
        "component_size",
    )
    fingerprints = sort_rows(
        (doc_id, to_unsigned(value)) for doc_id, value, *_ in groups
    )
    assert fingerprints == sort_rows(
        (doc_id, brute_force.simhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert {group[2:] for group in groups} == {
        (1, 4),
        (None, 1),
        (4, 1),
        (5, 2),
        (6, 1),
        (-7, 1),
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_values(
        deduped_df, "doc_id"
    ) == [None, -7, 1, 4, 5, 6, 6]


def test_dropping_few_duplicates_does_not_shuffle_text(capsys):
    deduped_df = drop_near_duplicates(corpus(prose(1), prose(2), prose(1).upper()))
    deduped_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_values(deduped_df, "doc_id") == [0, 1]


def test_handles_empty_input():
    assert drop_near_duplicates(corpus()).isEmpty()
