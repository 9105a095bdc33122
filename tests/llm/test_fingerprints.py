"""Test weighted SimHash against a reference implementation, and the block tables against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hazegrid.llm import fingerprints
from hazegrid.llm.fingerprints import (
    as_hex,
    fingerprint_documents,
    fingerprint_similarity,
    link_documents,
    find_matches,
    find_near_pairs,
)
from hazegrid.llm.rows import settle
from tests.building import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    make_edge_case_documents,
    prose,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def make_clustered_fingerprints() -> list[int]:
    """Generate small clusters that vary in any bit, and a large one that varies in a few bits, like near-duplicates."""
    rng = random.Random(0)
    values = {0, 2**64 - 1, 2**63}
    for size, bits in [(12, range(64))] * 20 + [(400, rng.sample(range(64), 14))]:
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(size)
        }
    return sorted(map(signed, values))


def test_edge_case_fingerprints_match_brute_force(spark, capsys):
    fingerprints_df = fingerprint_documents(make_edge_case_documents())
    assert collect_rows(
        fingerprints_df.select("doc_id", as_hex(F.col("fingerprint")))
    ) == sort_rows(
        (doc_id, f"{brute_force.weighted_simhash(text):016x}")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    fingerprints_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_similarity_decreases_as_more_text_changes(spark):
    tokens = prose(1, 400).split()
    changed = [
        " ".join(tokens[:prefix_len] + prose(2, 400 - prefix_len).split())
        for prefix_len in (390, 250, 0)
    ]
    texts = [
        " ".join(tokens),
        "\n".join(tokens).upper(),
        *changed,
        " ".join(tokens) + " buy now" * 500,
    ]
    fingerprints_df = settle(fingerprint_documents(corpus(*texts)))
    baseline = F.lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    _, reformatted, minor_edit, major_edit, rewritten, spammed = (
        score
        for _, score in collect_rows(
            fingerprints_df.select(
                "doc_id", fingerprint_similarity(F.col("fingerprint"), baseline)
            )
        )
    )
    assert (
        1 == reformatted > minor_edit > major_edit > rewritten > 0.3 and spammed > 0.75
    )


@pytest.mark.parametrize(
    ("radius", "leading_blocks", "max_bucket"),
    [(3, 3, 256), (3, 3, 8), (1, 1, 2), (5, 1, 999)],
)
def test_near_pairs_match_brute_force(spark, radius, leading_blocks, max_bucket):
    values = make_clustered_fingerprints()
    distances = (
        (left, right, ((left ^ right) % 2**64).bit_count())
        for left, right in combinations(values, 2)
    )
    df = make_df("fingerprint bigint", [(value,) for value in values])
    assert collect_rows(find_near_pairs(df, radius, leading_blocks, max_bucket)) == [
        d for d in distances if d[2] <= radius
    ]


def test_compared_buckets_do_not_exceed_max_bucket(spark, tight_limits, monkeypatch):
    bucket_sizes = []
    original_compared = fingerprints._compared

    def record_bucket_sizes(entries, radius):
        bucket_sizes.extend(collect_values(entries.groupBy("bucket").count(), "count"))
        return original_compared(entries, radius)

    monkeypatch.setattr(fingerprints, "_compared", record_bucket_sizes)
    find_near_pairs(
        make_df(
            "fingerprint bigint", [(value,) for value in make_clustered_fingerprints()]
        ),
        max_bucket=20,
    )
    assert max(bucket_sizes) <= 20


def test_duplicates_share_a_class_and_each_counts_as_a_link(spark):
    rows = [
        (5, 0),
        (5, 0),
        (4, 0b111),
        (9, 0b111),
        (3, 0b111111),
        (None, -1),
        (7, 0xFF00),
    ]
    linked_df = link_documents(make_df("doc_id bigint, fingerprint bigint", rows))
    assert collect_rows(
        linked_df, "doc_id", "class_id", "n_links", "first_link_id"
    ) == [
        (None, None, 0, None),
        (3, 3, 2, 3),
        (4, 4, 4, 3),
        (5, 5, 3, 4),
        (5, 5, 3, 4),
        (7, 7, 0, 7),
        (9, 4, 4, 3),
    ]


def test_lookup_matches_full_scan_of_known_corpus(spark, both_paths):
    values = make_clustered_fingerprints()
    rng = random.Random(1)
    known = [
        (rng.choice([None, *range(50)]), value) for value in rng.choices(values, k=300)
    ]
    queries = [
        (rng.choice([None, 1, 2]), value)
        for value in [*rng.choices(values, k=120), 0x0123456789ABCDEF]
    ]

    def scan_for_matches(value: int) -> tuple:
        ranked = sorted(
            (((value ^ other) % 2**64).bit_count(), doc_id is None, doc_id)
            for doc_id, other in known
        )
        matches = [
            (doc_id, distance) for distance, _, doc_id in ranked if distance <= 3
        ]
        return len(matches), *next(iter(matches), (None, None))

    clashing = dict.fromkeys(
        ["bucket", "rest", "rows", "other", "distance", "nearest", "nearest_id"],
        F.lit("extra"),
    )
    tables = (
        make_df("doc_id bigint, fingerprint bigint", rows).withColumns(clashing)
        for rows in (queries, known)
    )
    assert collect_rows(find_matches(*tables)) == sort_rows(
        (doc_id, value, *scan_for_matches(value)) for doc_id, value in queries
    )


def test_lookup_in_empty_corpus_finds_no_matches(spark):
    matches_df = find_matches(
        make_df("doc_id bigint, fingerprint bigint", [(1, 5)]),
        fingerprint_documents(corpus()),
    )
    assert collect_rows(matches_df) == [(1, 5, 0, None, None)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(link_documents(fingerprint_documents(corpus()))) == []
