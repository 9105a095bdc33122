"""Test Merkle manifests against reference trees and modified copies of a corpus."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hazegrid.llm import merkle
from hazegrid.llm.merkle import FIELDS, build_manifest, root_from_proof, read_manifest
from hazegrid.session import overridden
from tests.building import collect_rows
from tests.llm import brute_force
from tests.llm.building import corpus, documents, sort_rows, make_edge_case_documents


def assert_matches_reference_trees(docs, fanout):
    manifest = build_manifest(docs, fanout)
    root, expected = brute_force.merkle_manifest(collect_rows(docs, *FIELDS), fanout)
    proofs = (
        manifest.proofs()
        .withColumn("folded", root_from_proof(F.col("leaf"), F.col("proof")))
        .collect()
    )
    actual = [
        (row.doc_id, row.leaf, row.subroot, [tuple(step) for step in row.proof])
        for row in proofs
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {row.folded for row in proofs} == {manifest.root} == {root}


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_proofs_match_reference_trees(spark, fanout):
    sizes = {
        None: 2,
        "lone": 1,
        "full": fanout,
        "one more": fanout + 1,
        "é": 19,
        "z": 5,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    assert_matches_reference_trees(
        documents((-n * 7 % 101, f"text {n}", "en", s) for n, s in enumerate(sources)),
        fanout,
    )


def test_skewed_source_and_duplicate_rows_are_numbered_in_blocks(spark, tight_limits):
    rows = [
        (n, "text", "en", "hot" if n % 3 else f"source {n}") for n in range(150)
    ] + [(7, "again", "en", "hot")] * 70
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_reference_trees(documents(rows), 16)


def test_each_edge_case_row_has_a_leaf(spark):
    assert_matches_reference_trees(make_edge_case_documents(), 16)


def test_single_row_root_equals_leaf_digest(spark):
    manifest = build_manifest(corpus("é"))
    assert manifest.root == brute_force.digest("1:0", "-", "-", "-", "2:é")
    assert collect_rows(manifest.verify(corpus("é")), "proof", "verified") == [
        ([], True)
    ]


def test_stored_manifest_flags_only_modified_and_unknown_rows(spark, output):
    rows = [
        (1, "one", "en", "a"),
        (2, "", "en", "a"),
        (3, "x", "en", "b"),
        (3, "y", "en", "b"),
        (None, "z", "en", "b"),
    ]
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, output)
    build_manifest(documents(rows)).write(output)
    # Deliberately corrupt the data: change a row's source, replace an empty text with null, and add an unknown row.
    corrupted_df = documents(
        [
            (1, "one", "en", "b"),
            (2, None, "en", "a"),
            *rows[2:],
            rows[2],
            (9, "new", "en", "a"),
        ]
    )
    result_df = (
        read_manifest(spark, output)
        .verify(corrupted_df)
        .withColumn("proved", F.isnotnull("folded_root"))
    )
    assert collect_rows(result_df, "doc_id", "proved", "verified") == [
        (None, True, True),
        (1, True, False),
        (2, True, False),
        *[(3, True, True)] * 3,
        (9, False, False),
    ]


def compute_expected_changes(new: list[tuple], old: list[tuple]) -> list[tuple]:
    diffs = Counter(new) - Counter(old), Counter(old) - Counter(new)
    added, removed = (
        Counter(doc_id for doc_id, *_ in rows.elements()) for rows in diffs
    )
    statuses = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "changed",
    }
    return sort_rows(
        (key, added[key], removed[key], statuses[key in added, key in removed])
        for key in added | removed
    )


def test_manifest_diff_matches_row_level_diff(spark, output, request):
    common = [(n, f"text {n}", "en", "large") for n in range(0, 14, 2)] + [
        (50, "lone", "en", "same")
    ]
    old = common + [
        (3, "gone", "en", "large"),
        (60, "", "en", None),
        (61, "moves", "en", "a"),
        (None, "x", "en", "b"),
    ]
    new = common + [
        common[2],
        (60, None, "en", None),
        (61, "moves", "en", "c"),
        (5, "new", "en", "large"),
    ]
    new += [(99, "appended", "en", "large")]
    build_manifest(documents(old), 3).write(output)
    old_manifest = read_manifest(spark, output)
    new_manifest = build_manifest(documents(new), 3)
    assert new_manifest.source_height > old_manifest.source_height
    assert collect_rows(
        new_manifest.changes_since(old_manifest)
    ) == compute_expected_changes(new, old)
    assert collect_rows(old_manifest.changes_since(old_manifest)) == []
    request.getfixturevalue("tight_limits")
    assert collect_rows(
        build_manifest(corpus(), 3).changes_since(old_manifest)
    ) == compute_expected_changes([], old)
    with pytest.raises(ValueError, match="same fanout"):
        new_manifest.changes_since(replace(old_manifest, fanout=2))


def test_diff_of_single_edit_compares_only_affected_subtree(spark, monkeypatch):
    texts = [f"text {n}" for n in range(256)]
    node_counts = []
    original_unmatched = merkle._unmatched

    def record_node_count(nodes, *key):
        node_counts.append(nodes.count())
        return original_unmatched(nodes, *key)

    monkeypatch.setattr(merkle, "_unmatched", record_node_count)
    edited_manifest = build_manifest(corpus(*texts[:100], "edited", *texts[101:]))
    assert collect_rows(
        edited_manifest.changes_since(build_manifest(corpus(*texts)))
    ) == [(100, 1, 1, "changed")]
    assert node_counts == [2, 32, 32]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(corpus())
    assert manifest.root is None and manifest.proofs().isEmpty()
    assert collect_rows(manifest.verify(corpus("text")), "verified") == [(False,)]
