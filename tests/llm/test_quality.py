"""Tests for text statistics and the quality rules learned from them. The corrupted texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazegrid.llm.decision_list import Condition, Rule, first_match, learn_rules
from hazegrid.llm.quality import (
    BASE_COUNTS,
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.building import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_counts_match_brute_force():
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é🌫",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)] + [
        "a b a b a",
        "x " * 30_000,
    ]
    actual = collect_rows(evaluate_quality(corpus(*texts), []), "doc_id", *BASE_COUNTS)
    assert actual == [
        (doc_id, *brute_force.text_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_checks_at_boundary_values():
    texts = [
        prose(1, 49),
        prose(1, 50),
        f"{prose(2, 25)} {prose(3, 50)} {prose(2, 25)}",
    ]
    texts.append(f"{prose(2, 25)} {prose(3, 49)} {prose(2, 25)}")
    assert collect_rows(
        evaluate_quality(corpus(*texts), []), "doc_id", "base_failed", "kept"
    ) == [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]


def test_learns_conjunctions_and_prunes_noise():
    def make_dataset(seed: int) -> tuple[dict, np.ndarray]:
        x, y, z, unrelated = np.random.default_rng(seed).random((4, 4000))
        return {"x": x, "y": y, "z": z, "unrelated": unrelated}, (x > 0.7) & (
            y <= 0.4
        ) | (z > 0.9)

    train_features, train_labels = make_dataset(1)
    rules = learn_rules(
        train_features, train_labels ^ (np.random.default_rng(2).random(4000) < 0.03)
    )
    test_features, test_labels = make_dataset(3)
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99
    assert len(rules) <= 3 and max(len(rule.conditions) for rule in rules[:2]) <= 4


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_feature(labels):
    assert learn_rules({"x": np.ones(len(labels))}, np.array(labels, bool)) == []


def test_reports_first_matching_rule():
    rules = [
        Rule((Condition("x", True, 2.0),)),
        Rule((Condition("x", True, 1.0), Condition("x", False, 9.0))),
    ]
    result_df = make_df("x double", [(1,), (2,), (3,)]).withColumn(
        "rule", first_match(rules, {"x": F.col("x")})
    )
    assert collect_rows(result_df) == [
        (1, None),
        (2, "x > 1.0 AND x <= 9.0"),
        (3, "x > 2.0"),
    ]


def test_learned_rules_reject_unseen_corrupted_text_and_keep_clean_text():
    def make_text(doc_id: int) -> str:
        clean_text = prose(doc_id)
        return {0: clean_text.replace(" ", "### "), 1: clean_text.upper()}.get(
            doc_id % 5, clean_text
        )

    docs = corpus(*map(make_text, range(200)))
    labels = table("labels", [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(120)])
    rules = learn_quality_rules(docs, labels, max_examples=100)
    assert len(rules) == 2 and sum(rule.positives for rule in rules) <= 48
    assert collect_values(drop_low_quality(docs, rules), "doc_id") == [
        doc_id for doc_id in range(200) if doc_id % 5 > 1
    ]


def test_handles_edge_case_rows():
    docs = make_edge_case_documents()
    labels = table(
        "labels",
        [(None, 0), (1, 0), (4, None), (5, 0), (5, 1), (6, 1), (6, 1), (99, 0)],
    )
    rules = learn_quality_rules(docs, with_clashing_columns(labels))
    expected = sort_rows(
        (doc_id, *brute_force.text_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (
        rules == []
        and collect_rows(evaluate_quality(docs, rules), "doc_id", *BASE_COUNTS)
        == expected
    )
    filtered_df = drop_low_quality(docs, rules)
    assert filtered_df.columns == docs.columns and collect_values(
        filtered_df, "doc_id"
    ) == [None, -7, 4, 5, 5, 6, 6]


def test_handles_empty_input():
    assert evaluate_quality(
        corpus(), learn_quality_rules(corpus(), table("labels", []))
    ).isEmpty()
