"""Tests for toxicity scoring by k-nearest-neighbour voting. The toxic words are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from hazegrid.llm.block_max import BlockMaxIndex, SparseRows
from hazegrid.llm.toxicity import (
    ToxicitySettings,
    fit_calibration,
    score_toxicity,
    select_terms,
)
from tests.building import make_df, collect_rows, collect_values
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

TOXIC_WORDS = ["zonk", "grumph", "wazzock", "fopdoodle"]


def text(number: int) -> str:
    """Generate a sample text, appending toxic words when ``number`` is a multiple of five."""
    return f"{prose(number)} {', '.join(random.Random(number).sample(TOXIC_WORDS, 0 if number % 5 else 2))}"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(len(dense), *np.nonzero(dense), dense[dense > 0])


@pytest.mark.parametrize(
    ("size", "block_size", "k"), [(0, 4, 3), (3, 4, 9), (500, 8, 1), (500, 64, 10)]
)
def test_index_matches_brute_force_including_ties(size, block_size, k):
    rng = np.random.default_rng(size)
    vectors = (
        rng.integers(1, 4, (size + 60, 30))
        * (rng.random((size + 60, 30)) < np.linspace(0, 0.24, 30))
        / 7
    )
    query_ids, neighbour_ids, actual_scores = BlockMaxIndex(
        to_sparse_rows(vectors[:size]), 30, block_size
    ).nearest(to_sparse_rows(vectors[size:]), k)
    for query_id, query in enumerate(vectors[size:]):
        scores = (vectors[:size] @ query).round(10)
        top_k = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] > 0]
        assert neighbour_ids[query_ids == query_id].tolist() == top_k and np.allclose(
            actual_scores[query_ids == query_id], scores[top_k]
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.linspace(0.01, 1, 1000)[:, None]), 1, block_size=10
    )
    opened_blocks, open_block = [], index.open_block
    monkeypatch.setattr(
        index,
        "open_block",
        lambda block, weights: opened_blocks.append(block)
        or open_block(block, weights),
    )
    assert index.nearest(to_sparse_rows(np.ones((1, 1))), 3)[1].tolist() == [
        999,
        998,
        997,
    ] and opened_blocks == [99]


def test_calibration_recovers_logistic_curve_and_is_non_decreasing():
    rng = np.random.default_rng(0)
    votes = rng.random(20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(3 - 5 * votes))
    assert fit_calibration(votes, labels) == pytest.approx((5, -3), abs=0.2)
    assert fit_calibration(votes, ~labels)[0] == 0
    assert np.isfinite(fit_calibration(np.zeros(4), np.array([0, 0, 0, 1]))).all()


def test_selects_most_discriminative_terms():
    examples_df = make_df(
        "text string, label boolean", [(text(i), i % 5 == 0) for i in range(200)]
    )
    ranked_df = select_terms(examples_df, ToxicitySettings(stem_length=6)).orderBy(
        "ratio", ascending=False
    )
    selected_terms = collect_values(ranked_df.limit(6), "term")
    assert selected_terms == sorted([*TOXIC_WORDS, "wazzoc-", "fopdoo-"])


def test_unseen_texts_are_scored_with_evidence():
    docs = corpus(
        *map(text, range(300)), f"{prose(1000)} WAZZOCKS, Zonk and Fopdoodles!", None
    )
    labels = table(
        "labels", [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(200)]
    )
    *scored_rows, inflected_row, null_text_row = collect_rows(
        score_toxicity(docs, labels), "doc_id", "score", "evidence"
    )
    for doc_id, score, evidence in scored_rows[200:]:
        cosines = [example["cosine"] for example in evidence]
        assert (score > 0.8 if doc_id % 5 == 0 else score < 0.1) and cosines == sorted(
            cosines, reverse=True
        )
        assert all(
            example["doc_id"] < 200 and example["toxic"] == (example["doc_id"] % 5 == 0)
            for example in evidence
        )
    assert scored_rows[0][2][0]["cosine"] == pytest.approx(1) and inflected_row[1] > 0.8
    assert null_text_row[1:] == (min(score for _, score, _ in scored_rows), [])


def test_evidence_and_scores_match_dense_search_over_full_corpus():
    texts = [
        *map(text, range(400)),
        "Zonk, zonk: néver-seen wazzockery! " + prose(1000),
    ]
    is_toxic = np.arange(300) % 5 == 0
    examples_df = make_df(
        "text string, label boolean", list(zip(texts, is_toxic.tolist()))
    )
    selected_terms = set(collect_values(select_terms(examples_df), "term"))
    tokens_by_doc = [re.findall(r"\w+", doc_text.lower()) for doc_text in texts]
    stems_by_doc = (
        [f"{word[:7]}-" for word in tokens if len(word) > 7] for tokens in tokens_by_doc
    )
    counts_by_doc = [
        Counter([*tokens, *filter(selected_terms.__contains__, stems)])
        for tokens, stems in zip(tokens_by_doc, stems_by_doc)
    ]
    vocabulary = sorted(set().union(*counts_by_doc))
    tf = np.array([[counts[term] for term in vocabulary] for counts in counts_by_doc])
    idf = 1 + np.log(
        402 / (1 + np.where(tf[:300].any(axis=0), (tf > 0).sum(axis=0), 1))
    )
    vectors = (
        (tf > 0)
        * (1 + np.log(np.maximum(tf, 1)))
        * idf
        * [9 if term in selected_terms else 1 for term in vocabulary]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors[:300].T

    def compute_votes(neighbour_ids: np.ndarray) -> np.ndarray:
        weights = 1 / (
            1.05 - np.take_along_axis(cosines[: len(neighbour_ids)], neighbour_ids, 1)
        )
        return np.average(is_toxic[neighbour_ids], 1, weights)

    ranked_ids = np.argsort(-cosines, axis=1)
    slope, intercept = fit_calibration(compute_votes(ranked_ids[:300, 1:8]), is_toxic)
    labels = table(
        "labels", [(doc_id, None, int(label)) for doc_id, label in enumerate(is_toxic)]
    )
    scored_rows = collect_rows(
        score_toxicity(corpus(*texts), labels, ToxicitySettings(emphasis=9)).drop(
            "row_key"
        )
    )
    assert [row[1] for row in scored_rows] == pytest.approx(
        1 / (1 + np.exp(-slope * compute_votes(ranked_ids[:, :7]) - intercept))
    )
    for (doc_id, _, evidence), neighbour_ids in zip(scored_rows, ranked_ids[:, :7]):
        assert [example["doc_id"] for example in evidence] == neighbour_ids.tolist()
        assert [example["cosine"] for example in evidence] == pytest.approx(
            cosines[doc_id, neighbour_ids]
        )
    assert cosines[301:400:5].max() < 0.3


def test_number_of_discriminative_terms_is_not_capped():
    def make_group_text(group_id: int) -> str:
        return " ".join(f"z{group_id}x{i}" for i in range(60))

    texts = [
        f"{make_group_text(doc_id // 10)} {prose(doc_id, 30)}" for doc_id in range(1000)
    ]
    texts += [
        *(prose(doc_id, 6) for doc_id in range(1000, 3000)),
        *(f"z{group_id}x7" for group_id in range(100)),
    ]
    labels = table(
        "labels", [(doc_id, None, int(doc_id < 1000)) for doc_id in range(3000)]
    )
    examples_df = make_df(
        "text string, label boolean",
        [(doc_text, doc_text[0] == "z") for doc_text in texts[:3000]],
    )
    assert select_terms(examples_df).filter("term LIKE 'z%'").count() >= 6000
    assert (
        min(
            collect_values(
                score_toxicity(corpus(*texts), labels).filter("doc_id >= 3000"), "score"
            )
        )
        > 0.9
    )


def test_neighbour_ties_are_broken_by_text_not_doc_id():
    def get_neighbour_texts(texts: list[str]) -> list[str]:
        labels = table("labels", [(doc_id, None, 0) for doc_id in range(len(texts))])
        (evidence,) = collect_values(
            score_toxicity(corpus(*texts, "shared"), labels).filter("doc_id = 20"),
            "evidence",
        )
        return [texts[example["doc_id"]] for example in evidence]

    texts = [f"shared own{i}" for i in range(20)]
    assert get_neighbour_texts(texts) == get_neighbour_texts(texts[::-1])


def test_deduplicates_examples_but_keeps_partially_overlapping_texts():
    overlapping_texts = [f"{prose(1000)}\n{prose(seed, 40)}" for seed in range(20)]
    duplicates = [prose(2000, 200)] * 2 + [
        f"{prose(2000, 200)} {word}" for word in TOXIC_WORDS
    ]
    docs = corpus(
        *overlapping_texts,
        *duplicates,
        duplicates[0],
        f"{overlapping_texts[0]} {duplicates[0]}",
    )
    labels = table(
        "labels", [(doc_id, None, int(doc_id == 26)) for doc_id in range(27)]
    )
    scored_df = score_toxicity(docs, labels, ToxicitySettings(neighbours=27))
    (evidence,) = collect_values(scored_df.filter("doc_id = 27"), "evidence")
    *overlapping_ids, duplicate_id, relabelled_id = sorted(
        example["doc_id"] for example in evidence
    )
    assert (
        overlapping_ids == list(range(20))
        and 20 <= duplicate_id < 26
        and relabelled_id == 26
    )


def test_handles_edge_case_rows():
    labels = table(
        "labels",
        [
            (None, 1, 1),
            (1, 1, 0),
            (4, 1, 0),
            (5, 1, 1),
            (5, 1, 1),
            (6, 1, None),
            (-7, 1, 0),
        ],
    )
    scores = collect_values(
        score_toxicity(make_edge_case_documents(), with_clashing_columns(labels)),
        "score",
    )
    assert len(scores) == len(set(EDGE_CASE_ROWS)) and all(
        0 <= score <= 1 for score in scores
    )


def test_handles_empty_input():
    assert (
        collect_values(score_toxicity(corpus(), table("labels", [(0, 1, 1)])), "score")
        == []
    )
    assert collect_rows(
        score_toxicity(corpus("zonk"), table("labels", [])), "score", "evidence"
    ) == [(0, [])]
