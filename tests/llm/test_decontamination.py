"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random

import pytest

from hazegrid.llm.decontamination import drop_contaminated, find_contamination
from tests.building import collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

RESULT_COLUMNS = "doc_id", "n_words", "n_hit", "item_ids"


def test_contamination_matches_brute_force(both_paths):
    rng = random.Random(0)

    def make_text(max_words: int) -> str:
        tokens = rng.choices(
            ["a", "A", "b", "é", "É", "7"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in tokens)

    texts = [make_text(60) for _ in range(40)]
    items = [(item_id, make_text(9)) for item_id in range(30)]
    expected = brute_force.contamination(dict(enumerate(texts)), items, width=5)
    result_df = find_contamination(
        corpus(*texts), table("benchmark", items), window_words=5
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == [
        (doc_id, *result) for doc_id, result in expected.items()
    ]


def test_contamination_requires_five_percent_overlap_and_thirteen_word_match():
    passage = prose(1, 13)
    texts = [
        f"{prose(2, 247)} {passage}",
        f"{passage} {prose(2, 248)}",
        passage.rpartition(" ")[0],
    ]
    texts += ["", passage.upper()]
    result_df = find_contamination(
        corpus(*texts), table("benchmark", [(1, f"{passage} and so on")])
    )
    assert collect_rows(result_df, "doc_id", "n_hit", "contaminated") == [
        (0, 13, True),
        (1, 13, False),
        (2, 0, False),
        (3, 0, False),
        (4, 13, True),
    ]
    assert collect_values(result_df.filter("doc_id = 0"), "spans") == [
        [{"start": 247, "end": 260}]
    ]


def test_handles_edge_case_rows(both_paths):
    items = [(1, prose(5)), (1, prose(5)), (None, prose(1)), (2, None), (3, "...")]
    items += [(4, LONG_TEXT[-300:]), (5, prose(7))]
    docs = make_edge_case_documents()
    benchmark = with_clashing_columns(table("benchmark", items))
    expected = brute_force.contamination({row: row[1] for row in EDGE_CASE_ROWS}, items)
    actual = collect_rows(find_contamination(docs, benchmark), *RESULT_COLUMNS)
    assert actual == sort_rows((row[0], *result) for row, result in expected.items())
    cleaned_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == docs.columns and collect_values(
        cleaned_df, "doc_id"
    ) == [None, -7, 1, 2, 3, 4, 6]


def test_handles_empty_corpus_or_benchmark():
    assert find_contamination(corpus(), table("benchmark", [(1, "a")])).isEmpty()
    assert collect_rows(
        find_contamination(corpus("a b"), table("benchmark", [])), *RESULT_COLUMNS
    ) == [(0, 2, 0, [])]
