"""Test detection and removal of recurring line templates. All boilerplate is synthetic."""

import random
import re
from collections.abc import Collection

import numpy as np
import pytest

from hazegrid.llm import line_templates
from hazegrid.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from hazegrid.llm.rows import settle
from tests.building import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    documents,
    sort_rows,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("spark")


def get_remaining_texts(texts: list[str], **kwargs) -> list[str]:
    return [
        text
        for _, text in collect_rows(
            drop_recurring_lines(corpus(*texts), **kwargs), "doc_id", "text"
        )
    ]


def page(number: int) -> str:
    author, town = prose(number, 2).split()
    byline = (
        f"Posted by {author} from {town} on 2026-01-{number:02} with {number} comments"
    )
    return f"{byline}\n{prose(number)}\n\nAll rights"


def make_templated_line(length: int, positions: Collection[int], value: str) -> str:
    return " ".join(
        value if index in positions else word
        for index, word in enumerate(prose(1, length).split())
    )


def test_drops_templates_with_variable_fields_and_keeps_prose(both_paths):
    pages = [page(number) for number in range(12)]
    assert get_remaining_texts(pages, keep_first=False) == [
        f"{prose(number)}\n" for number in range(12)
    ]


def test_first_document_keeps_its_lines_by_default():
    cleaned_df = drop_recurring_lines(corpus(page(0), page(1)))
    assert collect_rows(
        cleaned_df, "doc_id", "text", "recurring_lines", "dropped_lines"
    ) == [
        (0, page(0), [0, 3], []),
        (1, f"{prose(1)}\n", [0, 3], [0, 3]),
    ]


def test_templates_mask_variable_fields_with_wildcards():
    assert collect_rows(
        recurring_templates(corpus(*map(page, range(5)), "All rights"))
    ) == [
        ("All rights", 6),
        ("Posted by <*> from <*> on <*> with <*> comments", 5),
    ]


def test_keeps_superficially_similar_lines():
    lines = [
        "We saw the old mill by night",
        "We saw a new bridge at noon",
        "They saw the old mill by night",
    ]
    lines += [
        "We saw the old mill by night again",
        "1 2 3",
        "4 5 6",
        "echo\necho\necho",
    ]
    assert get_remaining_texts(lines, keep_first=False) == lines


def test_detects_long_passage_with_one_changed_word():
    passage = prose(1, 200).split()
    changed = [*passage[:150], "other", *passage[151:]]
    texts = [" ".join(passage), f"Before\n{' '.join(changed)}\nAfter"]
    assert get_remaining_texts(texts) == [texts[0], "Before\nAfter"]
    assert (
        get_remaining_texts(texts, tree=TemplateTree(similarity=1))
        == get_remaining_texts(texts, min_documents=3)
        == texts
    )


@pytest.mark.parametrize(
    ("length", "places"), [(40, range(5, 40, 10)), (200, range(5, 200, 20))]
)
def test_scattered_variable_tokens_in_long_line_are_masked_individually(length, places):
    texts = [make_templated_line(length, places, name) for name in ("Ann", "Bo", "Cy")]
    assert get_remaining_texts(texts) == [texts[0], "", ""]
    assert collect_rows(recurring_templates(corpus(*texts))) == [
        (make_templated_line(length, places, "<*>"), 3)
    ]


@pytest.mark.parametrize(("changed", "recurs"), [(60, True), (61, False)])
def test_similarity_threshold_is_exact_for_long_lines(changed, recurs):
    texts = [
        make_templated_line(200, range(2, 2 + 3 * changed, 3), name)
        for name in ("Ann", "Bo")
    ]
    assert get_remaining_texts(texts) == [texts[0], "" if recurs else texts[1]]


def test_matches_long_lines_that_vary_at_different_positions(both_paths):
    texts = [
        make_templated_line(
            200, random.Random(seed).sample(range(2, 200), 8), "X" * seed
        )
        for seed in range(1, 31)
    ]
    assert get_remaining_texts(texts) == [texts[0], *[""] * 29]


def make_large_leaf(size: int, length: int, n_changed: int) -> list[str]:
    """Generate lines in one leaf with Zipf-like word frequencies. The last 5% are near-duplicates of the first 5%."""
    rng = np.random.default_rng(size)
    vocabulary = np.array(sorted(set(prose(0, 20_000).split())))
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    lines = rng.choice(vocabulary, (size, length - 2), p=weights / weights.sum())
    for near_duplicate, original in zip(lines[-size // 20 :], lines):
        shared_positions = rng.permutation(length - 2)[n_changed:]
        near_duplicate[shared_positions] = original[shared_positions]
    return [" ".join(["So", "then", *line]) for line in lines]


@pytest.mark.parametrize(("size", "length", "changed"), [(9000, 20, 6), (3000, 5, 1)])
def test_finds_all_near_duplicates_in_large_leaf(monkeypatch, size, length, changed):
    monkeypatch.setattr(line_templates, "_CHUNK_LINES", 16)
    texts = make_large_leaf(size, length, changed)
    expected = list(
        brute_force.without_recurring_lines(dict(enumerate(texts))).values()
    )
    assert get_remaining_texts(texts) == expected and set(expected[-size // 20 :]) == {
        ""
    }


def test_recurring_templates_handles_edge_case_rows():
    docs = make_edge_case_documents().union(
        with_clashing_columns(documents([(9, prose(1))]))
    )
    assert (
        collect_rows(recurring_templates(docs)) == [(prose(1), 2)]
        and collect_rows(recurring_templates(corpus())) == []
    )


def test_drop_recurring_lines_handles_edge_case_rows():
    docs = make_edge_case_documents().union(
        with_clashing_columns(documents([(9, f"{prose(1)}\r\nown\r\n")]))
    )
    cleaned_df = drop_recurring_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "recurring_lines", "dropped_lines"]
    expected = [
        (doc_id, "" if text == prose(1) else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_rows(cleaned_df, "doc_id", "text") == sort_rows(
        [*expected, (9, f"{prose(1)}\r\nown\r\n")]
    )


def test_empty_input_returns_no_rows():
    assert collect_values(drop_recurring_lines(corpus()), "text") == []


def test_size_estimates_do_not_compound_along_a_chain_of_templates(capsys):
    chain = random.Random(0).sample(range(20), 20)
    mapping_df = line_templates._merged(
        make_df("template bigint, its bigint", list(zip(chain, chain[1:])))
    )
    assert collect_rows(mapping_df, "old", "new") == [
        (template_id, 0) for template_id in range(1, 20)
    ]
    mapping_df.explain("cost")
    assert re.search(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)[1].endswith(
        (".0 B", " KiB")
    )


def test_does_not_broadcast_tables_that_scale_with_corpus(monkeypatch, capsys):
    monkeypatch.setattr(line_templates, "settle", lambda df: df.explain() or settle(df))
    assert get_remaining_texts([page(0), page(1)], keep_first=False) == [
        f"{prose(0)}\n",
        f"{prose(1)}\n",
    ]
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
