"""Test conversation repair against a brute-force search over full edit sequences. All chat turns are synthetic."""

import random
from dataclasses import astuple
from itertools import product

import pytest
from pyspark.sql import functions as F

from hazegrid.llm.conversations import (
    EditCosts,
    plan_repairs,
    repair_report,
    repaired_turns,
)
from hazegrid.llm.hirschberg import Move, merge_steps, cheapest_path
from hazegrid.llm.rows import settle
from tests.building import collect_rows
from tests.llm import brute_force
from tests.llm.building import LONG_TEXT, sort_rows, table, with_clashing_columns


def make_malformed_turns(conv_id: int | None, length: int) -> list[tuple]:
    rng = random.Random(f"{conv_id}")
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = [" \t", "", None, "Again.", "Again.", "Sure? \n", "é"]
    return [
        (
            conv_id,
            rng.choice([n, n, n, n, n + 1, 2 * n, None]),
            rng.choice(roles),
            rng.choice(texts + numbered_texts),
        )
        for n in range(length)
        for numbered_texts in [[f"Line {n}!"] * 12 + [f"Line {n} breaks o"] * 5]
    ]


def assert_repair_matches_brute_force(rows, costs=EditCosts(), **kwargs):
    plan = settle(
        plan_repairs(
            with_clashing_columns(table("conversations", rows)), costs, **kwargs
        )
    )
    chats = {conv_id: [] for conv_id, *_ in rows}
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: brute_force.repair_conversation(turns, *astuple(costs))
        for conv_id, turns in chats.items()
    }
    assert collect_rows(repair_report(plan)) == sort_rows(
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    )
    assert collect_rows(
        repaired_turns(plan), "conv_id", "turn", "role", "text"
    ) == sort_rows(
        (conv_id, index, *turn)
        for conv_id, (_, messages) in expected.items()
        for index, turn in enumerate(messages)
    )
    return plan


@pytest.mark.parametrize("seed", range(30))
def test_cheapest_path_minimises_cost_and_breaks_ties_by_label(seed):
    rng, states = random.Random(seed), range(3)
    steps = [
        [
            Move(source, target, rng.randint(0, 1), label)
            for source in states
            for target, label in labels
        ]
        for labels in (
            list(zip(states, rng.sample("abc", 3))) for _ in range(rng.randint(2, 7))
        )
    ]
    routes = ([0, *middle, 2] for middle in product(states, repeat=len(steps) - 1))
    paths = [
        [
            step[3 * source + target]
            for step, source, target in zip(steps, route, route[1:])
        ]
        for route in routes
    ]
    best = min(
        paths,
        key=lambda path: (
            sum(move.cost for move in path),
            [move.label for move in path],
        ),
    )
    assert list(cheapest_path(steps, 0, 2)) == best
    first_move, _ = cheapest_path([merge_steps(steps[:-1]), steps[-1]], 0, 2)
    assert first_move.target == best[-1].source


def test_repair_matches_worked_examples(spark):
    chats = {
        1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")],
        2: [("user", "Hi!"), ("user", "Hello.")],
        3: [
            ("assistant", "Hello."),
            ("user", "Why?"),
            ("user", "Why?"),
            ("assistant", "Becau"),
        ],
        4: [("system", "Be brief.")],
    }
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    plan = plan_repairs(table("conversations", rows))
    assert collect_rows(repair_report(plan)) == [
        (1, 2, 0, 0, 0, 0, 0, "KKK"),
        (2, 1, 0, 0, 0, 1, 3, "KR"),
        (3, 3, 0, 1, 1, 1, 10, "IKKDK"),
        (4, 0, 0, 0, 0, 0, 4, "D"),
    ]
    assert collect_rows(
        repaired_turns(plan).filter("conv_id = 3"),
        "turn",
        "role",
        "text",
        "edit",
        "old_turn",
    ) == [
        (0, "user", "", "I", None),
        (1, "assistant", "Hello.", "K", 0),
        (2, "user", "Why?", "K", 2),
        (3, "assistant", "Becau", "K", 6),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=0)]
)
def test_repairs_malformed_conversations(spark, costs):
    rows = [
        turn
        for conv_id in [None, *range(300)]
        for turn in make_malformed_turns(conv_id, 1 + (conv_id or 5) % 12)
    ]
    assert_repair_matches_brute_force(
        [*rows, *rows[:40], (3, 99, "user", LONG_TEXT)], costs
    )


def test_blockwise_repair_of_large_conversation_matches_brute_force(
    spark, tight_limits
):
    rows = (
        make_malformed_turns(None, 300)
        + make_malformed_turns(1, 40)
        + make_malformed_turns(2, 3)
        + [(1, 7, "user", "Stuck!")] * 60
    )
    plan = assert_repair_matches_brute_force(rows, block_bytes=8000)
    assert plan.agg(F.max(F.size("turns"))).first()[0] <= 8


def test_texts_are_shuffled_once_and_stay_in_the_jvm(spark, capsys):
    plan_repairs(table("conversations", make_malformed_turns(1, 5))).explain()
    plan = capsys.readouterr().out
    (udf_node,) = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert plan.count("Exchange") == 1 and "text" not in udf_node


def test_empty_input_returns_no_rows(spark):
    plan = plan_repairs(table("conversations", []))
    assert collect_rows(repair_report(plan)) == collect_rows(repaired_turns(plan)) == []


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
