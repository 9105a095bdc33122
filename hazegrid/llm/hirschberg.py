"""Find the minimum-cost path through a sequence of steps in linear space by divide and conquer (Hirschberg, 1975).

Each step defines the allowed moves between a small set of states. A forward pass from the start and a backward pass
from the end each compute one cost vector at the midpoint. The optimal midpoint state splits the problem in two, so
no backpointer table is needed. Cost ties are broken by the lexicographic order of the path labels.
"""

from collections.abc import Iterator, Sequence
from math import inf
from typing import Any, NamedTuple


class Move(NamedTuple):
    """A state transition. Within a step, moves with the same ``source`` must have distinct, comparable labels."""

    source: int
    target: int
    cost: int
    label: Any


Step = Sequence[Move]


def cheapest_path(steps: Sequence[Step], start: int, end: int) -> Iterator[Move]:
    """Yield one move per step along the minimum-cost path from ``start`` to ``end``.

    ``steps`` must be non-empty and ``end`` must be reachable.
    """
    if len(steps) == 1:
        yield min(
            move for move in steps[0] if move.source == start and move.target == end
        )
        return
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    cost_to_end = backward_costs(right, end)
    *_, mid_state = min(
        (cost + cost_to_end.get(state, inf), rank, state)
        for state, (cost, rank) in forward_costs(left, start).items()
    )
    yield from cheapest_path(left, start, mid_state)
    yield from cheapest_path(right, mid_state, end)


def forward_costs(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Map each reachable final state to its minimum cost and the lexicographic rank of that path's labels.

    Equal-length paths are ordered by their prefixes first, so ranks can be compared instead of full paths.
    """
    frontier = {start: (0, 0)}
    for step in steps:
        best = {}
        for source, target, cost, label in step:
            if source in frontier:
                path_cost, rank = frontier[source]
                candidate = (path_cost + cost, rank, label)
                if target not in best or candidate < best[target]:
                    best[target] = candidate
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        frontier = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return frontier


def backward_costs(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Map each initial state that can reach ``end`` to the minimum cost of reaching it."""
    cost_to_end = {end: 0}
    for step in reversed(steps):
        best = {}
        for source, target, cost, _ in step:
            if target in cost_to_end and cost + cost_to_end[target] < best.get(
                source, inf
            ):
                best[source] = cost + cost_to_end[target]
        cost_to_end = best
    return cost_to_end


def merge_steps(steps: Sequence[Step]) -> list[Move]:
    """Merge the steps into one equivalent step, preserving path costs and tie-breaking order."""
    sources = sorted({move.source for move in steps[0]})
    return [
        Move(source, target, *best)
        for source in sources
        for target, best in forward_costs(steps, source).items()
    ]
