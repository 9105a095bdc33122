"""Repair chat transcripts so that each has an optional system turn followed by user/assistant turn pairs.

Spark sorts the turns, detects faults and encodes each conversation as two letters per turn.
:mod:`hazegrid.llm.hirschberg` finds the minimum-cost edits that make a four-state automaton accept that encoding.
Spark then applies the edits, so the text never leaves the JVM.

A conversation too large for one row is split into blocks. Each block is summarized by its transition costs between
the four states. Running the same search over those summaries determines the state at every block boundary, and the
blocks are then repaired independently. The result does not depend on where the boundaries fall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hazegrid.llm.hirschberg import Move, Step, merge_steps, cheapest_path
from hazegrid.llm.rows import with_copy_numbers, settle
from hazegrid.llm.text import text_or_empty
from hazegrid.primitives.execution import prepare_lookup_table

FAULTS = ("blank", "duplicate", "truncated")

# The four automaton states, plus a terminal state that every path reaches after the last turn.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _ENDED = range(5)
_NEXT_STATE = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)

# A turn is encoded as its role and fault initials. _NONE marks an unknown role or no fault; _END marks end of input.
_NONE, _END = "-", "$$"

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Fixed overhead added to each turn's size estimate, which also bounds the number of turns per block.
_TURN_OVERHEAD_BYTES = 1024

_TURN_ORDER = ["turn", "role", "text"]
_EDITS = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "place": pa.int32(),
            "role": pa.string(),
            "cost": pa.int64(),
        }
    )
)
_MOVES = pa.list_(
    pa.struct(
        {
            "source": pa.int32(),
            "target": pa.int32(),
            "cost": pa.int64(),
            "label": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type and the penalty for retaining a ``truncated`` turn. Keeping a valid turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and a truncated turn cannot earn anything."
            )


def plan_repairs(
    conversations: DataFrame, costs: EditCosts = EditCosts(), block_bytes: int = 2**22
) -> DataFrame:
    """Compute the minimum-cost repair plan for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The plan has one row per ``block``, with its ``turns`` and their faults, the preceding turn (``before``), its
    ``edits`` and whether it covers the ``whole`` conversation. Persist the plan if you pass it to both
    :func:`repaired_turns` and :func:`repair_report`.

    A turn's fault is the first that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as
    an earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always
    deleted. The edits are Delete, Insert (an empty turn), Keep and Rerole. Cost ties are broken by the lexicographic
    order of the edit initials. Roles are matched by first letter, so one not starting with s, u or a cannot be kept.

    Null roles and texts are treated as empty, long texts are processed in full, and rows with a null ``conv_id`` form
    one conversation. Turns are sorted by number (nulls first), then role, then text. A duplicate row is a duplicate
    turn. Empty input gives empty output. Extra columns are ignored.
    """
    string_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns = conversations.select(
        F.struct("conv_id").alias("chat"), "turn", *string_cols
    )
    chat_sizes = turns.groupBy("chat").agg(
        F.sum(_estimated_turn_bytes()).alias("bytes")
    )
    large_chats = prepare_lookup_table(
        chat_sizes.where(F.col("bytes") > block_bytes).select("chat")
    )
    if large_chats.isEmpty():
        return _with_edits(_as_single_blocks(turns), costs)
    single_blocks = _as_single_blocks(turns.join(large_chats, "chat", "anti"))
    split_blocks = _with_boundary_states(
        _split_into_blocks(turns.join(large_chats, "chat", "semi"), block_bytes), costs
    )
    return _with_edits(single_blocks, costs).unionByName(
        _with_edits(split_blocks, costs)
    )


def repaired_turns(plan: DataFrame) -> DataFrame:
    """Apply a plan and return ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``old_turn``."""
    blocks = plan.select("chat", "block", "whole", repaired_block().alias("repaired"))
    preceding_window = (
        Window.partitionBy("chat")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = blocks.where("NOT whole").select(
        "chat", "block", F.size("repaired").alias("size")
    )
    offsets = prepare_lookup_table(
        block_sizes.select(
            "chat", "block", F.sum("size").over(preceding_window).alias("offset")
        )
    )
    exploded = blocks.join(offsets, ["chat", "block"], "left").select(
        "chat", "offset", F.posexplode("repaired")
    )
    return exploded.selectExpr(
        "chat.conv_id", "coalesce(offset, 0) + pos AS turn", "col.*"
    )


def repair_report(plan: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize faults and repairs per ``conv_id``, with ``extra_aggs`` aggregated over its blocks.

    ``gaps`` counts missing turn numbers, each fault column counts the turns with that fault, and ``illegal`` counts
    invalid role transitions between adjacent turns. ``cost`` is the total edit cost, and ``audit`` concatenates the
    edit initials in order.
    """

    def count_adjacent_pairs(condition: str) -> Column:
        previous = "slice(array_prepend(transform(turns, one -> struct(one.turn, one.role)), before), 1, size(turns))"
        return F.expr(
            f"size(array_remove(zip_with({previous}, turns, (old, new) -> ({condition}) IS TRUE), false))"
        )

    is_valid_transition = "left(old.role, 1) || left(new.role, 1) IN ('su', 'ua', 'au')"
    n_distinct_turns = F.sum(count_adjacent_pairs("new.turn IS DISTINCT FROM old.turn"))
    turn_range = F.try_subtract(
        F.max(F.array_max("turns.turn")), F.min(F.array_min("turns.turn"))
    )
    block_audits = F.collect_list(
        F.struct("block", F.array_join("edits.edit", "").alias("audit"))
    )
    report = plan.groupBy("chat").agg(
        F.when(n_distinct_turns > 0, turn_range - (n_distinct_turns - 1))
        .otherwise(0)
        .alias("gaps"),
        *(
            F.expr(
                f"sum(size(filter(turns.fault, fault -> fault = '{fault}'))) AS {fault}"
            )
            for fault in FAULTS
        ),
        F.sum(count_adjacent_pairs(f"NOT ({is_valid_transition})")).alias("illegal"),
        F.expr("sum(aggregate(edits.cost, 0L, (total, cost) -> total + cost)) AS cost"),
        F.array_join(F.sort_array(block_audits)["audit"], "").alias("audit"),
        *extra_aggs,
    )
    return report.select("chat.conv_id", *report.columns[1:])


def repaired_block() -> Column:
    """Return a plan block's edited turns as an array of ``role``, ``text``, ``edit`` and ``old_turn`` structs."""

    def apply_edit(edit: Column) -> Column:
        old_turn = F.get("turns", edit["place"])
        role = F.coalesce(edit["role"], old_turn["role"])
        text = F.coalesce(old_turn["text"], F.lit(""))
        fields = {
            "role": role,
            "text": text,
            "edit": edit["edit"],
            "old_turn": old_turn["turn"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(F.filter("edits", lambda edit: edit["edit"] != "D"), apply_edit)


def _estimated_turn_bytes() -> Column:
    return (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + _TURN_OVERHEAD_BYTES
    )


def _as_single_blocks(df: DataFrame) -> DataFrame:
    """Group each small conversation into one block, using a single shuffle."""
    is_duplicate = (
        F.row_number().over(Window.partitionBy("chat", "role", "text").orderBy("turn"))
        > 1
    )
    blocks = _group_turns(
        df.repartition("chat").withColumn("repeated", is_duplicate), "chat"
    )
    return blocks.selectExpr(
        "*",
        "0L AS block",
        "true AS whole",
        "CAST(NULL AS struct<turn bigint, role string>) AS before",
        f"{_START} AS source",
        f"{_ENDED} AS target",
    )


def _split_into_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Split large conversations into blocks of about ``block_bytes``, range-partitioning each across tasks."""
    sort_cols = [*_TURN_ORDER, "copy"]
    numbered = with_copy_numbers(df.select(F.struct("*").alias("row_key"))).select(
        "row_key.*", "copy"
    )
    partitioned = settle(
        numbered.repartitionByRange("chat", *sort_cols).withColumn(
            "part", F.spark_partition_id()
        )
    )
    offset = (
        F.sum(_estimated_turn_bytes()).over(
            Window.partitionBy("chat", "part").orderBy(*sort_cols)
        )
        - _estimated_turn_bytes()
    )
    dedup_key = F.struct("chat", "role", F.sha2("text", 256).alias("digest"))
    indexed = settle(
        partitioned.withColumns(
            {"place": F.struct("part", offset.alias("offset")), "content": dedup_key}
        )
    )
    first_seen = settle(indexed.groupBy("content").agg(F.min("place").alias("first")))
    block_id = F.expr(f"shiftleft(bigint(part), 40) + place.offset div {block_bytes}")
    flagged = indexed.join(first_seen, "content").withColumns(
        {"repeated": F.expr("place != first"), "block": block_id}
    )
    return settle(_group_turns(flagged, "chat", "block"))


def _group_turns(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per key with its sorted ``turns``, each with its ``fault``, and their ``letters`` encoding."""
    trimmed = F.rtrim(F.col("text"), F.lit(_WHITE_SPACE))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("repeated"), "duplicate")
        .when(~is_complete, "truncated")
    )
    turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_ORDER, "repeated", fault.alias("fault")))
    )

    def encode_turn(turn: Column) -> Column:
        role_code, fault_code = (
            F.left(turn[name], F.lit(1)) for name in ("role", "fault")
        )
        return F.concat(
            F.when(role_code.isin(*"sua"), role_code).otherwise(_NONE),
            F.coalesce(fault_code, F.lit(_NONE)),
        )

    grouped = df.groupBy(*key_cols).agg(turns.alias("turns"))
    return grouped.withColumn(
        "letters", F.array_join(F.transform("turns", encode_turn), "")
    )


def _with_boundary_states(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the ``source`` and ``target`` states where the conversation's optimal path enters and exits each block."""

    def summarize_blocks(encodings: pa.Array) -> pa.Array:
        return pa.array(
            [merge_steps(_steps(letters, costs)) for letters in encodings.to_pylist()],
            _MOVES,
        )

    def find_best_moves(chats: pa.Array) -> pa.Array:
        steps_per_chat = (
            [[Move(**move) for move in block.as_py()] for block in chat]
            for chat in chats
        )
        paths = (
            cheapest_path([*steps, _step(_END, costs)], _START, _ENDED)
            for steps in steps_per_chat
        )
        return pa.array([list(path)[:-1] for path in paths], _MOVES)

    summary = F.arrow_udf(summarize_blocks, from_arrow_type(_MOVES))("letters").alias(
        "summary"
    )
    last_turn = F.expr(
        "transform(slice(turns, -1, 1), one -> struct(one.turn, one.role))[0] AS last"
    )
    block_summaries = settle(
        blocks.select("chat", F.struct("block", summary, last_turn).alias("outline"))
    )
    chats = block_summaries.groupBy("chat").agg(
        F.sort_array(F.collect_list("outline")).alias("outlines")
    )
    chat_paths = chats.withColumn(
        "moves",
        F.arrow_udf(find_best_moves, from_arrow_type(_MOVES))("outlines.summary"),
    )
    boundaries_sql = f"""inline(transform(moves, (move, n) -> struct(
        outlines[n].block AS block, false AS whole, get(outlines, n - 1).last AS before, move.source AS source,
        if(n = size(moves) - 1, {_ENDED}, move.target) AS target)))"""
    return blocks.join(
        settle(chat_paths.selectExpr("chat", boundaries_sql)), ["chat", "block"]
    )


def _with_edits(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_edits(*columns: pa.Array) -> pa.Array:
        # Memoize the search because most conversations share their encoding with many others.
        solve = cache(partial(_best_edits, costs))
        return pa.array(
            [
                solve(*block)
                for block in zip(*(column.to_pylist() for column in columns))
            ],
            _EDITS,
        )

    edits = F.arrow_udf(compute_edits, from_arrow_type(_EDITS))(
        "letters", "source", "target"
    )
    return blocks.select(
        "chat", "block", "whole", "before", "turns", edits.alias("edits")
    )


def _best_edits(
    costs: EditCosts, letters: str, source: int, target: int
) -> list[tuple]:
    """Return the minimum-cost edits as (edit initial, turn index in the block, assigned role, cost) tuples."""
    path = cheapest_path(
        _steps(letters + _END * (target == _ENDED), costs), source, target
    )
    return [
        (edit, None if edit == "I" else index, role, cost)
        for index, move in enumerate(path)
        for edit, role, cost in move.label
    ]


def _steps(letters: str, costs: EditCosts) -> list[Step]:
    turn_codes = [letters[start : start + 2] for start in range(0, len(letters), 2)]
    step_by_code = {code: _step(code, costs) for code in set(turn_codes)}
    return [step_by_code[code] for code in turn_codes]


def _step(turn_code: str, costs: EditCosts) -> Step:
    """Return the best move for each state pair: up to two insertions, then an edit of the turn. Labels list the edits.

    A third insertion would only return to the state reached by the first.
    """
    moves = []
    for source in range(_ENDED):
        state, insertions = source, ()
        for _ in range(3):
            for target, edits in _transitions(turn_code, state, costs):
                moves.append(
                    Move(
                        source,
                        target,
                        sum(cost for *_, cost in insertions + edits),
                        insertions + edits,
                    )
                )
            role = _expected_role(state)
            state, insertions = _NEXT_STATE[state, role[0]], (
                *insertions,
                ("I", role, costs.insert),
            )
    return list({move[:2]: move for move in sorted(moves, reverse=True)}.values())


def _transitions(
    turn_code: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, tuple]]:
    """Yield each state reachable by consuming the turn, with the corresponding edit."""
    if turn_code == _END:
        if state in _ACCEPTING_STATES:
            yield _ENDED, ()
        return
    role_code, fault_code = turn_code
    yield state, (("D", None, costs.delete),)
    if fault_code in (_NONE, "t"):
        penalty = costs.truncated * (fault_code == "t")
        role = _expected_role(state)
        yield _NEXT_STATE[state, role[0]], (("R", role, costs.rerole + penalty),)
        if (state, role_code) in _NEXT_STATE:
            yield _NEXT_STATE[state, role_code], (("K", None, penalty),)


def _expected_role(state: int) -> str:
    return "assistant" if state == _AFTER_USER else "user"
