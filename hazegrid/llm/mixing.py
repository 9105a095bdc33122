"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is its source's target divided by the source's size. Within a source, a prefix
sum of these counts, shifted by one random offset, assigns each document an interval. A document is emitted once for
each integer in its interval, so both the document and the source get their expected count rounded up or down.
Documents are sorted by size so that the rounding errors of similar documents cancel out: a source deviates from its
target by less than the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.prefix_sums import block_index, with_prefix_sums
from hazegrid.llm.rows import (
    replicate_documents,
    with_copy_numbers,
    row_key,
    settle,
    uniform,
)
from hazegrid.llm.text import text_or_empty, words
from hazegrid.primitives.execution import join_group_stats
from hazegrid.primitives.ordered import with_row_number

# One copy in fixed-point units. Integer sums are deterministic regardless of summation order.
_ONE_COPY = 2**24


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating each document according to :func:`mixing_plan`. Columns are unchanged."""
    sampled = mixing_plan(docs, weights, budget, max_repeats, seed).filter("copies > 0")
    return replicate_documents(
        docs,
        sampled.select(
            F.explode(F.array_repeat("row_key", "copies")).alias("row_key"), "copy"
        ),
    )


def mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to sample, with its ``size`` in words, ``source_size`` and ``target``.

    ``weights`` has one row per ``source`` with its ``weight``. A total of ``budget`` times the corpus word count is
    allocated by weight. Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed to the other sources. The result depends on the rows and the seed, not on partitioning.

    A null source is treated as a separate source. Sources with no words or no positive weight are not sampled. Null
    and empty texts have size 0, long texts are not truncated, and null ids have no effect. Duplicate rows each count,
    and ties in size are broken by a seeded row hash. Empty input returns an empty result. Extra columns are ignored.
    """
    word_count = F.size(words(text_or_empty())).cast("long").alias("size")
    doc_sizes = settle(with_copy_numbers(docs.select(row_key(), "source", word_count)))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(
        join_group_stats(sources, weights.select("source", "weight"), ["source"]),
        budget,
        max_repeats,
    )

    random_key = uniform(seed, "row_key", "copy")
    expected_copies = F.coalesce(
        F.round(F.try_divide("target", "source_size") * _ONE_COPY).cast("long"),
        F.lit(0),
    )
    with_expected = join_group_stats(doc_sizes, targets, ["source"]).withColumns(
        {
            "expected": expected_copies,
            "shuffle": random_key,
            "block": block_index(docs, random_key),
        }
    )
    intervals = with_prefix_sums(
        with_expected,
        ["source"],
        ["size", "block"],
        ["shuffle", "row_key", "copy"],
        F.col("expected"),
    )
    shifted = intervals.withColumn(
        "start", F.col("sum_before") + F.floor(uniform(seed, "source") * _ONE_COPY)
    )
    copies_sql = (
        f"int((start + expected) div {_ONE_COPY} - start div {_ONE_COPY}) AS copies"
    )
    return shifted.selectExpr(
        "row_key",
        "copy",
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies_sql,
    )


def source_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Compute the ``target`` word count of each ``source`` from its ``source_size`` and ``weight``.

    Uses water-filling: the words per unit of weight increase until the budget is allocated or every source is capped.
    Each iteration runs one aggregation and caps every source it can, so few are needed even with many sources.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("The budget and the limit on repeats cannot be negative.")
    sources = settle(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        stats = sources.agg(
            F.count_if(is_capped).alias("capped"),
            F.sum("source_size").alias("all_words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "capped_words"
            ),
            F.sum(F.when(~is_capped, weight.cast("decimal(28, 12)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.capped <= prev_capped_count or not stats.open_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = (
            budget * stats.all_words - max_repeats * stats.capped_words
        ) / float(stats.open_weight)
        prev_capped_count = stats.capped


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    cycle_idx = ((F.col("position") - 1) % len(cycle)).cast("int")
    weight = F.array(*(F.lit(float(value)) for value in cycle))[cycle_idx]
    return with_row_number(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )
