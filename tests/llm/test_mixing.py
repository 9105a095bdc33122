"""Test per-source target allocation and the systematic sampling used to meet those targets."""

import random
from itertools import accumulate, groupby
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from hazegrid.llm.mixing import cycled_weights, mix_sources, mixing_plan, source_targets
from hazegrid.llm.prefix_sums import with_prefix_sums
from hazegrid.llm.rows import uniform
from hazegrid.session import MAX_GROUP_ROWS, overridden
from tests.building import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    documents,
    sort_rows,
    max_partition_rows,
    make_edge_case_documents,
)

pytestmark = pytest.mark.usefixtures("spark")


def weights(rows: list[tuple]):
    return make_df("source string, weight double", rows)


def make_skewed_corpus():
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "É", "Z", None], [6, 2, 2, 1, 1], k=900)
    return documents(
        (n, "w " * int(rng.lognormvariate(3, 1)), "en", source)
        for n, source in enumerate(sources)
    )


def test_prefix_sums_match_per_group_running_totals():
    rows = [(group, n % 7, n % 3, n) for group in (None, "a") for n in range(60)]
    df = make_df("name string, coarse int, fine int, n int", rows)
    result_df = with_prefix_sums(df, ["name"], ["coarse", "fine"], ["n"], F.col("n"))
    for _, group in groupby(collect_rows(result_df), lambda row: row[0]):
        *_, values, prefix_sums, totals = zip(*group)
        assert list(prefix_sums) == list(accumulate(values, initial=0))[:-1] and set(
            totals
        ) == {sum(values)}


def test_weights_are_assigned_in_code_point_order_with_null_last():
    assert dict(collect_rows(cycled_weights(make_skewed_corpus(), [3, 1, 2]))) == {
        "Z": 3,
        "b": 1,
        "hot": 2,
        "É": 3,
        None: 1,
    }


@pytest.mark.parametrize("budget", [0, 0.3, 1.5, 1.99, 3])
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(budget):
    sizes = {"a": 10, "b": 100, "c": 300, "d": 5000, "empty": 0, None: 1200}
    source_weights = dict(zip(sizes, [3, 1, 2, 3, 1, 2]))
    sources = make_df(
        "source string, source_size bigint, weight int",
        [(s, sizes[s], source_weights[s]) for s in sizes],
    )
    actual = dict(collect_rows(source_targets(sources, budget, 2), "source", "target"))
    assert actual == pytest.approx(
        brute_force.allocate_budget(sizes, source_weights, budget, 2)
    )


def test_each_source_is_within_one_document_of_its_target(spark):
    docs = make_skewed_corpus()
    columns = "source", "source_size", "target", "size", "copies", "doc_id"
    plan = collect_rows(
        mixing_plan(docs, cycled_weights(docs, [3, 1, 2]), 1.2), *columns
    )
    for (_, source_size, target), rows in groupby(plan, lambda row: row[:3]):
        *_, sizes, copies, _ = zip(*rows)
        rate = target / source_size
        assert (
            sum(sizes) == source_size
            and set(copies) <= {floor(rate), ceil(rate)}
            and max(copies) <= 2
        )
        assert abs(sum(copies) - rate * len(copies)) < 1.001
        assert abs(
            sum(size * count for size, count in zip(sizes, copies)) - target
        ) <= max(sizes)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_rows(
                mixing_plan(docs.repartition(7), cycled_weights(docs, [3, 1, 2]), 1.2),
                *columns
            )
            == plan
        )


def test_excludes_sources_without_weight_or_words():
    docs = documents(
        [
            (0, "a b", "en", "kept"),
            (1, "a", "en", "unlisted"),
            (2, "a", "en", "zero"),
            (3, "", "en", "x"),
        ]
    )
    mixed_df = mix_sources(
        docs, weights([("kept", 1), ("zero", 0), ("x", 1), ("absent", 5)])
    )
    assert collect_values(mixed_df, "doc_id") == [0, 0]


def test_heavily_duplicated_row_is_spread_across_partitions_and_sampled_normally(spark):
    docs = documents([(1, "a b", "en", "hot")] * 600)
    with overridden(spark, {MAX_GROUP_ROWS: "20"}):
        mixed_df = mix_sources(docs, weights([("hot", 1)]), budget=1.5)
        assert (
            collect_values(mixed_df, "doc_id") == [1] * 900
            and max_partition_rows(mixed_df) < 350
        )


def test_handles_edge_case_rows(both_paths):
    docs = make_edge_case_documents()
    mixed_df = mix_sources(docs, cycled_weights(docs, [1]), budget=2)
    assert mixed_df.columns == docs.columns
    assert collect_rows(mixed_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_ROWS * 2
    )


def test_empty_input_returns_no_rows():
    assert mix_sources(corpus(), cycled_weights(corpus(), [1])).isEmpty()


def test_plan_matches_sequential_systematic_sampling_per_source():
    rows = [
        (
            doc_id,
            "word " * (doc_id * doc_id % 7),
            "en",
            ("a", "a", "b", None)[doc_id % 4],
        )
        for doc_id in range(200)
    ]
    plan = mixing_plan(
        documents(rows + rows[:9]), weights([("a", 1), ("b", 3), (None, 1)]), budget=1.2
    )
    random_cols = uniform(0, "row_key", "copy"), uniform(0, "source")
    actual = collect_rows(
        plan.select(
            "source",
            "size",
            *random_cols,
            F.col("target") / F.col("source_size"),
            "copies"
        )
    )
    for _, source_rows in groupby(actual, key=lambda row: row[0]):
        for index, (*_, offset, rate, copies) in enumerate(source_rows):
            assert copies == floor(offset + (index + 1) * rate) - floor(
                offset + index * rate
            )
    assert len(actual) == 209 and {row[-1] for row in actual} == {0, 1, 2}
