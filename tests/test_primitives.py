"""Tests that distributed primitives match single-machine results, with and without group splitting."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazegrid.primitives.components import connected_components
from hazegrid.primitives.dedup import keep_first, keep_first_n, keep_last
from hazegrid.primitives.execution import (
    join_group_stats,
    explode_range,
    run_concurrently,
)
from hazegrid.primitives.ordered import (
    with_row_number,
    with_bounded_window,
    top_rows,
    with_running_max,
)
from hazegrid.primitives.quantiles import Distribution
from hazegrid.session import overridden
from tests.building import make_df, collect_rows

pytestmark = pytest.mark.usefixtures("spark")

SERIES_SCHEMA = "key string, place int, value int"


@pytest.fixture
def series() -> dict[str | None, list[int]]:
    """Return skewed test data with a hot key, a hot null key and two short series."""
    rng = random.Random(1)
    sizes = {"hot": 3000, None: 900, "short": 4, "single": 1}
    return {
        key: [rng.randrange(10_000) for _ in range(size)] for key, size in sizes.items()
    }


def make_shuffled_df(series: dict):
    rows = [
        (key, index, value)
        for key, values in series.items()
        for index, value in enumerate(values)
    ]
    random.Random(2).shuffle(rows)
    return make_df(SERIES_SCHEMA, rows)


def test_bounded_window_frames_match_list_slices(series, both_paths):
    def collect_frame_values(window):
        return {"around": F.collect_list("value").over(window.rowsBetween(-3, 2))}

    result = collect_rows(
        with_bounded_window(
            make_shuffled_df(series),
            ["key"],
            ["place"],
            collect_frame_values,
            before=3,
            after=2,
        )
    )
    assert len(result) == sum(map(len, series.values()))
    assert all(
        frame_values == series[key][max(0, index - 3) : index + 3]
        for key, index, _, frame_values in result
    )


def test_hot_key_is_split_across_window_partitions(series, tight_limits):
    def count_partition_rows(window):
        return {
            "rows": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        }

    sizes_df = with_bounded_window(
        make_shuffled_df(series), ["key"], ["place"], count_partition_rows, before=1
    )
    assert sizes_df.agg(F.max("rows")).first()[0] < len(series["hot"]) / 6


def test_running_maximum(series, both_paths):
    result = collect_rows(
        with_running_max(make_shuffled_df(series), ["key"], ["place"], F.col("value"))
    )
    assert all(
        preceding_max == max(series[key][:index], default=None)
        for key, index, _, preceding_max, _ in result
    )
    assert {(row[0], row[-1]) for row in result} == {
        (key, max(values)) for key, values in series.items()
    }


def test_assigns_row_numbers_per_group_and_globally(series, both_paths):
    df = make_shuffled_df(series)
    assert (
        with_row_number(df, ["place"], ["key"])
        .filter("position != place + 1")
        .isEmpty()
    )
    numbered_rows = collect_rows(with_row_number(df, ["key", "place"]))
    assert [row[-1] for row in numbered_rows] == list(range(1, len(numbered_rows) + 1))


def test_distribution_matches_numpy(series, both_paths):
    series["constant"] = [7] * 500
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    df = make_shuffled_df(series).union(
        make_df(SERIES_SCHEMA, [("hot", -1, None), ("only nulls", 0, None)])
    )
    summary = collect_rows(
        Distribution(df, "value", ["key"]).describe_with_spread(probabilities)
    )
    assert len(summary) == len(series)
    for key, count, mean, *quantiles, stddev in summary:
        values = series[key]
        assert (count, mean) == (len(values), pytest.approx(np.mean(values)))
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
        assert stddev == (pytest.approx(np.std(values, ddof=1)) if count > 1 else None)


def test_deduplication_and_top_n_are_deterministic_and_null_safe():
    df = make_df(
        SERIES_SCHEMA, [(None, 2, 20), (None, 1, None), (None, 3, 30), ("a", 5, 50)]
    )
    assert collect_rows(keep_first(df, ["key"], ["place"])) == [
        (None, 1, None),
        ("a", 5, 50),
    ]
    assert collect_rows(keep_last(df, ["key"], ["place"])) == [
        (None, 3, 30),
        ("a", 5, 50),
    ]
    assert collect_rows(
        keep_first_n(df, ["key"], ["place"], 2), "place", "position"
    ) == [(1, 1), (2, 2), (5, 1)]
    assert collect_rows(top_rows(df, 2, F.negate("place")), "position", "place") == [
        (1, 5),
        (2, 3),
    ]


def test_join_group_stats_is_null_safe_and_keeps_unmatched_rows(both_paths):
    df = make_df("key string", [(None,), ("a",), ("b",)])
    stats_df = make_df("key string, limit double", [(None, 1.0), ("a", 2.0)])
    assert collect_rows(join_group_stats(df, stats_df, ["key"])) == [
        (None, 1.0),
        ("a", 2.0),
        ("b", None),
    ]
    assert collect_rows(join_group_stats(df, stats_df.drop("key").limit(0))) == [
        (None, None),
        ("a", None),
        ("b", None),
    ]


def test_connected_components_handles_long_chain_star_and_loops(both_paths):
    chain = random.Random(3).sample(range(-150, 150), 300)
    star = range(1000, 1100)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (5000, 5001),
        (5001, 5000),
        (6000, 6000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df("a bigint, b bigint", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {5000, 5001},
        set(star),
        set(chain),
    ]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_explodes_large_range_without_gaps_or_duplicates(spark):
    exploded_df = explode_range(spark.range(2), "n", "-3", "id * 20000 - 3")
    assert collect_rows(exploded_df) == [(0, -3), *((1, n) for n in range(-3, 19_998))]


def test_row_numbers_are_consecutive_across_many_blocks(spark, tight_limits):
    with overridden(spark, {"spark.sql.shuffle.partitions": "500"}):
        numbered_df = with_row_number(
            spark.range(0, 40_000, 1, 2).selectExpr("id", "array(0, id) AS place"),
            ["place"],
        )
        assert collect_rows(numbered_df, "id", "position") == [
            (i, i + 1) for i in range(40_000)
        ]
