"""Tests for physical plan and session properties that affect cluster performance."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from hazegrid.jobs.audit import noise_report
from hazegrid.operators.cleaning import clean_strict
from hazegrid.operators.sensors import deliveries_per_timestamp
from hazegrid.plans.registry import discover_queries
from hazegrid.primitives.execution import prepare_lookup_table
from hazegrid.session import (
    MAX_BROADCAST_BYTES,
    overridden,
    scratch_folder,
    shared_folder,
)
from hazegrid.sources.raw import with_typed_copies
from hazegrid.sources.tables import load_table
from hazegrid.storage.files import write_parquet
from tests.building import make_delivery, feed, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_dir, plan_of):
    return lambda name: plan_of(discover_queries()[name](spark, data_dir))


def test_strict_cleaning_shuffles_full_rows_once(spark, data_dir, plan_of):
    plan = plan_of(
        clean_strict(load_table(spark, data_dir, "raw_readings", spread=False))
    )
    assert plan.count("rangepartitioning(") == 1 and "hashpartitioning(" not in plan


def test_noise_report_filters_raw_rows_before_shuffle(
    spark, data_dir, output, plan_of, request
):
    readings_df = write_parquet(
        with_typed_copies(load_table(spark, data_dir, "raw_readings")), output
    )
    expected = noise_report(readings_df).collect()
    request.getfixturevalue("tight_limits")
    report_df = noise_report(readings_df)
    assert report_df.collect() == expected
    plan = plan_of(report_df)
    shuffle_row_counts = [
        float(count)
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    ]
    assert (
        "SortMergeJoin" in plan
        and max(shuffle_row_counts) < 1.2 * len(expected) < readings_df.count() / 4
    )


def test_finds_duplicate_timestamps_in_one_shuffle(plan_of, spark):
    timestamps_df = deliveries_per_timestamp(
        feed(
            make_delivery(0, 4),
            make_delivery(0, 5),
            make_delivery(0, 5),
            make_delivery(1, 6),
        )
    )
    assert plan_of(timestamps_df).count("hashpartitioning(") == 1
    assert collect_rows(timestamps_df, "row_count", "value_count", "kept_value") == [
        (1, 1, 6),
        (3, 2, 4),
    ]


def test_skewed_timestamp_is_preaggregated_before_shuffle(plan_of, tight_limits):
    timestamps_df = deliveries_per_timestamp(
        feed(*(make_delivery(0, i % 7) for i in range(100)), make_delivery(1, 6))
    )
    assert "LeftSemi" in plan_of(timestamps_df)
    assert collect_rows(timestamps_df, "row_count", "value_count", "kept_value") == [
        (1, 1, 6),
        (100, 7, 0),
    ]


def test_lookups_are_broadcast_only_below_size_limit(spark, plan_of, request):
    def get_join_plan() -> str:
        return plan_of(spark.range(10).join(prepare_lookup_table(spark.range(5)), "id"))

    assert "BroadcastHashJoin" in get_join_plan()
    request.getfixturevalue("tight_limits")
    assert "Broadcast" not in get_join_plan()


def test_lookup_with_few_rows_but_large_values_is_not_broadcast(spark, plan_of):
    names_df = spark.range(5).selectExpr("id", "repeat('x', 1000) AS name")
    with overridden(
        spark,
        {MAX_BROADCAST_BYTES: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert "Broadcast" not in plan_of(
            spark.range(10).join(prepare_lookup_table(names_df), "id")
        )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = scratch_folder(spark, "job")
    second_path = scratch_folder(spark, "job")
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
