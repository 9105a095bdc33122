"""Tests for streaming jobs across micro-batches, restarts and failures."""

from itertools import count

import pytest
from pyspark.sql import DataFrame
from hazegrid.storage.folders import Folder
from hazegrid.streaming.levels import HourlyMeans
from tests.building import (
    at,
    make_delivery,
    feed,
    collect_rows,
    stations,
)


def get_rewritten_rows(df: DataFrame, previous_files: list[str]) -> DataFrame:
    """Return the rows from the DataFrame's input files that are not in `previous_files`."""
    return df.sparkSession.read.parquet(
        *set(df.inputFiles()).difference(previous_files)
    )


def test_batch_rewrites_only_affected_hours_without_listing_partitions(
    spark, output, monkeypatch
):
    job = HourlyMeans(spark, output)
    job.store(job.transform(feed(*(make_delivery(hour, 1) for hour in range(24)))), 0)
    previous_files = job.result().inputFiles()
    monkeypatch.delattr(Folder, "partition_values")
    for batch_id, value in enumerate([1, 3], 1):
        job.store(job.transform(feed(make_delivery(5, value))), batch_id)
    assert collect_rows(get_rewritten_rows(job.result(), previous_files)) == [
        (1, "pm25", at(5), 2, 2)
    ]
