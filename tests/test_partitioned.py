"""Tests for repeated writes to partitioned tables."""

from pyspark.sql import functions as F

from hazegrid.session import overridden
from hazegrid.storage.partitioned import DAY, PeriodTable, ReadingLog
from tests.building import at, make_df, collect_rows, collect_values

SCHEMA = "sensor_id bigint, datetime_utc timestamp"


def make_keys_df(*sensor_ids: int | None, hours: float = 0):
    return make_df(SCHEMA, [(sensor_id, at(hours)) for sensor_id in sensor_ids])


def make_reading_log(spark, path: str) -> ReadingLog:
    return ReadingLog(spark, path, SCHEMA, ["sensor_id", "datetime_utc"], DAY)


def test_log_inserts_each_key_once_including_null_keys(spark, output, both_paths):
    log = make_reading_log(spark, output)
    assert (
        collect_rows(log.read())
        == collect_rows(log.insert_new(0, make_keys_df()))
        == collect_rows(log.read())
        == []
    )
    log.insert_new(1, make_keys_df(None, 1))
    for _ in range(2):
        assert collect_values(
            log.insert_new(2, make_keys_df(None, 1, 2)), "sensor_id"
        ) == [2]
    assert collect_rows(spark.read.parquet(output), "sensor_id", "batch") == [
        (None, 1),
        (1, 1),
        (2, 2),
    ]
    assert log.next_batch() == 3 and collect_values(
        log.read_batches(F.col("batch") > 1), "sensor_id"
    ) == [2]


def test_small_batch_prunes_log_scan_and_avoids_shuffle(
    spark, output, monkeypatch, capsys
):
    log = make_reading_log(spark, output)
    input_files = []
    log.insert_new(0, make_keys_df(1).union(make_keys_df(1, hours=-48)))
    monkeypatch.setattr(
        log,
        "_overwrite",
        lambda df: df.explain("formatted") or input_files.extend(df.inputFiles()),
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        log.insert_new(1, make_keys_df(1, 2))
    plan = capsys.readouterr().out
    assert (
        len(input_files) == 1
        and "LessThan(datetime_utc," in plan
        and "partitioning(" not in plan
    )


def test_large_batch_reshuffles_only_hours_already_in_log(
    spark, output, monkeypatch, tight_limits
):
    log = make_reading_log(spark, output)
    shuffle_row_counts = []
    log.insert_new(0, make_keys_df(1))
    original_clustered = log._clustered
    monkeypatch.setattr(
        log,
        "_clustered",
        lambda df: shuffle_row_counts.append(df.count()) or original_clustered(df),
    )
    inserted_df = log.insert_new(
        1, make_keys_df(1, 2).union(make_keys_df(*range(50), hours=1))
    )
    assert collect_rows(inserted_df, "datetime_utc", "sensor_id") == [
        (at(0), 2),
        *((at(1), sensor_id) for sensor_id in range(50)),
    ]
    assert shuffle_row_counts == [52, 1]


def test_read_hours_returns_only_requested_hours(spark, output):
    log = make_reading_log(spark, output)
    log.insert_new(
        0,
        make_df(
            SCHEMA, [(hours, at(hours + 0.5)) for hours in (-600_000, 0, 1, 2, 50)]
        ),
    )
    first_hour, _, third_hour, *_ = log.hours_in(log.read())
    assert collect_values(log.read_hours([first_hour, third_hour]), "sensor_id") == [
        -600_000,
        1,
    ]
    assert collect_rows(log.read_hours([])) == []


def test_replace_periods_overwrites_or_clears_individual_partitions(spark, output):
    table = PeriodTable(spark, output, SCHEMA, "datetime_utc", DAY)
    table.replace_periods(make_keys_df(1).union(make_keys_df(2, hours=24)))
    table.replace_periods(make_keys_df(3, hours=25))
    assert collect_rows(table.read()) == [(1, at(0)), (3, at(25))]
    first_day, second_day = table.periods_from(0)
    table.replace_periods(make_keys_df(4, hours=26), [first_day, second_day])
    assert (
        collect_rows(table.read()) == [(4, at(26))]
        and collect_rows(table.read_periods([first_day])) == []
    )
