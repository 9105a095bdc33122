"""Tests for retried and interrupted writes to versioned tables."""

import pytest

from hazegrid.storage.versioned import AppendTable, SnapshotTable
from tests.building import make_df, collect_rows, collect_values

SCHEMA = "key bigint"


def make_keys_df(*keys: int):
    return make_df(SCHEMA, [(key,) for key in keys])


def test_append_is_idempotent(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    assert collect_rows(table.read()) == []
    for version, df in [
        (0, make_keys_df(1)),
        (1, make_keys_df(2)),
        (1, make_keys_df(2)),
    ]:
        table.append(version, df)
    assert collect_values(table.read(), "key") == [1, 2]
    assert collect_values(table.read(before=1), "key") == [1]


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_uncommitted_version_is_ignored_then_overwritten(spark, output, kind):
    table = kind(spark, output, SCHEMA)
    write = table.append if kind is AppendTable else table.replace
    write(0, make_keys_df(1))
    make_keys_df(666).write.parquet(f"{output}/version=1")
    assert collect_values(table.read(), "key") == [1]
    write(table.next_version(), make_keys_df(2))
    assert collect_values(table.read(), "key") == (
        [1, 2] if kind is AppendTable else [2]
    )
