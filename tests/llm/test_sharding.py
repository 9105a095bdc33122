"""Tests for splitting a corpus into equal-sized shards that each preserve the source distribution."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazegrid.llm.rows import with_copy_numbers, row_key, uniform
from hazegrid.llm.sharding import shard_documents, shard_manifest, write_shards
from hazegrid.session import MAX_GROUP_ROWS, overridden
from tests.building import collect_rows, collect_values
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    documents,
    sort_rows,
    max_partition_rows,
    make_edge_case_documents,
)

pytestmark = pytest.mark.usefixtures("spark")

SOURCE_SIZES = {"hot": 700, "news": 211, None: 83, "rare": 9}


def make_mixed_corpus(source_sizes: dict = SOURCE_SIZES):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return documents(
        (doc_id, "same text", "en", source) for doc_id, source in enumerate(sources)
    )


def test_shards_are_balanced_contiguous_and_stratified_by_source():
    assignments = collect_rows(
        shard_documents(make_mixed_corpus(), 8), "shard", "slot", "source", "doc_id"
    )
    assert sorted(doc_id for *_, doc_id in assignments) == list(range(1003))
    for shard in range(8):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert len(shard_rows) in (125, 126) and [
            slot for _, slot, *_ in shard_rows
        ] == list(range(len(shard_rows)))
        for rows in (shard_rows, shard_rows[:40]):
            counts = Counter(source for _, _, source, _ in rows)
            assert all(
                abs(counts[name] - size * len(rows) / 1003) < 2.5
                for name, size in SOURCE_SIZES.items()
            )


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def collect_assignments(docs, seed: int = 0) -> list[tuple]:
        return collect_rows(shard_documents(docs, 3, seed), "doc_id", "shard", "slot")

    baseline = collect_assignments(make_mixed_corpus())
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_assignments(make_mixed_corpus().repartition(5))
            == baseline
            != collect_assignments(make_mixed_corpus(), seed=1)
        )


def test_single_row_sources_and_duplicate_rows_are_spread_across_shards():
    single_row_sources_df = make_mixed_corpus({f"host {i}": 1 for i in range(200)})
    sharded_df = shard_documents(
        single_row_sources_df.union(documents([(-1, "copy", "en", "hot")] * 200)), 4
    )
    assert all(
        35 <= count <= 65
        for count in Counter(
            collect_values(sharded_df.filter("doc_id < 0"), "shard")
        ).values()
    )


def test_hot_key_is_split_across_partitions_without_changing_assignments(spark):
    docs = make_mixed_corpus({"news": 30}).union(
        documents([(-1, "copy", "en", "hot")] * 601)
    )
    baseline = collect_rows(shard_documents(docs, 4))
    with overridden(spark, {MAX_GROUP_ROWS: "20"}):
        sharded_df = shard_documents(docs, 4)
        assert (
            collect_rows(sharded_df) == baseline
            and len(baseline) == 631
            and max_partition_rows(sharded_df) < 250
        )


def test_written_shards_are_in_slot_order(output):
    write_shards(shard_documents(make_mixed_corpus(), 2), output)
    for shard, size in enumerate([502, 501]):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


def test_handles_edge_case_rows():
    docs = make_edge_case_documents()
    sharded_df = shard_documents(docs, 20)
    assert len(sharded_df.columns) == len(docs.columns) + 1 and set(
        collect_values(sharded_df, "copy")
    ) == {"extra"}
    assert collect_rows(sharded_df, "doc_id", "text", "lang", "source") == sort_rows(
        EDGE_CASE_ROWS
    )
    assignments = collect_rows(sharded_df, "shard", "slot")
    assert len(set(assignments)) == len(EDGE_CASE_ROWS) and {
        slot for _, slot in assignments
    } == {0}


def test_handles_empty_input_and_rejects_zero_shards():
    assert shard_documents(corpus(), 8).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(corpus(), 0)


def test_assignments_match_global_sort_by_fractional_rank():
    docs = make_mixed_corpus().union(make_mixed_corpus({"hot": 30}))
    numbered_df = with_copy_numbers(docs.select(row_key(), "source"))
    random_draws = collect_rows(
        numbered_df.select(
            "source",
            uniform(0, "row_key", "copy"),
            uniform(0, "source"),
            "row_key.doc_id",
        )
    )
    source_groups = [
        [row for row in random_draws if row[0] == source] for source in SOURCE_SIZES
    ]
    ranked = sorted(
        ((rank + row[2]) / len(group), row[3])
        for group in source_groups
        for rank, row in enumerate(group)
    )
    shards = [position * 8 // len(ranked) for position in range(len(ranked))]
    expected = [
        (shard, position - shards.index(shard), ranked[position][1])
        for position, shard in enumerate(shards)
    ]
    for result_df in (shard_documents(docs, 8), shard_manifest(docs, 8, "doc_id")):
        assert collect_rows(result_df, "shard", "slot", "doc_id") == expected


def test_write_shards_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    sharded_df = shard_documents(make_edge_case_documents(), 3)
    columns = ["shard", "slot", "doc_id", "text"]
    write_shards(sharded_df, str(tmp_path / "odd"))
    write_shards(sharded_df.limit(0), str(tmp_path / "none"))
    manifest_df = shard_manifest(make_edge_case_documents(), 3, "doc_id", "text")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "odd")), *columns
    ) == collect_rows(manifest_df, *columns)
    assert not list(tmp_path.glob("none/shard=*"))
