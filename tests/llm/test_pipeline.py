"""Per-stage and end-to-end tests for the corpus pipeline. The corrupted texts are synthetic."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from hazegrid.sources.tables import table_path
from tests.building import collect_rows, collect_values
from tests.llm.building import corpus, make_edge_case_documents, prose, table

CLEAN, JUNK = range(60), range(100, 112)
NEAR_COPY, COPY, TOO_SHORT, CONTAMINATED = range(200, 204)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {doc_id: prose(doc_id, 900 if doc_id == 0 else 80) for doc_id in CLEAN}
    texts |= {doc_id: prose(doc_id).replace(" ", " | ") for doc_id in JUNK}
    texts |= {
        NEAR_COPY: f"{texts[0]} end",
        COPY: texts[1].title(),
        TOO_SHORT: prose(300, 9),
    }
    texts[CONTAMINATED] = f"{prose(301)} {prose(302, 20)}"
    tables = {
        "documents": [
            (doc_id, text, "en", "abc"[doc_id % 3], len(text))
            for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN[:40], *JUNK[:9]]
        ],
        "benchmark": [(0, prose(302, 30))],
    }
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, rows in tables.items():
        table(name, rows).write.parquet(table_path(path, name))
    return path


def test_pipeline_applies_all_stages(spark, folder, output, capsys):
    corpus_pipeline.main(["--data", folder, "--output", output])
    work_dir = capsys.readouterr().out.splitlines()[0].split()[-1]
    assert work_dir.startswith(f"{output}.work-") and set(os.listdir(work_dir)) == set(
        dict(corpus_pipeline.STAGES)
    )
    shards_df = spark.read.parquet(output)
    assert shards_df.columns == [*corpus().columns, "slot", "shard"]
    rows = collect_rows(shards_df, "doc_id", "source", "shard")
    copy_counts = Counter(doc_id for doc_id, *_ in rows)
    shard_sizes = Counter(shard for *_, shard in rows)
    assert set(copy_counts) <= set(CLEAN) and max(copy_counts.values()) == 2
    # Each source has 20 documents. Word counts are 2420, 1600 and 1600, with targets of 4215, 1405 and 2810.
    assert dict(Counter(source for _, source, _ in rows)) == pytest.approx(
        {"a": 34.8, "b": 17.6, "c": 35.1}, abs=1
    )
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, output, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id < 3")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id > 0"
            if len(calls) > 2
            else "assert_true(doc_id < 2, 'made-up stop') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="made-up stop"):
        list(corpus_pipeline.stage_results(spark, folder, output))
    resumed = {
        name: collect_values(docs, "doc_id")
        for name, docs in corpus_pipeline.stage_results(spark, folder, output)
    }
    assert resumed == {"first": [0, 1, 2], "second": [1, 2]} and calls == [
        "first",
        "second",
        "second",
    ]

    corpus().write.parquet(table_path(f"{output}-other", "documents"))
    with pytest.raises(ValueError, match="Choose another folder"):
        list(corpus_pipeline.stage_results(spark, f"{output}-other", output))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [(0, [*JUNK, TOO_SHORT]), (1, [NEAR_COPY, COPY]), (2, [CONTAMINATED])],
)
def test_each_filter_drops_only_expected_rows(spark, folder, stage, dropped):
    docs = spark.read.parquet(table_path(folder, "documents"))
    _, run_stage = corpus_pipeline.STAGES[stage]
    assert collect_rows(run_stage(spark, docs, folder)) == [
        row for row in collect_rows(docs) if row[0] not in dropped
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, folder, output, name, stage
):
    docs = make_edge_case_documents()
    stage(spark, docs, folder).write.parquet(output)
    result_df = spark.read.parquet(output)
    assert name == "sharding" or result_df.dtypes == docs.dtypes
    assert (
        set()
        < set(collect_rows(result_df, "doc_id", "text", "row"))
        <= set(collect_rows(docs, "doc_id", "text", "row"))
    )
    assert collect_rows(stage(spark, corpus(), folder)) == []
