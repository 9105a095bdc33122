"""Tests for the named corpus queries on the sample tables, checked against SQL, brute force and held-out labels."""

from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from hazegrid.llm import queries, queries_sql
from hazegrid.llm.__main__ import main
from hazegrid.llm.tables import SCHEMAS
from hazegrid.sources.tables import table_path
from tests.building import collect_rows
from tests.comparing import to_arrow_table, assert_same_table
from tests.llm import brute_force


@pytest.fixture(scope="module")
def database(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(database) -> dict[int, str | None]:
    return dict(
        database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


@pytest.fixture
def run_natively(spark, data_dir, monkeypatch, capsys):
    """Run a query and assert its final and checkpointed plans have no Python UDFs, Cartesian or nested-loop joins."""
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def run_query(query) -> DataFrame:
        result_df = query(spark, data_dir)
        result_df.explain()
        plans = capsys.readouterr().out
        assert not any(
            node in plans
            for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        )
        return result_df

    return run_query


def test_simhash_components(spark, data_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.hamming_components(fingerprints, 4)
    actual = collect_rows(
        queries.simhash_components(spark, data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    ]


def test_benchmark_contamination(run_natively, database):
    expected = database.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert_same_table(
        to_arrow_table(run_natively(queries.benchmark_contamination)), expected
    )


def test_interleaved_shards(run_natively, texts):
    actual = collect_rows(
        run_natively(queries.interleaved_shards),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert [row[:3] for row in actual] == [
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded.items()
    ]
    assert (
        len({row[3:] for row in actual}) == len(texts)
        and max(row[4] for row in actual) == (len(texts) - 1) // 8
    )


def test_template_line_dedup(run_natively, texts):
    actual = collect_rows(
        run_natively(queries.template_line_dedup), "doc_id", "text", "n_dropped_lines"
    )
    doc_id_by_line = {}
    assert [row[:2] for row in actual] == list(
        brute_force.without_recurring_lines(texts).items()
    )
    for doc_id, text, n_dropped in actual:
        original_lines = iter((texts[doc_id] or "").split("\n"))
        assert (text == texts[doc_id]) == (n_dropped == 0)
        for line in filter(brute_force.words, (text or "").split("\n")):
            assert (
                line in original_lines
                and doc_id_by_line.setdefault(line, doc_id) == doc_id
            )
    distinct_lines = {
        line for text in texts.values() for line in (text or "").split("\n")
    }
    assert len(doc_id_by_line) > 0.93 * len(distinct_lines)


def test_quality_verdicts(run_natively, database, texts):
    actual = collect_rows(run_natively(queries.quality_verdicts))
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force.text_counts(text)) for doc_id, text in texts.items()
    ]
    labels = dict(
        database.sql(
            "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL"
        ).fetchall()
    )
    is_correct = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept, _ in actual
        if doc_id in labels and not failed
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_secret_spans(run_natively, texts):
    def hash_spans(text: str | None) -> str:
        return sha256(
            ",".join(
                "%s:%d:%d" % span for span in brute_force.find_base_secrets(text)
            ).encode()
        ).hexdigest()

    actual = collect_rows(run_natively(queries.secret_spans), "doc_id", "base_sha256")
    assert actual == [(doc_id, hash_spans(text)) for doc_id, text in texts.items()]


def test_source_mix(run_natively, texts):
    mix_df = run_natively(queries.source_mix)
    assert collect_rows(mix_df, "doc_id", "size") == [
        (doc_id, len(brute_force.words(text))) for doc_id, text in texts.items()
    ]
    source_stats = collect_rows(
        mix_df.groupBy("source", "source_size", "target").agg({"taken": "sum"})
    )
    source_stats.sort(key=lambda row: row[0] is None)
    weights = {source: (3, 1, 2)[i % 3] for i, (source, *_) in enumerate(source_stats)}
    expected = brute_force.allocate_budget(
        {source: size for source, size, *_ in source_stats}, weights, 1.5, 2
    )
    assert {source: target for source, _, target, _ in source_stats} == pytest.approx(
        expected
    )
    assert sum(sampled_size for *_, sampled_size in source_stats) == pytest.approx(
        sum(expected.values()), rel=0.05
    )


def test_toxicity_scores(spark, data_dir, database, texts):
    actual = collect_rows(
        queries.toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert [row[:2] for row in actual] == [
        (doc_id, crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts
    ]
    labels = dict(database.sql("SELECT doc_id, toxic FROM labels").fetchall())
    clean_preds, toxic_preds = (
        [
            pred
            for doc_id, held_out, pred in actual
            if held_out and labels.get(doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(clean_preds) <= 0.03 * len(clean_preds) and sum(
        toxic_preds
    ) >= 0.6 * len(toxic_preds)


def test_warc_round_trip_via_cli(spark, data_dir, database, output):
    main(["warc_round_trip", "--data", data_dir, "--output", output])
    expected = database.sql(queries_sql.WARC_ROUND_TRIP).to_arrow_table()
    assert_same_table(to_arrow_table(spark.read.parquet(output)), expected)


def test_language_spans(spark, data_dir, database):
    labels = dict(
        database.sql(
            "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text != ''"
        ).fetchall()
    )
    actual = collect_rows(
        queries.language_spans(spark, data_dir).where("held_out"), "doc_id", "lang_pred"
    )
    is_correct = [
        language == labels[doc_id] for doc_id, language in actual if doc_id in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_inclusion_proofs(run_natively, database):
    rows = database.sql(
        "SELECT doc_id, source, lang, n_chars, text FROM documents"
    ).fetchall()
    root, leaves = brute_force.merkle_manifest(rows, 16)
    actual = collect_rows(
        run_natively(queries.inclusion_proofs), "doc_id", "leaf", "subroot", "root"
    )
    assert actual == sorted((*leaf[:3], root) for leaf in leaves)


def test_repaired_conversations(spark, data_dir, database):
    turns_sql = "list((turn, coalesce(role, ''), coalesce(text, '')))"
    conversations = database.sql(
        f"SELECT conv_id, {turns_sql} FROM conversations GROUP BY ALL ORDER BY conv_id"
    ).fetchall()
    expected = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations
        for i, turn in enumerate(brute_force.repair_conversation(turns)[1])
    ]
    assert (
        collect_rows(
            queries.repaired_conversations(spark, data_dir),
            "conv_id",
            "turn",
            "role",
            "text",
        )
        == expected
    )


def test_linked_fingerprints(run_natively, texts):
    fingerprints = {
        doc_id: brute_force.weighted_simhash(text) for doc_id, text in texts.items()
    }
    assert collect_rows(
        run_natively(queries.linked_fingerprints), "doc_id", "fingerprint", "n_links"
    ) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            sum(
                (fingerprint ^ other).bit_count() <= 3
                for other in fingerprints.values()
            )
            - 1,
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
