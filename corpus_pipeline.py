"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All stages except the last preserve
the input columns, regardless of their names, and empty input produces empty output. See the operator docstrings
for how nulls, long texts, ties and duplicate rows are handled.

Run ``python corpus_pipeline.py --data DATA --output SHARDS`` to write one Parquet directory per shard. Intermediate
results are checkpointed to a sibling work directory, whose path is printed. Pass that path with ``--work`` to resume
an interrupted run after its last completed stage.
"""

import argparse
import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazegrid.llm import queries as standard
from hazegrid.llm.decontamination import drop_contaminated
from hazegrid.llm.mixing import cycled_weights, mix_sources
from hazegrid.llm.quality import drop_low_quality, learn_quality_rules
from hazegrid.llm.sharding import shard_documents, write_shards
from hazegrid.llm.simhash import drop_near_duplicates
from hazegrid.llm.tables import load_table
from hazegrid.session import build_session, prepare, scratch_folder
from hazegrid.storage.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the rules learned from the labels, including null and empty texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, load_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    prepare(spark)
    return drop_near_duplicates(docs, standard.SHINGLE_WORDS, standard.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark passages. Texts with no words are kept."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark, standard.WINDOW_WORDS, standard.CONTAMINATED_SHARE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target. Upsampled rows keep their id."""
    prepare(spark)
    return mix_sources(
        docs,
        cycled_weights(docs, standard.SOURCE_WEIGHTS),
        standard.MIX_BUDGET,
        standard.MAX_REPEATS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, overwriting those columns if present."""
    prepare(spark)
    return shard_documents(docs, standard.SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared scratch directory."""
    *_, (_, sharded_df) = stage_results(spark, sf_dir, scratch_folder(spark, "corpus"))
    return sharded_df


def stage_results(
    spark: SparkSession, sf_dir: str, work: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and its result, checkpointed under ``work``. Completed stages are not rerun.

    Each attempt writes to its own directory and is committed by a completion marker, so the run can be safely
    interrupted at any point. The input data must not change between attempts. Raises ``ValueError`` if the
    checkpoints belong to a different data directory.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, work) / name
        if not stage_dir.is_finished():
            result = stage(spark, docs, sf_dir)
            attempt = uuid.uuid4().hex
            result.write.parquet((stage_dir / attempt).path)
            stage_dir.mark_finished(
                json.dumps(
                    {
                        "data": sf_dir,
                        "attempt": attempt,
                        "schema": result.schema.jsonValue(),
                    }
                )
            )
        metadata = json.loads(stage_dir.finishing_note())
        if metadata["data"] != sf_dir:
            raise ValueError(
                f"{work} holds work on {metadata['data']}. Choose another folder for {sf_dir}."
            )
        docs = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            (stage_dir / metadata["attempt"]).path
        )
        yield name, docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a data directory, print the row count after each stage, and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work",
        help="folder for the stages' results; name it again to resume a stopped run",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    work_dir = (
        options.work or f"{options.output.rstrip('/')}.work-{uuid.uuid4().hex[:8]}"
    )
    print(
        f"work folder, needed only until the shards are written: {work_dir}", flush=True
    )
    for name, docs in stage_results(spark, options.data, work_dir):
        print(f"{name}: {docs.count()} rows", flush=True)
    write_shards(docs, options.output)


if __name__ == "__main__":
    main()
