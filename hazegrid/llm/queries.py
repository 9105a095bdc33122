"""Named corpus queries. Each takes (spark, data_dir) and runs one operator with its default settings."""

from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.llm.conversations import plan_repairs, repaired_turns
from hazegrid.llm.decontamination import find_contamination
from hazegrid.llm.examples import is_held_out
from hazegrid.llm.fingerprints import as_hex, fingerprint_documents, link_documents
from hazegrid.llm.language import identify_languages, train_language_model
from hazegrid.llm.line_templates import drop_recurring_lines
from hazegrid.llm.merkle import build_manifest
from hazegrid.llm.mixing import cycled_weights, mixing_plan
from hazegrid.llm.quality import evaluate_quality, learn_quality_rules
from hazegrid.llm.rows import settle
from hazegrid.llm.secret_scan import BASE_KINDS, RANDOM, scan_secrets
from hazegrid.llm.sharding import shard_manifest
from hazegrid.llm.simhash import near_duplicate_groups
from hazegrid.llm.tables import load_table
from hazegrid.llm.text import text_or_empty
from hazegrid.llm.toxicity import score_toxicity
from hazegrid.llm.warc import read_pages, sha1_base32, write_archive
from hazegrid.session import scratch_folder

# Default settings, shared with the corpus pipeline.
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
WINDOW_WORDS = 13
CONTAMINATED_SHARE = Fraction(1, 20)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHARDS = 8
TOXIC_SCORE = 0.3


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash, with the minimum id and size of its near-duplicate cluster."""
    groups = near_duplicate_groups(
        load_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "component_size")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with the count and a digest of the matched item ids."""
    docs = load_table(spark, data_dir, "documents")
    benchmark = load_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, WINDOW_WORDS, CONTAMINATED_SHARE).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-balanced shard manifest: each document's position, size (including separator) and checksum."""
    size = F.octet_length(text_or_empty()).cast("long") + 1
    checksum = F.crc32(text_or_empty())
    manifest_cols = "doc_id", "source", size.alias("size"), checksum.alias("text_crc32")
    return shard_manifest(
        load_table(spark, data_dir, "documents"), SHARDS, *manifest_cols
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template appears in an earlier document, and count recurring and dropped lines."""
    return drop_recurring_lines(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        F.size("recurring_lines").cast("long").alias("n_recurring_lines"),
        F.size("dropped_lines").cast("long").alias("n_dropped_lines"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base checks and learned rules."""
    docs = load_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, learn_quality_rules(docs, load_table(spark, data_dir, "labels"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the fixed-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_names = [kind.name for kind in BASE_KINDS]
    return scan_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans(filter_spans(*base_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(RANDOM.name)).cast("long").alias("n_random"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document by the default mix, with its source's size and target."""
    docs = load_table(spark, data_dir, "documents")
    plan = mixing_plan(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, excluding held-out labels from training."""
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(load_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.to_json("evidence").alias("evidence"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's record type, payload size and digest."""
    pages = load_table(spark, data_dir, "pages")
    index = write_archive(
        pages, scratch_folder(spark, "warc"), datetime.now(timezone.utc)
    )
    return read_pages(index, index).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and language spans, excluding the held-out fold from training."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    spans = F.to_json("spans").alias("spans")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", spans
    )


def inclusion_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf in the corpus Merkle manifest, with its inclusion proof and the root hash."""
    manifest = build_manifest(load_table(spark, data_dir, "documents"))
    return manifest.proofs().withColumn("root", F.lit(manifest.root).cast("string"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of each conversation after applying its minimum-cost repair."""
    return repaired_turns(plan_repairs(load_table(spark, data_dir, "conversations")))


def linked_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, its exact-match class and its links to similar fingerprints."""
    fingerprints = settle(
        fingerprint_documents(load_table(spark, data_dir, "documents"))
    )
    return link_documents(fingerprints).withColumn(
        "fingerprint", as_hex(F.col("fingerprint"))
    )
