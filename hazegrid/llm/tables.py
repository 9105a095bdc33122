"""Corpus tables and their schemas. Each table is stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.session import prepare
from hazegrid.sources.tables import table_path
from hazegrid.storage.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items, which must be excluded from the training data.
    "benchmark": "item_id bigint, text string",
    # Crawled web pages.
    "pages": "page_id bigint, url string, html string",
    # Chat transcripts, one row per turn.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A Parquet file up to this size is usually one row group, which a single task has to read.
_ROW_GROUP_BYTES = 128 * 2**20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Documents or pages stored in a single small file are repartitioned across all cores."""
    table = Folder(prepare(spark), table_path(data_dir, name)).require()
    df = spark.read.schema(SCHEMAS[name]).parquet(table.path)
    file_size = table.file_size()
    if (
        name in ("documents", "pages")
        and file_size is not None
        and file_size <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df
