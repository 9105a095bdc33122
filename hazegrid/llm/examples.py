"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.text import text_or_empty


def is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether a row is in the test fold, based on the CRC-32 of ``doc_id`` as a string. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``text`` and a boolean ``label`` by hashing the id.

    ``label_col`` names a 0/1 column in ``labels``. Rows with a null id or label are dropped, as are ids with
    conflicting labels. Documents are deduplicated by id, keeping the lexicographically greatest text.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") != 0).alias("label")
    ).dropna()
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = label_bounds.filter("label = highest").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled = (
        eligible.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    repartitioned = examples.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return repartitioned.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
