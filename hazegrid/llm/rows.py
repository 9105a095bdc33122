"""Helpers for computing results on narrow projections and joining them back to the full documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.primitives.execution import fits_broadcast, materialize, explode_range
from hazegrid.session import max_group_rows, overridden, shuffle_partitions


def row_key() -> Column:
    """Build a join key from a row's ``doc_id`` and a hash of all its columns.

    Only exact duplicate rows share a key, and it is never null, so null or reused ids are safe.
    Keys sort by ``doc_id``, nulls last.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string"), F.isnull("text"))
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_hash.alias("cells")
    ).alias("row_key")


def with_results(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join the documents to ``results`` on ``row_key``. Result columns overwrite those of the same name."""
    result_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in results.columns if name != "row_key"]
    )
    return _unpack_rows(_pack_rows(docs).join(results, "row_key", how), result_cols)


def with_new_text(
    docs: DataFrame, results: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to ``text``. It can reference ``results`` columns, which are null for unmatched rows."""
    joined = _pack_rows(docs).join(results, "row_key", "left")
    return _unpack_rows(
        joined.withColumn("text", transform(F.col("row.text"))), ["text"]
    )


def deduplicate_to_keys(
    docs: DataFrame, keep_keys: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Return one document per distinct ``row_key`` in ``keep_keys``.

    ``all_keys`` holds the key of every row in ``docs``. If the keys with rows to drop are few enough to broadcast,
    the other documents are not shuffled.
    """
    tagged = all_keys.select("row_key", F.lit(False).alias("kept")).union(
        keep_keys.select("row_key", F.lit(True))
    )
    key_counts = tagged.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.expr("count_if(NOT kept) AS rows")
    )
    affected_keys = settle(key_counts.filter("rows > int(kept)").drop("rows"))
    if not fits_broadcast(affected_keys):
        return _unpack_rows(_pack_distinct_rows(docs).join(keep_keys, "row_key"), [])
    unaffected = with_results(docs, F.broadcast(affected_keys), "anti")
    dup_keys = affected_keys.filter("kept")
    if dup_keys.isEmpty():
        return unaffected
    return unaffected.union(
        _unpack_rows(
            _pack_distinct_rows(with_results(docs, F.broadcast(dup_keys), "semi")), []
        )
    )


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based ``copy`` number to distinguish duplicate rows in a narrow DataFrame.

    Duplicates are counted before the shuffle, then expanded again in chunks within the per-task row limit.
    """
    limit = max_group_rows(df.sparkSession)
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("repeats"))
    overflow = explode_range(
        counts.filter(f"repeats > {limit}"), "part", "1", f"(repeats - 1) div {limit}"
    )
    chunks = counts.withColumn("part", F.lit(0)).unionByName(
        _repartition_by_part(overflow)
    )
    copies = explode_range(
        chunks, "copy", f"part * {limit} + 1", f"least(repeats, (part + 1) * {limit})"
    )
    return copies.select(*df.columns, "copy")


def replicate_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one document per row of ``results``, with that row's result columns added.

    ``results`` is derived from :func:`with_copy_numbers`. A document whose copies exceed the per-task row limit is
    shuffled once per chunk of copies.
    """
    result_cols = [name for name in results.columns if name not in ("row_key", "copy")]
    salt = F.expr(f"(copy - 1) div {max_group_rows(docs.sparkSession)} AS part")
    salted = settle(results.select("row_key", salt, *result_cols))
    if salted.filter("part > 0").isEmpty():
        return _unpack_rows(
            _pack_distinct_rows(docs).join(salted, "row_key"), result_cols
        )
    salted_docs = _pack_distinct_rows(docs).join(
        salted.select("row_key", "part").distinct(), "row_key"
    )
    # Force a sort-merge join: broadcasting the narrow side would produce all copies of a document in one task.
    return _unpack_rows(
        salted_docs.join(
            _repartition_by_part(salted).hint("merge"), ["row_key", "part"]
        ),
        result_cols,
    )


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory and immediately clean up its upstream shuffle files."""
    with overridden(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # A DataFrame captures this setting when it is created, not when it is executed.
        return materialize(df.select("*"))


def uniform(seed: int, *values: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) that depends only on the seed and values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("row"))


def _pack_distinct_rows(docs: DataFrame) -> DataFrame:
    return _pack_rows(docs).dropDuplicates(["row_key"])


def _repartition_by_part(df: DataFrame) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce partitions that expand after the shuffle."""
    return df.repartition(shuffle_partitions(df.sparkSession), "row_key", "part")


def _unpack_rows(joined: DataFrame, result_cols: list[str]) -> DataFrame:
    row = F.col("row")
    for name in result_cols:
        row = row.withField(name, F.col(name))
    return joined.select(row.alias("row")).select("row.*")
