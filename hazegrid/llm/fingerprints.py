"""Locality-sensitive document fingerprints and exact Hamming distance search, computed entirely in the JVM.

A fingerprint is a weighted SimHash (Charikar, 2002): each bit is the weighted majority of that bit across the text's
term hashes. It depends only on the text, so fingerprints are comparable across corpora and runs. Near-duplicates are
found using permuted block tables (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.rows import settle
from hazegrid.llm.text import let, words
from hazegrid.primitives.execution import prepare_lookup_table

BITS = 64

# Eight bit positions are counted at once, one per byte of a long. The batch size keeps those counters from overflowing.
_LOW_BIT_OF_BYTES = 0x0101010101010101
_BALLOTS_AT_ONCE = 127


def fingerprint(text: Column, term_words: int = 5) -> Column:
    """Compute the weighted SimHash of a text as a signed 64-bit integer.

    A term is a shingle of ``term_words`` lowercased words, or the entire text if it is shorter. A term that occurs n
    times has weight 1 + floor(log2(n)), so a frequently repeated passage does not dominate the fingerprint. Tied bits
    are 0. Null, empty and blank texts have fingerprint 0, and long texts are processed in full.
    """
    if term_words < 1:
        raise ValueError("A term needs at least one word.")
    hashes = let(words(F.lower(text)), lambda tokens: _sorted_terms(tokens, term_words))
    return F.coalesce(let(let(hashes, _weighted_hashes), _majority_bits), F.lit(0))


def fingerprint_documents(docs: DataFrame, term_words: int = 5) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`fingerprint`, without a shuffle.

    Duplicate rows and rows with null or duplicate ids are preserved. Empty input gives empty output. Extra columns
    are ignored.
    """
    return docs.select(
        "doc_id", fingerprint(F.col("text"), term_words).alias("fingerprint")
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def link_documents(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``first_link_id`` to rows of ``doc_id`` and ``fingerprint``.

    A class is a group of documents with the same fingerprint, identified by its smallest id. A document is linked to
    every other document within Hamming distance ``radius``, including duplicates of its own row. ``first_link_id`` is
    the smallest id among the document and its links. Null ids are ignored when taking these minimums.

    The input is read twice. Use :func:`find_near_pairs` to get the links themselves.
    """
    classes = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("class_id")
    )
    classes = settle(classes)
    pairs = find_near_pairs(classes, radius).select("fingerprint", "other")
    neighbours = pairs.union(pairs.select("other", "fingerprint")).join(
        classes.toDF("other", "rows", "first"), "other"
    )
    links = classes.withColumn("first", F.col("class_id")).unionByName(
        neighbours, allowMissingColumns=True
    )
    link_stats = links.groupBy("fingerprint").agg(
        F.min("class_id").alias("class_id"),
        (F.sum("rows") - 1).alias("n_links"),
        F.min("first").alias("first_link_id"),
    )
    return fingerprints.join(settle(link_stats), "fingerprint").select(
        *fingerprints.columns, *link_stats.columns[1:]
    )


def find_matches(
    queries: DataFrame, corpus: DataFrame, radius: int = 3, leading_blocks: int = 3
) -> DataFrame:
    """Match query documents against a reference corpus, both given as rows of ``doc_id`` and ``fingerprint``.

    Each query row gets ``n_matches``, the number of corpus rows within Hamming distance ``radius``, plus the
    ``nearest_id`` and its ``distance``, which are both null if nothing matches. Ties are broken by smallest id, nulls
    last. Duplicate rows count separately on both sides. Extra columns are ignored. ``queries`` is read twice.

    Only corpus fingerprints that share a bucket with a query are passed to :func:`find_near_pairs`. If the query
    buckets are small enough to broadcast, the corpus's permuted tables are never shuffled.
    """
    tables, _ = _permutations(BITS, radius, leading_blocks)

    def assign_buckets(df: DataFrame) -> DataFrame:
        root_bucket = df.selectExpr("*", "0L AS bucket", "fingerprint AS rest")
        return root_bucket.selectExpr(
            *df.columns, f"stack({len(tables)}, {', '.join(tables)}) AS (bucket, rest)"
        )

    query_hashes = settle(queries.select("fingerprint").distinct())
    classes = corpus.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("nearest_id")
    )
    collisions = assign_buckets(classes).join(
        prepare_lookup_table(assign_buckets(query_hashes).select("bucket").distinct()),
        "bucket",
        "semi",
    )
    candidates = settle(
        collisions.selectExpr("fingerprint AS other", "rows", "nearest_id").distinct()
    )

    pairs = find_near_pairs(
        settle(query_hashes.union(candidates.select("other")).distinct()),
        radius,
        leading_blocks,
    )
    self_pairs = query_hashes.selectExpr(
        "fingerprint", "fingerprint AS other", "0 AS distance"
    )
    links = (
        pairs.union(pairs.select("other", "fingerprint", "distance"))
        .union(self_pairs)
        .join(candidates, "other")
    )
    nearest = F.min(
        F.struct("distance", F.isnull("nearest_id").alias("unnamed"), "nearest_id")
    ).alias("nearest")
    matches = prepare_lookup_table(
        links.groupBy("fingerprint").agg(F.sum("rows").alias("rows"), nearest)
    )
    return (
        queries.select("doc_id", "fingerprint")
        .join(matches, "fingerprint", "left")
        .selectExpr(
            "doc_id",
            "fingerprint",
            "zeroifnull(rows) AS n_matches",
            "nearest.nearest_id",
            "nearest.distance",
        )
    )


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = 3,
    leading_blocks: int = 3,
    max_bucket: int = 256,
) -> DataFrame:
    """Return the distinct pairs with ``fingerprint < other`` and a Hamming ``distance`` of at most ``radius``.

    Input fingerprints must be distinct. Their bits are split into ``radius + leading_blocks`` blocks, so any pair
    within the radius matches exactly on at least ``leading_blocks`` blocks. Each combination of that many blocks is
    the prefix of one permuted table, and only fingerprints in the same bucket (same prefix) are compared. Buckets
    larger than ``max_bucket``, typically caused by near-duplicates, are subdivided by further tables over the
    remaining bits. ``leading_blocks`` and ``max_bucket`` affect only performance.
    """
    if not 0 <= radius < BITS / 2 or leading_blocks < 1:
        raise ValueError(
            "The radius must be below half the bits, and a table needs a leading block."
        )
    oversized = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    width, pair_dfs = BITS, []
    while (
        width >= radius + leading_blocks
        and 2**width > max_bucket
        and not oversized.isEmpty()
    ):
        tables, width = _permutations(width, radius, leading_blocks)
        entries = oversized.selectExpr(
            "fingerprint",
            f"stack({len(tables)}, {', '.join(tables)}) AS (bucket, rest)",
        )
        collisions = settle(
            entries.join(
                prepare_lookup_table(
                    entries.groupBy("bucket").count().filter("count > 1")
                ),
                "bucket",
            )
        )
        pair_dfs.append(
            _compared(collisions.filter(F.col("count") <= max_bucket), radius)
        )
        oversized = collisions.filter(F.col("count") > max_bucket)
    # Fingerprints in any remaining bucket differ in so few bits that the bucket is small enough to compare pairwise.
    return settle(
        reduce(DataFrame.union, pair_dfs, _compared(oversized, radius)).distinct()
    )


def _sorted_terms(tokens: Column, term_words: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - term_words, F.lit(0)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(tokens, start + i) for i in range(term_words))
        ),
    )
    return F.when(F.size(tokens) > 0, F.sort_array(hashes))


def _weighted_hashes(hashes: Column) -> Column:
    """Apply logarithmic weighting to a sorted array by keeping each hash's 1st, 2nd, 4th, 8th occurrence and so on."""

    def is_power_of_two_occurrence(value: Column, index: Column) -> Column:
        def equals_lag(offset: Column | int) -> Column:
            return value.eqNullSafe(F.get(hashes, index - offset))

        powers = F.lit([2**exponent for exponent in range(1, 31)])
        return ~equals_lag(1) | F.exists(
            powers, lambda n: equals_lag(n - 1) & ~equals_lag(n)
        )

    return F.filter(hashes, is_power_of_two_occurrence)


def _majority_bits(ballots: Column) -> Column:
    """Return the bitwise majority of the hashes in ``ballots``. Tied bits are 0."""

    def count_batch_bits(start: Column) -> Column:
        indices = F.sequence(
            start, F.least(start + _BALLOTS_AT_ONCE, F.size(ballots)) - 1
        )
        return let(
            F.transform(indices, lambda index: ballots[index]), _packed_bit_counts
        )

    def compute_majority(batches: Column) -> Column:
        def append_bit(acc: Column, bit: Column) -> Column:
            def unpack_count(counts: Column) -> Column:
                return F.call_function(
                    "shiftright", counts[bit % 8], bit - bit % 8
                ).bitwiseAND(255)

            return F.shiftleft(acc, 1).bitwiseOR(
                (2 * _total(batches, unpack_count) > F.size(ballots)).cast("long")
            )

        return F.aggregate(
            F.sequence(F.lit(BITS - 1), F.lit(0)), F.lit(0).cast("long"), append_bit
        )

    batch_starts = F.sequence(
        F.lit(0), F.array_size(ballots) - 1, F.lit(_BALLOTS_AT_ONCE)
    )
    return let(F.transform(batch_starts, count_batch_bits), compute_majority)


def _packed_bit_counts(ballots: Column) -> Column:
    """Return an array of eight longs, where byte j of element k counts the hashes that have bit 8 * j + k set."""

    def count_bits(shift: int) -> Column:
        return _total(
            ballots,
            lambda term_hash: F.shiftright(term_hash, shift).bitwiseAND(
                _LOW_BIT_OF_BYTES
            ),
        )

    return F.array(*map(count_bits, range(8)))


def _total(entries: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        entries, F.lit(0).cast("long"), lambda acc, entry: acc + value(entry)
    )


def _permutations(
    width: int, radius: int, leading_blocks: int
) -> tuple[list[str], int]:
    """Return (bucket, rest) SQL for each permuted table over the low ``width`` bits of ``rest``, and the new width."""
    n_blocks = radius + leading_blocks
    boundaries = [width * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(start, end - start) for start, end in zip(boundaries, boundaries[1:])]

    def pack_bits(selected_blocks: Sequence[tuple[int, int]]) -> str:
        sql = "0L"
        for start, length in selected_blocks:
            sql = f"({sql} << {length} | rest << {BITS - start - length} >>> {BITS - length})"
        return sql

    tables = [
        f"xxhash64(bucket, {i}, {pack_bits(prefix)}), {pack_bits([block for block in blocks if block not in prefix])}"
        for i, prefix in enumerate(combinations(blocks, leading_blocks))
    ]
    return tables, width - sum(sorted(length for _, length in blocks)[:leading_blocks])


def _compared(entries: DataFrame, radius: int) -> DataFrame:
    pairs = entries.join(
        entries.selectExpr("bucket", "fingerprint AS other"), "bucket"
    ).filter("fingerprint < other")
    distances = pairs.selectExpr(
        "fingerprint", "other", "bit_count(fingerprint ^ other) AS distance"
    )
    return distances.filter(F.col("distance") <= radius)
