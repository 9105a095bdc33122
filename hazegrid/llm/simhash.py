"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts that share most of their shingles get fingerprints with a small Hamming distance. Fingerprints are deduplicated,
similar ones are linked by :mod:`hazegrid.llm.pigeonhole`, and each connected component forms a group.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazegrid.llm.pigeonhole import BITS, spanning_links
from hazegrid.llm.rows import row_key, settle, deduplicate_to_keys
from hazegrid.llm.text import text_or_empty
from hazegrid.primitives.components import connected_components

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42

# Count the set bits of a long text's shingle hashes in batches of this size so the 16-bit counters cannot overflow.
_SHINGLES_PER_BATCH = 2**16 - 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Return each input row's ``row_key``, ``doc_id`` and ``fingerprint``, with its group's ``first_key`` and size.

    Documents share a group if they are connected by a chain of fingerprints, each within Hamming distance
    ``max_distance`` of the next. The search is exact. ``component_id`` is the group's smallest id, and
    ``component_size`` is its row count.

    Null, empty and blank texts have fingerprint 0 and are linked as usual. Long texts are not truncated. A bit
    set in exactly half of the shingle hashes resolves to 0. Duplicate rows are preserved and share a group. Rows
    with a null id are grouped as usual, and ``component_id`` is null only if every id in the group is null. Empty
    input produces empty output. Extra columns are ignored.
    """
    fingerprints, labelled, groups = _build_components(
        docs, shingle_words, max_distance, partitions
    )
    membership = settle(
        labelled.select("fingerprint", "component")
        .join(groups, "component")
        .drop("component")
    )
    return fingerprints.join(membership, "fingerprint").selectExpr(
        "row_key",
        "row_key.doc_id",
        "fingerprint",
        "first_key",
        "first_key.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each group from :func:`near_duplicate_groups` to one unchanged row, the one with the smallest id."""
    fingerprints, _, groups = _build_components(docs, shingle_words, max_distance)
    return deduplicate_to_keys(
        docs, groups.select(F.col("first_key").alias("row_key")), fingerprints
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of ``shingle_words`` words,
    or the entire text if shorter, is hashed with XXH64. A bit is set if it is set in more than half of the hashes.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint_text = partial(_fingerprint, shingle_words)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(text.as_py()) for text in texts], pa.int64())

    return F.arrow_udf(fingerprint_batch, "bigint")(text.cast("binary"))


def _build_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, each fingerprint's ``component``, and each component's ``first_key`` and size.

    All three are checkpointed because AQE can split a skewed join key only if neither side is an aggregate.
    """
    fingerprints = settle(
        docs.select(
            row_key(), fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(
            F.min("row_key").alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        spanning_links(distinct, max_distance, partitions)
    )
    labelled = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = settle(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("first_key"), F.sum("rows").alias("component_size")
    )
    return fingerprints, labelled, settle(groups)


def _fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
