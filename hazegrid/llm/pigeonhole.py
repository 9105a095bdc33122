"""Hamming-distance similarity join on 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
d - m + 1. Any two fingerprints within distance d are then within the threshold in at least one partition. Every
such allocation gives exact results, so each fingerprint can use its own lowest-cost allocation, searching a large
radius in sparse partitions and skipping dense ones. The method follows Qin et al., "GPH: Similarity Search in
Hamming Space" (2018).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.primitives.components import min_component_labels
from hazegrid.primitives.execution import prepare_lookup_table

BITS = 64

# Candidate counts are estimated from exact histograms over segments of this many bits.
_PIECE_BITS = 11

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50

# At or above this fingerprint count, fewer and wider partitions prune enough candidates to offset the extra probes.
_HOT_BUCKET_THRESHOLD = 2**30

# The probes of a hot bucket are salted into one lane (probe group) per this many member chunks.
_CHUNKS_PER_LANE = 8

# Target number of probes that a task generates per batch.
_PROBES_PER_BATCH = 500_000

# Number of probes merged into a task's spanning forest per step, and the edge count at which the forest is flushed.
_PROBES_PER_MERGE = 1000
_FOREST_EDGES = 50_000

Histograms = list[list[np.ndarray]]


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    chunk_size: int = 1024,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has one row per distinct ``fingerprint`` and is scanned several times. ``num_partitions`` is
    the number of bit partitions. It affects only the cost, and is derived from the fingerprint count by default.
    Hot buckets are salted: members are split into chunks of about ``chunk_size`` and probes into lanes, with a
    separate join key for each (chunk, lane) pair. Verified matches are reduced to a spanning forest within each
    task, so a large cluster of near-duplicates neither skews one task nor is emitted as all of its pairs.
    """
    count, correlation = bit_correlation(fingerprints)
    layout = group_bits(
        correlation,
        num_partitions
        or max_distance // (2 if count < _HOT_BUCKET_THRESHOLD else 3) + 1,
    )
    bucketed = fingerprints.select(
        "fingerprint", F.array(*map(_projection, layout)).alias("buckets")
    )
    members = bucketed.select(
        "fingerprint", F.posexplode("buckets").alias("part", "bucket")
    )

    widths = [len(bits) for bits in layout]
    probe_fn = partial(
        _generate_probes, widths, _histograms(members, widths), max_distance
    )
    probes = bucketed.mapInArrow(
        probe_fn, "fingerprint bigint, part int, bucket bigint"
    )

    chunk_counts = members.groupBy("part", "bucket").agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    hot_buckets = prepare_lookup_table(chunk_counts.filter("chunks > 1"))
    members, probes = (
        df.join(hot_buckets, ["part", "bucket"], "left").fillna(1, "chunks")
        for df in (members, probes)
    )
    member_df, probe_df = salt_buckets(members, probes)
    keys = ["part", "bucket", "place"]
    joined = probe_df.join(
        member_df.groupBy(*keys).agg(F.collect_list("fingerprint").alias("members")),
        keys,
    )

    # Each fingerprint's search is exhaustive, so a pair only needs to be emitted by its larger fingerprint.
    is_near = f"member -> member < fingerprint AND bit_count(member ^ fingerprint) <= {max_distance}"
    links = joined.filter(f"exists(members, {is_near})").selectExpr(
        "fingerprint", f"filter(members, {is_near}) AS near"
    )
    return links.mapInArrow(_spanning_forest, "a bigint, b bigint")


def salt_buckets(members: DataFrame, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``place`` salt based on ``chunks``, so that each member-probe pair in a bucket joins exactly once."""
    num_lanes = f"ceil(chunks / {_CHUNKS_PER_LANE})"
    chunk = "pmod(xxhash64(fingerprint), chunks)"
    lane_start = f"chunks * pmod(xxhash64(fingerprint), {num_lanes})"

    def explode_salts(df: DataFrame, salt_range: str) -> DataFrame:
        return df.selectExpr(
            "fingerprint", "part", "bucket", f"explode(sequence({salt_range})) AS place"
        )

    return (
        explode_salts(members, f"{chunk}, chunks * {num_lanes} - 1, chunks"),
        explode_salts(probes, f"{lane_start}, {lane_start} + chunks - 1"),
    )


def bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the matrix of absolute pairwise bit correlations."""
    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        _count_bit_pairs, "bit int, counts array<bigint>"
    )
    sums = [F.sum(F.col("counts")[other_bit]) for other_bit in range(BITS)]
    pair_counts = np.zeros((BITS + 1, BITS))
    for bit, *counts in partial_counts.groupBy("bit").agg(*sums).collect():
        pair_counts[bit] = counts
    count = int(pair_counts[BITS, 0])
    joint_probs = pair_counts[:BITS] / max(count, 1)
    bit_probs = joint_probs.diagonal()
    stddev = np.sqrt(np.maximum(bit_probs * (1 - bit_probs), 1e-12))
    return count, np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )


def group_bits(correlation: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Split the bits into partitions of nearly equal width, greedily grouping correlated bits.

    This concentrates the skew in a few partitions, which threshold allocation can then avoid.
    """
    weights = correlation * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    layout = []
    for remaining in range(num_partitions, 0, -1):
        width = -(-len(unassigned) // remaining)
        bits = [
            unassigned.pop(weights[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(weights[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        layout.append(bits)
    return layout


def estimate_candidates(
    buckets: np.ndarray, histograms: list[np.ndarray], max_distance: int
) -> np.ndarray:
    """Estimate each bucket's candidate count for every threshold from 0 to ``max_distance``.

    Counts are exact within each segment of the partition; segments are assumed to be independent.
    """
    total = max(histograms[0].sum(), 1)
    probs = np.zeros((max_distance + 1, len(buckets)))
    probs[0] = 1
    for segment, histogram in enumerate(histograms):
        values = (buckets >> (segment * _PIECE_BITS)) & (len(histogram) - 1)
        segment_probs = _counts_by_distance(histogram, max_distance)[:, values] / total
        probs = np.stack(
            [
                (probs[: d + 1] * segment_probs[d::-1]).sum(axis=0)
                for d in range(max_distance + 1)
            ]
        )
    return total * probs.cumsum(axis=0)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost thresholds that guarantee full recall, using dynamic programming.

    ``costs[p, t + 1, f]`` is the cost of threshold t in partition p for fingerprint f, for t from -1 to the
    maximum distance. The result has shape (partitions, fingerprints).
    """
    _, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        splits = [
            cost[: total + 1] + min_costs[total::-1] for total in range(num_levels)
        ]
        choices.append(np.stack([split.argmin(axis=0) for split in splits]))
        min_costs = np.stack([split.min(axis=0) for split in splits])
    remaining = np.full(num_fingerprints, num_levels - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocated[-1]
    return np.stack([remaining, *reversed(allocated)]) - 1


def _projection(bits: list[int]) -> Column:
    """Pack the given bits of the fingerprint into one integer."""
    shifted = (
        F.shiftleft(F.getbit("fingerprint", F.lit(bit)).cast("long"), pos)
        for pos, bit in enumerate(bits)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), shifted)


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count how often each pair of bits is set together. An extra row holds the fingerprint count."""
    counts = np.zeros((BITS + 1, BITS), np.int64)
    for batch in batches:
        bits = (
            (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)) & 1
        ).astype(float)
        counts[:BITS] += (bits.T @ bits).astype(np.int64)
        counts[BITS] += len(bits)
    yield pa.record_batch(
        {"bit": np.arange(BITS + 1, dtype=np.int32), "counts": counts.tolist()}
    )


def _histograms(members: DataFrame, widths: list[int]) -> Histograms:
    """Count fingerprints by value for each segment of each bit partition."""
    histograms = [
        [
            np.zeros(2 ** min(_PIECE_BITS, width - start))
            for start in range(0, width, _PIECE_BITS)
        ]
        for width in widths
    ]
    values = [
        F.shiftright("bucket", start) for start in range(0, max(widths), _PIECE_BITS)
    ]
    segments = members.select(
        "part", F.posexplode(F.array(*values)).alias("piece", "value")
    )
    counts = segments.groupBy(
        "part", "piece", F.col("value").bitwiseAND(2**_PIECE_BITS - 1)
    ).count()
    for part, segment, value, count in counts.collect():
        if segment < len(histograms[part]):
            histograms[part][segment][value % len(histograms[part][segment])] += count
    return histograms


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Count the entries at each exact Hamming distance from each value, accumulating one bit at a time."""
    counts = np.zeros((max_distance + 1, len(histogram)))
    counts[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return counts


def _flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all masks with at most ``threshold`` of the lowest ``width`` bits set."""
    bit_sets = (
        bits
        for count in range(threshold + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _generate_probes(
    widths: list[int],
    histograms: Histograms,
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Allocate each fingerprint's thresholds and emit a probe for every bucket within them."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        buckets = batch["buckets"].flatten().to_numpy().reshape(-1, len(widths)).T
        costs = np.zeros((len(widths), max_distance + 2, len(fingerprints)))
        for part, width in enumerate(widths):
            probe_counts = np.cumsum(
                [float(comb(width, distance)) for distance in range(max_distance + 1)]
            )
            candidates = estimate_candidates(
                buckets[part], histograms[part], max_distance
            )
            costs[part, 1:] = _PROBE_COST * probe_counts[:, None] + candidates
        for part, thresholds in enumerate(allocate_thresholds(costs)):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                masks = _flip_masks(widths[part], threshold)
                indices = np.flatnonzero(thresholds == threshold)
                for chunk in np.array_split(
                    indices, len(indices) * len(masks) // _PROBES_PER_BATCH + 1
                ):
                    probes = (buckets[part, chunk, None] ^ masks).ravel()
                    columns = [
                        fingerprints[chunk].repeat(len(masks)),
                        np.full(len(probes), part, np.int32),
                        probes,
                    ]
                    yield pa.record_batch(columns, ["fingerprint", "part", "bucket"])


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's links to edges from each fingerprint to the smallest known member of its component."""
    forest = np.zeros((2, 0), np.int64)
    for batch in batches:
        for start in range(0, len(batch), _PROBES_PER_MERGE):
            sources, matches = batch.slice(start, _PROBES_PER_MERGE).columns
            links = [
                sources.to_numpy().repeat(matches.value_lengths().to_numpy()),
                matches.flatten().to_numpy(),
            ]
            nodes, endpoints = np.unique(
                np.hstack([forest, links]), return_inverse=True
            )
            roots = nodes[min_component_labels(len(nodes), *endpoints.reshape(2, -1))]
            forest = np.stack([roots, nodes])[:, roots != nodes]
            if forest.shape[1] >= _FOREST_EDGES:
                yield pa.record_batch(list(forest), ["a", "b"])
                forest = forest[:, :0]
    yield pa.record_batch(list(forest), ["a", "b"])
