"""Connected components by iterative graph contraction.

In each iteration, every node merges into the neighbour with the lowest pseudo-random priority. The graph shrinks by
a constant fraction, so even a long chain needs only O(log n) iterations. The algorithm follows Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.primitives.execution import materialize
from hazegrid.session import max_group_rows


def connected_components(edges_df: DataFrame, seed: int = 0) -> DataFrame:
    """Label each node in the edge list (``a``, ``b``) with a ``component`` ID, which is one of that component's nodes.

    Node IDs are 64-bit integers. Nodes with no edge to another node are omitted.
    """
    edges_df = materialize(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edge_count = edges_df.count()
    if edge_count == 0:
        return edges_df.toDF("node", "component")
    if edge_count <= max_group_rows(edges_df.sparkSession):
        return edges_df.repartition(1).mapInArrow(
            _label_small_graph, "node bigint, component bigint"
        )

    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    leader = F.expr(f"min_by(choice, xxhash64(choice, {seed})) AS leader")
    leaders_df = materialize(candidates_df.groupBy("node").agg(leader))
    contracted_df = (
        edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
        .join(leaders_df.toDF("b", "leader_b"), "b")
        .selectExpr("leader_a AS a", "leader_b AS b")
    )
    leader_components_df = connected_components(
        contracted_df, seed + 1
    ).withColumnRenamed("node", "leader")
    labelled_df = leaders_df.join(leader_components_df, "leader", "left")
    return materialize(
        labelled_df.selectExpr("node", "coalesce(component, leader) AS component")
    )


def min_component_labels(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node ID in each node's component, for nodes 0 to ``node_count - 1`` and edges (src[i], dst[i])."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = min_component_labels(len(nodes), *np.split(endpoint_indices, 2))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
