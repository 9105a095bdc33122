"""A Merkle manifest of a corpus: one root digest that commits to every row, plus compact inclusion proofs.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Each level is built with a
self-join: the first node of each sibling group computes its siblings' indices, fetches them in an equi-join, and emits
the parent. A parent stores its children's digests, since they form one step of each child's proof. Proofs are
propagated down from the root, so a complete proof exists only in the task that uses it and is never shuffled.

Digests are SHA-256 in lower-case hexadecimal. A parent's digest is the hash of its children's concatenated digests.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegrid.llm.prefix_sums import with_prefix_sums
from hazegrid.llm.rows import with_copy_numbers, settle
from hazegrid.primitives.execution import prepare_lookup_table
from hazegrid.storage.folders import Folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_LENGTH = 64

# `tree` identifies a source's tree or the top-level tree (`crown`). `width` is the number of nodes on the node's level.
_NODE = "tree struct<crown boolean, source string>, index bigint, width bigint, digest string"
_TABLES = {
    "leaves": f"{_NODE}, doc_id bigint",
    "subroots": f"{_NODE}, source string",
    "parents": f"{_NODE}, children string, level int",
}


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. Only ``root`` needs to be published; it is None for an empty corpus."""

    leaves: DataFrame
    subroots: DataFrame
    parents: DataFrame
    root: str | None
    fields: Sequence[str]
    fanout: int
    source_height: int
    crown_height: int

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``index`` within the source, ``leaf``, ``subroot`` and ``proof`` per leaf.

        A proof lists the ``left`` and ``right`` sibling digests at each level, from the leaf up to the root.
        """
        return self._with_proofs(self.leaves).selectExpr(
            "doc_id", "tree.source", "index", "digest AS leaf", "subroot", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of a full or partial copy of the corpus by recomputing the root from its digest and proof.

        Returns ``doc_id``, the manifest's ``leaf``, ``subroot`` and ``proof``, the recomputed ``folded_root``, and
        ``verified``, which is true if that matches the root. Each row uses the proof of the first leaf with the same
        digest, falling back to the first with the same id (null-safe). Duplicate rows are each reported. A row with
        an unknown id gets nulls and fails verification.
        """
        leaves = self.leaves.selectExpr(
            "struct(doc_id) AS id",
            "digest",
            "struct(tree, index, width, digest) AS place",
        )
        leaf_by_digest = settle(
            leaves.groupBy(F.col("digest").alias("found")).agg(
                F.min("place").alias("same_row")
            )
        )
        leaf_by_id = settle(leaves.groupBy("id").agg(F.min("place").alias("same_id")))
        row_digests = docs.select(
            F.struct("doc_id").alias("id"), row_digest(self.fields).alias("found")
        )
        joined = row_digests.join(leaf_by_digest, "found", "left").join(
            leaf_by_id, "id", "left"
        )
        located = joined.withColumn("place", F.coalesce("same_row", "same_id")).select(
            "id.doc_id", "found", "place.*"
        )
        located = settle(located)
        with_proofs = self._with_proofs(located).unionByName(
            located.filter("width IS NULL"), allowMissingColumns=True
        )
        return with_proofs.withColumn(
            "folded_root", root_from_proof(F.col("found"), F.col("proof"))
        ).select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "proof",
            "folded_root",
            F.coalesce(F.col("folded_root") == F.lit(self.root), F.lit(False)).alias(
                "verified"
            ),
        )

    def changes_since(self, older: "Manifest") -> DataFrame:
        """Return each ``doc_id`` whose rows differ from an older manifest, without reading either corpus.

        ``rows_added`` and ``rows_removed`` count the leaves found only in this or only in the older manifest, including
        duplicates. ``change`` is ``added``, ``removed``, or ``changed`` if both apply. Null ids are grouped together.

        Both manifests are traversed top-down, pruning identical subtrees, so few leaves are shuffled after updates
        and appends. An insert or delete shifts the later rows of its source, which can then be matched only at the
        leaf level.
        """
        if (older.fanout, list(older.fields)) != (self.fanout, list(self.fields)):
            raise ValueError(
                "Only manifests with the same fanout and fields can be compared."
            )

        def union_signed_nodes(level: int) -> DataFrame:
            new_nodes = self._level(level)
            old_nodes = older._level(level)
            return new_nodes.withColumn("surplus", F.lit(1)).unionByName(
                old_nodes.withColumn("surplus", F.lit(-1))
            )

        candidates, *lower_levels = map(
            union_signed_nodes,
            range(max(self.source_height, older.source_height), -1, -1),
        )
        for nodes in lower_levels:
            changed = prepare_lookup_table(
                _unmatched(candidates, "tree", "index", "digest").selectExpr(
                    "tree", "index AS run"
                )
            )
            children = nodes.filter("width > 1").selectExpr(
                "*", f"index div {self.fanout} AS run"
            )
            candidates = (
                children.join(changed, ["tree", "run"], "semi")
                .select(*nodes.columns)
                .union(nodes.filter("width = 1"))
            )
        change_counts = (
            _unmatched(candidates, "doc_id", "digest")
            .groupBy("doc_id")
            .agg(
                F.expr("sum(greatest(surplus, 0)) AS rows_added"),
                F.expr("sum(greatest(-surplus, 0)) AS rows_removed"),
            )
        )
        change_type = "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'changed' END"
        return change_counts.withColumn("change", F.expr(change_type))

    def write(self, path: str) -> None:
        """Write the manifest to a new folder, marking it complete only after all tables are written."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        Folder(self.leaves.sparkSession, path).mark_finished(json.dumps(metadata))

    def _level(self, level: int) -> DataFrame:
        """Return the nodes of the source trees at ``level``, where the leaves are level 0."""
        return (
            self.parents.filter(f"level = {level} AND NOT tree.crown")
            if level
            else self.leaves
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        empty_proof = (
            F.array().cast("array<struct<left string, right string>>").alias("proof")
        )
        root = self.subroots.filter("index = 0").select("tree", empty_proof)
        sources = self._handed_down(self.subroots, root, 0, self.crown_height)
        source_roots = settle(
            sources.select(
                _tree_key(F.col("source")), F.col("digest").alias("subroot"), "proof"
            )
        )
        return self._handed_down(leaves, source_roots, 0, self.source_height)

    def _handed_down(
        self, nodes: DataFrame, roots: DataFrame, level: int, height: int
    ) -> DataFrame:
        """Propagate each root's columns to its tree's nodes at ``level``, prepending the steps between to ``proof``."""
        root_nodes = nodes.filter("width = 1").join(roots, "tree")
        if level == height:
            return root_nodes
        parents = self._handed_down(
            self.parents.filter(F.col("level") == level + 1), roots, level + 1, height
        )
        groups = parents.selectExpr(
            *roots.columns, "index AS run", "children AS run_digests"
        )
        children = (
            nodes.filter("width > 1")
            .selectExpr("*", f"index div {self.fanout} AS run")
            .join(groups, ["tree", "run"])
        )
        digest_offset = (F.col("index") % self.fanout).cast("int") * _DIGEST_LENGTH
        step = F.struct(
            F.left("run_digests", digest_offset).alias("left"),
            F.substr("run_digests", digest_offset + _DIGEST_LENGTH + 1).alias("right"),
        )
        return (
            children.withColumn("proof", F.array_prepend("proof", step))
            .select(*root_nodes.columns)
            .union(root_nodes)
        )


def build_manifest(
    docs: DataFrame, fanout: int = 16, fields: Sequence[str] = FIELDS
) -> Manifest:
    """Build a manifest over the documents' ``fields``. Texts are read once, in full, and only digests are shuffled.

    Within a source, leaves are sorted by ``doc_id``. Until one node remains, each group of ``fanout`` nodes gets a
    parent, even a trailing group of one. Subroots are sorted by source in byte order.

    A null source is treated as a separate source and sorts first, as do null ids. Ties on id are broken by digest,
    and each duplicate row gets its own leaf. Null and empty values hash differently. Empty input produces no root
    and no leaves. Columns not listed in ``fields`` are ignored.
    """
    if fanout < 2:
        raise ValueError("A parent needs room for at least two children.")
    leaf = F.struct(
        _tree_key(F.col("source")), "doc_id", row_digest(fields).alias("digest")
    )
    rows = with_copy_numbers(settle(docs.select(leaf.alias("row_key")))).select(
        "row_key.*", "copy"
    )
    leaves = _build_leaf_level(rows, ["doc_id", "digest", "copy"], "doc_id")
    source_levels = _build_upper_levels(leaves, fanout)
    source_roots = (
        level.filter("width = 1").select("tree.source", "digest")
        for level in [leaves, *source_levels]
    )
    subroots = _build_leaf_level(
        reduce(DataFrame.union, source_roots).select("*", _tree_key(None)),
        ["source"],
        "source",
    )
    top_levels = _build_upper_levels(subroots, fanout)
    root = [subroots, *top_levels][-1].first()
    parents = reduce(
        DataFrame.unionByName,
        source_levels + top_levels,
        docs.sparkSession.sql(_empty_table_sql(_TABLES["parents"])),
    )
    return Manifest(
        leaves,
        subroots,
        parents,
        root and root.digest,
        list(fields),
        fanout,
        len(source_levels),
        len(top_levels),
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :meth:`Manifest.write`."""
    folder = Folder(spark, path)
    if not folder.is_finished():
        raise FileNotFoundError(f"There is no complete manifest at {path}.")
    tables = {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in _TABLES.items()
    }
    return Manifest(**tables, **json.loads(folder.finishing_note()))


def row_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Compute a row's leaf digest. Each value is encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Comparing it with the published root is enough to verify a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _tree_key(source: Column | None) -> Column:
    source_col = F.lit(source).cast("string").alias("source")
    return F.struct(F.lit(source is None).alias("crown"), source_col).alias("tree")


def _unmatched(nodes: DataFrame, *key: str) -> DataFrame:
    """Return the keys whose counts differ between two manifests, with the signed difference as ``surplus``."""
    return (
        nodes.groupBy(*key)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def _empty_table_sql(schema: str) -> str:
    return f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"


def _build_leaf_level(rows: DataFrame, order: Sequence[str], label: str) -> DataFrame:
    """Index the rows as the leaves of their trees. Range partitioning spreads each large tree across tasks."""
    partitioned = settle(
        rows.repartitionByRange("tree", *order).withColumn(
            "part", F.spark_partition_id()
        )
    )
    indexed = with_prefix_sums(partitioned, ["tree"], ["part"], order, F.lit(1))
    return settle(
        indexed.selectExpr(
            "tree", "sum_before AS index", "group_sum AS width", "digest", label
        )
    )


def _build_upper_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build every level above ``nodes``, up to the root of the tallest tree."""
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    levels = []
    while fanout ** len(levels) < max_width:
        nodes = settle(_build_parent_level(nodes.filter("width > 1"), fanout))
        levels.append(nodes.withColumn("level", F.lit(len(levels) + 1)))
    return levels


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build parents by joining each first child to its siblings. No join or grouping key exceeds ``fanout`` rows."""
    index = F.col("index")
    sibling_indices = (
        F.array(index.bitwiseXOR(1))
        if fanout == 2
        else F.sequence(index + 1, index + fanout - 1)
    )
    probes = nodes.filter(index % fanout == 0).withColumn(
        "sibling", F.explode(sibling_indices)
    )
    siblings = nodes.selectExpr(
        "tree", "index AS sibling", "struct(index, digest) AS met"
    )
    groups = probes.join(siblings, ["tree", "sibling"], "left").groupBy(
        "tree", "index", "width", "digest"
    )
    sibling_digests = groups.agg(
        F.array_join(F.sort_array(F.collect_list("met"))["digest"], "").alias("others")
    )
    return sibling_digests.selectExpr(
        "tree",
        f"index div {fanout} AS index",
        f"(width + {fanout - 1}) div {fanout} AS width",
        "sha2(digest || others, 256) AS digest",
        "digest || others AS children",
    )
