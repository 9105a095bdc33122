"""Line deduplication with a log-template tree.

Lines are parsed with a fixed-depth tree, as in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree" (2017). Obviously variable tokens are masked, and the token count and leading tokens select a leaf. Within a
leaf, each remaining (position, token) pair is a field, and two lines are similar if enough of their fields match.
A template is a connected component of similar lines, and the fields where they differ are its variables. Drain scans
each leaf sequentially. This implementation instead joins lines on their rarest fields (prefix filtering), which has
no false negatives, so the result is independent of line order and no leaf has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.rows import row_key, settle, with_results
from hazegrid.llm.text import let
from hazegrid.primitives.execution import with_columns_once
from hazegrid.session import overridden, scratch_folder
from hazegrid.storage.files import write_parquet

WILDCARD = "<*>"

# Approximate chunk size on each side of the join between lines that share a field. Affects performance only.
_CHUNK_LINES = 256

# Numbers, dates, addresses and links: any token that contains a digit, an at sign or a URL scheme.
_VARIABLE_TOKEN = "(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]++"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for the parse tree.

    The first ``leading_tokens`` tokens and the token count select the leaf. Each remaining token is a separate field,
    regardless of line length. A line joins a template only if it matches another line of that template in at least
    a ``similarity`` fraction of its tokens.
    """

    leading_tokens: int = 2
    similarity: float = 0.7


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove from ``text`` the lines whose template occurs in at least ``min_documents`` documents.

    With ``keep_first``, the document with the smallest id keeps its lines of each template, so that no content is
    lost from the corpus entirely. ``recurring_lines`` and ``dropped_lines`` hold zero-based line numbers in the
    original text. Text is split on line feeds, and the remaining lines keep their order and content.

    Null and empty texts are unchanged, blank lines are always kept, and long texts are not truncated. Repeats within
    a document count once. Duplicate rows also count once and all get the same result. Null ids sort last, and ties on
    id are broken by a row hash. Empty input returns an empty result. Extra columns are preserved, but existing
    ``recurring_lines`` and ``dropped_lines`` columns are overwritten.
    """
    is_dropped = F.col("row_key") != F.col("first_key") if keep_first else F.lit(True)
    line_numbers = (
        _recurring_lines(docs, min_documents, tree)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("line_no")).alias("recurring_lines"),
            F.sort_array(F.collect_set(F.when(is_dropped, F.col("line_no")))).alias(
                "dropped_lines"
            ),
        )
    )

    def concat_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_lines")
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    cleaned = F.when(
        F.size("dropped_lines") > 0, let(F.split("text", "\n"), concat_retained_lines)
    )
    line_cols = {
        name: F.coalesce(name, F.array().cast("array<int>"))
        for name in ("recurring_lines", "dropped_lines")
    }
    return with_results(docs, settle(line_numbers), "left").withColumns(
        {"text": F.coalesce(cleaned, "text"), **line_cols}
    )


def recurring_templates(
    docs: DataFrame, min_documents: int = 2, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_recurring_lines` matches, with its count of ``documents``.

    A template is rendered as its tokens, with ``<*>`` wherever its lines differ. Null and empty texts have no lines,
    long texts are not truncated, and duplicate rows count once. Empty input returns an empty result. Extra columns
    are ignored.
    """
    recurring = _recurring_lines(docs, min_documents, tree).join(
        _tokenized_lines(docs), ["row_key", "line_no"]
    )
    tokens = recurring.select(
        "template",
        "documents",
        F.posexplode(F.split("line", " ")).alias("position", "token"),
    )
    token_or_wildcard = F.when(
        F.min("token") == F.max("token"), F.min("token")
    ).otherwise(WILDCARD)
    positions = tokens.groupBy("template", "documents", "position").agg(
        token_or_wildcard.alias("token")
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))[
        "token"
    ]
    rendered = positions.groupBy("template", "documents").agg(
        F.array_join(ordered_tokens, " ").alias("spelling")
    )
    return rendered.selectExpr("spelling AS template", "documents")


def _recurring_lines(
    docs: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Return the lines of recurring templates, with the ``template``, its ``documents`` count and its ``first_key``."""
    # Disable automatic broadcast joins: these tables grow with the corpus, and their many broadcasts would fill memory.
    with overridden(docs.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parsed = settle(_assign_leaves(_tokenized_lines(docs), tree).drop("line"))
        shapes = settle(_shapes_to_compare(docs, parsed, tree))
        assigned = parsed.join(settle(_assign_templates(shapes)), "shape", "left")
        lines = settle(
            assigned.selectExpr(
                "row_key", "line_no", "coalesce(template, shape) AS template"
            )
        )
    doc_counts = (
        lines.select("template", "row_key")
        .distinct()
        .groupBy("template")
        .agg(F.count("*").alias("documents"), F.min("row_key").alias("first_key"))
    )
    return lines.join(
        settle(doc_counts.filter(F.col("documents") >= min_documents)), "template"
    )


def _tokenized_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per non-blank ``line``, with variable tokens masked."""
    keyed = docs.select(row_key(), "text")
    return _tokenize_and_mask(
        keyed.select(
            "row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
    )


def _tokenize_and_mask(lines: DataFrame) -> DataFrame:
    """Normalize whitespace in each ``line``, mask variable tokens unless all are variable, and drop blank lines.

    Most lines are already normalized, so cheap checks let them skip the regex replacements.
    """
    line = F.col("line")
    is_plain = ~(
        line.rlike(r"[\t-\r0-9@]") | line.contains("  ") | line.contains("://")
    )
    single_spaced = F.trim(F.regexp_replace(line, r"\s\s++|[\t-\r]", " "))
    all_variable = single_spaced.rlike(
        rf"\A(?:(?:{_VARIABLE_TOKEN}|\Q{WILDCARD}\E)(?: |\z))++\z"
    )
    masked = F.regexp_replace(single_spaced, _VARIABLE_TOKEN, WILDCARD)
    normalized = (
        F.when(is_plain, F.trim(line))
        .when(all_variable, single_spaced)
        .otherwise(masked)
    )
    return with_columns_once(lines, {"line": normalized}).filter(line != "")


def _assign_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add ``leaf``, a hash of the token count and leading tokens, and ``shape``, a hash of the whole masked line."""
    space_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    leaf = F.xxhash64(space_count, F.substring_index("line", " ", tree.leading_tokens))
    return lines.withColumns({"leaf": leaf, "shape": F.xxhash64("line")})


def _shapes_to_compare(
    docs: DataFrame, parsed: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return each ``shape`` that shares its leaf with another, with its hashed ``fields``, of which ``needed`` must match.

    Most leaves have a single shape, so re-reading one line per remaining shape avoids materializing the corpus's tokens.
    """
    shared_leaves = (
        parsed.groupBy("leaf")
        .agg((F.min("shape") != F.max("shape")).alias("crowded"))
        .filter("crowded")
    )
    members = parsed.join(settle(shared_leaves.select("leaf")), "leaf")
    locations = (
        members.groupBy("shape")
        .agg(F.min(F.struct("row_key", "line_no")).alias("place"))
        .select("place.*")
    )
    line_numbers = locations.groupBy("row_key").agg(
        F.collect_list("line_no").alias("numbers")
    )
    texts = docs.select(row_key(), "text").join(settle(line_numbers), "row_key")
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform("numbers", lambda line_no: lines[line_no]),
    )
    lines = _assign_leaves(
        _tokenize_and_mask(texts.select(F.explode(selected_lines).alias("line"))), tree
    )
    lines = with_columns_once(lines, {"tokens": F.split("line", " ")})

    trailing_tokens = F.slice("tokens", tree.leading_tokens + 1, F.size("tokens"))
    fields = F.transform(
        trailing_tokens, lambda token, position: F.xxhash64("leaf", position, token)
    )
    # Round before ceil so that floating-point error cannot push a product such as 0.7 * 10 above 7.
    min_token_matches = F.ceil(F.round(tree.similarity * F.size("tokens"), 6)).cast(
        "int"
    )
    min_field_matches = F.greatest(min_token_matches - tree.leading_tokens, F.lit(1))
    candidates = lines.filter(
        min_field_matches < F.size("tokens") - tree.leading_tokens
    ).dropDuplicates(["shape"])
    return candidates.select(
        "shape", min_field_matches.alias("needed"), fields.alias("fields")
    )


def _assign_templates(shapes: DataFrame) -> DataFrame:
    """Assign a ``template`` to each ``shape`` that shares enough fields with other shapes in its leaf.

    Shapes with the same most frequent fields start in one template. Comparing each shape with the minimum shape for
    each of its rare fields merges most of the rest, leaving only a few cross-template pairs to check.
    """
    shape_fields = settle(_shared_fields(shapes))
    postings = shape_fields.select(
        "shape", "template", F.explode("rare").alias("field")
    )
    representatives = postings.groupBy("field").agg(
        F.min("shape").alias("other"),
        F.min_by("template", "shape").alias("its"),
        (F.min("template") != F.max("template")).alias("contested"),
    )
    postings = settle(
        postings.join(settle(representatives.filter("contested")), "field")
    )
    candidates = settle(
        shape_fields.join(postings.select("shape").distinct(), "shape").drop("rare")
    )
    first_map = _merged(
        _filter_similar_pairs(postings.filter("template != its"), candidates)
    )
    second_map = _merged(
        _filter_similar_pairs(
            _pairs_across_templates(settle(_remap_column(postings, first_map))),
            candidates,
        )
    )
    return _remap_column(
        _remap_column(shape_fields.select("shape", "template"), first_map), second_map
    )


def _shared_fields(shapes: DataFrame) -> DataFrame:
    """Return each ``shape`` with enough ``shared`` fields, along with its ``rare`` fields and an initial ``template``.

    The initial template is a hash of the most frequent fields. The rarest field that two similar lines share sorts
    after all their other common fields, so it is in the ``rare`` list of both.
    """
    fields = shapes.select("shape", "needed", F.explode("fields").alias("field"))
    fields_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "field")), asc=False
    )["field"]
    return (
        fields.join(
            settle(fields.groupBy("field").count().filter("count > 1")).hint("merge"),
            "field",
        )
        .groupBy("shape", "needed")
        .agg(fields_by_frequency.alias("shared"))
        .filter("size(shared) >= needed")
        .withColumn("template", F.expr("xxhash64(slice(shared, 1, needed))"))
        .withColumn("rare", F.expr("slice(shared, needed, size(shared))"))
    )


def _pairs_across_templates(postings: DataFrame) -> DataFrame:
    """Pair shapes that share a field but not a template, without joining a field's largest template to itself."""
    template_sizes = postings.groupBy("field", "template").count()
    mixed_fields = (
        template_sizes.groupBy("field")
        .agg(
            F.max(F.struct("count", "template")).alias("largest"),
            F.sum("count").alias("holders"),
        )
        .filter("holders > largest.count")
    )
    chunks = mixed_fields.selectExpr(
        "field",
        "largest.template AS largest",
        f"holders div {_CHUNK_LINES} + 1 AS chunks",
    )
    candidates = postings.select("field", "shape", "template").join(
        settle(chunks), "field"
    )
    salted_left = candidates.selectExpr(
        "*", "pmod(shape, chunks) AS own", "explode(sequence(0, chunks - 1)) AS met"
    )
    salted_right = salted_left.selectExpr(
        "field", "met AS own", "own AS met", "shape AS other", "template AS its"
    )
    pairs = salted_left.filter("template != largest").join(
        salted_right, ["field", "own", "met"]
    )
    return pairs.filter("its = largest OR its < template")


def _filter_similar_pairs(pairs: DataFrame, shape_fields: DataFrame) -> DataFrame:
    """Keep the (``shape``, ``other``) pairs that have enough matching fields.

    Pairs are materialized before the join so that adaptive query execution can handle skew on ``other``.
    """
    distinct_pairs = settle(
        pairs.select("shape", "other", "template", "its").distinct()
    )
    joined = distinct_pairs.join(
        shape_fields.selectExpr("shape AS other", "shared AS theirs"), "other"
    )
    return joined.join(shape_fields.drop("template"), "shape").filter(
        "size(array_intersect(shared, theirs)) >= needed"
    )


def _merged(pairs: DataFrame) -> DataFrame:
    """Return an ``old`` to ``new`` id mapping that merges each connected component of (``template``, ``its``) pairs."""
    edges = pairs.selectExpr(
        "greatest(template, its) AS old", "least(template, its) AS new"
    ).filter("old != new")
    edges = _materialize_links(edges.distinct())
    if edges.isEmpty():
        return edges
    roots = _resolve_roots(
        _materialize_links(edges.groupBy("old").agg(F.min("new").alias("new")))
    )
    root_merges = _merged(
        _remap_column(_remap_column(edges.toDF("template", "its"), roots), roots, "its")
    )
    return (
        roots
        if root_merges.isEmpty()
        else _materialize_links(
            _remap_column(roots, root_merges, "new").union(root_merges)
        )
    )


def _remap_column(
    rows: DataFrame, mapping: DataFrame, column: str = "template"
) -> DataFrame:
    joined = rows.join(mapping.toDF(column, "renamed"), column, "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).select(
        *rows.columns
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each link to its root by pointer jumping, which halves path lengths on each iteration.

    Links always point to smaller ids, so there are no cycles.
    """
    while True:
        hops = _materialize_links(
            links.join(links.toDF("new", "further"), "new", "left")
        )
        if hops.filter("further IS NOT NULL").isEmpty():
            return links
        links = hops.selectExpr("old", "coalesce(further, new) AS new")


def _materialize_links(links: DataFrame) -> DataFrame:
    """Write one iteration's links to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides. The number of digits
    in that estimate would double on every iteration, until query planning runs out of memory.
    """
    return write_parquet(links, scratch_folder(links.sparkSession, "template-links"))
