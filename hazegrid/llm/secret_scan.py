"""Detect credentials in text using regex patterns and randomness tests on long tokens.

A scan reads the text once and passes only candidate offsets and test results downstream, so secrets are never
shuffled or checkpointed. Redaction joins those offsets back to the documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.llm.randomness import (
    ENCODINGS,
    combined_p_value,
    infer_encoding,
    run_battery,
    with_structure_flag,
)
from hazegrid.llm.rows import row_key, settle, with_new_text
from hazegrid.llm.text import let, text_or_empty, words
from hazegrid.primitives.execution import prepare_lookup_table


@dataclass(frozen=True)
class SecretKind:
    """A secret pattern. A match is valid if the value in capture ``group`` has at least ``min_length`` characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Credential assignments, cloud access key ids, and long hex strings. Reported regardless of the randomness tests.
BASE_KINDS = (
    SecretKind("assign", _ASSIGNMENT, group=2, min_length=12),
    SecretKind("access", "AKIA[A-Z0-9]{14,}"),
    SecretKind("hex", "[0-9a-f]{16,}"),
)

_MIN_LENGTH_QUANTIFIER = f"{{{min(encoding.min_length for encoding in ENCODINGS)},}}+"

# No encoding mixes + or / with - or _. A run that does is split on /, and any part that still does is split on +.
# The same applies to a run that contains / or + but is too short for base64.
_BASE64_LENGTH_QUANTIFIER = f"{{{next(encoding.min_length for encoding in ENCODINGS if encoding.name == 'base64')},}}+"
_WHOLE_RUN = f"(?<![+/])[A-Za-z0-9+/]{_BASE64_LENGTH_QUANTIFIER}(?![_-])"
_BETWEEN_SLASHES = f"(?<![+])[A-Za-z0-9+]{_BASE64_LENGTH_QUANTIFIER}(?![_-])"

# Any long token in the alphabet of a known encoding. Reported only if the randomness tests find no structure.
RANDOM = SecretKind(
    "random",
    f"(?<![A-Za-z0-9_-])(?:{_WHOLE_RUN}|{_BETWEEN_SLASHES}|[A-Za-z0-9_-]{_MIN_LENGTH_QUANTIFIER})",
)

_KINDS = (*BASE_KINDS, RANDOM)


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return one row per document with its ``row_key``, ``doc_id`` and the ``spans`` that contain secrets.

    Each span has a ``kind``, the ``start`` and exclusive ``end`` of the match in code points, the ``value_start``
    offset of the secret, and the value's ``encoding`` and ``p_value`` if it could be tested. Matches are leftmost
    and non-overlapping within a kind. Spans are sorted by start, then by kind in definition order. A ``random``
    span is a token that is not contained in the value of a base match and in which the test battery from
    :mod:`hazegrid.llm.randomness` finds no structure at the given ``false_discovery_rate``.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are included,
    duplicate rows are reported once, and a repeated token counts once towards the thresholds. Empty input
    produces empty output. Extra columns are ignored.
    """
    candidates = with_structure_flag(settle(_candidates(docs)), false_discovery_rate)
    kind_name = F.lit([kind.name for kind in _KINDS])[F.col("kind")].alias("kind")
    span = F.struct(kind_name, "start", "end", "value_start", "encoding", "p_value")
    is_secret = F.expr(
        f"if(kind = {_KINDS.index(RANDOM)}, NOT structured AND NOT known, counts)"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.when(is_secret, F.struct("start", "kind", span.alias("span"))))
    )
    findings = candidates.groupBy("row_key").agg(sorted_spans["span"].alias("spans"))
    return findings.select("row_key", "row_key.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace every secret value that :func:`scan_secrets` finds in ``text`` with ``mask``.

    The name in an assignment is preserved, and overlapping or adjacent values are merged into one mask. Texts
    without secrets, including null and empty texts, are unchanged. Rows with a null id, duplicate rows and all
    other columns are preserved. Empty input produces empty output. If the findings are too large to broadcast,
    the texts are shuffled.
    """
    findings = scan_secrets(docs, false_discovery_rate).filter("size(spans) > 0")
    offsets = findings.selectExpr(
        "row_key",
        "sort_array(spans.value_start) AS starts",
        "sort_array(spans.end) AS ends",
    )

    def mask_spans(characters: Column) -> Column:
        # With starts and ends sorted independently, the n-th end precedes the next start if and only if
        # no value covers the text between them.
        ends = F.array_prepend("ends", F.lit(0))
        starts = F.array_append("starts", F.size(characters))
        gaps = F.zip_with(
            ends,
            starts,
            lambda end, start: F.struct(end.alias("at"), (start - end).alias("width")),
        )
        unmasked_ranges = F.filter(
            gaps, lambda gap, index: (gap.width > 0) | index.isin(0, F.size("starts"))
        )
        segments = F.transform(
            unmasked_ranges,
            lambda gap: F.array_join(F.slice(characters, gap.at + 1, gap.width), ""),
        )
        return F.array_join(segments, mask)

    def redact_text(text: Column) -> Column:
        return F.when(F.isnull("starts"), text).otherwise(
            let(F.split(text, ""), mask_spans)
        )

    return with_new_text(
        docs, prepare_lookup_table(offsets, F.size("starts")), redact_text
    )


def _candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match with its offsets and test results, or a row of nulls for a document with no matches."""
    matches = F.flatten(
        F.array(*(_matches(kind_index, kind) for kind_index, kind in enumerate(_KINDS)))
    )
    match_rows = docs.select(
        row_key(), F.transform(matches, _with_randomness_stats).alias("matches")
    )
    match_rows = (
        match_rows.select("row_key", F.inline_outer("matches"))
        .distinct()
        .repartition("row_key")
    )
    kind_window = (
        Window.partitionBy("row_key", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = match_rows.withColumn(
        "end", F.sum(F.expr("gap + width")).over(kind_window)
    )
    with_offsets = with_offsets.withColumns(
        {"start": F.expr("end - width"), "value_start": F.expr("end - length")}
    )
    # An assigned value can contain padding and several tokens, so mark a token as known if a base value covers it.
    base_end = F.when(
        (F.col("kind") != _KINDS.index(RANDOM)) & F.col("counts"), F.col("end")
    ).otherwise(-1)
    is_covered = F.max(base_end).over(
        Window.partitionBy("row_key").orderBy("value_start")
    ) >= F.col("end")
    return with_offsets.withColumn("known", is_covered).drop("number", "gap", "width")


def _matches(kind_index: int, kind: SecretKind) -> Column:
    """Extract a kind's matches, each with its ``width`` and ``gap`` from the previous match, which sum to offsets."""
    text = text_or_empty()

    def build_match_struct(gaps: Column, match: Column, index: Column) -> Column:
        value = (
            F.regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        )
        return F.struct(
            F.lit(kind_index).alias("kind"),
            index.alias("number"),
            F.length(gaps[index]).alias("gap"),
            F.length(match).alias("width"),
            (F.length(value) >= kind.min_length).alias("counts"),
            value.alias("value"),
        )

    def build_match_array(matches: Column) -> Column:
        gap_texts = F.when(
            F.size(matches) > 0, F.split(text, kind.pattern, F.size(matches) + 1)
        )
        return let(
            gap_texts,
            lambda gaps: F.transform(
                matches, lambda match, index: build_match_struct(gaps, match, index)
            ),
        )

    return let(words(text, kind.pattern), build_match_array)


def _with_randomness_stats(match: Column) -> Column:
    """Replace the match's value with that value's length, hash, encoding and p-value."""

    def add_stats(encoding: Column) -> Column:
        p_value = let(run_battery(match.value, encoding.alphabet), combined_p_value)
        return (
            match.withField("length", F.length(match.value))
            .withField("token_hash", F.xxhash64(match.value))
            .withField("encoding", encoding["name"])
            .withField("p_value", F.when(encoding.isNotNull(), p_value))
            .dropFields("value")
        )

    return let(infer_encoding(match.value), add_stats)
