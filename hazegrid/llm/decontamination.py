"""Detect benchmark passages in a corpus using a set containment join with prefix filtering.

Each window of a benchmark item is a set of n shingles, sorted by ascending corpus frequency. A text that contains a
fraction t of that set must contain one of its first n - ceil(t * n) + 1 shingles (Chaudhuri, Ganti and Kaushik,
2006), so for full containment the prefix is just the rarest shingle. The corpus is joined only to those prefixes.
The shingle's offset in its window determines the candidate's start and end positions. Candidates that fall outside
the document bounds are dropped, and the rest are verified by an exact word match.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.rows import row_key, settle, with_results
from hazegrid.llm.text import lower_ascii, text_or_empty, words
from hazegrid.primitives.execution import fits_broadcast, prepare_lookup_table

# Match runs of digits, lowercase ASCII letters and non-ASCII characters, so ASCII punctuation cannot prevent a match.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Size, in 64-bit words, of the Bloom filter used when the benchmark is too large to broadcast.
_PREFILTER_WORDS = 2**20

# Count the words in the union of the sorted spans.
_COVERED_WORDS = """
    aggregate(
        spans, named_struct('covered', 0L, 'reach', 0),
        (so_far, span) -> named_struct(
            'covered', so_far.covered + greatest(0, span.end - greatest(span.start, so_far.reach)),
            'reach', greatest(so_far.reach, span.end))
    ).covered"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: Fraction = Fraction(1, 20),
    shingle_words: int = 3,
) -> DataFrame:
    """Return one row per document describing its overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. ``spans`` lists
    each matching window as a zero-based, end-exclusive word range, ``n_hit`` counts how many of the ``n_words`` fall
    in a span, and ``item_ids`` lists the matched items. A document is ``contaminated`` if it has matches that cover
    at least ``min_share`` of its words. ``shingle_words`` affects only performance.

    In both tables, null and empty texts have no words, long texts are searched in full, and duplicate rows count
    once. An item with a null id still matches but is omitted from ``item_ids``. A document with a null id is reported
    normally. Shingle frequency ties are broken by hash. An empty corpus gives no rows, and an empty benchmark gives
    no matches. Extra columns are ignored.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("Windows and shingles need at least one word.")
    tokenized_docs = docs.select(row_key(), _words().alias("words"))
    windows = settle(_windows(benchmark, window_words))
    candidates = _candidates(tokenized_docs, windows, shingle_words)

    passages = windows.select(F.concat_ws(" ", "words").alias("passage"), "item_ids")
    passage = F.concat_ws(" ", F.slice("words", F.col("start") + 1, "length")).alias(
        "passage"
    )
    span = F.when(
        F.isnotnull("item_ids"), F.struct("start", F.expr("start + length AS end"))
    )
    doc_matches = (
        candidates.select(
            "row_key",
            F.size("words").cast("long").alias("n_words"),
            "start",
            "length",
            passage,
        )
        .join(prepare_lookup_table(passages), "passage", "left")
        .groupBy("row_key", "n_words")
        .agg(
            F.sort_array(F.collect_set(span)).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    cutoff = Fraction(min_share).limit_denominator(10**6)
    return doc_matches.selectExpr(
        "row_key",
        "row_key.doc_id",
        "n_words",
        f"{_COVERED_WORDS} AS n_hit",
        "spans",
        "item_ids",
    ).withColumn(
        "contaminated",
        F.expr(
            f"n_hit > 0 AND {cutoff.denominator} * n_hit >= {cutoff.numerator} * n_words"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`. All other rows, including duplicates, are unchanged."""
    report = find_contamination(docs, benchmark, window_words, min_share)
    return with_results(
        docs,
        prepare_lookup_table(report.filter("contaminated").select("row_key")),
        "anti",
    )


def _words() -> Column:
    return words(lower_ascii(text_or_empty()), _WORD)


def _start_positions(width: Column | int) -> Column:
    """Explode to the start position of each ``width``-gram in ``words``. Shorter arrays give only position 0."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``words`` of each distinct window and the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    return (
        items.withColumn("start", _start_positions(window_words))
        .groupBy(F.slice("words", F.col("start") + 1, window_words).alias("words"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode to one row per ``position`` and ``width``, with the shingle's hash as ``token``."""
    position = F.col("position")
    width = F.col("width")
    word_cols = [
        F.when(width > offset, F.get("words", position + offset))
        for offset in range(max(widths))
    ]
    exploded = df.withColumn("width", F.explode(F.lit(widths))).withColumn(
        "position", _start_positions(width)
    )
    return exploded.withColumn("token", F.xxhash64(*word_cols))


def _prefilter_shingles(shingles: DataFrame, tokens: DataFrame) -> DataFrame:
    """Filter shingles map-side with a fixed-size Bloom filter of ``tokens``. False positives may remain."""
    slot = F.pmod("token", F.lit(_PREFILTER_WORDS)).alias("slot")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(token, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = tokens.groupBy(slot).agg(F.expr(f"bit_or({mask_sql}) AS sieve"))
    return (
        shingles.select("*", slot)
        .join(F.broadcast(bloom_filter), "slot")
        .filter(f"(({mask_sql}) & ~sieve) = 0")
    )


def _prefixes(
    windows: DataFrame, corpus_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each window's rarest ``token``, its ``offset`` in the window and the window's ``length``.

    Frequencies are counted over the whole corpus. Windows with a shingle absent from the corpus cannot match and are
    skipped.
    """
    window_shingles = _shingles(windows, [shingle_words])
    distinct_tokens = settle(window_shingles.select("token").distinct())
    if fits_broadcast(distinct_tokens):
        filtered_shingles = corpus_shingles.join(
            F.broadcast(distinct_tokens), "token", "semi"
        )
    else:
        filtered_shingles = _prefilter_shingles(corpus_shingles, distinct_tokens)
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "token", "position"
    )
    return (
        window_shingles.join(
            filtered_shingles.groupBy("token").count(), "token", "left"
        )
        .groupBy("words")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.count > 0")
        .selectExpr(
            "rarest.token", "rarest.position AS offset", "size(words) AS length"
        )
        .distinct()
    )


def _candidates(
    tokenized_docs: DataFrame, windows: DataFrame, shingle_words: int
) -> DataFrame:
    """Return documents with each candidate's ``start`` and ``length``. Those with no candidate get a null ``start``."""
    short_widths = (
        windows.select(F.size("words").alias("width"))
        .filter(F.col("width") < shingle_words)
        .distinct()
    )
    shingles = _shingles(
        tokenized_docs, [shingle_words, *(row.width for row in short_widths.collect())]
    )
    prefixes = settle(_prefixes(windows, shingles, shingle_words))
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    shingles = shingles.withColumn("n_words", F.size("words"))

    if fits_broadcast(prefixes):
        # Each row carries its words through the broadcast join, so no text is shuffled.
        joined = shingles.join(F.broadcast(prefixes), "token", "left").filter(
            in_bounds | (F.col("position") == 0)
        )
        return joined.select(
            "row_key", "words", F.when(in_bounds, start).alias("start"), "length"
        )
    filtered_shingles = _prefilter_shingles(shingles, prefixes).select(
        "row_key", "n_words", "position", "token"
    )
    matches = filtered_shingles.join(prefixes.hint("merge"), "token")
    spans = (
        matches.filter(in_bounds)
        .groupBy("row_key")
        .agg(F.collect_set(F.struct(start, "length")).alias("places"))
    )
    docs_with_spans = tokenized_docs.join(spans, "row_key", "left")
    return docs_with_spans.select(
        "row_key", "words", F.inline_outer("places").alias("start", "length")
    )
