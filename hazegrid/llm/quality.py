"""Quality filtering: fixed base checks, followed by a decision list learned from labelled text statistics.

Only training runs outside Spark, on a bounded sample of statistics. The rules compile to one conditional
expression, so evaluating a corpus takes a single pass with no shuffle.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.decision_list import Rule, first_match, learn_rules
from hazegrid.llm.examples import labelled_examples
from hazegrid.llm.text import WORD, text_or_empty, words
from hazegrid.primitives.execution import with_columns_once

# Counts included in every report.
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio features available to rules, as (numerator, denominator) counts.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

# Pack each word trigram into a long, with its hash in the upper 32 bits and its position in the lower 32.
_SORTED_MARKS = """
    sort_array(transform(
        slice(words, 3, size(words)), (third, at) -> shiftleft(xxhash64(words[at], words[at + 1], third), 32) | at))"""

# Only trigrams that share a hash can be equal. Build strings for just those, and sort so duplicates are adjacent.
_SORTED_WINDOWS = """
    sort_array(transform(
        transform(
            filter(marks, (mark, i) -> mark >> 32 IN (get(marks, i - 1) >> 32, get(marks, i + 1) >> 32)),
            mark -> int(mark & 4294967295)),
        at -> named_struct('run', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'at', at)))"""

_REPEAT_WORDS = """
    size(array_distinct(flatten(transform(
        filter(windows, (window, i) -> window.run IN (get(windows, i - 1).run, get(windows, i + 1).run)),
        window -> array(window.at, window.at + 1, window.at + 2)))))"""


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> list[Rule]:
    """Learn the rules that reject documents whose ``quality`` in ``labels`` is 0.

    Uses at most ``max_examples`` labelled documents, then drops those that fail the base checks, since the rules
    never affect their outcome. Returns no rules unless both classes are present.
    """
    examples = labelled_examples(docs, labels, "quality", max_examples)
    stats = _with_counts(examples, FEATURES).filter(
        ~_fails_base_checks(min_words, max_repeat_percent)
    )
    rows = sorted(stats.select(~F.col("row.label"), *_features().values()).collect())
    rejected, *values = np.array(rows, float).reshape(len(rows), 1 + len(FEATURES)).T
    return learn_rules(dict(zip(FEATURES, values)), rejected.astype(bool))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each input row's ``doc_id``, counts, ``base_failed``, ``kept`` and first rejecting ``rule``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts
    characters in ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram. A text fails the base checks if it has fewer
    than ``min_words`` words or more than ``max_repeat_percent`` of them are repeated. Other texts are kept
    unless a rule matches.

    Null and empty texts have zero counts and so fail as too short. Long texts are not truncated. A value equal to
    a threshold does not exceed it. Rows are evaluated independently, so duplicates and null ids do not affect the
    result. Empty input produces empty output. Extra columns are ignored.
    """
    flagged = _with_quality_flags(
        docs.select("doc_id", "text"), rules, min_words, max_repeat_percent
    )
    return flagged.select("row.doc_id", *BASE_COUNTS, "base_failed", "kept", "rule")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    return (
        _with_quality_flags(docs, rules, min_words, max_repeat_percent)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_flags(
    docs: DataFrame, rules: Sequence[Rule], min_words: int, max_repeat_percent: int
) -> DataFrame:
    stats = _with_counts(
        docs, {condition.feature for rule in rules for condition in rule.conditions}
    )
    flags = {
        "base_failed": _fails_base_checks(min_words, max_repeat_percent),
        "rule": first_match(rules, _features()),
    }
    return stats.withColumns(flags).withColumn(
        "kept", F.expr("NOT base_failed AND rule IS NULL")
    )


def _fails_base_checks(min_words: int, max_repeat_percent: int) -> Column:
    return F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )


def _features() -> dict[str, Column]:
    return {
        name: F.col(numer) / F.greatest(F.col(denom), F.lit(1))
        for name, (numer, denom) in FEATURES.items()
    }


def _with_counts(docs: DataFrame, features: Iterable[str]) -> DataFrame:
    """Pack each input row into a ``row`` struct, and add the base counts and those required by ``features``."""
    text = text_or_empty()
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(_REPEAT_WORDS),
        "n_upper_case": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("text", F.lit(r"\p{Nd}")),
        "n_punctuation": F.regexp_count("text", F.lit(r"\p{P}")),
    }
    required = {
        *BASE_COUNTS,
        *(count for feature in features for count in FEATURES[feature]),
    }
    parsed = docs.select(
        F.struct("*").alias("row"),
        text.alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    parsed = parsed.withColumn("marks", F.expr(_SORTED_MARKS)).withColumn(
        "windows", F.expr(_SORTED_WINDOWS)
    )
    return with_columns_once(
        parsed,
        {
            name: count.cast("long")
            for name, count in counts.items()
            if name in required
        },
    )
