"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.llm.tables import SCHEMAS
from tests.building import make_df

SYLLABLES = "ba ko ri tu mel san or vi de lu pra nix".split()

# Names that collide with the operators' internal columns, including one that differs only in case.
CLASHING_NAMES = """
    row row_key words lines windows count size copy copies weight cell block fraction position token label
    fingerprint kept rule n_words line tokens prediction payload digest counts SLOT _once _group""".split()


def prose(seed: int, length: int = 80, syllables: list[str] = SYLLABLES) -> str:
    """Generate synthetic text. Different seeds produce almost no overlapping phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(length)
    )


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of doc_id and text, optionally followed by lang and source."""
    return make_df(SCHEMAS["documents"], list(rows))


def corpus(*texts: str | None) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return documents(enumerate(texts))


def table(name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named corpus table."""
    return make_df(SCHEMAS[name], list(rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a map column with a dotted name."""
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("dotted.name")
    )


# Covers nulls in every column, empty, blank and very long texts, a duplicate row, and one id with two different texts.
LONG_TEXT = prose(99, 70_000)
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, prose(1), "en", "a"),
    (1, None, "en", "a"),
    (2, "", None, "b"),
    (3, " \t\n\n", "en", None),
    (4, LONG_TEXT, "en", "b"),
    (5, prose(5), "en", "a"),
    (5, prose(5), "en", "a"),
    (6, prose(6), "en", "a"),
    (6, prose(7), "en", None),
    (-7, "Ünï 🌫 \0 चौक x\r\n" + prose(8), "hi", ""),
]


def make_edge_case_documents() -> DataFrame:
    """Create a documents DataFrame from the edge-case rows, with clashing columns added."""
    return with_clashing_columns(documents(EDGE_CASE_ROWS))


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as ``collect_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
