"""Column expressions for tokenizing text."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text, the common case, uses the much faster ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern`` from ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can then reuse it for every element of an array."""
    return F.transform(F.array(value), body)[0]
