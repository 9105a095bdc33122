"""Parse text cells as numbers, ids, timestamps and booleans.

Spark's casts are both too lenient (``NaN``, ``1d``, a bare year) and too strict (``13.0`` as an id), so each
cell is validated against the expected pattern before casting. Malformed values become null.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ID = r"[+-]?\d++(?:\.0)?"
_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"
_FLAG = r"(?i:true|false)"
_OFFSET_AT_END = r"(?:Z|[+-]\d\d:\d\d)\z"
_CSV_CELL = r'\G("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
_QUOTED_CELL = r'\A"((?:[^"]++|"")*+)"'


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    # Trimming by a character list is slow, so skip it when both ends are visible ASCII characters.
    end_codes = F.ascii(text), F.ascii(F.substring(text, -1, 1))
    has_visible_ends = (F.least(*end_codes) > ord(" ")) & (
        F.greatest(*end_codes) <= ord("~")
    )
    return F.when(has_visible_ends, as_column(text)).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def is_empty(text: Column | str) -> Column:
    """Check whether the text is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, and normalize negative zero to zero."""
    # Modulo infinity preserves finite values and turns infinities into NaN, evaluating the input only once.
    return F.nanvl(value % float("inf"), F.lit(None)) + 0.0


def is_finite(column: str) -> Column:
    """Check whether a double column is finite, using a range predicate that can be pushed down to the file scan."""
    return F.col(column).between(-sys.float_info.max, sys.float_info.max)


def _match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise null. Most cells match without trimming."""
    anchored_pattern = F.lit(rf"\A{pattern}\z")
    candidates = as_column(text), F.btrim(text, F.lit(WHITE_SPACE))
    return F.coalesce(
        *(
            F.when(F.regexp_like(candidate, anchored_pattern), candidate)
            for candidate in candidates
        )
    )


def to_number(text: Column | str) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    return finite_or_null(_match_or_null(text, _NUMBER).try_cast("double"))


def to_id(text: Column | str) -> Column:
    """Parse a 64-bit id. ``13.0`` is read as 13, because some exports convert ids to floating point."""
    return F.substring_index(_match_or_null(text, _ID), ".", 1).try_cast("bigint")


def to_flag(text: Column | str) -> Column:
    """Parse a boolean from a case-insensitive ``true`` or ``false``."""
    return _match_or_null(text, _FLAG).try_cast("boolean")


def to_time(text: Column | str, zone: str | None = None) -> Column:
    """Parse an ISO timestamp. Values without an offset are interpreted in ``zone``, which defaults to UTC."""
    timestamp = _match_or_null(text, _TIME).try_cast("timestamp")
    if zone is None:
        return timestamp
    has_offset = F.regexp_like(trimmed(text), F.lit(_OFFSET_AT_END))
    return F.when(has_offset, timestamp).otherwise(F.to_utc_timestamp(timestamp, zone))


def to_wall_clock(text: Column | str) -> Column:
    """Parse an ISO timestamp as ``timestamp_ntz``, ignoring any offset."""
    return _match_or_null(text, _TIME).try_cast("timestamp_ntz")


def split_csv(line: Column | str, needed: Column | None = None) -> Column:
    """Split a CSV line into any number of cells, preserving quotes; ``from_csv`` requires a fixed column count.

    Set ``needed`` to the number of leading cells required to avoid splitting the rest.
    """
    simple_split = F.split(line, ",", -1 if needed is None else needed + 1)
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL)
    )
    return F.when(F.contains(line, F.lit('"')), quote_aware_split).otherwise(
        simple_split
    )


def unquote(cell: Column | str) -> Column:
    """Strip the enclosing quotes from a CSV cell and unescape doubled quotes."""
    unquoted = F.replace(
        F.regexp_replace(cell, _QUOTED_CELL, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(F.startswith(cell, F.lit('"')), unquoted).otherwise(as_column(cell))


def csv_cells(line: Column | str) -> Column:
    """Parse a CSV line into an array of unquoted cells."""
    return F.transform(split_csv(line), unquote)
