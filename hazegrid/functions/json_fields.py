"""Parse JSON whose fields may be missing or have unexpected types.

``from_json`` discards an entire array when one element does not match the schema. Casting a variant to a declared
schema nulls only the mismatched field and preserves the rest of the response.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end of document"


def json_object(text: Column | str, schema: str) -> Column:
    """Parse JSON into a struct with the given fields; null unless the text is exactly one well-formed object."""
    # The parser ignores trailing content, so append a sentinel. It is the second element only if there is none.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.array(
        F.try_variant_get(
            F.try_parse_json(wrapped),
            "$",
            f"array<struct<{schema}, `{_END_SENTINEL}` boolean>>",
        )
    )
    valid = F.filter(
        parsed,
        lambda entries: (F.size(entries) == 2) & F.get(entries, 1)[_END_SENTINEL],
    )
    return F.get(
        F.transform(valid, lambda entries: entries[0].dropFields(f"`{_END_SENTINEL}`")),
        0,
    )


def json_member(variant: Column | str, name: str) -> Column:
    """Extract a field of a JSON object as a variant; null if the input is not an object."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def json_text(variant: Column | str) -> Column:
    """Extract a JSON string value. Other types return null rather than their serialized JSON."""
    return F.when(
        F.schema_of_variant(variant) == "STRING",
        F.try_variant_get(variant, "$", "string"),
    )


def json_cell(variant: Column | str) -> Column:
    """Extract a JSON number or string as text for later type conversion. Other types return null."""
    is_number_or_string = F.regexp_like(
        F.schema_of_variant(variant), F.lit("^(DECIMAL|DOUBLE|BIGINT|STRING)")
    )
    return F.when(is_number_or_string, F.try_variant_get(variant, "$", "string"))


def is_json_object(variant: Column | str) -> Column:
    """Check whether the value is a JSON object."""
    return F.isnotnull(F.try_variant_get(variant, "$", "struct<>"))
