"""Parse recorded station service responses into items.

A response is valid (``good``) if its status is 200 and its body is a single well-formed JSON object. Its ``items``
are the elements of that object's ``results`` array. Item schemas use ``string`` for fields that are cast later,
because numbers may be quoted, and ``variant`` where the JSON type matters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.functions.json_fields import json_object
from hazegrid.primitives.execution import with_columns_once

HTTP_OK = 200


def parse_responses(responses: DataFrame, item_schema: str) -> DataFrame:
    """Replace ``body`` with a ``good`` flag and a parsed ``items`` array, which may be empty but is never null."""
    body = F.when(F.col("status") == HTTP_OK, F.col("body"))
    parsed = with_columns_once(
        responses, {"body": json_object(body, f"results array<struct<{item_schema}>>")}
    )
    return parsed.selectExpr(
        "* EXCEPT (body)",
        "body IS NOT NULL AS good",
        "coalesce(body.results, array()) AS items",
    )


def explode_items(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``items`` into one row per ``item`` with its zero-based ``position``, retaining ``keep_cols``."""
    return parsed.select(*keep_cols, F.posexplode("items").alias("position", "item"))


def find_last_page(pages: DataFrame, key_col: str, has_more: str) -> DataFrame:
    """Find the page where pagination stops for each ``key_col`` value, starting from page 1.

    ``last_page`` is the first page that is missing or does not satisfy the SQL predicate ``has_more``, and
    ``last_page_present`` distinguishes the two cases. Uses only aggregations, so it scales to any number of pages.
    """
    page_flags = pages.selectExpr(
        key_col, "bigint(page) AS page", f"coalesce({has_more}, false) AS has_more"
    )
    candidates = page_flags.selectExpr(
        key_col,
        "stack(3, 1L, false, false, page, true, has_more, page + 1, false, false) AS (page, present, has_more)",
    )
    return (
        candidates.filter("page >= 1")
        .groupBy(key_col, "page")
        .agg(F.max("present").alias("present"), F.max("has_more").alias("has_more"))
        .filter("NOT has_more")
        .groupBy(key_col)
        .agg(
            F.min("page").alias("last_page"),
            F.min_by("present", "page").alias("last_page_present"),
        )
    )
