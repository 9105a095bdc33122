"""The job result type and helpers for collecting metrics."""

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and summary metrics."""

    table: DataFrame
    report: dict[str, Any] = field(default_factory=dict)


def collect_metrics(summary: DataFrame) -> dict[str, Any]:
    """Collect a single-row summary as a JSON-compatible dict. Timestamps are ISO 8601 strings in UTC."""
    (row,) = summary.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).collect()
    return json.loads(row[0])


def collect_metrics_by(summary: DataFrame, key: str) -> dict[str, dict[str, Any]]:
    """Collect summary rows into a dict indexed by ``key``, which should be a low-cardinality column."""
    return {row.pop(key): row for row in summary.orderBy(key).toArrow().to_pylist()}
