"""Checkpointed stage tables that let an interrupted job resume from its completed stages."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazegrid.storage.files import write_parquet
from hazegrid.storage.folders import Folder


class StageStore:
    """Parquet stage tables in one output folder. Completed tables are reused rather than recomputed."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = Folder(spark, output)

    def table(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table, computing it first unless it is complete. Partial output is overwritten to avoid duplicates."""
        folder = self.output / name
        if not folder.is_finished():
            folder.mark_finished(
                write_parquet(compute(), folder.path, partition_by).schema.json()
            )
        schema = StructType.fromJson(json.loads(folder.finishing_note()))
        return (
            folder.spark.read.schema(schema).parquet(folder.path).select(*schema.names)
        )
