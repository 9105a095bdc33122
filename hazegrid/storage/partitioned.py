"""Plain Parquet tables partitioned by time ``period``, compatible with any Parquet reader.

Spark handles partition pruning and overwrites. Writes are idempotent: each replaces whole partitions with rows
that do not depend on their previous contents, so an interrupted write can be completed by rerunning it. Each table
must have a single writer.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazegrid.primitives.execution import fits_broadcast, materialize
from hazegrid.session import overridden
from hazegrid.storage.folders import Folder

HOUR, DAY, MONTH = 1, 24, 30 * 24

# Every output file has a fixed overhead, so spread even small batches across tasks.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class _TimePartitionedTable:
    """A table partitioned by ``period``: the number of ``period_hours`` intervals from the Unix epoch to ``time``."""

    partitions = ["period"]

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str, period_hours: int
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.time = time
        self.period_hours = period_hours
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._schema = StructType.fromDDL(
            ", ".join([schema, *(f"{name} bigint" for name in self.partitions)])
        )
        self._hour = f"floor(unix_seconds(timestamp({time})) / 3600)"

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._scan().select(*self.columns)

    def hours_in(self, df: DataFrame) -> list[int]:
        """Collect the sorted, distinct epoch hours. The result is bounded by the time range, not the row count."""
        return sorted(
            hour for (hour,) in df.selectExpr(self._hour).distinct().collect()
        )

    def _scan(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read rows with their partition columns. If ``periods`` is given, only those partitions are listed."""
        if periods is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = self.folder.existing(f"period={period}" for period in periods)
        if paths:
            return (
                self.spark.read.schema(self._schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        return self.spark.range(0).drop("id").to(self._schema).limit(0)

    def _period_folder(self, period: int | str) -> Folder:
        return self.folder / f"period={period}"

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Apply the storage schema and rebalance, so that small periods get one file and large ones several."""
        with_period = df.withColumn(
            "period", F.expr(f"floor({self._hour} / {self.period_hours})")
        )
        return with_period.to(self._schema).hint("rebalance", "period")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance the rows and materialize them for reuse."""
        with overridden(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            return materialize(self._balanced(df))

    def _overwrite(self, clustered: DataFrame) -> None:
        writer = clustered.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*self.partitions)
        writer.parquet(self.folder.path, mode="overwrite")


class PeriodTable(_TimePartitionedTable):
    """A results table that is updated by overwriting whole period partitions."""

    def periods_from(self, hour: int) -> list[int]:
        """List the stored periods that cover ``hour`` or any later hour."""
        stored_periods = map(int, self.folder.partition_values("period"))
        return sorted(
            period for period in stored_periods if period >= hour // self.period_hours
        )

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        """Read the rows for the given periods."""
        return self._scan(periods).select(*self.columns)

    def replace_periods(self, df: DataFrame, periods: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``periods`` for which it has no rows."""
        with overridden(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            self._overwrite(self._balanced(df))
        written_periods = (
            {hour // self.period_hours for hour in self.hours_in(df)} if periods else ()
        )
        for period in set(periods).difference(written_periods):
            self.read_periods([]).write.parquet(
                self._period_folder(period).path, mode="overwrite"
            )


class ReadingLog(_TimePartitionedTable):
    """An append-only table that deduplicates by key, no matter how late a duplicate arrives.

    The key must include ``datetime_utc``. Rows are partitioned by ``period`` and ingestion ``batch``.
    """

    partitions = ["period", "batch"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        period_hours: int,
    ):
        super().__init__(spark, path, schema, "datetime_utc", period_hours)
        self.key = list(key)

    def next_batch(self) -> int:
        """Return the highest stored batch id plus one, for jobs that have no batch ids of their own."""
        return (
            max(map(int, self._period_folder("*").partition_values("batch")), default=0)
            + 1
        )

    def read_hours(self, hours: Collection[int]) -> DataFrame:
        """Read the rows for the given epoch hours."""
        return self._around(hours).filter(self._is_in(hours)).select(*self.columns)

    def read_batches(self, condition: Column) -> DataFrame:
        """Read the rows whose ``batch`` satisfies ``condition``."""
        return self._scan().filter(condition).select(*self.columns)

    def insert_new(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not in an earlier batch. ``df`` must already be unique by key.

        Only rows for hours already in the log can be duplicates. If their keys are small enough, they are broadcast
        so that the log is scanned without a shuffle. The matching keys, which can be no larger, are then broadcast
        for the anti join. Otherwise those rows are shuffle-joined with the same hours of the log.
        """
        incoming = self._clustered(df.withColumn("batch", F.lit(batch_id)))
        hours = self.hours_in(incoming)
        key = F.struct(*self.key).alias("_key")
        existing = self._around(hours).filter(
            (F.col("batch") < batch_id) & self._is_in(hours)
        )
        in_existing_hour = self._is_in(self.hours_in(existing))
        possible_duplicates = incoming.filter(in_existing_hour)
        existing_keys = existing.select(key)
        if fits_broadcast(possible_duplicates.select(key)):
            existing_keys = F.broadcast(
                existing_keys.join(
                    F.broadcast(possible_duplicates.select(key)), "_key", "semi"
                )
            )
            self._overwrite(
                incoming.select("*", key)
                .join(existing_keys, "_key", "anti")
                .drop("_key")
            )
        else:
            new_rows = self._clustered(
                possible_duplicates.select("*", key).join(existing_keys, "_key", "anti")
            )
            self._overwrite(incoming.filter(~in_existing_hour).union(new_rows))
        return (
            self._around(hours).filter(F.col("batch") == batch_id).select(*self.columns)
        )

    def _is_in(self, hours: Collection[int]) -> Column:
        return (
            F.expr(f"{self._hour} IN ({', '.join(map(str, hours))})")
            if hours
            else F.lit(False)
        )

    def _around(self, hours: Collection[int]) -> DataFrame:
        """Scan the partitions covering ``hours``, with a time range filter pushed down to skip whole row groups."""
        start = 3600 * min(hours, default=0)
        end = 3600 * (max(hours, default=0) + 1)
        df = self._scan({hour // self.period_hours for hour in hours})
        return df.filter(
            f"{self.time} >= timestamp_seconds({start}) AND {self.time} < timestamp_seconds({end})"
        )
