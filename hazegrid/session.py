"""Spark session configuration, size limits and shared scratch storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Calendar features and timestamps without an offset use UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON response with duplicate keys is still usable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JVM lowercasing is sufficient and saves each executor seconds of loading ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Applied only to sessions created by this library.
TUNING_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Prevent long-running streams from filling shared storage with unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let repeated batches and jobs reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep a month of daily per-parameter sketches in a hash table instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

MAX_GROUP_ROWS = "spark.hazegrid.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.hazegrid.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.hazegrid.maxBroadcastBytes"
STATE_PARTITIONS = "spark.hazegrid.statePartitions"

# Size each task for this many maximum-size groups, so a single large group does not create a straggler.
_GROUPS_PER_TASK = 5


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for this library. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("hazegrid").config(
        map=TUNING_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a series or group before it is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum data size in bytes for broadcasting a lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count_for_rows(spark: SparkSession, row_count: float) -> int:
    """Return a task count for narrow rows that uses every core and keeps per-task memory bounded."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(row_count // (_GROUPS_PER_TASK * max_group_rows(spark))) + 1,
    )


def state_partitions(spark: SparkSession) -> int:
    """Return the state store partition count for a streaming aggregation. It cannot change after the first run.

    Each partition commits files in every batch, so the default is one per core. Increase it if the cluster will grow.
    """
    default = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(STATE_PARTITIONS, str(default)))


def max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes for splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = _create_temp_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/hazegrid/{prefix}-{uuid.uuid4().hex}"


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="hazegrid-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
