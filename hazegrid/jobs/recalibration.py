"""Write a copy of the feed corrected for PM2.5 sensor drift, for downstream analysis."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hazegrid.jobs.result import JobResult, collect_metrics
from hazegrid.operators.change_points import detect_drift_onsets
from hazegrid.operators.drift_correction import drift_gains, with_corrections
from hazegrid.primitives.execution import run_concurrently
from hazegrid.sources.tables import table_path
from hazegrid.storage.files import write_parquet
from hazegrid.storage.folders import Folder


def correct_drift(
    feed: DataFrame, stations: DataFrame, output: str, max_gain: float = 2.5
) -> JobResult:
    """Write a data directory with ``measurements`` corrected for calibration shifts, and the ``gains`` used.

    Records that cannot be corrected within ``max_gain`` are quarantined unchanged in ``set_aside``, so each record is
    in exactly one of the two tables. Returns the records affected by a shift. Raises ``ValueError`` if the output
    would overwrite the input feed.
    """
    spark = feed.sparkSession
    target_path = table_path(output, "measurements")
    if Folder(spark, target_path).holds_any(feed.inputFiles()):
        raise ValueError(
            f"The corrected feed would replace the original at {target_path}. Choose another output folder."
        )
    gains = write_parquet(
        drift_gains(detect_drift_onsets(feed, stations), max_gain), f"{output}/gains"
    )
    classified = with_corrections(feed, gains)
    observation = Observation()
    count_exprs = (
        F.count_if(F.col("verdict") == status).alias(f"{status}_rows")
        for status in ("corrected", "beyond_repair")
    )
    valid = classified.observe(observation, *count_exprs).filter(
        "verdict != 'beyond_repair'"
    )
    report, *_ = run_concurrently(
        spark,
        lambda: collect_metrics(
            gains.selectExpr(
                "count(DISTINCT location_id, sensor_id) AS sensors",
                "count(*) AS shifts",
            )
        ),
        lambda: write_parquet(
            valid.withColumn("value", F.col("corrected_value")).select(*feed.columns),
            target_path,
        ),
        lambda: write_parquet(
            classified.filter("verdict = 'beyond_repair'").select(*feed.columns),
            f"{output}/set_aside",
        ),
    )
    if not Folder(spark, stations_path := table_path(output, "stations")).holds_any(
        stations.inputFiles()
    ):
        write_parquet(stations, stations_path)
    return JobResult(
        classified.filter("verdict != 'unchanged'").drop("parameter", "received_at"),
        report | observation.get,
    )
