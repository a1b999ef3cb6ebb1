"""Session construction and the shared folder that jobs write scratch and output data to."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime join and partition choices,
# skew splitting for hot products and customers, and UTC as the session zone so that
# instants print and group the same on every machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files of data that is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "freightline",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data, about
    128-256 MB of shuffle output per partition; adaptive execution coalesces what is small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder that jobs cut lineage in and keep output and streaming state below.

    It is the one that ``spark.checkpoint.dir`` names, or else the one given to
    ``SparkContext.setCheckpointDir``. A local session with neither gets a fresh local folder; for a
    cluster session that is an error, because executors cannot see a folder of one machine.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured and not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach when building the session"
            )
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="freightline-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def new_folder(parent: str, purpose: str) -> str:
    """A path below ``parent`` that nothing has used yet."""
    return f"{parent}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of one job."""
    return new_folder(shared_dir(spark), purpose)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where several jobs consume the same expensive intermediate: the later scans read
    only the columns they need, and the lineage is cut, so a lost executor does not replay
    the shuffles before it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(function, *arguments) -> list:
    """``map(function, *arguments)`` with the Spark jobs of all calls side by side.

    Spark schedules jobs submitted from separate threads together, so small ones overlap instead of
    waiting for each other; the first failure is raised after all have finished.
    """
    calls = list(zip(*arguments))
    if not calls:
        return []
    with ThreadPoolExecutor(max_workers=len(calls)) as pool:
        futures = [pool.submit(function, *call) for call in calls]
    return [future.result() for future in futures]


def write_concurrently(write, tables) -> None:
    """Run ``write(name, rows)`` for independent tables as concurrent Spark jobs."""
    run_concurrently(write, *zip(*tables))
