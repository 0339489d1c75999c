"""Spark session settings and the shared work folder.

Jobs that write tables, quarantines, checkpoints or stream state put them in
the shared folder that the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every crewflow session wants: UTC, adaptive execution with skew
# handling and runtime broadcast of small join sides, no web UI, Arrow
# transfer for the few pandas functions, and a RocksDB state store so that
# stream state (such as the seqs seen for de-duplication) lives on local
# disk rather than on the executor heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20


def build_session(app_name: str = "crewflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the crewflow defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints.

    Read from ``spark.checkpoint.dir``, else from the folder already given to
    ``SparkContext.setCheckpointDir``. A local session with neither gets a
    new private folder, which also becomes its checkpoint folder; a cluster
    session with neither is an error, since a machine-local folder would
    lose data when an executor goes away.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base.rstrip("/") + "/rdd")
        return base.rstrip("/")
    chosen = getattr(sc, "_crewflow_work_dir", None)
    if chosen:
        return chosen
    current = sc.getCheckpointDir()
    if current:
        chosen = current.rstrip("/")
    elif _is_local(spark):
        chosen = tempfile.mkdtemp(prefix="crewflow-")
        sc.setCheckpointDir(chosen + "/rdd")
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc._crewflow_work_dir = chosen
    return chosen


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    work_dir(spark)


def bound_text_batches(spark: SparkSession) -> None:
    """Send about ``TEXT_BATCH_BYTES`` at once to a Python worker, unless the session has a bound of its own.

    Spark bounds batches by rows, and 10,000 long texts take memory several
    times over: in the executor, on their way and in the worker. The setting
    stays in the session, as Spark reads it when a query runs.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, str(TEXT_BATCH_BYTES))


def run_id() -> str:
    """A new, time-ordered name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the work folder for one run of ``job_name``."""
    return f"{work_dir(spark)}/crewflow/{job_name}/{run_id()}"
