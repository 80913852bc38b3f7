"""Session settings and the shared work folder.

Jobs that write (cleaned tables, staging copies, audit logs, stream state)
put their files under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster.  Only a local session without that
setting gets a private temporary folder, so tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed join partitions;
# times are wall-clock shop times, so the session zone is pinned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when that adds a shuffle after the
    # join (for example before a distinct): a hot key or a heavily copied row
    # must not end up in a single task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Remove checkpoint files once nothing refers to them, such as those of a stream's earlier batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (every key seen, for late copies) kept on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "marketlens",
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when not given.  Size
    ``shuffle_partitions`` to the data: about one partition per 128 MB of
    shuffled data on a cluster, about the core count on one machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  A local session without it gets a
    fresh temporary folder; a cluster session without it is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="marketlens-")
        sc.setCheckpointDir(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/marketlens/{label}-{uuid.uuid4().hex[:12]}"
