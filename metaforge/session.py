"""Session construction and shared storage locations.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (a size-checked broadcast), coalesces small shuffle partitions and
# splits skewed ones; UTC keeps timestamp text stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (message de-duplication keys, revenue per day and nation)
    # lives in RocksDB on local disk with its changes checkpointed, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

#: Long texts fill an Arrow batch long before its 10,000 rows; each task and its Python worker hold
#: several batches at a time.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "2097152")


def build_session(master: str | None = None, app_name: str = "metaforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def send_small_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of about 2 MB, unless the session has its own size.

    This holds for the session from now on. Results are the same, only memory is saved.
    """
    key, size = BATCH_BYTES
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, size)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that runs on one machine and names none gets a temporary folder.
    On a cluster a folder that only one machine can see would lose job state with
    that machine, so there a missing setting is an error.
    """
    context = spark.sparkContext
    base = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="metaforge-")
        context.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def work_location(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` below the shared folder.

    Passing the same ``run_id`` again returns the same folder, which is how a
    stopped run is restarted: every step overwrites its own output there.
    """
    return f"{shared_dir(spark)}/metaforge/{job}/{run_id or uuid.uuid4().hex}"
