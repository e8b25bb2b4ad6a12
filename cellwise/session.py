"""Session helpers.

``build_session`` gives a session with the settings the jobs assume: UTC
session time zone (ticket hours and date cut-offs depend on it), adaptive
query execution with skew-join splitting, and Arrow for pandas transfer.
``shared_scratch`` returns the shared folder the cluster names for
checkpoints; jobs put intermediate and staged tables there, never in a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cellwise", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's expected settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext).
    On a cluster it raises when neither is set: intermediate tables must
    live on storage every executor can reach.  In local mode all executors
    share the one machine, so a local folder is created and registered as
    the checkpoint directory instead.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellwise-local-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_scratch(spark))
    return spark.sparkContext.getCheckpointDir()


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200, maximum: int = 100_000) -> int:
    """A ``spark.sql.shuffle.partitions`` value for a run reading ``input_bytes``.

    About ``partition_bytes`` of input per shuffle partition keeps each
    task's sort and hash buffers within executor memory; adaptive
    execution coalesces partitions that turn out small after filters and
    partial aggregation, so erring high is cheap.
    """
    wanted = -(-int(input_bytes) // partition_bytes)
    return max(minimum, min(maximum, wanted))
