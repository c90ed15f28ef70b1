"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "trackscope.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "trackscope",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the session time zone is pinned to UTC so timestamps
    written to text are stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    Taken from ``trackscope.output.dir`` when set, else a ``trackscope``
    folder inside the session's warehouse directory, which a cluster points
    at shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/trackscope"
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``; only when
    none is set (local runs and tests) does it pick one under the output root
    and register it with the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = output_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_root(spark: SparkSession, job_name: str) -> str:
    """Folder owned by one job: its bronze, silver, gold, store and model tables."""
    return output_root(spark).rstrip("/") + "/" + job_name
