"""Session settings the library relies on, and where its jobs write tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings for a session that runs these jobs. AQE re-plans joins at run time:
# it turns a join into a broadcast only after measuring the small side, splits
# skewed partitions, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_cores: int, partition_mb: int = 256) -> dict[str, str]:
    """Settings for a large cluster run, given the executors' total cores.

    Shuffles start with about three partitions per core and adaptive
    execution merges them towards ``partition_mb``; scans split files into
    pieces of the same size, so a task holds a few hundred MB whatever the
    table size. Skewed partitions above five times the median (and above
    ``partition_mb``) are split by adaptive execution.
    """
    size = f"{partition_mb}m"
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(3 * total_cores, 200)),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    }


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC; calendar functions must see them as such."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def local_session(app_name: str = "fareindex", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings (tests and single-node runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write tables and checkpoints under.

    This is the cluster's ``spark.checkpoint.dir``. A local-mode session
    without one gets a fresh folder of its own; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fareindex jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareindex-"))
    return sc.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named table under the shared folder."""
    return os.path.join(shared_dir(spark), "tables", *parts)
