"""Session settings and the shared lake location.

The caller owns the SparkSession. Jobs that write (Silver, quarantine,
staging, Gold, the ledger, stream checkpoints) put their files under a lake
root: the ``triplake.lake.root`` setting when present, otherwise a fresh run
folder under the cluster's ``spark.checkpoint.dir``. Only a local-mode session
with neither setting gets a temporary folder of its own; a cluster session
without one is an error, because a machine-local folder is not shared by the
executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "triplake.lake.root"

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(
    app_name: str = "triplake", cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the jobs expect (tests and single-machine runs).

    In local mode the driver JVM runs every task, so its heap is the memory knob.
    Python call-site capture for DataFrame errors is switched off: it walks the
    Python stack and makes three JVM calls for every Column operation, which
    made building the wider plans take seconds.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a local one only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors "
            f"or set {LAKE_ROOT_CONF}"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="triplake-ckpt-"))
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder for lake tables: the configured lake, or a new run folder under the checkpoint dir."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/triplake-run-{uuid.uuid4().hex[:12]}"

