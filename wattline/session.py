"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-free timestamps, adaptive
# execution for runtime join selection, partition coalescing and skew splitting,
# and a disk-backed state store for streaming aggregations whose state is large.
SESSION_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Sizing for a large cluster reading tens of terabytes: input splits and
# shuffle partitions of a few hundred megabytes, many initial shuffle
# partitions that adaptive execution coalesces, skew splitting above 256 MB,
# and a broadcast limit that still admits the bounded tables (catalogue,
# offsets, busy-key widths) while larger dimensions shuffle.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "wattline",
                  shuffle_partitions: int | None = None, cluster: bool = False,
                  **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``cluster`` adds ``CLUSTER_CONF``; explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(CLUSTER_CONF if cluster else {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, taken from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one
    gets a fresh folder of its own, because there every task runs on this host.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="wattline-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job.

    The folder itself is made by whatever writes to it first.
    """
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` materialised to the shared checkpoint folder, with its lineage cut.

    The folder comes from ``shared_dir``, so a job never checkpoints to a place
    that only one machine sees.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
