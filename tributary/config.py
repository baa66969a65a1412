"""Session settings and shared storage locations.

Every job in this library assumes event times in UTC and adaptive query
execution (AQE).  AQE matters for correctness of the performance story: joins
against per-key summaries are planned as shuffle joins and AQE turns them into
broadcast joins only after it has measured the real size of the small side,
and it splits skewed shuffle partitions of hot keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings the jobs rely on.  They are SQL confs, so they can be set on
# a running session.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes.  Idempotent."""
    for key, value in SESSION_CONF.items():
        try:
            if spark.conf.get(key, None) != value:
                spark.conf.set(key, value)
        except Exception:
            # The state store provider cannot change once a streaming query
            # has used it in this session; the one in force is kept.
            if key != "spark.sql.streaming.stateStore.providerClass":
                raise
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, stored tables and lineage cuts go below it, so a lost
    executor or a restarted job finds them again.  A job never invents a
    machine-local folder: when the setting is missing it fails and says so.
    """
    try:
        sc = spark.sparkContext
        path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    except Exception:
        # A session without a local SparkContext (Spark Connect) exposes the
        # setting through its configuration only.
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on HDFS or object storage)"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of its own for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
