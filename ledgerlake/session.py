"""Session settings and shared folders.

The jobs assume UTC, ANSI arithmetic (a bad cast fails instead of yielding
NULL) and adaptive query execution, which re-plans joins from measured sizes:
a side is broadcast only when its measured size is under the threshold, and a
skewed shuffle partition (one hot customer or product) is split across tasks.
Larger tables are cut into more tasks, not into larger ones: a shuffle starts
with many partitions, which adaptive execution merges up to a fixed size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Memory of a task follows from these sizes and not from the number of rows. A few MB of a shuffle are some 100,000 rows.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Split a hot key's join also where its rows must be grouped by that key afterwards.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # What streams remember lies on the executors' disks and in the checkpoint, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, ``master`` comes from spark-submit and this is only used to
    apply the SQL settings; locally it is a convenient one-call setup.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only if none is set.

    The cluster names its shared folder in ``spark.checkpoint.dir``; when the
    setting is missing (a bare local session) a folder under the SQL
    warehouse is used instead, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{_warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_folder(spark: SparkSession, purpose: str) -> str:
    """The folder under the shared warehouse that every run of a job writes to.

    ``ledgerlake.output.dir`` overrides the parent folder.
    """
    parent = spark.conf.get("ledgerlake.output.dir", None) or f"{_warehouse_dir(spark)}/ledgerlake"
    return f"{parent.rstrip('/')}/{purpose}"


def fresh_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder beside :func:`output_folder` for one job run."""
    return f"{output_folder(spark, purpose)}-{uuid.uuid4().hex[:12]}"
