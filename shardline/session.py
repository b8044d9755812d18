"""Session settings the jobs rely on, and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results: day, hour and month borders are UTC, and a
# partitioned overwrite replaces only the partitions it writes.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings that make the jobs fast at scale; applied by build_session only.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Stream state (the event ids seen by the dedup) lives in RocksDB on executor disk, not on the
    # JVM heap, and each micro-batch checkpoints only the changed state.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoint files are deleted once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "shardline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**TUNING_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings results depend on to a session made elsewhere."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for written tables and stream checkpoints: the cluster's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``) is shared by
    all executors. Only a local-mode session without one gets a fresh folder of its own, since
    there driver and executors share one machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shardline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
