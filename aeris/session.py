"""Session settings and the shared folder that jobs write to.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so written tables and
checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for. Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove checkpoint files of iterative jobs once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (windows, dedup keys) in RocksDB: off-heap, spills to local
    # disk, checkpointed incrementally to the shared checkpoint location.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "aeris",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session. When none is set, a new one on a single machine, an error on a cluster."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        # One machine: the driver and all tasks share its folders.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aeris-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/aeris/{job}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write rows to a new shared folder and read them back.

    They are computed once, survive lost executors, and joins with them are planned by their true size.
    """
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
