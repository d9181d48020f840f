"""Session settings and shared working folders.

Jobs that must materialise intermediate tables, keep streaming checkpoints or
write outputs they later read back place them under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by every executor, so
a lost executor never takes a needed file with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starsieve") -> SparkSession:
    """A session with the settings the library's jobs are tuned for.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so
    a shuffle partition stays around 128-256 MB at the target data size.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a private one only when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always used when present.  Only a session without it (a local run or a test)
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="starsieve-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job's files."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/starsieve/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))
