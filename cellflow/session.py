"""Session construction and the shared work folder.

Jobs that must materialise something (checkpoints that cut lineage, sink outputs that are read back,
streaming checkpoints) place it under the cluster's shared checkpoint folder, taken from the
session setting ``spark.checkpoint.dir``. Only when no such folder is configured (a laptop or a
test run) is a private temporary folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "cellflow", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, adaptive execution, no UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming state may outgrow the memory of the executors.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        # Folder listing of many partition folders runs as a Spark job; its default width suits a
        # cluster, while one machine lists fastest with a few tasks per core.
        conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(4 * _local_cores(master))
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    work_root(spark)
    return spark


def _local_cores(master: str) -> int:
    inner = master[len("local["):-1] if master.startswith("local[") else "1"
    inner = inner.split(",")[0]
    if inner == "*":
        return os.cpu_count() or 1
    return max(1, int(inner))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs; registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a random sub-folder to the configured directory; use its parent.
        return os.path.dirname(current.rstrip("/")) if _is_random_child(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cellflow-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return configured


def _is_random_child(path: str) -> bool:
    name = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(name)
        return True
    except ValueError:
        return False


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared work folder."""
    root = work_root(spark).rstrip("/")
    return f"{root}/cellflow-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the work folder and read back.

    This cuts lineage, and Spark then knows the size: a join broadcasts the table only if it is small,
    and otherwise splits skewed keys.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    return spark.read.parquet(table_path(data_dir, table))
