"""Tables maintained by streaming jobs, with one folder per micro-batch, which holds what the batch adds or changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch's rows to ``path/batch_id=<n>``.

    Replaying a batch id rewrites the same folder with the same rows, so output is exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch rows with their ``batch_id``."""
    return spark.read.schema(f"{schema}, batch_id bigint").option("basePath", path).parquet(path)


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    rows = read_batches(spark, path, schema)
    cols = [c for c in rows.columns if c != "batch_id"]
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*cols)


def read_sums(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the sums of what the batches counted."""
    rows = read_batches(spark, path, schema)
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in (*keys, "batch_id")))
