"""Telling new rows of a stream from redelivered ones, without streaming state and without losing late rows.

The ids of all rows are stored in ranges. A batch reads only the ranges of its own ids, mostly those of the
newest rows, and adds what is new to them. However late a row or its copy comes, it is recognised.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ids in a range.
ID_RANGE = 1 << 20


def _delivered(spark: SparkSession, path: str, ranges: list[int]) -> DataFrame:
    schema = "id bigint, id_range bigint, batch_id bigint"
    wanted = ",".join(map(str, ranges))
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/id_range={{{wanted}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)          # none of the ranges has been met before


def first_deliveries(batch: DataFrame, batch_id: int, path: str, key: str = "event_id") -> DataFrame:
    """One row per ``key`` that no earlier batch has delivered; their keys are remembered at ``path``.

    Rows with the same ``key``, an integer that is never null, must be copies. A replayed batch gives the same rows
    again, since it asks only what the batches before it delivered.
    """
    id_range = F.floor(F.col(key) / ID_RANGE)
    once = batch.dropDuplicates([key])
    ranges = [r[0] for r in batch.select(id_range).distinct().collect()]       # one number per range
    known = _delivered(batch.sparkSession, path, ranges).where(F.col("batch_id") < batch_id)
    new = once.join(known.select(F.col("id").alias(key)), key, "left_anti")
    (new.select(F.col(key).alias("id"), id_range.alias("id_range"), F.lit(batch_id).cast("bigint").alias("batch_id"))
     .repartition("id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("id_range", "batch_id").parquet(path))
    return new
