"""Aggregates over cell tables: column sums, key-range statistics, key-prefix counts, row
census and per-range hot-spot reports. All are partial/final aggregations; key-range
restrictions are literal bounds that reach the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.keys import bucket_bounds, bucket_of, bucket_of_value, normalise_splits
from cellflow.functions.text import strict_bigint
from cellflow.operators.filters import range_scan


def column_sum(cells: DataFrame, family: str, qualifier: str, out: str = "sum") -> DataFrame:
    """Sum of one column's decimal text values as a 64-bit integer; 0 when there is no cell;
    non-numeric text fails the job."""
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return col.agg(F.coalesce(F.sum(strict_bigint("value", f"{family}:{qualifier}")), F.lit(0))
                   .cast("bigint").alias(out))


def range_summary(cells: DataFrame, lower: str | None, upper: str | None, family: str, qualifier: str,
                  sum_name: str = "sum") -> DataFrame:
    """``(n_rows, <sum_name>)`` over row keys in ``[lower, upper)``: distinct row keys and the
    column's integer sum (0 if none)."""
    part = range_scan(cells, lower, upper)
    hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return part.agg(
        F.count_distinct("row_key").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(hit, strict_bigint("value", f"{family}:{qualifier}"))), F.lit(0))
        .cast("bigint").alias(sum_name))


def bucket_stats(cells: DataFrame, splits: Sequence[str], row_key: str, family: str, qualifier: str,
                 sum_name: str = "sum") -> DataFrame:
    """Statistics of the one key range (fixed by ``splits``) that contains ``row_key``; the key
    itself need not exist."""
    lower, upper = bucket_bounds(splits, bucket_of_value(row_key, splits))
    return range_summary(cells, lower, upper, family, qualifier, sum_name)


def range_stats(cells: DataFrame, splits: Sequence[str], start: str, end: str, family: str, qualifier: str,
                sum_name: str = "sum") -> DataFrame:
    """Statistics over every whole key range from the one holding ``start`` to the one holding
    ``end``, both included."""
    first, last = bucket_of_value(start, splits), bucket_of_value(end, splits)
    if first > last:
        first, last = last, first
    lower, _ = bucket_bounds(splits, first)
    _, upper = bucket_bounds(splits, last)
    return range_summary(cells, lower, upper, family, qualifier, sum_name)


def count_by_key_prefix(cells: DataFrame, family: str, length: int = 4) -> DataFrame:
    """``(prefix, n_rows)``: distinct row keys having ``family``, by their first ``length``
    characters."""
    rows = cells.where(F.col("family") == family).select("row_key").distinct()
    return (rows.groupBy(F.substring("row_key", 1, length).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def row_census(cells: DataFrame) -> DataFrame:
    """``(row_key, n_rows)``: the distinct row keys, each with the number of distinct keys.

    The total is one scalar computed by its own aggregation and attached as a literal, so no
    single-partition window or cross join is needed.
    """
    keys = cells.select("row_key").distinct()
    n = keys.count()
    return keys.select("row_key", F.lit(n).cast("bigint").alias("n_rows"))


def region_report(cells: DataFrame, splits: Sequence[str]) -> DataFrame:
    """``(bucket, n_rows, n_cells, value_bytes)`` for every range fixed by ``splits``, empty
    ranges included as zeros."""
    spark = cells.sparkSession
    n_buckets = len(normalise_splits(splits)) + 1
    stats = (cells.withColumn("bucket", bucket_of("row_key", splits))
             .groupBy("bucket")
             .agg(F.count_distinct("row_key").alias("n_rows"), F.count(F.lit(1)).alias("n_cells"),
                  F.sum(F.octet_length("value")).alias("value_bytes")))
    all_buckets = spark.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(stats, "bucket", "left")
            .select("bucket", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("n_rows", "n_cells", "value_bytes")]))
