"""Comparison of two versions of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.session import stored


def _digest(columns: list[str], seed: int) -> Column:
    # The hash passes over nulls, so a flag for each column tells where they are.
    return F.xxhash64(F.lit(seed), *(F.isnull(c) for c in columns), *columns).cast("decimal(20,0)")


def table_differences(source: DataFrame, copy: DataFrame, key: str, width: int = 4096) -> DataFrame:
    """Every distinct row that the tables hold in different numbers, with ``source_rows`` and ``copy_rows``.

    ``copy`` has the columns of ``source``; null equals null. ``key`` is an integer column, not necessarily unique.

    Each table is first reduced to a digest of every range of ``width`` keys. Rows are compared only in ranges whose
    digests differ, and filters on the key keep the others from being read again. A range that differs
    passes unnoticed with a chance of 1 in 2^128.
    """
    columns = source.columns
    span = F.floor(F.col(key) / width)
    both = (source.select(*columns, F.lit(1).alias("side"))
            .unionByName(copy.select(*columns, F.lit(-1).alias("side"))))
    sums = [F.sum(F.col("side") * _digest(columns, seed)).alias(f"d{seed}") for seed in (1, 2)]
    changed = stored(both.groupBy(span.alias("span")).agg(F.sum("side").alias("rows"), *sums)
                     .where("rows != 0 or d1 != 0 or d2 != 0").select("span"), "changed-ranges")
    low, high, unkeyed = changed.agg(F.min("span"), F.max("span"), F.count(F.when(F.col("span").isNull(), 1))).first()
    near = F.lit(False) if low is None else F.col(key).between(low * width, (high + 1) * width - 1)
    rows = both.where(near | F.col(key).isNull() if unkeyed else near).withColumn("span", span)
    if unkeyed:
        kept = rows.join(changed.select(F.col("span").alias("s")), F.col("span").eqNullSafe(F.col("s")), "left_semi")
    else:
        kept = rows.join(changed, "span", "left_semi")
    count = [F.count(F.when(F.col("side") == side, 1)).alias(name) for side, name in ((1, "source_rows"), (-1, "copy_rows"))]
    return kept.groupBy(*columns).agg(*count).where("source_rows != copy_rows")
