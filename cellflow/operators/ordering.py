"""Total orders and numbering without funnelling data through one task.

A window without ``partitionBy`` sends every row to a single task. Instead, numbering here works
on *counted distinct keys*:

1. rows are aggregated to ``(key, count)`` (partial aggregation, so a hot key costs nothing);
2. the distinct keys are range-partitioned and sorted once and checkpointed, so every later job
   sees the same partition boundaries;
3. per-partition totals (one small row per partition) give each partition its offset, and a
   vectorised pass over each sorted partition turns running counts into global start positions;
4. positions are expanded back to one row per original row in bounded chunks that are spread
   over tasks, so a value holding a third of all rows is still numbered in parallel.

Numbering within groups subtracts each group's first position, found by one more aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellflow.session import work_root

EXPAND_CHUNK = 1 << 16


def sorted_checkpoint(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Globally sort ``df`` and checkpoint it to the shared work folder (cuts lineage and fixes
    the sampled range boundaries for every later job)."""
    work_root(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def _partition_totals(sorted_df: DataFrame, count_col: str | None) -> dict[int, int]:
    agg = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    rows = (sorted_df.groupBy(F.spark_partition_id().alias("pid")).agg(agg.alias("n"))
            .collect())  # one row per partition: bounded by the partition count
    return {int(r["pid"]): int(r["n"] or 0) for r in rows}


def global_positions(df: DataFrame, order: Sequence[str], count_col: str | None = None,
                     start_col: str = "start") -> DataFrame:
    """Add the 1-based global position of each row's first copy under ``order``.

    With ``count_col`` each row stands for that many copies (equal keys), and the next row starts
    after them. Ties between distinct rows follow the sort, which is deterministic once
    checkpointed.
    """
    sorted_df = sorted_checkpoint(df, order)
    totals = _partition_totals(sorted_df, count_col)
    offsets, acc = {}, 0
    for pid in sorted(totals):
        offsets[pid] = acc
        acc += totals[pid]
    cols = sorted_df.columns
    out_schema = StructType(sorted_df.schema.fields + [StructField(start_col, LongType(), False)])

    def number(batches):
        from pyspark import TaskContext

        running = offsets.get(TaskContext.get().partitionId(), 0)
        for pdf in batches:
            counts = (pdf[count_col].astype("int64") if count_col is not None
                      else pd.Series(1, index=pdf.index, dtype="int64"))
            ends = counts.cumsum() + running
            pdf[start_col] = ends - counts + 1
            running = int(ends.iloc[-1]) if len(ends) else running
            yield pdf[cols + [start_col]]

    # Stored, as the offsets hold only while tasks read the sorted partitions one by one.
    return sorted_df.mapInPandas(number, out_schema).checkpoint()


def grouped_positions(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                      count_col: str | None = None, start_col: str = "start") -> DataFrame:
    """Like :func:`global_positions` but numbering restarts at 1 in every group."""
    pos = global_positions(df, list(groups) + list(order), count_col, "_gstart")
    firsts = pos.groupBy(*groups).agg(F.min("_gstart").alias("_first"))
    return (pos.join(firsts, list(groups), "inner")
            .withColumn(start_col, F.col("_gstart") - F.col("_first") + 1)
            .drop("_gstart", "_first"))


def expand_counts(df: DataFrame, start_col: str, count_col: str, position_col: str,
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per copy: positions ``start .. start + count - 1``.

    Large counts are first cut into chunks that are hash-spread over tasks, so the expansion of
    a hot key runs in parallel.
    """
    keep = [c for c in df.columns if c not in (start_col, count_col)]
    chunks = (df.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                      F.floor((F.col(count_col) - 1) / chunk).cast("bigint"))))
              .withColumn("_lo", F.col(start_col) + F.col("_k") * chunk)
              .withColumn("_hi", F.col(start_col) + F.least(F.col(count_col), (F.col("_k") + 1) * chunk) - 1))
    spread = chunks.repartition("_lo")
    return spread.select(F.explode(F.sequence("_lo", "_hi")).alias(position_col), *keep)


def number_rows(df: DataFrame, order: Sequence[str], position_col: str = "position",
                groups: Sequence[str] = ()) -> DataFrame:
    """Number every row 1..n (per group, if given) by ``order``; equal rows get consecutive
    numbers in arbitrary order. Works on counted distinct rows, then expands."""
    keys = list(groups) + list(order)
    other = [c for c in df.columns if c not in keys]
    if other:
        raise ValueError(f"number_rows expects only group and order columns, got extra {other}")
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if groups:
        pos = grouped_positions(counted, groups, order, "_n", "_s")
    else:
        pos = global_positions(counted, order, "_n", "_s")
    return expand_counts(pos, "_s", "_n", position_col)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets the optimizer insert a partial per-partition top-k before the
    shuffle (window group limit), so a hot group ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
