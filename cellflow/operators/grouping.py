"""Per-key aggregates and sorts over parsed records: truncated averages, reverse call lists,
global and range ranks, per-key sorted values, secondary sort and approximate medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.operators.ordering import number_rows


def group_average(df: DataFrame, key: str, value: str, out: str = "average") -> DataFrame:
    """Integer mean per key, truncated toward zero, from one exact sum and count."""
    return (df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias("_s"),
                                F.count(value).alias("_n"))
            .select(key, F.expr("_s div _n").alias(out)))


def reverse_lists(df: DataFrame, src: str, dst: str, out: str = "sources", suffix: str = "|") -> DataFrame:
    """For each ``dst`` all its ``src`` values, each followed by ``suffix``, sorted in binary order
    with repeats kept. Repeats are first counted per ``(dst, src)``, so the list gathered per key
    holds distinct sources only."""
    pairs = df.groupBy(dst, src).agg(F.count(F.lit(1)).alias("_n"))
    listed = F.sort_array(F.collect_list(F.struct(F.col(src).alias("s"), F.col("_n").alias("n"))))
    text = F.array_join(F.transform(listed, lambda x: F.repeat(F.concat(x["s"], F.lit(suffix)), x["n"].cast("int"))), "")
    return pairs.groupBy(dst).agg(text.alias(out))


def global_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Ascending sort numbered 1..n; equal values get consecutive numbers."""
    return number_rows(df.select(value), [value], rank_col).select(rank_col, value)


def range_rank(df: DataFrame, value: str, n: int, max_value: int = 65223) -> DataFrame:
    """Total order over ``n`` equal-width ranges, ``width = max_value div n + 1``; numbering
    restarts per range. A value outside ``[0, n * width)`` fails the job."""
    width = max_value // n + 1
    v = F.col(value)
    checked = F.when((v >= 0) & (v < n * width), v).otherwise(
        F.raise_error(F.concat(F.lit("value out of range: "), v.cast("string"))).cast("bigint"))
    b = df.select(checked.alias(value)).select(F.expr(f"{value} div {width}").cast("int").alias("bucket"), value)
    return number_rows(b, [value], "rank", groups=["bucket"]).select("bucket", "rank", value)


def sort_within_key(pairs: DataFrame, key: str = "name", value: str = "score",
                    position_col: str = "position") -> DataFrame:
    """Every value of each key in ascending order, repeats kept, numbered from 1."""
    return (number_rows(pairs.select(key, value), [value], position_col, groups=[key])
            .select(key, position_col, value))


def secondary_sort(records: DataFrame, group: str, order: str, line: str = "line",
                   position_col: str = "position") -> DataFrame:
    """Whole lines grouped on ``group`` and ordered by ``order`` as text, then by the line."""
    numbered = number_rows(records.select(group, order, line), [order, line], position_col, groups=[group])
    return numbered.select(group, position_col, line)


def approx_median(pairs: DataFrame, key: str, value: str, accuracy: int = 10000,
                  out: str = "median") -> DataFrame:
    """Approximate median per key from a mergeable quantile sketch (relative rank error about
    ``1 / accuracy``), combined map-side before the shuffle."""
    return pairs.groupBy(key).agg(F.percentile_approx(value, 0.5, accuracy).alias(out))


def with_headers(lines: DataFrame, group: str, header: str = "-" * 26) -> DataFrame:
    """Add a header line at position 0 to each group of ``(group, position, line)``."""
    heads = lines.select(group).distinct().select(
        group, F.lit(0).cast("bigint").alias("position"), F.lit(header).alias("line"))
    return lines.select(group, "position", "line").unionByName(heads)
