"""Visitors of domains over any span of days, estimated from one small summary per domain and day.

A summary is a theta sketch. Sketches of several days or domains can be united and intersected, which counts a
visitor once however often they came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Base-2 logarithm of the visitors that a sketch holds; up to there it is exact. The error of larger counts has
#: a standard deviation of 1 in the square root of that number: 0.6%.
SKETCH_SIZE = 15
#: Groups of domains that meet in one task, so that the pairs are dealt out.
GROUPS = 8


def store_daily_visitors(requests: DataFrame, path: str, size: int = SKETCH_SIZE) -> None:
    """Store ``(day, domain, visitors)``: a sketch of the cookies seen on each lower-cased domain and UTC day."""
    day = F.to_date(F.to_utc_timestamp("ts", F.current_timezone()))
    (requests.where(F.col("ts").isNotNull() & F.col("cookie").isNotNull())
     .groupBy(day.alias("day"), F.lower("domain").alias("domain"))
     .agg(F.theta_sketch_agg("cookie", size).alias("visitors"))
     .repartition("day").write.partitionBy("day").parquet(path))


def audience_overlap(spark: SparkSession, path: str, first: dt.date, last: dt.date, size: int = SKETCH_SIZE) -> DataFrame:
    """``(domain_a, domain_b, all_visitors, common_visitors)`` for each two domains from ``first`` to ``last``.

    Reads only the summaries of these days. Every domain that had a visitor is also paired with itself.
    """
    days = spark.read.schema("domain string, visitors binary, day date").parquet(path).where(F.col("day").between(first, last))
    spans = days.groupBy("domain").agg(F.theta_union_agg("visitors", size).alias("visitors"))
    # Each domain goes to every pair of groups that its own belongs to, where it meets the other group.
    group = F.pmod(F.xxhash64("domain"), F.lit(GROUPS)).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda g: F.struct(F.least(g, group).alias("low"), F.greatest(g, group).alias("high")))
    placed = spans.select("domain", "visitors", group.alias("own"), F.inline(others))
    a, b = (placed.select("low", "high", *(F.col(c).alias(f"{c}_{side}") for c in ("domain", "visitors", "own"))) for side in "ab")
    apart = (F.col("low") == F.col("high")) | (F.col("own_a") != F.col("own_b"))
    return a.join(b, ["low", "high"]).where(apart & (F.col("domain_a") <= F.col("domain_b"))).select(
        "domain_a", "domain_b",
        F.theta_sketch_estimate(F.theta_union("visitors_a", "visitors_b", size)).cast("double").alias("all_visitors"),
        F.theta_sketch_estimate(F.theta_intersection("visitors_a", "visitors_b")).cast("double").alias("common_visitors"))
