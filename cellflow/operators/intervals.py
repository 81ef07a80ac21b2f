"""Spans of time per key: which overlap, and in which span of a given length most happens.

Both cut time into slots, so that a key with very many rows is dealt out over its slots instead of
meeting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slot(at: Column | str, micros: int) -> Column:
    return F.floor(F.unix_micros(at) / micros)


def overlapping_pairs(spans: DataFrame, keys: Sequence[str], owner: str, start: str, end: str,
                      slot_seconds: int = 1800) -> DataFrame:
    """Each two spans of different owners with equal ``keys`` that share an instant, once.

    ``start`` and ``end`` are timestamps that both belong to the span. Of a pair, ``<owner>_a`` is less than
    ``<owner>_b``; their starts are ``<start>_a`` and ``<start>_b``, and ``shared_from`` and ``shared_until`` bound what
    they share. Rows with a null key, owner or time are in no pair.

    Two spans that overlap do so when the later one starts. That instant lies in one time slot, so spans meet in
    this slot alone: one side takes only its first slot, the other all that it spans.
    """
    micros = slot_seconds * 1_000_000
    later = spans.select(*keys, F.struct(F.col(owner).alias("owner"), F.col(start).alias("start"), F.col(end).alias("end")).alias("x"),
                         _slot(start, micros).alias("slot"))
    earlier = spans.select(*keys, F.struct(F.col(owner).alias("owner"), F.col(start).alias("start"), F.col(end).alias("end")).alias("y"),
                           F.explode(F.sequence(_slot(start, micros), _slot(end, micros))).alias("slot"))
    x, y = F.col("x"), F.col("y")
    # Of two spans that start together, the one of the greater owner counts as the later one.
    first = (y["start"] < x["start"]) | ((y["start"] == x["start"]) & (y["owner"] < x["owner"]))
    met = later.join(earlier, [*keys, "slot"]).where(first & (x["start"] <= y["end"]) & (x["owner"] != y["owner"]))
    a, b = (F.when(F.col("x.owner") < F.col("y.owner"), F.col(one)).otherwise(F.col(other)) for one, other in (("x", "y"), ("y", "x")))
    return (met.select(*keys, a.alias("a"), b.alias("b"), x["start"].alias("shared_from"), F.least(x["end"], y["end"]).alias("shared_until"))
            .select(*keys, F.col("a.owner").alias(f"{owner}_a"), F.col("a.start").alias(f"{start}_a"),
                    F.col("b.owner").alias(f"{owner}_b"), F.col("b.start").alias(f"{start}_b"), "shared_from", "shared_until"))


def busiest_window(events: DataFrame, key: str, time: str, seconds: int) -> DataFrame:
    """``(key, started, events)``: per key, the window of this length that holds most events.

    A window starts with an event and ends just before ``seconds`` later. Of equally busy windows the earliest
    is taken. Each row is an event; those with a null ``time`` are left out.

    The windows that start in a slot of that length end in the next one, so two slots are all that a task has to
    see at once. Within them, running totals at the start and at the end of each window give its events.
    """
    length = seconds * 1_000_000
    counts = events.where(F.col(time).isNotNull()).groupBy(key, F.unix_micros(time).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / length)
    # An instant opens a window in its own slot, and only adds to the windows of the slot before.
    seen = F.struct(own.alias("slot"), F.col("at").alias("when"), F.lit(1).alias("order"), F.col("n"), F.col("at").alias("opens"))
    later = F.struct((own - 1).alias("slot"), F.col("at").alias("when"), F.lit(1).alias("order"), F.col("n"), F.lit(None).cast("long").alias("opens"))
    closing = F.struct(own.alias("slot"), (F.col("at") + length).alias("when"), F.lit(0).alias("order"), F.lit(0).cast("long").alias("n"),
                       F.col("at").alias("opens"))
    steps = counts.select(key, F.inline(F.array(seen, later, closing)))
    running = F.sum("n").over(Window.partitionBy(key, "slot").orderBy("when", "order").rowsBetween(Window.unboundedPreceding, 0))
    totals = steps.withColumn("total", running).where(F.col("opens").isNotNull())
    windows = totals.groupBy(key, "slot", "opens").agg(
        (F.max(F.when(F.col("order") == 0, F.col("total"))) - F.max(F.when(F.col("order") == 1, F.col("total") - F.col("n")))).alias("events"))
    best = windows.groupBy(key).agg(F.max(F.struct("events", (-F.col("opens")).alias("early"))).alias("best"))
    return best.select(key, F.timestamp_micros(-F.col("best.early")).alias("started"), F.col("best.events").alias("events"))
