"""Patterns in what someone did: one step after another within a limited time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def completed_chains(events: DataFrame, key: str, time: str, steps: Sequence[Column], within: int) -> DataFrame:
    """``(key, started, ended)`` of each instant at which ``steps`` are completed in order.

    ``steps`` are conditions on event rows. Each step needs a strictly later ``time`` (an integer) than the one
    before, and the last comes at most ``within`` after the first. Other events may lie between, and chains may share
    events. Of the chains that end together, ``started`` is the start of the latest. Repeated rows change nothing, and
    rows with a null ``time`` are left out.

    A row carries the start of the latest chain that it continues, as the state of a small automaton. A chain ends at
    most ``within`` after its start, so it lies in two neighbouring time slots of this length. Each slot is followed
    separately, which spreads a very busy key over many tasks.
    """
    flags = [F.max(F.coalesce(step, F.lit(False))).alias(f"step{i}") for i, step in enumerate(steps)]
    instants = events.where(F.col(time).isNotNull()).groupBy(key, F.col(time).alias("at")).agg(*flags)
    wanted = instants.where(" or ".join(f"step{i}" for i in range(len(steps))))
    own = F.floor(F.col("at") / within)
    slots = wanted.withColumn("own", own).withColumn("slot", F.explode(F.array(own, own + 1)))
    before = Window.partitionBy(key, "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    state = slots.withColumn("started", F.when(F.col("step0"), F.col("at")))
    for i in range(1, len(steps)):
        state = state.withColumn("started", F.when(F.col(f"step{i}"), F.max("started").over(before)))
    done = (F.col("slot") == F.col("own")) & (F.col("at") - F.col("started") <= within)
    return state.where(done).select(key, "started", F.col("at").alias("ended"))
