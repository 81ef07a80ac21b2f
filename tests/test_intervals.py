"""Overlapping visits, busiest windows, visits by several columns, and chains of events against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellflow.operators.intervals import busiest_window, overlapping_pairs
from cellflow.operators.sequences import completed_chains

from .conftest import as_set

START = dt.datetime(2025, 3, 3, 23)


def _at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_each_overlap_is_reported_once(spark):
    draw = random.Random(2)
    rows = []
    for i in range(250):
        start = draw.randrange(0, 600)
        rows.append((draw.choice("xy"), f"c{i % 90}", start, start + draw.choice([0, 0, 5, 30, 45, 400])))
    # One span covers many slots, some start or end together, and one belongs to nobody.
    rows += [("x", "long", 0, 2000), ("x", "a", 30, 60), ("x", "b", 30, 30), ("x", "d", 60, 90), ("x", None, 0, 900)]
    spans = spark.createDataFrame([(k, o, _at(a), _at(b)) for k, o, a, b in rows], "k string, o string, s timestamp, e timestamp")
    want = sorted((k, o, _at(a), p, _at(c), _at(max(a, c)), _at(min(b, d))) for k, o, a, b in rows for m, p, c, d in rows
                  if k == m and o and p and o < p and a <= d and c <= b)
    pairs = overlapping_pairs(spans, ["k"], "o", "s", "e")
    assert as_set(pairs) == want
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_busiest_window_at_the_edges(spark):
    # Ten minutes later is outside; a microsecond earlier is inside. Equal times count each.
    rows = [("edge", 0), ("edge", 600), ("near", 0), ("near", 599.999999), ("tie", 5), ("tie", 9000), ("none", None), ("same", 7), ("same", 7)]
    draw = random.Random(5)
    rows += [("busy", draw.randrange(5000)) for _ in range(700)]
    events = spark.createDataFrame([(k, None if s is None else START + dt.timedelta(seconds=s)) for k, s in rows], "k string, t timestamp")
    want = []
    for key in {k for k, s in rows if s is not None}:
        times = [s for k, s in rows if k == key]
        n, first = max((sum(s <= t < s + 600 for t in times), -s) for s in times)
        want.append((key, START + dt.timedelta(seconds=-first), n))
    assert as_set(busiest_window(events, "k", "t", 600)) == sorted(want)


@pytest.mark.parametrize("n_steps", [1, 2, 3, 4])
def test_chains_of_events(spark, n_steps):
    draw = random.Random(n_steps)
    rows = [(draw.randrange(12), draw.choice("abcdx"), draw.choice([draw.randrange(400), draw.randrange(60), None])) for _ in range(500)]
    events = spark.createDataFrame(rows + rows[:40], "who int, what string, at long")
    steps = "abcd"[:n_steps]

    def latest_start(who, end, left):
        """Greatest start of a chain of the steps ``left`` whose last event is at ``end``."""
        if (who, left[-1], end) not in happened:
            return None
        if len(left) == 1:
            return end
        return max((s for w, what, t in happened if w == who and what == left[-2] and t < end
                    if (s := latest_start(who, t, left[:-1])) is not None), default=None)

    happened = {r for r in rows if r[2] is not None}
    want = {(who, start, at) for who, what, at in happened if what == steps[-1]
            if (start := latest_start(who, at, steps)) is not None and at - start <= 50}
    got = completed_chains(events, "who", "at", [F.col("what") == s for s in steps], 50)
    assert as_set(got) == sorted(want)
