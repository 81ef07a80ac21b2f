import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellflow.operators import grouping, ordering, records

from .conftest import as_set, lines_df


def test_group_average_truncates_once(spark):
    lines = lines_df(spark, [("s", "ann 1"), ("s", "ann 2"), ("s", "ann 9"), ("s", "bo -3"), ("s", "bo -4"),
                             ("s", "ann"), ("s", "ann x"), ("s", "cy 99999999999"), ("s", "")], 3)
    good, bad = records.parse_scores(lines)
    assert dict(as_set(grouping.group_average(good, "name", "score"))) == {"ann": 4, "bo": -3}
    assert bad.count() == 4


def test_pairs_sorted_within_name(spark):
    lines = lines_df(spark, [("s", "ann 10 bo 5 ann 9"), ("s", "ann 9"), ("s", "odd 1 x"), ("s", ""),
                             ("s", "bad x 1 y")])
    pairs, bad = records.parse_score_pairs(lines)
    got = as_set(grouping.sort_within_key(pairs, "name", "score"))
    assert got == [("ann", 1, 9), ("ann", 2, 9), ("ann", 3, 10), ("bo", 1, 5)]
    assert sorted(r["line"] for r in bad.collect()) == ["bad x 1 y", "odd 1 x"]


def test_global_and_range_rank(spark):
    vals = spark.createDataFrame([(v,) for v in (32612, 2, 65223, 2, 32611)], "value bigint")
    assert as_set(grouping.global_rank(vals, "value")) == [(1, 2), (2, 2), (3, 32611), (4, 32612), (5, 65223)]
    assert as_set(grouping.range_rank(vals, "value", 2)) == [
        (0, 1, 2), (0, 2, 2), (0, 3, 32611), (1, 1, 32612), (1, 2, 65223)]
    for bad in (-1, 65224):
        with pytest.raises(PySparkException):
            grouping.range_rank(spark.createDataFrame([(bad,)], "value bigint"), "value", 2).collect()


def test_numbering_with_a_hot_value_matches_brute_force(spark):
    rnd = random.Random(3)
    # one value holds a third of the rows; small chunks force the parallel expansion path
    values = [7] * 3000 + [rnd.randint(-50, 50) for _ in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "value bigint").repartition(5)
    counted = df.groupBy("value").agg(F.count(F.lit(1)).alias("_n"))
    pos = ordering.global_positions(counted, ["value"], "_n", "_s")
    out = ordering.expand_counts(pos, "_s", "_n", "rank", chunk=100)
    got = as_set(out.select("rank", "value"))
    assert got == list(enumerate(sorted(values), start=1))


def test_grouped_numbering_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), rnd.randint(0, 20)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "name string, score int").repartition(4)
    got = as_set(grouping.sort_within_key(df, "name", "score"))
    expect = []
    for name in "abc":
        for i, s in enumerate(sorted(s for n, s in rows if n == name), start=1):
            expect.append((name, i, s))
    assert got == expect


def test_numbers_and_calls(spark):
    lines = lines_df(spark, [("n", " 12 "), ("n", "007"), ("n", "n/a"), ("n", ""), ("n", "-3"), ("n", "\t5")])
    values, bad = records.parse_numbers(lines)
    assert sorted(r["value"] for r in values.collect()) == [-3, 7, 12]
    assert bad.count() == 3
    calls = lines_df(spark, [("c", "135 10086"), ("c", "134 10086"), ("c", "135 10086"), ("c", "136 110"),
                             ("c", "137"), ("c", "138 "), ("c", "139  140")])
    good, skipped = records.parse_calls(calls)
    assert skipped.count() == 2
    idx = dict(as_set(grouping.reverse_lists(good, "caller", "callee", "callers")))
    assert idx == {"10086": "134|135|135|", "110": "136|", "": "139|"}


def test_secondary_sort_orders_as_text(spark):
    lines = lines_df(spark, [("c", "a 9 x"), ("c", "b 1 y"), ("c", "a 10 z"), ("c", "a 10 a")])
    calls, _ = records.parse_calls(lines)
    got = as_set(grouping.secondary_sort(calls, "caller", "callee"))
    assert got == [("a", 1, "a 10 a"), ("a", 2, "a 10 z"), ("a", 3, "a 9 x"), ("b", 1, "b 1 y")]


def test_approx_median_rank_bound(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/score_lines.parquet")
    pairs, _ = records.parse_score_pairs(lines)
    med = dict(as_set(grouping.approx_median(pairs, "name", "score")))
    by_name = {}
    for r in pairs.collect():
        by_name.setdefault(r["name"], []).append(r["score"])
    for name, scores in by_name.items():
        s = sorted(scores)
        n = len(s)
        target = (n + 1) // 2
        ok = [i + 1 for i, v in enumerate(s) if v == med[name]]
        assert any(abs(p - target) <= 0.01 * n + 1 for p in ok), name
