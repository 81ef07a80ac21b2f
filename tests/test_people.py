"""Small cases worked out by hand."""

import random

import pytest

from cellflow.operators import people

from .conftest import as_set


def test_classmates_are_listed_from_both_sides(spark):
    taken = spark.createDataFrame([(1, 10), (2, 10), (1, 11), (2, 11), (3, 11), (4, 12)], "student_id long, course_id long")
    got = {(a, b): c for a, b, c in as_set(people.classmates(taken))}
    assert got == {(1, 2): [10, 11], (2, 1): [10, 11], (1, 3): [11], (3, 1): [11], (2, 3): [11], (3, 2): [11]}


@pytest.mark.parametrize("task_pairs", [people.TASK_PAIRS, 100])
def test_pairs_of_a_large_course_are_dealt_over_tasks(spark, monkeypatch, task_pairs):
    monkeypatch.setattr(people, "TASK_PAIRS", task_pairs)
    draw = random.Random(3)
    rows = {(s, 0) for s in range(90)} | {(draw.randrange(120), draw.randrange(1, 30)) for _ in range(400)} | {(7, c) for c in range(60)}
    nobody = [(None, 0), (None, 1), (5, None), (6, None)]
    found = people.classmates(spark.createDataFrame([*rows, *nobody], "student_id long, course_id long"))
    takes = {s: {c for t, c in rows if t == s} for s, _ in rows}
    assert as_set(found) == [(a, b, sorted(takes[a] & takes[b])) for a in sorted(takes) for b in sorted(takes) if a != b and takes[a] & takes[b]]
    # The plan shuffles students by course, but no pairs: these are put together after the last exchange.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(others") < plan.index("Exchange")
    assert found.rdd.getNumPartitions() >= 4005 // task_pairs


def test_suggestions_come_from_the_newest_lists(spark):
    saves = spark.createDataFrame(
        [(1, 9, 5), (1, 2, 7), (1, 3, 7), (1, 3, 7), (2, 4, 1), (2, 1, 1), (2, 3, 1), (3, 4, 1), (3, 5, 1), (6, None, 2)],
        "person_id long, friend_id long, ts long")
    lists = people.latest_lists(saves)
    assert as_set(lists) == [(1, [2, 3], 7), (2, [1, 3, 4], 1), (3, [4, 5], 1), (6, [], 2)]
    # Person 2 has 1 and 3 as friends; 1 lists 2 and 3, and 3 lists 4 and 5, of whom only 5 is new.
    assert as_set(people.suggest_friends(lists, 1)) == [(1, 1, 4, 2), (2, 1, 5, 1)]


def test_actions_of_adjoining_windows_make_up_the_whole(spark, scratch):
    log = [(1, 10, "view"), (1, 10, "view"), (1, 10, ""), (2, 20, "buy"), (1, 29, "View"), (2, None, "view"), (2, 30, "x")]
    people.store_actions(spark.createDataFrame(log, "user_id long, ts long, action string"), scratch + "/log")
    stored = spark.read.parquet(scratch + "/log")
    first, second = (as_set(people.scan_actions(stored, at, 10)) for at in (10, 20))
    assert first == [(1, 10, ""), (1, 10, "view")]
    assert second == [(1, 29, "View"), (2, 20, "buy")]
    assert as_set(people.scan_actions(stored, 10, 20)) == sorted(first + second)
