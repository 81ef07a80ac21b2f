"""Questions about people: who shares courses, whom to befriend, and what a user did when."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.operators.ordering import top_k_per_group

#: Pairs of students that one task puts together, on average.
TASK_PAIRS = 1 << 18


def classmates(taken: DataFrame) -> DataFrame:
    """``(student_id, classmate_id, courses)`` for each two students of distinct ``(student_id, course_id)``
    rows who share a course. Each pair is put together once and then listed from both sides.

    Students are dealt into groups, and each two groups have a task of their own, which gets the students of both for
    each course. So pairs, whose number grows with the square of a course, are never shuffled, and the number of tasks
    grows with them, so that no task has to hold many, however large a course is.
    """
    sizes = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"))
    n_pairs = (sizes.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0) // 2
    tasks = max(-(-n_pairs // TASK_PAIRS), taken.sparkSession.sparkContext.defaultParallelism)
    n_groups = math.isqrt(2 * tasks)
    # What the join makes of these lists grows with the pairs, so its partitions do as well.
    groups = (taken.groupBy("course_id", F.pmod(F.xxhash64("student_id"), F.lit(n_groups)).alias("group"))
              .agg(F.collect_list("student_id").alias("students")).repartition(n_groups, "course_id"))
    first = groups.select("course_id", F.col("group").alias("a"), F.col("students").alias("ones"))
    second = groups.select("course_id", F.col("group").alias("b"), F.col("students").alias("others"))
    met = (first.join(second, "course_id").where("a <= b")
           .selectExpr("int(b * (b + 1) div 2 + a) AS task", "a = b AS same_group", "course_id", "ones", "others")
           .repartitionById(n_groups * (n_groups + 1) // 2, F.col("task")))
    pairs = (met.withColumn("one", F.explode("ones")).withColumn("other", F.explode("others"))
             .where("not same_group or one < other"))
    shared = pairs.groupBy("task", "one", "other").agg(F.sort_array(F.collect_list("course_id")).alias("courses"))
    sides = F.array(F.struct(F.col("one").alias("student_id"), F.col("other").alias("classmate_id")),
                    F.struct(F.col("other").alias("student_id"), F.col("one").alias("classmate_id")))
    return shared.select(F.inline(sides), "courses")


def latest_lists(saves: DataFrame) -> DataFrame:
    """``(person_id, friends, ts)``: what each person's newest save holds.

    Rows of one person and ``ts`` are one save, with a ``friend_id`` each. The list is sorted, names
    nobody twice, and is empty if the save has only null friends.
    """
    lists = saves.groupBy("person_id", "ts").agg(F.sort_array(F.collect_set("friend_id")).alias("friends"))
    newest = lists.groupBy("person_id").agg(F.max(F.struct("ts", "friends")).alias("newest"))
    return newest.select("person_id", "newest.friends", "newest.ts")


def suggest_friends(lists: DataFrame, k: int = 10) -> DataFrame:
    """``(person_id, position, suggested_id, common)``: the ``k`` people on most of the friends' lists.

    ``common`` is the number of friends who list the suggested person; ties go to the smaller id. Neither
    the person nor anyone already on their list is suggested.
    """
    links = lists.select("person_id", F.explode("friends").alias("friend_id"))
    beyond = links.select(F.col("person_id").alias("friend_id"), F.col("friend_id").alias("suggested_id"))
    counts = (links.join(beyond, "friend_id").where(F.col("suggested_id") != F.col("person_id"))
              .groupBy("person_id", "suggested_id").agg(F.count(F.lit(1)).alias("common")))
    known = links.withColumnRenamed("friend_id", "suggested_id")
    new = counts.join(known, ["person_id", "suggested_id"], "left_anti")
    top = top_k_per_group(new, ["person_id"], [F.col("common").desc(), F.col("suggested_id")], k, "position")
    return top.select("person_id", F.col("position").cast("bigint").alias("position"), "suggested_id", "common")


def store_actions(actions: DataFrame, path: str) -> None:
    """Store each distinct ``(user_id, ts, action)`` once, in order of user and time; undated ones are left out."""
    order = ["user_id", "ts", "action"]
    (actions.where(F.col("ts").isNotNull()).select(*order).distinct()
     .repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path))


def scan_actions(log: DataFrame, start_ms: int, duration_ms: int) -> DataFrame:
    """Actions from ``start_ms`` up to, but not including, ``start_ms + duration_ms``."""
    return log.where((F.col("ts") >= start_ms) & (F.col("ts") < start_ms + duration_ms))


def friendship_periods(saves: DataFrame) -> DataFrame:
    """``(person_id, friend_id, listed_from, listed_until)``: each time that someone was on a person's list.

    Rows of one person and ``ts`` are one save of the whole list, with a ``friend_id`` each; null means nobody. A
    period starts with the save that puts the friend on the list and lasts until the first later one without them,
    or is still open (null).
    """
    times = saves.select("person_id", "ts").distinct()
    times = times.withColumn("next", F.lead("ts").over(Window.partitionBy("person_id").orderBy("ts")))
    listed = saves.where(F.col("friend_id").isNotNull()).select("person_id", "friend_id", "ts").distinct()
    in_time = Window.partitionBy("person_id", "friend_id").orderBy("ts")
    goes_on = F.lag("next").over(in_time) == F.col("ts")
    periods = (listed.join(times, ["person_id", "ts"]).withColumn("begins", F.when(goes_on, 0).otherwise(1))
               .withColumn("period", F.sum("begins").over(in_time)))
    return (periods.groupBy("person_id", "friend_id", "period")
            .agg(F.min("ts").alias("listed_from"), F.max_by("next", "ts").alias("listed_until")).drop("period"))
