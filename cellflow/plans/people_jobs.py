"""Jobs over relations between people: students and their courses, saved friend lists, and the log of
what users did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import people
from cellflow.operators.graph import build_adjacency
from cellflow.operators.sequences import completed_chains
from cellflow.session import read_table, scratch_path
from cellflow.sources.cell_tables import read_cells, write_cells

# One day of the action log: 2025-03-05 UTC, in epoch milliseconds.
ACTIONS_FROM_MS = 1741132800000
DAY_MS = 86_400_000


def store_enrolments(enrolments: DataFrame, by_student: str, by_course: str) -> None:
    """Store who takes which course as two cell tables, one keyed by student and one by course.

    The value is the highest grade as text, or the empty text if the course was never graded.
    """
    taken = (enrolments.groupBy("student_id", "course_id").agg(F.max("grade").alias("grade"))
             .select(F.col("student_id").cast("string").alias("row_key"), F.col("course_id").cast("string")
                     .alias("qualifier"), F.coalesce(F.col("grade").cast("string"), F.lit("")).alias("value")))
    for cells, path in zip(build_adjacency(taken, "course", "student"), (by_student, by_course), strict=True):
        write_cells(cells.withColumn("ts", F.lit(0).cast("bigint")), path)


def run_course_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the student-course relation both ways, and list the courses that each two students share."""
    out = scratch_path(spark, "enrolments")
    store_enrolments(read_table(spark, data_dir, "enrolments"), out + "-by-student", out + "-by-course")
    taken = read_cells(spark, out + "-by-course").select(
        F.col("qualifier").cast("bigint").alias("student_id"), F.col("row_key").cast("bigint").alias("course_id"))
    return people.classmates(taken)


def run_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten people for each person who are on most of their friends' lists, but not on their own."""
    return people.suggest_friends(people.latest_lists(read_table(spark, data_dir, "friend_puts")), 10)


def run_action_log_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all user actions in order of user and time, and scan one day of them."""
    path = scratch_path(spark, "actions")
    people.store_actions(read_table(spark, data_dir, "user_actions"), path)
    return people.scan_actions(spark.read.parquet(path), ACTIONS_FROM_MS, DAY_MS)


def run_search_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who searched, then viewed something, then put something in the cart, all within a day."""
    action = F.col("action")
    steps = [action.startswith("search "), action == "view", action == "add to cart"]
    return (completed_chains(read_table(spark, data_dir, "user_actions"), "user_id", "ts", steps, DAY_MS)
            .withColumnsRenamed({"started": "searched_at", "ended": "added_at"}))


def run_friendship_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each person had each friend on their list."""
    return people.friendship_periods(read_table(spark, data_dir, "friend_puts"))
