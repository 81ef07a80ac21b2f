"""Keys, key ranges, loads and stored relations, with results worked out by hand."""

import os

from pyspark.sql import functions as F

from cellflow.operators import graph, layout, stats
from cellflow.plans import graph_jobs
from cellflow.sources.cell_tables import bulk_load

from .conftest import as_set

SCHEMA = "row_key string, family string, qualifier string, value string, ts long"


def test_a_key_equal_to_a_split_opens_the_next_range(spark):
    cells = spark.createDataFrame([(k, "f", "q", "v", 0) for k in ("", "a", "b", "bb", "d", "é")], SCHEMA)
    tagged = layout.partition_by_splits(cells, ["b", "d"]).select("row_key", "bucket")
    assert as_set(tagged) == [("", 0), ("a", 0), ("b", 1), ("bb", 1), ("d", 2), ("é", 2)]


def test_log_keys_follow_time(spark):
    log = spark.createDataFrame([(1500, 7, "a", None), (1501, 8, "b", "c"), (999, 9, "d", None), (None, 10, "e", None)],
                                "ms long, id long, url string, cookie string")
    cells = layout.time_keyed_log(log.withColumn("at", F.timestamp_millis("ms")), "at", "id",
                                  {"page": ["url"], "client": ["cookie"]})
    first = ("0000000001500|0000000000000000007", "page", "url", "a", 1500)
    assert cells.count() == 4 and first in as_set(cells)
    # The end of the window is not part of it.
    assert as_set(layout.time_range_scan(cells, 1000, 501)) == [first]


def test_row_counts(spark):
    cells = spark.createDataFrame([("2024-1", "f", "a", "", 0), ("2024-1", "f", "b", "", 0), ("2024-2", "f", "a", "", 0),
                                   ("2025-1", "g", "a", "", 0), ("25", "f", "a", "", 0)], SCHEMA)
    assert as_set(stats.count_by_key_prefix(cells, "f")) == [("2024", 2), ("25", 1)]
    assert as_set(stats.row_census(cells)) == [("2024-1", 4), ("2024-2", 4), ("2025-1", 4), ("25", 4)]


def test_bulk_load_writes_each_id_once(spark, scratch):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (12, None), (3, "")], "id long, body string").repartition(3)
    assert as_set(bulk_load(rows, os.path.join(scratch, "t"), "id", "row%04d", "cf", "body")) == [
        ("row0001", "cf", "", "x", 0), ("row0003", "cf", "", "", 0), ("row0012", "cf", "", None, 0)]


def test_relation_is_stored_both_ways(spark):
    cells = spark.createDataFrame([("r1", "b1", "x"), ("r2", "b1", "")], "row_key string, qualifier string, value string")
    forward, reverse = graph.build_adjacency(cells, "reads", "readers")
    assert as_set(forward) == [("r1", "reads", "b1", "x"), ("r2", "reads", "b1", "")]
    assert as_set(reverse) == [("b1", "readers", "r1", "x"), ("b1", "readers", "r2", "")]


def test_places_know_all_above_and_those_just_below(spark, scratch):
    spark.createDataFrame([("n", "Land", "nation", None), ("s", "North", "state", "n"), ("c", "Town", "city", "s")],
                          "id string, name string, level string, parent_id string").write.parquet(
        f"{scratch}/place_nodes.parquet")
    assert as_set(graph_jobs.run_place_lookup(spark, scratch)) == [
        ("c", "parent", "n", "Land"), ("c", "parent", "s", "North"), ("n", "child", "s", "North"),
        ("s", "child", "c", "Town"), ("s", "parent", "n", "Land")]
    assert as_set(graph_jobs.run_place_subtree_sizes(spark, scratch)) == [
        ("c", "city", 2, 0), ("n", "nation", 0, 2), ("s", "state", 1, 1)]
