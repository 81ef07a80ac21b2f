import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cellflow.operators import layout
from cellflow.sources import cell_tables, text_sinks

from .conftest import as_set, lines_df


def _files(folder):
    return [f for f in glob.glob(os.path.join(folder, "*")) if not os.path.basename(f).startswith(".")]


def test_split_by_field_round_trips_every_line(spark, scratch):
    rows = [("a", "111 222"), ("a", "111 333"), ("a", "007 x"), ("a", "7 y"), ("a", ""),
            ("a", " lead"), ("a", "solo"), ("a", "111 222")]
    out = os.path.join(scratch, "calls")
    text_sinks.split_by_field(lines_df(spark, rows, 3), out, 0, " ")
    back = text_sinks.read_routed(spark, out).fillna("", ["route"])
    got = sorted(tuple(r) for r in back.collect())
    want = sorted((line.split(" ")[0], line) for _, line in rows)
    assert got == want
    # a small route is written by one task into one file
    assert len(_files(os.path.join(out, "route=111"))) == 1


def test_long_and_frequent_routes(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_sinks, "ROUTE_ROWS", 100)
    # Two names too long for a folder differ at their ends only; one looks like the name of a digest.
    long = "ж" * 299
    lines = [f"busy {i}" for i in range(1000)] + [long + "a", long + "b", long + "b x", "~a b", "a:b/c d", "a b"]
    out = os.path.join(scratch, "routes")
    text_sinks.split_by_field(lines_df(spark, [("f", x) for x in lines], 3), out)
    assert as_set(text_sinks.read_routed(spark, out)) == sorted((x.split(" ")[0], x) for x in lines)
    assert 2 <= len(_files(os.path.join(out, "route=busy"))) <= 10


def test_the_folder_of_a_route_holds_nothing_but_its_lines(spark, scratch):
    out = os.path.join(scratch, "alone")
    text_sinks.split_by_field(lines_df(spark, [("f", f"{i % 40} {i}") for i in range(80)], 3), out)
    folders = glob.glob(os.path.join(out, "route=*"))
    # Hidden files would each cost as much time as the lines.
    assert len(folders) == 40 and all(len(os.listdir(folder)) == 1 for folder in folders)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


@pytest.mark.parametrize("local", [True, False])
def test_routed_output_follows_the_save_mode(spark, scratch, monkeypatch, local):
    if not local:
        monkeypatch.setattr(text_sinks, "_local_root", lambda special: None)
    out = os.path.join(scratch, "a b#c")
    first, second = (lines_df(spark, [("f", x) for x in lines]) for lines in (["1 a", "?/% b"], ["1 c", ""]))
    routed = lambda: sorted(r.line for r in text_sinks.read_routed(spark, out).collect())
    text_sinks.split_by_field(first, out)
    with pytest.raises(AnalysisException):
        text_sinks.split_by_field(second, out)
    text_sinks.split_by_field(second, out, mode="ignore")
    assert routed() == ["1 a", "?/% b"]
    text_sinks.split_by_field(second, out, mode="append")
    assert routed() == ["", "1 a", "1 c", "?/% b"]
    text_sinks.split_by_field(second, out, mode="overwrite")
    assert routed() == ["", "1 c"]


def test_text_keeps_carriage_returns_and_unicode_line_breaks(spark, scratch):
    # Made-up lines with every character that some reader takes for the end of a line.
    rows = [("f", "a b\r"), ("f", "a b"), ("f", "a x\ry"), ("f", "a \u0085\u2028")]
    out = os.path.join(scratch, "breaks")
    text_sinks.split_by_field(lines_df(spark, rows, 2), out)
    assert sorted(r.line for r in text_sinks.read_routed(spark, out).collect()) == sorted(line for _, line in rows)


def test_stored_cells_are_sorted_in_every_file(spark, scratch):
    cells = spark.range(2000).selectExpr("cast(hash(id) as string) row_key", "concat('f', id % 3) family",
                                         "'q' qualifier", "'v' value", "id ts").repartition(4)
    stored, ranges = os.path.join(scratch, "cells"), os.path.join(scratch, "ranges")
    cell_tables.write_cells(cells, stored)
    layout.write_by_ranges(layout.partition_by_splits(cells, ["1", "5"]), ranges)
    for folder in (stored, ranges):
        files = glob.glob(f"{folder}/*/*.parquet")
        assert len(files) >= 3
        for file in files:
            keys = pq.ParquetFile(file).read(["row_key"]).column(0).to_pylist()
            assert keys == sorted(keys)
