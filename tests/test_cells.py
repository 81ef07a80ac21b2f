import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellflow.operators import filters as flt
from cellflow.operators import stats
from cellflow.operators.cells import CELL_COLUMNS, current_cells, export_family, put_cells, to_cells, to_rows
from cellflow.sources.cell_tables import read_cells, write_cells, write_table

from .conftest import as_set

SCHEMA = "row_key string, family string, qualifier string, value string, ts bigint"


def cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_current_cells_rules(spark):
    raw = cells(spark, [("r1", "f", "a", "x", 5), ("r1", "f", "a", "y", 5), ("r1", "f", "a", "z", 4),
                        ("r1", "f", "b", "", 1), ("r1", "f", "b", "", 1), ("r2", "f", "a", "1", 9)])
    assert as_set(current_cells(raw)) == [("r1", "f", "a", "y", 5), ("r1", "f", "b", "", 1), ("r2", "f", "a", "1", 9)]


def test_put_cells_update_wins_ties(spark):
    base = cells(spark, [("r", "f", "a", "zz", 3), ("r", "f", "b", "keep", 1)])
    upd = cells(spark, [("r", "f", "a", "aa", 3), ("r", "f", "c", "new", 0)])
    got = as_set(put_cells(base, upd))
    assert got == [("r", "f", "a", "aa", 3), ("r", "f", "b", "keep", 1), ("r", "f", "c", "new", 0)]
    assert as_set(put_cells(put_cells(base, upd), upd)) == got


def test_to_cells_and_back(spark):
    people = spark.createDataFrame([("u1", "ann", 30, ["p1", "p2"]), ("u2", "", None, [])],
                                   "id string, name string, age int, items array<string>")
    c = to_cells(people, "id", "info", ["name", "age", "items"], list_style="bracket")
    assert ("u2", "info", "name", "", 0) in as_set(c)
    assert not [r for r in c.collect() if r["row_key"] == "u2" and r["qualifier"] == "age"]
    rows = to_rows(c, {"name": ("info", "name", "string"), "age": ("info", "age", "int"),
                       "items": ("info", "items", "list")})
    assert as_set(rows) == [("u1", "ann", 30, ["p1", "p2"]), ("u2", "", None, [])]


def test_export_running_concatenation(spark):
    c = cells(spark, [("r", "f", "b", "2", 0), ("r", "f", "a", "1", 0), ("s", "f", "a", "", 0), ("r", "g", "a", "x", 0)])
    assert as_set(export_family(c, "f")) == [("r", "a:1"), ("r", "a:1b:2"), ("s", "a:")]


def test_filters(spark):
    c = cells(spark, [("row-100", "f", "name", "Ann MIRELA", 0), ("row-22", "f", "age", "7", 0),
                      ("row-3", "f", "age", "100", 0), ("row-3", "g", "x", "", 0), ("ROW-7", "f", "q", "a\nb", 0)])
    assert [r[0] for r in as_set(c.where(flt.row_key_compare("<", "row-22")))] == ["ROW-7", "row-100"]
    assert len(as_set(c.where(flt.row_key_contains("row-")))) == 5
    assert len(as_set(c.where(flt.row_key_regex("w-.0")))) == 1
    assert len(as_set(c.where(flt.value_contains("mirela")))) == 1
    kept = as_set(flt.column_value_filter(c, "f", "age", ">=", "60"))
    assert {r[0] for r in kept} == {"row-100", "row-22", "ROW-7"}
    assert len(as_set(flt.rows_by_value(c, "mirela"))) == 1
    assert len(as_set(flt.select_columns(c, ["g", "f:age"]))) == 3
    assert len(as_set(c.where(flt.filter_all(flt.family_filter("=", "f"), flt.qualifier_filter("<", "b"))))) == 2
    assert len(as_set(c.where(flt.filter_any(flt.family_filter("=", "g"), flt.qualifier_filter("=", "q"))))) == 2
    assert as_set(flt.get_rows(c, spark.createDataFrame([("row-3",), ("row-3",), ("nope",)], "k string"))) == \
        as_set(flt.get_rows(c, ["row-3", "nope"]))


def test_stats(spark):
    c = cells(spark, [("01", "u", "age", "5", 0), ("045", "u", "age", "7", 0), ("045", "u", "name", "x", 0),
                      ("06", "u", "age", "1", 0), ("09", "u", "age", "2", 0)])
    assert stats.column_sum(c, "u", "age").first()[0] == 15
    assert stats.column_sum(c, "u", "none").first()[0] == 0
    assert tuple(stats.bucket_stats(c, ["02", "04", "06", "08"], "05123", "u", "age").first()) == (1, 7)
    assert tuple(stats.range_stats(c, ["02", "04", "06", "08"], "03", "061", "u", "age").first()) == (2, 8)
    report = as_set(stats.region_report(c, ["02", "04", "06", "08"]))
    assert report == [(0, 1, 1, 1), (1, 0, 0, 0), (2, 1, 2, 2), (3, 1, 1, 1), (4, 1, 1, 1)]
    with pytest.raises(PySparkException):
        stats.column_sum(c, "u", "name").collect()


def test_stored_tables(spark, scratch):
    c = cells(spark, [("b", "f", "q", "1", 0), ("a", "f", "q", "2", 0)])
    write_cells(c, f"{scratch}/t")
    assert as_set(read_cells(spark, f"{scratch}/t")) == as_set(c)
    name = "cells_test_table"
    write_table(c, name, ["f"], path=f"{scratch}/cat")
    with pytest.raises(FileExistsError):
        write_table(c, name, ["f"], path=f"{scratch}/cat2")
    assert as_set(write_table(c, name, ["f"], if_exists="keep")) == as_set(c)
    with pytest.raises(PySparkException):
        write_table(cells(spark, [("a", "zz", "q", "1", 0)]), "cells_test_bad", ["f"], path=f"{scratch}/bad")


@pytest.mark.parametrize("own_path", [True, False])
def test_a_refused_replacement_leaves_the_old_table(spark, scratch, own_path):
    name, path = f"cells_replaced_{int(own_path)}_{uuid.uuid4().hex[:8]}", scratch + "/table" if own_path else None
    old = cells(spark, [("a", "f", "q", "1", 0), ("b", "g", "q", "2", 0)])
    write_table(old, name, ["f", "g"], path=path)
    with pytest.raises(PySparkException):
        write_table(cells(spark, [("a", "f", "q", "9", 0), ("a", "zz", "q", "1", 0)]), name, ["f", "g"], "replace", path)
    assert as_set(spark.table(name).select(*CELL_COLUMNS)) == as_set(old)
    # The new version is computed from the old one, at the same place, and has one family less.
    changed = spark.table(name).where("family = 'f'").withColumn("value", F.concat("value", F.lit("!")))
    for _ in range(2):
        assert as_set(write_table(changed, name, ["f"], "replace", path)) == [("a", "f", "q", "1!", 0)]
        changed = spark.table(name)                  # replacing a table by itself changes nothing
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith(name)] == [name]
