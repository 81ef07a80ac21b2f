"""Comparison of table versions, compaction of deleted cells, and visitor summaries."""

import datetime as dt

from pyspark.sql import functions as F

from cellflow.operators import audience
from cellflow.operators.cells import compact_cells
from cellflow.operators.comparison import table_differences
from cellflow.operators.requests import document_parameters, request_documents, traffic_cube

from .conftest import as_set

CELLS = "row_key string, family string, qualifier string, value string, ts long"


def test_differences_count_repeated_rows_and_nulls(spark):
    same = [(i, "x", None) for i in range(0, 50_000, 7)]
    source = spark.createDataFrame(same + [(3, "a", "b"), (3, "a", "b"), (9, None, "a"), (None, "n", "n"), (None, "k", "k")], "id long, a string, b string")
    copy = spark.createDataFrame(same + [(3, "a", "b"), (9, "a", None), (None, "k", "k"), (-5, "new", "")], "id long, a string, b string")
    want = {(3, "a", "b", 2, 1), (9, None, "a", 1, 0), (9, "a", None, 0, 1), (None, "n", "n", 1, 0), (-5, "new", "", 0, 1)}
    assert {tuple(r) for r in table_differences(source, copy, "id", 100).collect()} == want
    assert {(*r[:3], r[4], r[3]) for r in table_differences(copy, source, "id", 100).collect()} == want
    assert table_differences(source, source.repartition(3), "id", 100).count() == 0


def test_only_ranges_that_differ_are_read_again(spark, scratch):
    spark.range(0, 100_000, 1, 4).selectExpr("id", "id % 7 v").write.parquet(scratch + "/t")
    table = spark.read.parquet(scratch + "/t")
    found = table_differences(table, table.where("id != 70000"), "id", 1000)
    assert as_set(found) == [(70000, 0, 1, 0)]
    assert "GreaterThanOrEqual(id,70000), LessThanOrEqual(id,70999)" in found._jdf.queryExecution().executedPlan().toString()


def test_deletes_of_a_cell_a_family_and_a_row(spark):
    puts = [("r", "f", "cell", "old", 5), ("r", "f", "cell", "new", 6), ("r", "f", "gone", "x", 5), ("r", "f", "kept", "x", 8),
            ("r", "g", "other", "x", 4), ("r", "g", "late", "x", 9), ("s", "f", "q", "b", 7), ("s", "f", "q", "a", 7), ("t", "f", "q", "", 1)]
    deletes = [("r", "f", "cell", 5), ("r", "f", "gone", 5), ("r", "f", None, 5), ("r", "f", None, 2), ("r", None, None, 4), ("t", None, None, 0),
               ("u", "f", "never", 9)]
    kept = compact_cells(spark.createDataFrame(puts, CELLS), spark.createDataFrame(deletes, "row_key string, family string, qualifier string, ts long"))
    want = [("r", "f", "cell", "new", 6), ("r", "f", "kept", "x", 8), ("r", "g", "late", "x", 9), ("s", "f", "q", "b", 7), ("t", "f", "q", "", 1)]
    assert as_set(kept) == want
    none = spark.createDataFrame([], "row_key string, family string, qualifier string, ts long")
    assert as_set(compact_cells(kept, none)) == want


def test_visitors_of_any_days_within_five_percent(spark, mid_dir, scratch):
    log = spark.read.parquet(f"{mid_dir}/access_log.parquet")
    # More visitors than a small sketch can hold: every cookie stands for twenty.
    many = log.crossJoin(spark.range(20)).withColumn("cookie", F.concat("cookie", F.lit("-"), "id")).drop("id")
    audience.store_daily_visitors(many, scratch + "/days")
    for first, last in ((dt.date(2025, 3, 4), dt.date(2025, 3, 6)), (dt.date(2025, 3, 9), dt.date(2025, 3, 9))):
        span = many.where(F.to_date("ts").between(first, last) & F.col("cookie").isNotNull())
        seen = {r[0]: set(r[1]) for r in span.groupBy(F.lower("domain")).agg(F.collect_set("cookie")).collect()}
        got = audience.audience_overlap(spark, scratch + "/days", first, last).collect()
        assert sorted((r.domain_a, r.domain_b) for r in got) == sorted((a, b) for a in seen for b in seen if a <= b)
        for r in got:
            a, b = seen[r.domain_a], seen[r.domain_b]
            assert abs(r.all_visitors - len(a | b)) <= 0.05 * len(a | b)
            assert abs(r.common_visitors - len(a & b)) <= 0.05 * len(a | b)


def _requests(spark, rows):
    made = spark.createDataFrame(rows, "event_id long, domain string, label string, url string")
    return made.selectExpr("event_id", "timestamp_micros(if(event_id = 3, null, event_id * 3600000000)) ts", "domain", "url", "label")


def test_subtotals_differ_from_nulls(spark):
    log = _requests(spark, [(1, "A", "w", "/"), (1, "A", "w", "/"), (2, "a", None, "/"), (3, "b", None, "/")])
    got = {tuple(r)[:1] + tuple(r)[2:] for r in traffic_cube(log).where("all_days").collect()}
    assert got == {("a", "w", False, True, False, 1), ("a", None, False, True, False, 1), ("b", None, False, True, False, 1),
                   ("a", None, False, True, True, 2), ("b", None, False, True, True, 1),
                   (None, "w", True, True, False, 1), (None, None, True, True, False, 2), (None, None, True, True, True, 3)}
    assert traffic_cube(log).where("day is null and not all_days and not all_domains and all_labels").first().requests == 1


def test_parameters_are_read_from_documents(spark):
    urls = ["/?q=a&q=b=c&page=7&lang=&x", "/?page=+7&page=8&q=%20&lang=de&lang=fr", "/none", "/?url=1&params=2&=e&q='\"\\",
            "/?page=1234567890123456789&Q=no?q=1", "/?page="]
    docs = request_documents(_requests(spark, [(i, "d", None, u) for i, u in enumerate(urls)]))
    assert [tuple(r)[1:] for r in document_parameters(docs).orderBy("event_id").collect()] == [
        (["a", "b=c"], "", 7), (["%20"], "de", None), (None, None, None), (["'\"\\"], None, None), (None, None, None), (None, None, None)]
    assert docs.where("event_id = 3").selectExpr("variant_get(document, '$.url', 'string')").first()[0] == urls[3]
