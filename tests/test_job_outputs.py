"""Jobs over text files: what they write, and the counts they leave beside it."""

import os

from cellflow.operators.cells import changed_cells
from cellflow.operators.graph import floor_co_occurrence
from cellflow.operators.requests import client_warnings, sessions
from cellflow.operators.text import tf_idf
from cellflow.plans import log_jobs, record_jobs
from cellflow.sources.cell_tables import bulk_load

from .conftest import as_set, lines_df


def _write(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name.replace("_", "-")), "w", newline="") as f:
            f.write(text)


def _count(spark, path):
    return spark.read.json(path + "-count").first()["rows"]


def test_jobs_leave_the_number_of_rejected_lines(spark, scratch):
    _write(scratch + "/in", scores="ann 3\nann 4\nbo\nbo x\n")
    assert as_set(record_jobs.score_average_job(spark, scratch + "/in", scratch + "/avg")) == [("ann", 3)]
    assert _count(spark, scratch + "/avg-rejected") == 2
    _write(scratch + "/numbers", n="5\n12\r\n-3\n")
    assert as_set(record_jobs.numeric_sort_job(spark, scratch + "/numbers", scratch + "/sorted")) == [(1, -3), (2, 5)]
    assert _count(spark, scratch + "/sorted-rejected") == 1
    _write(scratch + "/calls", c="1 2\n3\n4 2\n")
    assert as_set(record_jobs.call_reverse_index_job(spark, scratch + "/calls", scratch + "/index")) == [("2", "1|4|")]
    assert _count(spark, scratch + "/index-skipped") == 1



def _requests(spark, rows):
    """Requests made up for the test, from (event_id, minutes, ip, url, cookie, label)."""
    made = spark.createDataFrame(rows, "event_id long, minutes double, ip string, url string, cookie string, label string")
    return made.selectExpr("event_id", "timestamp_micros(bigint(minutes * 60000000)) ts", "ip", "'a.example' domain",
                           "url", "string(null) referer", "cookie", "string(null) login_id", "label")


def test_ingest_counts_unusable_requests(spark, scratch):
    raw = _requests(spark, [(1, 1.0, "10.0.0.1", "/", "c", None), (1, 1.0, "10.0.0.1", "/", "c", None),
                            (2, None, "10.0.0.1", "/", "c", None), (3, 1.0, "", "/", "c", None)])
    log_jobs.ingest_requests(raw, scratch + "/clean", scratch + "/bad")
    assert spark.read.parquet(scratch + "/clean").count() == 1
    assert _count(spark, scratch + "/bad") == 2


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    # Pauses of exactly 30 minutes, and of just over 30; the requests cross slot borders.
    rows = [(1, 29.0), (2, 59.0), (3, 89.0), (3, 89.0), (4, 119.001), (5, 120.0), (6, None)]
    got = sessions(_requests(spark, [(i, m, "x", "/", "c", None) for i, m in rows])).orderBy("started")
    assert [(r.started.minute, r.requests) for r in got.collect()] == [(29, 3), (59, 2)]


def test_clients_are_warned_about_for_unknown_values_of_known_parameters(spark):
    rows = [(1, 1.0, "good", "/?a=1&b=2", None, "w"), (2, 1.0, "p", "/?a=1", None, None), (3, 1.0, "p", "/?a=9&a=8", None, None),
            (3, 1.0, "p", "/?a=9&a=8", None, None), (4, 1.0, "q", "/?z=9", None, None), (5, 1.0, "", "/?a=9", None, None)]
    assert as_set(client_warnings(_requests(spark, rows))) == [("p", 2, 1)]


def test_changed_cells(spark):
    puts = [("r", "f", "same", "a", 1), ("r", "f", "same", "a", 9), ("r", "f", "back", "a", 1), ("r", "f", "back", "b", 8),
            ("r", "f", "back", "a", 9), ("r", "f", "new", "", 9), ("r", "f", "other", "", 1), ("r", "f", "other", "x", 5)]
    cells = spark.createDataFrame(puts, "row_key string, family string, qualifier string, value string, ts long")
    got = {r.qualifier: (r.old_value, r.new_value) for r in changed_cells(cells, 5).collect()}
    assert got == {"new": (None, ""), "other": ("", "x")}


def test_rare_words_weigh_more(spark):
    weights = {(r.word, r.file): round(r.weight, 4) for r in tf_idf(lines_df(
        spark, [("f", "a b"), ("f", "b"), ("g", "a"), ("h", "")])).collect()}
    assert weights == {("a", "f"): 0.4055, ("a", "g"): 0.4055, ("b", "f"): 2.1972}


def test_binary_payloads_keep_every_byte(spark, scratch):
    rows = [(7, bytearray(b"\x00\xff\x80")), (7, bytearray(b"\x00\xff\x80")), (8, bytearray())]
    stored = bulk_load(spark.createDataFrame(rows, "id long, payload binary"), scratch + "/t", "id", "row%d", "cf", "payload")
    assert {r.row_key: bytes(r.value) for r in stored.collect()} == {"row7": b"\x00\xff\x80", "row8": b""}


def test_call_report_has_one_header_per_caller(spark, small_dir):
    report = record_jobs.run_call_report_with_headers(spark, small_dir)
    heads = report.where("position = 0")
    assert {r.line for r in heads.collect()} == {"-" * 26}
    assert heads.count() == report.select("caller").distinct().count()
