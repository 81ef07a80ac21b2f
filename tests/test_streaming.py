import os

from pyspark.sql import functions as F

from cellflow.plans import stream_jobs
from cellflow.operators import text
from cellflow.operators.cells import current_cells
from cellflow.operators.requests import request_log_cells, sessions
from cellflow.streaming import deliveries, jobs
from cellflow.streaming.batch_table import read_batches, read_latest, read_sums

from .conftest import as_set


def _write_parts(df, folder, n, start=0):
    """Drop ``n`` Parquet files into the watched folder, as an upstream writer would."""
    parts = df.randomSplit([1.0] * n, seed=3)
    for i, p in enumerate(parts):
        p.toPandas().to_parquet(os.path.join(folder, f"part-{start + i:03d}.parquet"), index=False)


def test_word_count_stream_resumes_without_loss_or_double_count(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/doc_lines.parquet").select("file", "line")
    first, second = lines.randomSplit([0.5, 0.5], seed=1)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _write_parts(first, src, 3)
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    stream = jobs.read_stream(spark, src, None, lines.schema, max_files_per_trigger=1)
    jobs.start_word_count(stream, table, ck).awaitTermination()
    # stop, more input arrives, and the job is started again from its checkpoint
    _write_parts(second, src, 2, start=10)
    stream = jobs.read_stream(spark, src, None, lines.schema, max_files_per_trigger=1)
    jobs.start_word_count(stream, table, ck).awaitTermination()
    got = as_set(read_latest(spark, table, jobs.WORD_COUNT_SCHEMA, ["word"]))
    assert got == as_set(text.word_count(lines))


def test_cell_upsert_stream_ignores_arrival_order(spark, small_dir, scratch):
    puts = spark.read.parquet(f"{small_dir}/user_cells.parquet")
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _write_parts(puts, src, 4)
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    stream = jobs.read_stream(spark, src, None, puts.schema, max_files_per_trigger=1)
    jobs.start_cell_upsert(stream, table, ck).awaitTermination()
    got = as_set(jobs.read_upserted(spark, table))
    assert got == as_set(current_cells(puts))


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    lines = spark.createDataFrame([("f", "a b"), ("f", "a"), ("g", "b a")], "file string, line string")
    lines.repartition(3).write.parquet(f"{scratch}/doc_lines.parquet")
    assert sorted((r.word, r["count"]) for r in stream_jobs.run_streaming_word_count(spark, scratch).collect()) == [
        ("a", 3), ("b", 2)]


def _drop_file(spark, folder, number, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{number}")


def test_cells_are_merged_into_an_existing_table_across_restarts(spark, scratch):
    start = spark.createDataFrame([("r", "f", "old", "kept", 5), ("r", "f", "q", "first", 1)], jobs.CELL_SCHEMA)
    table, ck = scratch + "/table", scratch + "/ck"
    for n, rows in enumerate([[("r", "f", "q", "newest", 9)], [("r", "f", "q", "late", 3), ("s", "f", "q", "", 1)]]):
        _drop_file(spark, scratch + "/src", n, rows, jobs.CELL_SCHEMA)
        stream = jobs.read_stream(spark, scratch + "/src/*", None, jobs.CELL_SCHEMA)
        jobs.start_cell_upsert(stream, table, ck, start=start).awaitTermination()
    assert as_set(jobs.read_upserted(spark, table)) == [
        ("r", "f", "old", "kept", 5), ("r", "f", "q", "newest", 9), ("s", "f", "q", "", 1)]
    # The second batch stores only what it brought.
    assert read_batches(spark, table, jobs.CELL_SCHEMA).where("batch_id = 1").count() == 2


def test_friend_lists_join_parts_of_a_save_and_ignore_late_ones(spark, scratch):
    schema, table, ck = "person_id long, friend_id long, ts long", scratch + "/table", scratch + "/ck"
    saves = [[(1, 2, 5), (3, None, 1)], [(1, 4, 5), (1, 9, 2)], [(1, 2, 5), (3, 8, 0)]]
    for n, rows in enumerate(saves):
        _drop_file(spark, scratch + "/src", n, rows, schema)
        stream = jobs.read_stream(spark, scratch + "/src/*", None, schema)
        jobs.start_friend_lists(stream, table, ck).awaitTermination()
    assert as_set(jobs.read_friend_lists(spark, table)) == [(1, [2, 4], 5), (3, [], 1)]


def test_log_streams_count_redelivered_and_late_requests_once(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(deliveries, "ID_RANGE", 500)
    log = spark.read.parquet(f"{small_dir}/access_log.parquet")
    late = log.orderBy("event_id").limit(300)
    out, ck = scratch + "/out", scratch + "/ck"
    starts = [jobs.start_domain_traffic, jobs.start_log_ingest, jobs.start_account_usage, jobs.start_visits]
    # Newest first, so that visits are met from their ends; then everything again, and some a third time.
    for n, rows in enumerate([log.orderBy(F.desc("event_id")).limit(700), log, late]):
        rows.coalesce(1).write.parquet(f"{scratch}/src/{n}")
        stream = jobs.read_stream(spark, scratch + "/src/*", None, log.schema)
        for i, start in enumerate(starts):
            start(stream, f"{out}{i}", f"{ck}{i}").awaitTermination()
    traffic = read_sums(spark, out + "0", jobs.TRAFFIC_SCHEMA, ["domain", "minute"])
    timed = log.where("ts is not null").select("event_id").distinct().count()
    assert traffic.agg(F.sum("requests")).first()[0] == timed
    assert traffic.count() == traffic.select("domain", "minute").distinct().count()
    assert as_set(read_batches(spark, out + "1", jobs.CELL_SCHEMA).drop("batch_id")) == as_set(request_log_cells(log))
    usage = log.where("login_id is not null").groupBy("login_id").agg(F.count_distinct("event_id"))
    assert as_set(read_sums(spark, out + "2", jobs.USAGE_SCHEMA, ["login_id"])) == as_set(usage)
    assert as_set(jobs.read_visits(spark, out + "3")) == as_set(sessions(log))


def test_a_replayed_batch_delivers_the_same_rows(spark, scratch):
    rows = spark.createDataFrame([(i, i % 3) for i in range(10)] * 2, "event_id long, v long")
    first = deliveries.first_deliveries(rows.where("event_id < 6"), 0, scratch + "/ids")
    assert as_set(first) == [(i, i % 3) for i in range(6)]
    for _ in range(2):
        assert as_set(deliveries.first_deliveries(rows, 1, scratch + "/ids")) == [(i, i % 3) for i in range(6, 10)]
    assert deliveries.first_deliveries(rows, 2, scratch + "/ids").count() == 0


def test_a_late_request_joins_two_visits(spark, scratch):
    schema = "event_id long, cookie string, ts timestamp"
    arrivals = [[(1, "c", 0), (2, "c", 50), (9, None, 0)], [(1, "c", 0), (4, "c", 200)], [(3, "c", 25), (5, "c", 171), (6, "d", 3)]]
    for n, rows in enumerate(arrivals):
        made = spark.createDataFrame(rows, "event_id long, cookie string, m long")
        made.selectExpr("event_id", "cookie", "timestamp_seconds(m * 60) ts").coalesce(1).write.parquet(f"{scratch}/src/{n}")
        jobs.start_visits(jobs.read_stream(spark, scratch + "/src/*", None, schema), scratch + "/t", scratch + "/ck").awaitTermination()
        if n == 1:
            assert [r.requests for r in jobs.read_visits(spark, scratch + "/t").orderBy("started").collect()] == [1, 1, 1]
    got = jobs.read_visits(spark, scratch + "/t").selectExpr("cookie", "unix_seconds(started) / 60", "unix_seconds(ended) / 60", "requests")
    assert as_set(got) == [("c", 0, 50, 3), ("c", 171, 200, 2), ("d", 3, 3, 1)]
