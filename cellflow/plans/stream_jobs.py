"""Streaming jobs run over a folder of input tables: each reads its table as a file stream,
processes everything available, stops, and returns the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.session import read_table, scratch_path, table_path
from cellflow.streaming import jobs
from cellflow.streaming.batch_table import read_batches, read_latest, read_sums


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = read_table(spark, data_dir, table).schema
    # As a pattern, the path may name a single file or a folder of part files.
    pattern = table_path(data_dir, table)[:-1] + "[t]"
    return jobs.read_stream(spark, pattern, None, schema)


def _run(start, spark, data_dir, table, name):
    out = scratch_path(spark, name)
    q = start(_stream(spark, data_dir, table), out + "/table", out + "/checkpoint")
    q.awaitTermination()
    return out + "/table"


def run_streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept up to date over document lines arriving as a file stream; restarts resume."""
    path = _run(jobs.start_word_count, spark, data_dir, "doc_lines", "stream-word-count")
    return read_latest(spark, path, jobs.WORD_COUNT_SCHEMA, ["word"])


def run_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request stream into the time-keyed cell table exactly once, resuming after a stop."""
    path = _run(jobs.start_log_ingest, spark, data_dir, "access_log", "stream-log-ingest")
    return read_batches(spark, path, jobs.CELL_SCHEMA).drop("batch_id")


def run_friend_list_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's newest friend list, from a stream of saved lists in any order."""
    path = _run(jobs.start_friend_lists, spark, data_dir, "friend_puts", "stream-friend-lists")
    return jobs.read_friend_lists(spark, path)


def run_domain_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per domain per minute from the request stream; late requests update their own minute."""
    path = _run(jobs.start_domain_traffic, spark, data_dir, "access_log", "stream-domain-traffic")
    return read_sums(spark, path, jobs.TRAFFIC_SCHEMA, ["domain", "minute"])


def run_account_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per signed-in user from the request stream; redelivered requests are charged once."""
    path = _run(jobs.start_account_usage, spark, data_dir, "access_log", "stream-account-usage")
    return read_sums(spark, path, jobs.USAGE_SCHEMA, ["login_id"])


def run_visit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browser's visits from the request stream; late requests lengthen visits or join two."""
    return jobs.read_visits(spark, _run(jobs.start_visits, spark, data_dir, "access_log", "stream-visits"))


def run_cell_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of user puts to a stored cell table so it always holds the latest value per cell."""
    path = _run(jobs.start_cell_upsert, spark, data_dir, "user_cells", "stream-cell-upsert")
    return jobs.read_upserted(spark, path)
