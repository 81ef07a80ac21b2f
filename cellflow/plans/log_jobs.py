"""Jobs over the web request log (``access_log``): ingest, time-keyed cell table, time-range
scans, bulk load, query-parameter profiling and screening, label learning, visitor estimates and
key/value export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import audience, intervals, labeling, requests
from cellflow.operators.layout import time_range_scan
from cellflow.session import read_table, scratch_path, stored
from cellflow.sources import text_sinks
from cellflow.sources.cell_tables import bulk_load, read_cells, write_cells

# One-hour window scanned from the time-keyed log: 2025-03-05 12:00 UTC, in epoch milliseconds.
WINDOW_START_MS = 1741176000000
WINDOW_MS = 3_600_000
HOLDOUT_MODULUS = 5
# Days of the audience report, both included.
AUDIENCE_DAYS = (dt.date(2025, 3, 4), dt.date(2025, 3, 6))

CLEAN_SCHEMA = ("event_id bigint, ts timestamp, ip string, domain string, url string, referer string, "
                "cookie string, login_id string, label string, day date")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def ingest_requests(raw: DataFrame, output: str, quarantine: str) -> None:
    """Write usable requests once per id partitioned by ``day`` (a rerun replaces the same
    days), unusable rows to ``quarantine``, and their number to ``<quarantine>-count``."""
    clean, bad = requests.clean_requests(raw)
    bad.write.mode("overwrite").parquet(quarantine)
    text_sinks.write_count(raw.sparkSession, quarantine)
    # Rebalance on the day: adaptive execution sizes the writer tasks and splits a heavy day over
    # several of them, so a day holding most of the rows is not written by a single task.
    (clean.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(output))


def run_access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw requests, drop redelivered copies, quarantine unusable rows and store the clean
    requests by day."""
    out = scratch_path(spark, "requests")
    ingest_requests(_log(spark, data_dir), out, out + "-quarantine")
    return spark.read.schema(CLEAN_SCHEMA).parquet(out).select(*CLEAN_SCHEMA.replace(",", "").split()[::2])


def run_time_keyed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the request log as cells keyed by time, so that row-key order is time order."""
    out = scratch_path(spark, "request-log")
    write_cells(requests.request_log_cells(_log(spark, data_dir)), out, partition_by_family=False)
    return read_cells(spark, out)


def run_log_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """All request-log cells in one one-hour window, pruned at the scan and bounded on the time key."""
    raw = _log(spark, data_dir)
    # The time predicate on the raw rows reaches the Parquet scan; the key-range scan on the
    # built cells then states the same bounds on the row key.
    start = F.timestamp_millis(F.lit(WINDOW_START_MS))
    end = F.timestamp_millis(F.lit(WINDOW_START_MS + WINDOW_MS))
    window = raw.where((F.col("ts") >= start) & (F.col("ts") < end))
    return time_range_scan(requests.request_log_cells(window), WINDOW_START_MS, WINDOW_MS)


def run_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load request URLs into a cell table under formatted row keys, in parallel, each id written
    once."""
    return bulk_load(_log(spark, data_dir), scratch_path(spark, "bulk-load"), "event_id", "row %d", "cf", "url")


def run_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of values seen for each URL query parameter in requests reviewed as good."""
    return requests.param_profile(_log(spark, data_dir).where(F.col("label") == "w"))


def run_screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each query parameter of unreviewed requests by whether its value was seen in good traffic."""
    raw = _log(spark, data_dir)
    profile = requests.param_profile(raw.where(F.col("label") == "w"))
    return requests.screen_requests(raw.where(F.col("label").isNull()), profile)


def run_client_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses that sent parameter values never seen in reviewed-good traffic."""
    return requests.client_warnings(_log(spark, data_dir))


def run_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browser's visits, which more than 30 minutes without a request set apart."""
    return requests.sessions(_log(spark, data_dir))


def run_simultaneous_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two browsers that were in use at the same time from one client address, and when."""
    visits = requests.sessions(_log(spark, data_dir).where("ip != ''"), by=["ip", "cookie"])
    return intervals.overlapping_pairs(visits, ["ip"], "cookie", "started", "ended")


def run_busiest_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each client address, the ten minutes in which it sent most requests."""
    distinct = requests.dedupe_requests(_log(spark, data_dir).where("ip != ''").select("event_id", "ip", "ts"))
    return intervals.busiest_window(distinct, "ip", "ts", 600).withColumnRenamed("events", "requests")


def run_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by domain, day and review label with every subtotal."""
    return requests.traffic_cube(_log(spark, data_dir))


def run_request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each request as one document with all its parameters, then read three of them by path."""
    return requests.document_parameters(stored(requests.request_documents(_log(spark, data_dir)), "request-documents"))


def run_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one visitor summary per domain and day, and estimate from three days of them what visitors domains share."""
    path = scratch_path(spark, "daily-visitors")
    audience.store_daily_visitors(_log(spark, data_dir), path)
    return audience.audience_overlap(spark, path, *AUDIENCE_DAYS)


def run_request_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the review label from reviewed requests and predict it for held-out reviewed requests.

    The share of right predictions is stored beside them."""
    reviewed = requests.dedupe_requests(_log(spark, data_dir).where(F.col("label").isNotNull()))
    held_out = F.col("event_id") % HOLDOUT_MODULUS == 0
    model = labeling.train_label_model(reviewed.where(~held_out))
    test = reviewed.where(held_out)
    predicted = labeling.predict_labels(model, test.drop("label"))
    out = scratch_path(spark, "label-predictions")
    predicted.write.parquet(out)
    stored = spark.read.schema("event_id bigint, predicted string").parquet(out)
    accuracy = spark.createDataFrame([(labeling.accuracy(stored, test),)], "accuracy double")
    accuracy.write.json(out + "-accuracy")
    return stored


def run_request_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct client addresses and distinct cookies per domain per UTC hour over the
    whole request log, the batch companion of the per-minute traffic stream."""
    return requests.hourly_rollup(_log(spark, data_dir))


def run_approx_distinct_visitors_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct browser cookies per requested domain (HyperLogLog++)."""
    return requests.approx_visitors(_log(spark, data_dir))


def run_kv_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write login and cookie as gzip-compressed ``key<TAB>value`` lines with fixed null rules, replacing
    old output."""
    out = scratch_path(spark, "kv-export")
    text_sinks.write_kv_text(_log(spark, data_dir), out, "login_id", "cookie", compression="gzip",
                             mode="overwrite")
    return text_sinks.read_text(spark, out)
