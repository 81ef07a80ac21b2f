"""Streaming jobs: word counts, request-log ingest, per-minute domain traffic, requests per account, visits,
cell upserts and friend lists.

Each ``start_*`` function takes a streaming DataFrame, a table folder and a checkpoint folder,
starts the query and returns it; callers choose the trigger (``available_now`` processes what
has arrived and stops, which is also how a stopped job is resumed).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellflow.functions.text import tokens
from cellflow.operators.cells import CELL_COLUMNS, current_cells
from cellflow.operators.people import latest_lists
from cellflow.operators.requests import join_visits, request_log_cells, sessions
from cellflow.streaming.batch_table import batch_writer, read_batches
from cellflow.streaming.deliveries import first_deliveries

WORD_COUNT_SCHEMA = "word string, count bigint"
TRAFFIC_SCHEMA = "domain string, minute timestamp, requests bigint"
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, ts bigint"
USAGE_SCHEMA = "login_id string, requests bigint"
VISIT_SCHEMA = "cookie string, started timestamp, ended timestamp, requests bigint"
VISIT_GAP = 1800
FRIENDS_SCHEMA = "person_id bigint, friends array<bigint>, ts bigint"


def read_stream(spark: SparkSession, folder: str, name_glob: str | None, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``folder`` (optionally only files matching a glob)."""
    r = spark.readStream.schema(schema)
    if name_glob:
        r = r.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _start(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_word_count(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                     name: str | None = None) -> StreamingQuery:
    """Running token counts; each batch writes the new totals of the words it touched."""
    counts = (lines.select(F.explode(tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return _start(counts, batch_writer(table), checkpoint, "update", available_now, name)


def _start_distinct(requests: DataFrame, reduce: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                    available_now: bool, name: str | None) -> StreamingQuery:
    """Reduce each batch's new requests and store the result as the batch's share of ``table``.

    Requests delivered before are left out, however long ago; ``<table>-delivered`` keeps their ids.
    """
    write = batch_writer(table)
    return _start(requests, lambda batch, batch_id: write(reduce(first_deliveries(batch, batch_id, table + "-delivered")), batch_id),
                  checkpoint, "append", available_now, name)


def start_log_ingest(requests: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                     name: str | None = None) -> StreamingQuery:
    """Time-keyed request-log cells, each request once however often and late it is delivered."""
    return _start_distinct(requests, lambda new: request_log_cells(new, distinct=True), table, checkpoint, available_now, name)


def start_domain_traffic(requests: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         name: str | None = None) -> StreamingQuery:
    """Distinct requests per lower-cased domain per UTC minute; late requests count in their own minute.

    Each batch stores what it adds. Read the totals with ``read_sums``.
    """
    def count(new: DataFrame) -> DataFrame:
        return (new.where(F.col("ts").isNotNull())
                .groupBy(F.lower("domain").alias("domain"), F.date_trunc("minute", "ts").alias("minute"))
                .agg(F.count(F.lit(1)).alias("requests")))

    return _start_distinct(requests, count, table, checkpoint, available_now, name)


def start_account_usage(requests: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        name: str | None = None) -> StreamingQuery:
    """Distinct requests per signed-in user. Each batch stores what it adds; ``read_sums`` gives the counters."""
    def count(new: DataFrame) -> DataFrame:
        return new.where(F.col("login_id").isNotNull()).groupBy("login_id").agg(F.count(F.lit(1)).alias("requests"))

    return _start_distinct(requests, count, table, checkpoint, available_now, name)


def start_visits(requests: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None, gap_seconds: int = VISIT_GAP) -> StreamingQuery:
    """Visits of each cookie, in which no more than ``gap_seconds`` pass without a request.

    Each batch stores the visits among its new requests. ``read_visits`` joins those that belong together, so a late
    request can lengthen a visit or connect two.
    """
    return _start_distinct(requests, lambda new: sessions(new, gap_seconds), table, checkpoint, available_now, name)


def read_visits(spark: SparkSession, table: str, gap_seconds: int = VISIT_GAP) -> DataFrame:
    """``(cookie, started, ended, requests)`` of all visits so far."""
    parts = read_batches(spark, table, VISIT_SCHEMA)
    return join_visits(parts.selectExpr("cookie", "started first", "ended last", "requests n"), ["cookie"], gap_seconds)


def start_cell_upsert(puts: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                      name: str | None = None, start: DataFrame | None = None) -> StreamingQuery:
    """Add each batch's puts to the stored table, which at first holds ``start``.

    A batch stores only its own latest value of each cell, so its cost doesn't grow with the table.
    :func:`read_upserted` resolves them.
    """
    write = batch_writer(table)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*CELL_COLUMNS)
        if batch_id == 0 and start is not None:
            new = start.select(*CELL_COLUMNS).unionByName(new)
        write(current_cells(new), batch_id)

    return _start(puts, add, checkpoint, "append", available_now, name)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The table's current cells. The greatest ``ts`` of a cell wins, then the greatest value, whatever
    the arrival order."""
    return current_cells(read_batches(spark, table, CELL_SCHEMA)).select(*CELL_COLUMNS)


def start_friend_lists(saves: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                       name: str | None = None) -> StreamingQuery:
    """Store each batch's newest friend list of each person; :func:`read_friend_lists` gives the newest of all."""
    write = batch_writer(table)
    return _start(saves, lambda batch, batch_id: write(latest_lists(batch), batch_id), checkpoint, "append",
                  available_now, name)


def read_friend_lists(spark: SparkSession, table: str) -> DataFrame:
    """``(person_id, friends, ts)`` of each person's newest save. A save may have arrived in several batches, and late
    or repeated saves change nothing."""
    lists = read_batches(spark, table, FRIENDS_SCHEMA)
    return latest_lists(lists.select("person_id", F.explode_outer("friends").alias("friend_id"), "ts"))
