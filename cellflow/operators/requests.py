"""Web request logs: validation and de-duplication, time-keyed cell layout, query-string
profiling and screening, visitor estimates and key/value text export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.operators.layout import time_keyed_log

# Families and qualifiers of the time-keyed request-log cell table.
LOG_FAMILIES = {"http": ["ip", "domain", "url", "referer"], "user": ["cookie", "login_id"]}


def usable(requests: DataFrame) -> Column:
    """A request is usable when it has a time and a known client address."""
    return F.col("ts").isNotNull() & (F.col("ip") != "")


def dedupe_requests(requests: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per request id (redelivered copies are identical, so any copy will do)."""
    return requests.dropDuplicates([key])


def clean_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, unusable)``: usable requests once per id with their UTC ``day``, and the
    unusable raw rows."""
    ok = F.coalesce(usable(requests), F.lit(False))
    clean = dedupe_requests(requests.where(ok)).withColumn("day", F.to_date(F.to_utc_timestamp("ts", F.current_timezone())))
    return clean, requests.where(~ok)


def request_log_cells(requests: DataFrame, distinct: bool = False) -> DataFrame:
    """The time-keyed cell table: key ``<13-digit epoch ms>|<19-digit event id>``; families
    ``http`` and ``user``; one cell per non-null attribute. Copies of
    a request are dropped first unless the caller states that requests are ``distinct`` already."""
    timed = requests.where(F.col("ts").isNotNull())
    timed = timed if distinct else dedupe_requests(timed)
    return time_keyed_log(timed, "ts", "event_id", LOG_FAMILIES, prefix="", sep="|")


def query_pairs(url: Column) -> Column:
    """``array<struct<param, value>>`` from the text after the first ``?``: split at every
    ``&``, each part at its first ``=``; parts without ``=`` are skipped. No decoding."""
    qs = F.when(F.instr(url, "?") > 0, url.substr(F.instr(url, "?") + 1, F.length(url)))
    parts = F.split(qs, "&", -1)
    with_eq = F.filter(parts, lambda p: F.instr(p, "=") > 0)
    return F.transform(with_eq, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("param"),
        p.substr(F.instr(p, "=") + 1, F.length(p)).alias("value")))


def exploded_pairs(requests: DataFrame, keep: list[str]) -> DataFrame:
    return (requests.select(*keep, F.inline(query_pairs(F.col("url"))))
            .select(*keep, "param", "value"))


def param_profile(reviewed_good: DataFrame) -> DataFrame:
    """Distinct ``(param, value)`` pairs seen in known-good requests."""
    return exploded_pairs(reviewed_good, []).distinct()


def screen_requests(suspects: DataFrame, profile: DataFrame, key: str = "event_id") -> DataFrame:
    """``(key, param, value, label)`` for each distinct parameter of each suspect request whose
    parameter is known: ``w`` when the value was seen for it, ``n`` otherwise."""
    pairs = exploded_pairs(suspects, [key]).distinct()
    params = profile.select("param").distinct()
    known = pairs.join(params, "param", "left_semi")
    seen = profile.select("param", "value", F.lit(True).alias("_seen"))
    return (known.join(seen, ["param", "value"], "left")
            .select(key, "param", "value", F.when(F.col("_seen"), "w").otherwise("n").alias("label")))


def hourly_rollup(requests: DataFrame, key: str = "event_id") -> DataFrame:
    """``(domain, hour, requests, ips, visitors)`` per lower-cased domain and UTC hour: distinct
    requests, distinct client addresses and distinct non-null cookies, exactly.

    Copies are collapsed per request id first (map-side partial aggregation). The distinct counts
    are planned as one aggregation per ``(domain, hour, value)`` before the per-hour one, so a
    domain carrying most of the traffic is still spread over many tasks.
    """
    timed = dedupe_requests(requests.where(F.col("ts").isNotNull()), key)
    return (timed.groupBy(F.lower("domain").alias("domain"), F.timestamp_seconds(F.unix_seconds("ts") - F.pmod(F.unix_seconds("ts"), F.lit(3600))).alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("ip").alias("ips"),
                 F.count_distinct("cookie").alias("visitors")))


def approx_visitors(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null cookies per lower-cased domain."""
    return (requests.where(F.col("cookie").isNotNull())
            .groupBy(F.lower("domain").alias("domain"))
            .agg(F.approx_count_distinct("cookie", rsd).cast("double").alias("visitors")))


def client_warnings(requests: DataFrame) -> DataFrame:
    """``(ip, requests, suspicious)`` of clients that sent a value never seen for its parameter before.

    Values are known from requests labelled ``w``. Counted are requests without a label: all of the
    client's, and those with an unknown value of a known parameter. The empty address is left out.
    """
    profile = param_profile(requests.where(F.col("label") == "w"))
    unlabelled = dedupe_requests(requests.where(F.col("label").isNull()).select("event_id", "ip", "url"))
    unknown = (screen_requests(unlabelled, profile).where("label = 'n'").select("event_id").distinct()
               .withColumn("hit", F.lit(1)))
    return (unlabelled.where("ip != ''").join(unknown, "event_id", "left").groupBy("ip")
            .agg(F.count(F.lit(1)).alias("requests"), F.count("hit").alias("suspicious")).where("suspicious > 0"))


def sessions(requests: DataFrame, gap_seconds: int = 1800, by: Sequence[str] = ("cookie",)) -> DataFrame:
    """``(*by, started, ended, requests)`` per visit: requests no more than ``gap_seconds`` apart.

    A visit's requests agree in the columns ``by``; those where one is null are left out. Requests within one time
    slot of that length always share a visit, so each slot is first reduced to one row. A window over a very busy
    cookie then sees its slots, not its requests.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("ts")
    seen = dedupe_requests(requests.dropna(subset=["ts", *by]).select("event_id", *by, "ts"))
    slots = seen.groupBy(*by, F.floor(at / gap).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    return join_visits(slots.drop("slot"), by, gap_seconds)


def join_visits(parts: DataFrame, by: Sequence[str], gap_seconds: int) -> DataFrame:
    """Join parts of visits ``(*by, first, last, n)`` that overlap or are no more than ``gap_seconds`` apart."""
    in_time = Window.partitionBy(*by).orderBy("first")
    until = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first") - F.unix_micros(until)
    visits = (parts.withColumn("begins", F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1))
              .withColumn("visit", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    return (visits.groupBy(*by, "visit")
            .agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("n").alias("requests"))
            .drop("visit"))


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Requests by lower-cased domain, UTC day and label, with the subtotals of all eight choices of these.

    A column that a subtotal leaves out is null, and its flag ``all_domains``, ``all_days`` or ``all_labels`` is true. A
    null with a false flag is a value: no time, or not reviewed. Requests are counted once per combination first,
    so the subtotals add up small rows.
    """
    day = F.to_date(F.to_utc_timestamp("ts", F.current_timezone()))
    cells = (dedupe_requests(requests).groupBy(F.lower("domain").alias("domain"), day.alias("day"), "label")
             .agg(F.count(F.lit(1)).alias("n")))
    sums = cells.cube("domain", "day", "label").agg(
        *((F.grouping(column) == 1).alias(flag) for column, flag in
          (("domain", "all_domains"), ("day", "all_days"), ("label", "all_labels"))), F.sum("n").alias("requests"))
    return sums.select("domain", "day", "label", "all_domains", "all_days", "all_labels", "requests")


def request_documents(requests: DataFrame) -> DataFrame:
    """``(event_id, document)``: each request once, as a ``variant`` of its non-null columns and its parameters.

    ``params`` holds, under each parameter name of the URL, the list of its values in order.
    """
    pairs = query_pairs(F.col("url"))
    names = F.array_distinct(F.transform(pairs, lambda p: p["param"]))
    params = F.map_from_entries(F.transform(names, lambda name: F.struct(
        name, F.transform(F.filter(pairs, lambda p: p["param"] == name), lambda p: p["value"]))))
    whole = F.to_json(F.struct(*requests.columns, F.coalesce(params, F.create_map()).alias("params")))
    return dedupe_requests(requests).select("event_id", F.parse_json(whole).alias("document"))


def document_parameters(documents: DataFrame) -> DataFrame:
    """``(event_id, q, lang, page)``: all values of ``q``, the first ``lang``, and the first ``page`` if it is a number.

    Numbers have 1 to 18 digits. A parameter that a document lacks is null.
    """
    page = F.try_variant_get("document", "$.params.page[0]", "string")
    return documents.select(
        "event_id", F.try_variant_get("document", "$.params.q", "array<string>").alias("q"),
        F.try_variant_get("document", "$.params.lang[0]", "string").alias("lang"),
        F.when(page.rlike(r"^[0-9]{1,18}\z"), page.cast("bigint")).alias("page"))
