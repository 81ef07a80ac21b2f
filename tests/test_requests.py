from pyspark.sql import functions as F

from cellflow.operators import requests
from cellflow.sources.text_sinks import kv_line

from .conftest import as_set

LOG = "event_id bigint, url string, label string"


def test_query_pairs(spark):
    df = spark.createDataFrame([("/p?a=1&b&=x&c=d=e&a=1&&z=",)], "url string")
    got = df.select(F.inline(requests.query_pairs(F.col("url")))).collect()
    assert [tuple(r) for r in got] == [("a", "1"), ("", "x"), ("c", "d=e"), ("a", "1"), ("z", "")]


def test_profile_and_screening(spark):
    rows = [(1, "/x?a=1&b=2", "w"), (2, "/y?a=3", "w"), (3, "/z?a=1&a=9&c=1&b", None), (4, "/z?b=2", "n"),
            (5, "/q", None), (3, "/z?a=1&a=9&c=1&b", None)]
    log = spark.createDataFrame(rows, LOG)
    prof = requests.param_profile(log.where(F.col("label") == "w"))
    assert as_set(prof) == [("a", "1"), ("a", "3"), ("b", "2")]
    got = as_set(requests.screen_requests(log.where(F.col("label").isNull()), prof))
    assert got == [(3, "a", "1", "w"), (3, "a", "9", "n")]


def test_kv_line_null_rules(spark):
    df = spark.createDataFrame([("k", "v"), (None, "v"), ("k", None), (None, None), ("", "")], "k string, v string")
    got = [r[0] for r in df.select(kv_line(F.col("k"), F.col("v"))).collect()]
    assert got == ["k\tv", "v", "k", None, "\t"]


def test_clean_requests(spark):
    import datetime as dt

    t = dt.datetime(2025, 3, 5, 23, 59, 59)
    rows = [(1, t, "1.1.1.1"), (1, t, "1.1.1.1"), (2, None, "1.1.1.1"), (3, t, ""), (4, t, "2.2.2.2")]
    df = spark.createDataFrame(rows, "event_id bigint, ts timestamp, ip string")
    clean, bad = requests.clean_requests(df)
    assert sorted(r["event_id"] for r in clean.collect()) == [1, 4]
    assert bad.count() == 2
    assert {str(r["day"]) for r in clean.collect()} == {"2025-03-05"}


def test_visitor_estimate_matches_exact_distinct_cookies(spark, mid_dir):
    log = spark.read.parquet(f"{mid_dir}/access_log.parquet")
    # made-up extra rows: a null cookie, a mixed-case domain and a repeated row
    extra = spark.createDataFrame(
        [(None, "Shop.Example"), ("c-1", "SHOP.example"), ("c-1", "shop.example"), ("c-2", "shop.example")],
        "cookie string, domain string")
    rows = log.select("cookie", "domain").unionByName(extra)
    est = dict(as_set(requests.approx_visitors(rows)))
    exact = dict(as_set(rows.where(F.col("cookie").isNotNull())
                        .select(F.lower("domain").alias("domain"), "cookie").distinct().groupBy("domain").count()))
    assert est.keys() == exact.keys()
    for domain, n in exact.items():
        assert abs(est[domain] - n) <= max(1, 0.05 * n)
