"""Archives written and read back, and archives of other writers."""

import gzip
import os

from cellflow.llm import warc


def test_round_trip_and_header_filters(spark, scratch):
    rows = [(3, "u", "<p>é\r\n\r\n</p>", 0), (1, "u", "<p>é\r\n\r\n</p>", 0), (2, None, None, 0), (4, "v", "", 0),
            (5, "w", "z" * 300000, 0)]
    warc.register(spark)
    path = os.path.join(scratch, "archive")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(2)
    warc.archive_pages(pages, path)
    stored = spark.read.format("warc").load(path)
    found = {r.record_id: (r.record_type, r.refers_to, r.payload_length) for r in stored.collect()}
    assert found == {"<urn:page:1>": ("response", None, 13), "<urn:page:3>": ("revisit", "<urn:page:1>", 13),
                     "<urn:page:2>": ("response", None, 0), "<urn:page:4>": ("revisit", "<urn:page:2>", 0),
                     "<urn:page:5>": ("response", None, 300000)}
    kept = stored.where("record_type = 'revisit' and target_uri = 'v'")
    assert [r.record_id for r in kept.collect()] == ["<urn:page:4>"]
    assert [bytes(r.payload).decode() for r in stored.where("record_id = '<urn:page:1>'").collect()] == [rows[0][2]]


def test_plain_and_foreign_archives(spark, scratch):
    folder = os.path.join(scratch, "foreign")
    os.makedirs(folder)
    record = lambda i: (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {i}\r\n\r\n"
                        + "b" * i + "\r\n\r\n").encode()
    with open(f"{folder}/plain.warc", "wb") as out:
        out.write(record(3) + record(100000))
    with open(f"{folder}/zipped.warc.gz", "wb") as out:
        out.write(gzip.compress(record(5)) + gzip.compress(record(200000)) + gzip.compress(record(0)))
    warc.register(spark)
    stored = spark.read.format("warc").load(folder)
    assert sorted(len(r.payload) for r in stored.collect()) == [0, 3, 5, 100000, 200000]
    assert stored.where("record_id in ('<3>', '<200000>')").count() == 2
