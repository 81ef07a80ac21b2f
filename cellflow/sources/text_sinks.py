"""Text outputs: key/value lines, routed folders and per-field splits.

Every writer takes the target folder and a save mode. Routed outputs are ``route=<value>/``
folders written after a shuffle on the route, so an ordinary route is written by one task into
one file, and a frequent one by several tasks.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines of one route that one task writes.
ROUTE_ROWS = 1 << 20
#: Folder names that start with it hold the digest of a route.
DIGEST_MARK = "~"
ROUTES = "route string, folder string, rows bigint"
FILES = "folder string, file string"
#: The folder that Spark gives to rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Characters that Spark writes as ``%XX`` in the name of a folder.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def kv_line(key: Column, value: Column, sep: str = "\t") -> Column:
    """``key<sep>value``; a null side drops the separator; two nulls give null (no line)."""
    return (F.when(key.isNull() & value.isNull(), F.lit(None).cast("string"))
            .when(key.isNull(), value)
            .when(value.isNull(), key)
            .otherwise(F.concat(key, F.lit(sep), value)))


def write_kv_text(df: DataFrame, path: str, key: str, value: str, sep: str = "\t",
                  compression: str | None = None, mode: str = "errorifexists") -> None:
    """One ``key<sep>value`` line per row (null rules of :func:`kv_line`)."""
    line = kv_line(F.col(key).cast("string"), F.col(value).cast("string"), sep)
    out = df.select(line.alias("value")).where(F.col("value").isNotNull())
    w = out.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists",
                compression: str | None = None) -> None:
    w = df.select(F.col(column).alias("value")).write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output folder (compressed parts are decoded by extension)."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def write_routed(df: DataFrame, path: str, route: Column | str, line: Column, mode: str = "errorifexists") -> None:
    """Send each record's ``line`` to the folder ``route=<value>`` named by the route column.

    Routes are dealt out over all writer tasks, one task and file for each; the lines of a frequent one go by their hash to
    one task for every ``ROUTE_ROWS`` of them. A route too long for a folder name is replaced there by its digest.
    ``<path>-routes`` lists the frequent and the replaced routes with their folders.

    In a local or mounted folder the tasks write the files themselves, and ``<path>-files`` lists them. Spark would start
    several processes for each, only to set permissions, and list and open them one by one when they are read.
    """
    spark = df.sparkSession
    r = (F.col(route) if isinstance(route, str) else route).cast("string")
    rows = df.select(r.alias("route"), line.alias("value"))
    # A character may take three in a folder name, which has room for 255 bytes.
    unfit = (F.octet_length("route") > 80) | F.col("route").startswith(DIGEST_MARK)
    folder = F.when(unfit, F.concat(F.lit(DIGEST_MARK), F.sha2("route", 256))).otherwise(F.col("route"))
    (rows.groupBy("route").agg(F.count(F.lit(1)).alias("rows")).where((F.col("rows") > ROUTE_ROWS) | unfit)
     .select("route", folder.alias("folder"), "rows").write.mode(mode).parquet(path + "-routes"))
    special = spark.read.schema(ROUTES).parquet(path + "-routes")
    share = F.pmod(F.xxhash64("value"), F.ceil(F.col("rows") / ROUTE_ROWS))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    dealt = (rows.join(special, "route", "left")
             .select(F.coalesce("folder", "route").alias("route"), "value", F.coalesce(share, F.lit(0)).alias("share"))
             # With a fixed number of tasks, Spark doesn't join small ones; the folders take the time, not the bytes.
             .repartition(tasks, "route", "share").drop("share"))
    root = _local_root(special)
    if root is None:
        dealt.write.mode(mode).partitionBy("route").text(path)
    elif mode != "ignore" or not os.path.exists(root):
        # Spark makes or clears the folder, and marks it as complete once all files are there.
        nothing = dealt.limit(0)
        (nothing.write.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .partitionBy("route").text(path))
        (dealt.select(F.col("route").cast("binary"), F.col("value").cast("binary")).sortWithinPartitions("route")
         .mapInArrow(_file_writer(root), "folder binary, file string")
         .select(F.col("folder").cast("string"), "file").write.mode(mode).parquet(path + "-files"))
        nothing.write.mode("append").partitionBy("route").text(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read a routed output back as ``(route string, line string)``; the route stays text (so
    ``007`` is not read as 7)."""
    special = spark.read.schema(ROUTES).parquet(path + "-routes")
    root = _local_root(special)
    if root is None:
        lines = (spark.read.schema("value string, route string").option("basePath", path).option("lineSep", "\n")
                 .text(path).select(F.col("route").alias("folder"), F.col("value").alias("line")))
    else:
        lines = (spark.read.schema(FILES).parquet(path + "-files").select(F.col("folder").cast("binary"), "file")
                 .mapInArrow(_file_reader(root), "folder binary, line binary")
                 .select(F.col("folder").cast("string"), F.col("line").cast("string")))
    return (lines.join(special.select("folder", F.col("route").alias("whole")), "folder", "left")
            .select(F.coalesce("whole", "folder").alias("route"), "line"))


def _local_root(special: DataFrame) -> str | None:
    """The folder whose ``-routes`` are ``special``, if it can be opened by its path."""
    file = urlsplit(special.inputFiles()[0])
    return os.path.dirname(unquote(file.path)).removesuffix("-routes") if file.scheme == "file" else None


def _file_writer(root: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes sorted rows ``(route, value)`` to one file for each route, and returns the names of the files."""
    output = uuid.uuid4().hex

    def files(batches):
        task = TaskContext.get()
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for n, (route, lines) in enumerate(groupby(rows, itemgetter(0))):
            name = ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", (route or b"").decode(errors="replace")) or NO_VALUE
            os.makedirs(f"{root}/route={name}", exist_ok=True)
            file = f"route={name}/part-{task.partitionId():05}-{output}-{n}.txt"
            # Renamed once whole, so that a task that runs again replaces what it wrote before.
            part = f"{root}/route={name}/.{output}-{task.taskAttemptId()}-{n}"
            with open(part, "wb") as out:
                out.writelines((line or b"") + b"\n" for _, line in lines)
            os.replace(part, f"{root}/{file}")
            yield route or None, file

    def write(batches):
        for rows in batched(files(batches), 10_000):
            yield _batch(rows, folder=pa.binary(), file=pa.string())
    return write


def _file_reader(root: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the lines of files ``(folder, file)``, each with its folder."""
    def lines(batches):
        for batch in batches:
            for folder, file in zip(*(column.to_pylist() for column in batch.columns)):
                with open(f"{root}/{file}", "rb") as text:
                    for line in text:
                        yield folder, line.removesuffix(b"\n")

    def read(batches):
        for rows in batched(lines(batches), 10_000):
            yield _batch(rows, folder=pa.binary(), line=pa.binary())
    return read


def _batch(rows: Iterable[tuple], **types: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def split_by_field(lines: DataFrame, path: str, index: int = 0, sep: str = " ",
                   mode: str = "errorifexists") -> None:
    """Write each line, unchanged, into the output named by its ``index``-th ``sep`` field."""
    route = F.get(F.split(F.col("line"), _escape(sep), -1), index)
    write_routed(lines, path, F.coalesce(route, F.lit("")), F.col("line"), mode)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def write_count(spark: SparkSession, path: str) -> None:
    """Write the number of rows stored at ``path`` to ``<path>-count``, as ``{"rows": n}``."""
    spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").json(path + "-count")
