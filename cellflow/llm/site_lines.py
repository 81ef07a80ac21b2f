"""Removal of lines that are boilerplate for their site.

Menus, notices and footers recur on many pages of one site, while the same words may be real content
elsewhere. A line is therefore judged by the share of its own site's pages that have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.session import read_table, stored

BOILERPLATE_RATIO = 0.1
#: A line of one page says nothing about its site.
LEAST_PAGES = 2


def drop_site_boilerplate(documents: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO,
                          least_pages: int = LEAST_PAGES, count: str = "dropped_lines") -> DataFrame:
    """Drop each line that more than ``ratio`` of its site's pages have, and at least ``least_pages``.

    Returns all columns of ``documents`` with the remaining ``text``, and ``dropped_lines`` or another column
    named by ``count``, the number of lines dropped, in place of any column of that name. A page counts once however often it repeats
    a line. Blank lines always stay, a page may be left without text, a null text stays null, and pages
    without a site count as one site.
    """
    lines = F.split(F.col("text"), "\n", -1)
    pages = documents.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.col("text"))
    seen = (pages.select("site", F.explode(F.array_distinct(F.transform(
                F.filter(lines, lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))).alias("line"))
            .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least_pages))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    # A site has few such lines: at most the mean number of lines per page, divided by the ratio.
    frequent = stored(seen.join(totals, "site").where(F.col("pages") > ratio * F.col("total"))
                      .groupBy("site").agg(F.collect_list("line").alias("frequent")), "boilerplate")

    rows = documents.select(F.struct("*").alias("row"),
                            F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"))
    own = F.split(F.col("row.text"), "\n", -1)
    judged = rows.join(frequent, "site", "left").withColumn("kept", F.when(
        F.col("frequent").isNotNull(),
        F.filter(own, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("frequent"), F.xxhash64(x)))))
    columns = [F.coalesce(F.array_join("kept", "\n"), F.col("row.text")).alias(c) if c == "text" else F.col(f"row.`{c}`")
               for c in documents.columns if c != count]
    return judged.select(*columns, F.when(F.col("kept").isNotNull(), F.size(own) - F.size("kept"))
                         .otherwise(0).alias(count))


def run_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that over a tenth of their source's documents have."""
    return drop_site_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "text", "dropped_lines")
